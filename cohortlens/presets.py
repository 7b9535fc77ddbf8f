"""Defaults for the learner-outcome tables.

Operators are generic over column names; these constants configure them for
the learner table, its outcome classes and the dashboard's thresholds.
"""

from __future__ import annotations

from .functions.columns import CLASSES, EVENT_CLASS

ID = "learner_id"
TARGET = "Status"
AGE = "Age_at_enrollment"
GRADE1 = "Curricular_units_1st_sem_grade"
GRADE2 = "Curricular_units_2nd_sem_grade"
DEBT = "Debtor"
COURSE = "Course"
ADMISSION = "Admission_grade"
GENDER = "Gender"

# The curated numeric columns of the dashboard's distribution pages.
KEY_NUMERIC = (
    "Age_at_enrollment",
    "Previous_qualification_grade",
    "Admission_grade",
    "Curricular_units_1st_sem_grade",
    "Curricular_units_2nd_sem_grade",
)

# The categorical columns tested against the outcome with chi-square.
KEY_CATEGORICAL = (
    "Gender",
    "Marital_status",
    "Debtor",
    "Scholarship_holder",
    "Displaced",
    "Tuition_fees_up_to_date",
)

# Integer-coded categorical columns of the learner table, plus the outcome.
CATEGORICAL_CODES = (
    "Status",
    "Marital_status",
    "Application_mode",
    "Application_order",
    "Course",
    "Daytime_evening_attendance",
    "Previous_qualification",
    "Nationality",
    "Mothers_qualification",
    "Fathers_qualification",
    "Mothers_occupation",
    "Fathers_occupation",
    "Displaced",
    "Educational_special_needs",
    "Debtor",
    "Tuition_fees_up_to_date",
    "Gender",
    "Scholarship_holder",
    "International",
)

# Age bands of the outcome-by-age view: left-closed edges.
AGE_EDGES = (18, 23, 28, 33, 41)

# Risk tiers by predicted class, with the action plan each one triggers.
RISK_TIERS = (
    ("Dropout", "high", "immediate"),
    ("Enrolled", "moderate", "preventive"),
)
DEFAULT_TIER = ("low", "maintenance")

# Risk bands on the event probability: left-closed edges, and the alert marker.
RISK_BAND_EDGES = (0.30, 0.70)
RISK_BAND_NAMES = ("low", "medium", "high")
RISK_MARKER = 0.70

__all__ = ["CLASSES", "EVENT_CLASS", "learner_schema"]

# Columns of the learner table in table order (the export schema).
LEARNER_COLUMNS = (
    ("learner_id", "bigint"), ("Marital_status", "int"), ("Application_mode", "int"),
    ("Application_order", "int"), ("Course", "int"), ("Daytime_evening_attendance", "int"),
    ("Previous_qualification", "int"), ("Previous_qualification_grade", "double"), ("Nationality", "int"),
    ("Mothers_qualification", "int"), ("Fathers_qualification", "int"), ("Mothers_occupation", "int"),
    ("Fathers_occupation", "int"), ("Admission_grade", "double"), ("Displaced", "int"),
    ("Educational_special_needs", "int"), ("Debtor", "int"), ("Tuition_fees_up_to_date", "int"),
    ("Gender", "int"), ("Scholarship_holder", "int"), ("Age_at_enrollment", "int"), ("International", "int"),
    ("Curricular_units_1st_sem_credited", "int"), ("Curricular_units_1st_sem_enrolled", "int"),
    ("Curricular_units_1st_sem_evaluations", "int"), ("Curricular_units_1st_sem_approved", "int"),
    ("Curricular_units_1st_sem_grade", "double"), ("Curricular_units_1st_sem_without_evaluations", "int"),
    ("Curricular_units_2nd_sem_credited", "int"), ("Curricular_units_2nd_sem_enrolled", "int"),
    ("Curricular_units_2nd_sem_evaluations", "int"), ("Curricular_units_2nd_sem_approved", "int"),
    ("Curricular_units_2nd_sem_grade", "double"), ("Curricular_units_2nd_sem_without_evaluations", "int"),
    ("Unemployment_rate", "double"), ("Inflation_rate", "double"), ("GDP", "double"), ("Status", "string"),
)
LEARNER_NUMERIC = tuple(n for n, t in LEARNER_COLUMNS if t in ("int", "double"))


def learner_schema() -> str:
    """The learner table schema as a Spark DDL string."""
    return ", ".join(f"`{n}` {t}" for n, t in LEARNER_COLUMNS)
