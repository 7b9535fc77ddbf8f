"""Scoring-form submissions: revisions, validation and feature binding.

A form may be resent (exact copies) and corrected (a higher revision).
Every operator collapses copies by ``(form_id, revision)`` and picks the
current revision with ``max_by``, an aggregate that combines map-side, so a
form resent many times never lands in one task as a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import outcome_class, strip_ws

FORM_COLUMNS = (
    "form_id", "revision", "learner_id", "submitted_at", "received_at", "channel", "age",
    "sem1_credited", "sem1_enrolled", "sem1_evaluations", "sem1_approved", "sem1_grade",
    "sem2_credited", "sem2_enrolled", "sem2_evaluations", "sem2_approved", "sem2_grade",
    "gender", "marital_status",
)

# Domains of the scoring form, inclusive: field -> (low, high).
NUMERIC_DOMAINS = {
    "age": (15, 70),
    "sem1_credited": (0, 30), "sem1_enrolled": (0, 30), "sem1_evaluations": (0, 50), "sem1_approved": (0, 30),
    "sem1_grade": (0, 20),
    "sem2_credited": (0, 30), "sem2_enrolled": (0, 30), "sem2_evaluations": (0, 50), "sem2_approved": (0, 30),
    "sem2_grade": (0, 20),
}
# Accepted values of the text fields, compared trimmed and case-folded.
VALUE_LISTS = {
    "gender": ("female", "male"),
    "marital_status": ("single", "married", "divorced", "widower"),
}

# Form field -> model feature it binds to, by name.
FEATURE_BINDING = {
    "age": "Age_at_enrollment",
    "sem1_credited": "Curricular_units_1st_sem_credited",
    "sem1_enrolled": "Curricular_units_1st_sem_enrolled",
    "sem1_evaluations": "Curricular_units_1st_sem_evaluations",
    "sem1_approved": "Curricular_units_1st_sem_approved",
    "sem1_grade": "Curricular_units_1st_sem_grade",
    "sem2_credited": "Curricular_units_2nd_sem_credited",
    "sem2_enrolled": "Curricular_units_2nd_sem_enrolled",
    "sem2_evaluations": "Curricular_units_2nd_sem_evaluations",
    "sem2_approved": "Curricular_units_2nd_sem_approved",
    "sem2_grade": "Curricular_units_2nd_sem_grade",
}


def submissions(forms: DataFrame) -> DataFrame:
    """One row per distinct ``(form_id, revision)``; exact copies collapse."""
    return forms.dropDuplicates(["form_id", "revision"])


def latest_revisions(forms: DataFrame) -> DataFrame:
    """All columns of each form's highest revision, regardless of arrival order."""
    cols = [c for c in forms.columns if c != "form_id"]
    cur = forms.groupBy("form_id").agg(F.max_by(F.struct(*cols), F.col("revision")).alias("cur"))
    return cur.select("form_id", *[F.col(f"cur.{c}").alias(c) for c in cols])


def violations(df: DataFrame) -> "F.Column":
    """Sorted names of the fields that are null or outside the form's domains."""
    checks = []
    for field, (lo, hi) in NUMERIC_DOMAINS.items():
        v = F.col(field)
        bad = v.isNull() | ~v.between(lo, hi)
        if df.schema[field].dataType.typeName() in ("double", "float"):
            bad = bad | F.isnan(v)
        checks.append(F.when(bad, F.lit(field)))
    for field, allowed in VALUE_LISTS.items():
        folded = F.lower(strip_ws(F.col(field)))
        checks.append(F.when(folded.isNull() | ~folded.isin(*allowed), F.lit(field)))
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate(forms: DataFrame) -> DataFrame:
    """``(form_id, revision, violations, valid)`` per distinct submission."""
    subs = submissions(forms)
    v = violations(subs)
    return subs.select("form_id", "revision", v.alias("violations"), (F.size(v) == 0).alias("valid"))


def bind_features(df: DataFrame, keep=()) -> DataFrame:
    """Map form fields to the model's feature names (13 columns); ``keep`` names form fields to carry along."""
    out = [F.col(src).alias(dst) for src, dst in FEATURE_BINDING.items()]
    out.append(F.when(F.lower(strip_ws(F.col("gender"))) == "male", 1).otherwise(0).cast("int").alias("Gender"))
    out.append(F.when(F.lower(strip_ws(F.col("marital_status"))) == "single", 1).otherwise(0).cast("int")
               .alias("Marital_status"))
    return df.select("form_id", "revision", *keep, *out)


def current_checked(forms: DataFrame) -> DataFrame:
    """Current revision of each form with its violations and validity."""
    cur = latest_revisions(forms)
    v = violations(cur)
    return cur.withColumn("violations", v).withColumn("valid", F.size(v) == 0)


def align(forms: DataFrame) -> DataFrame:
    """Valid current forms bound to feature names."""
    return bind_features(current_checked(forms).where("valid"))


def delay_seconds(received, submitted):
    """Whole seconds between two timestamps, rounded down."""
    return F.floor(F.timestamp_diff("MICROSECOND", submitted, received) / F.lit(1_000_000)).cast("long")


def late_arrivals(forms: DataFrame, threshold: int = 3600) -> DataFrame:
    """Per arrival day with a late submission: how many were late, the worst
    delay and all submissions received that day."""
    subs = submissions(forms).select(
        F.to_date("received_at").alias("day"), delay_seconds(F.col("received_at"), F.col("submitted_at")).alias("d")
    )
    late = F.col("d") > threshold
    agg = subs.groupBy("day").agg(
        F.count_if(late).cast("long").alias("n_late"), F.max(F.when(late, F.col("d"))).cast("long").alias("max_delay_seconds"),
        F.count(F.lit(1)).cast("long").alias("n_received"),
    )
    return agg.where(F.col("n_late") > 0)


def learner_activity(forms: DataFrame, learners: DataFrame) -> DataFrame:
    """Per learner with forms: forms, submissions, last submission, and how the
    learner appears in the records (present, and the consistent class)."""
    subs = forms.where(F.col("learner_id").isNotNull()).groupBy("learner_id", "form_id", "revision").agg(
        F.max("submitted_at").alias("ts")
    )
    per_form = subs.groupBy("learner_id", "form_id").agg(F.count(F.lit(1)).alias("k"), F.max("ts").alias("ts"))
    per_learner = per_form.groupBy("learner_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_forms"), F.sum("k").cast("long").alias("n_submissions"),
        F.max("ts").alias("last_submitted_at"),
    )
    rec = learners.select(P.ID, outcome_class(P.TARGET).alias("c")).groupBy(P.ID).agg(
        F.min("c").alias("_mn"), F.max("c").alias("_mx")
    )
    status = F.when(F.col("_mn") == F.col("_mx"), F.col("_mn"))
    rec = rec.select(P.ID, F.lit(True).alias("has_record"), status.alias("status_class"))
    out = per_learner.join(rec, "learner_id", "left")
    return out.select("learner_id", "n_forms", "n_submissions", "last_submitted_at",
                      F.coalesce(F.col("has_record"), F.lit(False)).alias("has_record"), "status_class")


def daily_volume(subs: DataFrame) -> DataFrame:
    """Submissions and new forms per submission day and channel, from distinct
    submissions ``(form_id, revision, submitted_at, channel)``."""
    per_day = subs.groupBy(F.to_date("submitted_at").alias("day"), "channel").agg(
        F.count(F.lit(1)).cast("long").alias("submissions")
    )
    first = subs.groupBy("form_id").agg(F.min(F.struct("submitted_at", "channel")).alias("f"))
    new = first.groupBy(F.to_date("f.submitted_at").alias("day"), F.col("f.channel").alias("channel")).agg(
        F.count(F.lit(1)).cast("long").alias("new_forms")
    )
    out = per_day.join(new, ["day", "channel"], "full")
    return out.select("day", "channel", F.coalesce("submissions", F.lit(0).cast("long")).alias("submissions"),
                      F.coalesce("new_forms", F.lit(0).cast("long")).alias("new_forms"))
