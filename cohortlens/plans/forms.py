"""Jobs over intake-form submissions: revisions, validation, binding, arrivals.

The ``*_SQL`` constants restate each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forms as FO
from ..sources.tables import intake_forms, learners
from .sql_common import CLASS_OF_STATUS as CLS


def latest_form_revisions(spark: SparkSession, base: str) -> DataFrame:
    """The current (highest) revision of every intake form."""
    return FO.latest_revisions(intake_forms(spark, base))


LATEST_FORM_REVISIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY form_id ORDER BY revision DESC) AS rn FROM intake_forms
) WHERE rn = 1
"""


def validate_form_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Fields of each submission that are missing or outside the form's domains."""
    return FO.validate(intake_forms(spark, base))


def _violations_sql() -> str:
    parts = []
    for f, (lo, hi) in FO.NUMERIC_DOMAINS.items():
        parts.append(f"CASE WHEN {f} IS NULL OR NOT ({f} BETWEEN {lo} AND {hi}) THEN '{f}' END")
    for f, allowed in FO.VALUE_LISTS.items():
        vals = ", ".join(f"'{v}'" for v in allowed)
        folded = f"lower(regexp_replace({f}, '^\\s+|\\s+$', '', 'g'))"
        parts.append(f"CASE WHEN {f} IS NULL OR {folded} NOT IN ({vals}) THEN '{f}' END")
    return "list_sort(list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL))"


VALIDATE_FORM_RANGES_SQL = f"""
WITH s AS (SELECT DISTINCT ON (form_id, revision) * FROM intake_forms),
v AS (SELECT form_id, revision, {_violations_sql()} AS violations FROM s)
SELECT form_id, revision, violations, len(violations) = 0 AS valid FROM v
"""


def align_form_features(spark: SparkSession, base: str) -> DataFrame:
    """Valid current forms mapped to the model's feature columns by name."""
    return FO.align(intake_forms(spark, base))


ALIGN_FORM_FEATURES_SQL = f"""
WITH c AS ({LATEST_FORM_REVISIONS_SQL}),
v AS (SELECT *, {_violations_sql()} AS violations FROM c)
SELECT form_id, revision, age AS Age_at_enrollment,
       sem1_credited AS Curricular_units_1st_sem_credited, sem1_enrolled AS Curricular_units_1st_sem_enrolled,
       sem1_evaluations AS Curricular_units_1st_sem_evaluations, sem1_approved AS Curricular_units_1st_sem_approved,
       sem1_grade AS Curricular_units_1st_sem_grade,
       sem2_credited AS Curricular_units_2nd_sem_credited, sem2_enrolled AS Curricular_units_2nd_sem_enrolled,
       sem2_evaluations AS Curricular_units_2nd_sem_evaluations, sem2_approved AS Curricular_units_2nd_sem_approved,
       sem2_grade AS Curricular_units_2nd_sem_grade,
       CASE WHEN lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) = 'male' THEN 1 ELSE 0 END AS Gender,
       CASE WHEN lower(regexp_replace(marital_status, '^\\s+|\\s+$', '', 'g')) = 'single' THEN 1 ELSE 0 END
         AS Marital_status
FROM v WHERE len(violations) = 0
"""


def late_form_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival day: submissions more than an hour late and the worst delay."""
    return FO.late_arrivals(intake_forms(spark, base), 3600)


LATE_FORM_ARRIVALS_SQL = """
WITH s AS (SELECT DISTINCT ON (form_id, revision) * FROM intake_forms),
d AS (SELECT CAST(received_at AS DATE) AS day,
             CAST(floor(date_diff('microsecond', submitted_at, received_at) / 1000000.0) AS BIGINT) AS d FROM s)
SELECT day, CAST(count(*) FILTER (WHERE d > 3600) AS BIGINT) AS n_late,
       CAST(max(d) FILTER (WHERE d > 3600) AS BIGINT) AS max_delay_seconds, CAST(count(*) AS BIGINT) AS n_received
FROM d GROUP BY day HAVING count(*) FILTER (WHERE d > 3600) > 0
"""


def learner_form_activity(spark: SparkSession, base: str) -> DataFrame:
    """Forms, submissions and last submission per learner, with their record status."""
    return FO.learner_activity(intake_forms(spark, base), learners(spark, base))


LEARNER_FORM_ACTIVITY_SQL = f"""
WITH f AS (SELECT learner_id, count(DISTINCT form_id) AS n_forms, count(DISTINCT (form_id, revision)) AS n_sub,
                  max(submitted_at) AS last_submitted_at FROM intake_forms WHERE learner_id IS NOT NULL GROUP BY 1),
r AS (SELECT learner_id, CASE WHEN min(c) = max(c) THEN min(c) END AS status_class
      FROM (SELECT learner_id, {CLS} AS c FROM learners) GROUP BY 1)
SELECT f.learner_id, CAST(n_forms AS BIGINT) AS n_forms, CAST(n_sub AS BIGINT) AS n_submissions, last_submitted_at,
       r.learner_id IS NOT NULL AS has_record, r.status_class
FROM f LEFT JOIN r USING (learner_id)
"""

FORM_VOLUME_BY_DAY_SQL = """
WITH s AS (SELECT DISTINCT ON (form_id, revision) form_id, revision, submitted_at, channel FROM intake_forms),
p AS (SELECT CAST(submitted_at AS DATE) AS day, channel, count(*) AS submissions FROM s GROUP BY 1, 2),
fst AS (SELECT form_id, min((submitted_at, channel)) AS f FROM s GROUP BY 1),
n AS (SELECT CAST(f[1] AS DATE) AS day, f[2] AS channel, count(*) AS new_forms FROM fst GROUP BY 1, 2)
SELECT coalesce(p.day, n.day) AS day, coalesce(p.channel, n.channel) AS channel,
       CAST(coalesce(submissions, 0) AS BIGINT) AS submissions, CAST(coalesce(new_forms, 0) AS BIGINT) AS new_forms
FROM p FULL JOIN n ON p.day = n.day AND p.channel = n.channel
"""
