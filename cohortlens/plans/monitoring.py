"""Monitoring jobs: alerts, drift, the dashboard cube and the semester update.

The ``*_SQL`` constants restate each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import presets as P
from ..operators import monitoring as M
from ..operators.forms import FEATURE_BINDING
from ..session import new_folder
from ..sources.tables import intake_forms, learners, model_runs, model_scores, programmes
from .forms import LATEST_FORM_REVISIONS_SQL, VALIDATE_FORM_RANGES_SQL
from .sql_common import CLASS_OF_STATUS as CLS, clean, unpivot_clean

G1, G2, AGE = clean(P.GRADE1), clean(P.GRADE2), clean(P.AGE)


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back."""
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def outlier_rows_by_column(spark: SparkSession, base: str) -> DataFrame:
    """Outlying values of every numeric learner column, for the data-quality page."""
    return M.outlier_rows_by_column(learners(spark, base))


OUTLIER_ROWS_BY_COLUMN_SQL = f"""
WITH v AS ({unpivot_clean(P.LEARNER_NUMERIC, keys=['learner_id'])}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT learner_id, column_name, value, lower_fence, upper_fence FROM v JOIN f USING (column_name)
WHERE value < lower_fence OR value > upper_fence
"""


def score_drift_by_run(spark: SparkSession, base: str) -> DataFrame:
    """How far each run's predictions have moved from the observed outcomes."""
    return M.score_drift_by_run(model_scores(spark, base), learners(spark, base))


SCORE_DRIFT_BY_RUN_SQL = f"""
WITH lab AS (SELECT learner_id, min(c) AS c FROM (SELECT learner_id, {CLS} AS c FROM learners) GROUP BY 1 HAVING min(c) = max(c)),
o AS (SELECT k.c, count(*) FILTER (WHERE lab.c = k.c) / nullif(count(*), 0) AS observed
      FROM lab, (VALUES ('Dropout'), ('Enrolled'), ('Graduate')) k(c) GROUP BY k.c),
m AS (SELECT run_id, 'share_' || lower(k.c) AS measure, count(*) FILTER (WHERE predicted = k.c) / count(*) AS value, k.c
      FROM model_scores, (VALUES ('Dropout'), ('Enrolled'), ('Graduate')) k(c) GROUP BY run_id, k.c
      UNION ALL
      SELECT run_id, 'p_dropout_q' || k.q, CASE k.q WHEN 25 THEN q25 WHEN 50 THEN q50 ELSE q75 END, 'Dropout'
      FROM (SELECT run_id, quantile_cont(p, 0.25) AS q25, quantile_cont(p, 0.5) AS q50, quantile_cont(p, 0.75) AS q75
            FROM (SELECT run_id, {clean('p_dropout')} AS p FROM model_scores) GROUP BY 1), (VALUES (25), (50), (75)) k(q))
SELECT run_id, measure, value, observed, value - observed AS shift FROM m LEFT JOIN o USING (c)
"""


def dropout_monitoring_cube(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes by faculty, age band, gender and low grades, with every subtotal."""
    return M.dropout_monitoring_cube(learners(spark, base), programmes(spark, base))


DROPOUT_MONITORING_CUBE_SQL = f"""
WITH t AS (
  SELECT coalesce(p.faculty, 'unknown') AS f,
         CASE WHEN {AGE} IS NULL THEN 'unknown' WHEN {AGE} < 18 THEN 'under 18' WHEN {AGE} < 23 THEN '18-22'
              WHEN {AGE} < 28 THEN '23-27' WHEN {AGE} < 33 THEN '28-32' WHEN {AGE} < 41 THEN '33-40' ELSE '41+' END AS a,
         CASE Gender WHEN 1 THEN 'male' WHEN 0 THEN 'female' ELSE 'unknown' END AS g,
         CASE WHEN {G1} IS NULL THEN 'unknown' WHEN {G1} <= (SELECT quantile_cont({G1}, 0.25) FROM learners) THEN 'yes' ELSE 'no' END AS l,
         {CLS} AS c, ({G1} + {G2}) / 2 AS score
  FROM learners LEFT JOIN programmes p ON p.course = learners.Course)
SELECT coalesce(f, 'All') AS faculty, coalesce(a, 'All') AS age_band, coalesce(g, 'All') AS gender, coalesce(l, 'All') AS low_grade,
       count(*) AS n, count(*) FILTER (WHERE c = 'Dropout') AS dropouts, count(*) FILTER (WHERE c = 'Enrolled') AS enrolled,
       count(*) FILTER (WHERE c = 'Graduate') AS graduates, count(*) FILTER (WHERE c = 'Dropout') / count(*) AS dropout_rate,
       avg(score) AS mean_score
FROM t WHERE c IS NOT NULL GROUP BY CUBE (f, a, g, l)
"""


def form_feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Whether each month's forms still resemble the records that models learn from."""
    return M.form_feature_drift(intake_forms(spark, base), learners(spark, base))


VALID_FORMS = f"""(SELECT * FROM ({LATEST_FORM_REVISIONS_SQL}) JOIN
  (SELECT form_id, revision FROM ({VALIDATE_FORM_RANGES_SQL}) WHERE valid) USING (form_id, revision))"""
FORM_FEATURE_DRIFT_SQL = f"""
WITH b AS (SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month,
                  {', '.join(f'{a} AS {b}' for a, b in FEATURE_BINDING.items())} FROM {VALID_FORMS}),
f AS ({unpivot_clean(FEATURE_BINDING.values(), 'b', ['month'])}),
r AS ({unpivot_clean(FEATURE_BINDING.values())}),
x AS (SELECT month, column_name, value, 1 AS here, 0 AS there FROM f
      UNION ALL SELECT month, column_name, value, 0, 1 FROM r, (SELECT DISTINCT month FROM f)),
c AS (SELECT month, column_name, sum(here) OVER w AS h, sum(there) OVER w AS t FROM x
      WINDOW w AS (PARTITION BY month, column_name ORDER BY value RANGE UNBOUNDED PRECEDING)),
n AS (SELECT month, column_name, count(*) AS n_forms, avg(value) AS form_mean FROM f GROUP BY 1, 2),
m AS (SELECT column_name, count(*) AS n_records, avg(value) AS record_mean FROM r GROUP BY 1)
SELECT month, column_name AS feature, any_value(n_forms) AS n_forms, any_value(form_mean) AS form_mean,
       any_value(record_mean) AS record_mean, max(abs(h / n_forms - t / n_records)) AS distance
FROM c JOIN n USING (month, column_name) LEFT JOIN m USING (column_name) GROUP BY 1, 2
"""


def early_warning_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Write the report of learners at high dropout risk in the newest run, and return it."""
    alerts = M.early_warning_alerts(model_scores(spark, base), model_runs(spark, base), learners(spark, base), programmes(spark, base))
    return _written(spark, alerts, "early-warning-alerts")


EARLY_WARNING_ALERTS_SQL = f"""
WITH r AS (SELECT run_id, row_number() OVER (ORDER BY trained_at DESC, run_id DESC) AS age FROM model_runs
           WHERE status = 'ok' AND run_id IN (SELECT run_id FROM model_scores)),
s AS (SELECT learner_id, age, {clean('p_dropout')} AS p FROM model_scores JOIN r USING (run_id) WHERE age <= 2),
f AS (SELECT learner_id, min(Course) AS course,
             coalesce(bool_or({G1} <= (SELECT quantile_cont({G1}, 0.25) FROM learners)), false) AS low,
             coalesce(bool_or({AGE} >= (SELECT quantile_cont({AGE}, 0.75) FROM learners)), false) AS old,
             coalesce(bool_or(Debtor = 1), false) AND (SELECT min(Debtor) < max(Debtor) FROM learners) AS debt FROM learners GROUP BY 1)
SELECT a.learner_id, a.p AS p_dropout, b.p AS previous_p_dropout, coalesce(b.p, 0) < 0.7 AS is_new, f.course, programme,
       list_concat(CASE WHEN low THEN ['Low 1st Semester Grades'] ELSE [] END,
                   CASE WHEN debt THEN ['Students with Debt'] ELSE [] END,
                   CASE WHEN old THEN ['Older Students (>75th percentile)'] ELSE [] END) AS factors
FROM s a LEFT JOIN (SELECT * FROM s WHERE age = 2) b USING (learner_id) LEFT JOIN f USING (learner_id)
LEFT JOIN programmes ON programmes.course = f.course
WHERE a.age = 1 AND a.p >= 0.7
"""


def refresh_learner_records(spark: SparkSession, base: str) -> DataFrame:
    """Write the learner table brought up to date from the intake forms, and return it."""
    return _written(spark, M.refresh_learner_records(learners(spark, base), intake_forms(spark, base)), "learner-records")


REFRESH_LEARNER_RECORDS_SQL = f"""
WITH u AS (SELECT DISTINCT ON (learner_id) * FROM {VALID_FORMS} WHERE learner_id IS NOT NULL
           ORDER BY learner_id, submitted_at DESC, form_id DESC)
SELECT learners.* REPLACE ({', '.join(
    f'CASE WHEN u.learner_id IS NULL THEN learners.{b} ELSE u.{a} END AS {b}' for a, b in FEATURE_BINDING.items())})
FROM learners LEFT JOIN u USING (learner_id)
"""
