"""Dashboard jobs over the learner table: KPIs, cohorts, bands and views.

Every job takes the Spark session and the folder holding the tables, reads
what it needs and returns a lazy DataFrame.  The ``*_SQL`` constants state
the same results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cohorts
from ..sources.tables import learners
from .sql_common import CLASS_OF_STATUS as CLS, clean

G1 = "Curricular_units_1st_sem_grade"
G2 = "Curricular_units_2nd_sem_grade"


def risk_factor_table(spark: SparkSession, base: str) -> DataFrame:
    """Dropout percent among low first-semester grades, older learners and debtors."""
    return cohorts.risk_factor_table(learners(spark, base))


RISK_FACTOR_TABLE_SQL = f"""
WITH t AS (SELECT {clean(G1)} AS g, {clean('Age_at_enrollment')} AS a, Debtor AS d, {CLS} AS cls FROM learners),
q AS (SELECT quantile_cont(g, 0.25) AS g_q1, quantile_cont(a, 0.75) AS a_q3,
             min(d) < max(d) AS varies FROM t),
f AS (
  SELECT 'Low 1st Semester Grades' AS risk_factor, q.g_q1 AS threshold,
         count(*) FILTER (WHERE g <= q.g_q1 AND cls IS NOT NULL) AS n,
         count(*) FILTER (WHERE g <= q.g_q1 AND cls = 'Dropout') AS k, 'Critical' AS risk_level, TRUE AS keep
  FROM t, q GROUP BY q.g_q1
  UNION ALL
  SELECT 'Older Students (>75th percentile)', q.a_q3,
         count(*) FILTER (WHERE a >= q.a_q3 AND cls IS NOT NULL),
         count(*) FILTER (WHERE a >= q.a_q3 AND cls = 'Dropout'), 'Moderate', TRUE
  FROM t, q GROUP BY q.a_q3
  UNION ALL
  SELECT 'Students with Debt', 1.0,
         count(*) FILTER (WHERE d = 1 AND cls IS NOT NULL),
         count(*) FILTER (WHERE d = 1 AND cls = 'Dropout'), 'High', coalesce(q.varies, FALSE)
  FROM t, q GROUP BY q.varies
)
SELECT risk_factor, CAST(threshold AS DOUBLE) AS threshold, CAST(n AS BIGINT) AS n,
       CASE WHEN n > 0 THEN 100.0 * k / n ELSE 0.0 END AS dropout_percent, risk_level
FROM f WHERE keep
"""


def cohort_dropout_rates(spark: SparkSession, base: str) -> DataFrame:
    """Dropout share among learners older than Q3 and graded below Q1."""
    return cohorts.cohort_dropout_rates(learners(spark, base))


COHORT_DROPOUT_RATES_SQL = f"""
WITH t AS (SELECT {clean('Age_at_enrollment')} AS a, {clean(G1)} AS g, {CLS} AS cls FROM learners),
q AS (SELECT quantile_cont(a, 0.75) AS a_q3, quantile_cont(g, 0.25) AS g_q1 FROM t),
c AS (
  SELECT 'High Age' AS cohort, q.a_q3 AS threshold,
         count(*) FILTER (WHERE a > q.a_q3 AND cls IS NOT NULL) AS n,
         count(*) FILTER (WHERE a > q.a_q3 AND cls = 'Dropout') AS dropouts
  FROM t, q GROUP BY q.a_q3
  UNION ALL
  SELECT 'Low 1st Sem Grade', q.g_q1,
         count(*) FILTER (WHERE g < q.g_q1 AND cls IS NOT NULL),
         count(*) FILTER (WHERE g < q.g_q1 AND cls = 'Dropout')
  FROM t, q GROUP BY q.g_q1
)
SELECT cohort, CAST(threshold AS DOUBLE) AS threshold, CAST(n AS BIGINT) AS n,
       CAST(dropouts AS BIGINT) AS dropouts, dropouts / n AS dropout_rate
FROM c WHERE dropouts > 0
"""


def kpi_panel(spark: SparkSession, base: str) -> DataFrame:
    """High-risk count, dropout rate, total learners and mean academic score."""
    return cohorts.kpi_panel(learners(spark, base))


KPI_PANEL_SQL = f"""
WITH t AS (SELECT {clean(G1)} AS g1, {clean(G2)} AS g2, Debtor AS d, {CLS} AS cls FROM learners),
q AS (SELECT quantile_cont(g1, 0.25) AS g_q1 FROM t)
SELECT CAST(count(*) AS BIGINT) AS total_learners,
       CAST(count(*) FILTER (WHERE g1 < q.g_q1 OR d = 1) AS BIGINT) AS high_risk,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE cls = 'Dropout') / count(*) END AS dropout_rate,
       avg(CASE WHEN g1 IS NOT NULL AND g2 IS NOT NULL THEN (g1 + g2) / 2.0 END) AS mean_score
FROM t, q GROUP BY q.g_q1
"""


def age_band_by_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Learner counts and shares by age band at enrolment and outcome class."""
    return cohorts.band_by_outcome(learners(spark, base))


AGE_BAND_BY_OUTCOME_SQL = f"""
WITH bands(age_band, o) AS (VALUES ('under 18', 0), ('18-22', 1), ('23-27', 2), ('28-32', 3), ('33-40', 4), ('41+', 5)),
classes(class) AS (VALUES ('Dropout'), ('Enrolled'), ('Graduate')),
t AS (
  SELECT CASE WHEN Age_at_enrollment < 18 THEN 'under 18' WHEN Age_at_enrollment < 23 THEN '18-22'
              WHEN Age_at_enrollment < 28 THEN '23-27' WHEN Age_at_enrollment < 33 THEN '28-32'
              WHEN Age_at_enrollment < 41 THEN '33-40' ELSE '41+' END AS age_band, {CLS} AS class
  FROM learners WHERE Age_at_enrollment IS NOT NULL
),
c AS (SELECT age_band, class, count(*) AS n FROM t WHERE class IS NOT NULL GROUP BY 1, 2),
g AS (SELECT b.age_band, k.class, CAST(coalesce(c.n, 0) AS BIGINT) AS n
      FROM bands b CROSS JOIN classes k LEFT JOIN c ON c.age_band = b.age_band AND c.class = k.class)
SELECT age_band, class, n,
       CASE WHEN sum(n) OVER (PARTITION BY age_band) > 0 THEN 100.0 * n / sum(n) OVER (PARTITION BY age_band)
            ELSE 0.0 END AS percent
FROM g
"""


def mean_score_by_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Mean academic score (mean of both semester grades) per outcome class."""
    return cohorts.mean_score_by_outcome(learners(spark, base))


MEAN_SCORE_BY_OUTCOME_SQL = f"""
WITH t AS (SELECT {CLS} AS class, {clean(G1)} AS g1, {clean(G2)} AS g2 FROM learners)
SELECT class, CAST(count(g1 + g2) AS BIGINT) AS n, avg((g1 + g2) / 2.0) AS mean_score
FROM t WHERE class IS NOT NULL GROUP BY class
"""


def outcome_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Count per outcome class, dropout rate over all rows and its halving target."""
    return cohorts.outcome_kpis(learners(spark, base))


OUTCOME_KPIS_SQL = f"""
WITH t AS (SELECT {CLS} AS cls FROM learners),
tot AS (SELECT count(*) AS total FROM t),
classes(class) AS (VALUES ('Dropout'), ('Enrolled'), ('Graduate'))
SELECT k.class, CAST((SELECT count(*) FROM t WHERE cls = k.class) AS BIGINT) AS n,
       CAST(tot.total AS BIGINT) AS total,
       CASE WHEN tot.total > 0 THEN (SELECT count(*) FROM t WHERE cls = k.class) / tot.total ELSE 0.0 END AS rate,
       CASE WHEN k.class = 'Dropout' THEN
            CASE WHEN tot.total > 0 THEN (SELECT count(*) FROM t WHERE cls = k.class) / tot.total ELSE 0.0 END / 2
       END AS target_rate
FROM classes k, tot
"""


def quantile_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Learners older than the upper quartile of age at enrolment."""
    return cohorts.quantile_cohort(learners(spark, base), "Age_at_enrollment", 0.75, ">")


QUANTILE_COHORT_SQL = f"""
WITH t AS (SELECT learner_id, {clean('Age_at_enrollment')} AS value FROM learners),
q AS (SELECT quantile_cont(value, 0.75) AS threshold FROM t)
SELECT learner_id, value, threshold FROM t, q WHERE value > threshold
"""


def outlier_rows(spark: SparkSession, base: str) -> DataFrame:
    """Learners whose age at enrolment lies outside the 1.5 IQR fences."""
    return cohorts.outlier_rows(learners(spark, base), "Age_at_enrollment", 1.5)


OUTLIER_ROWS_SQL = f"""
WITH t AS (SELECT learner_id, {clean('Age_at_enrollment')} AS value FROM learners),
q AS (SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM t),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT learner_id, value, lower_fence, upper_fence FROM t, f
WHERE value < lower_fence OR value > upper_fence
"""


def grade_band_cut(spark: SparkSession, base: str) -> DataFrame:
    """Low, Medium or High band of every learner's first-semester grade."""
    return cohorts.grade_band_cut(learners(spark, base))


GRADE_BAND_CUT_SQL = f"""
WITH t AS (SELECT learner_id, {clean(G1)} AS value FROM learners),
r AS (SELECT min(value) AS lo, max(value) AS hi FROM t)
SELECT learner_id, value,
       CASE WHEN value IS NULL THEN NULL WHEN lo = hi THEN 'Medium'
            WHEN value <= lo + 1.0 * (hi - lo) / 3.0 THEN 'Low'
            WHEN value <= lo + 2.0 * (hi - lo) / 3.0 THEN 'Medium' ELSE 'High' END AS band
FROM t, r
"""


def grade_transition_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Learners by first- and second-semester grade band and outcome class."""
    return cohorts.grade_transition_crosstab(learners(spark, base))


def _band_sql(col: str, alias: str) -> str:
    v = clean(col)
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN r.lo_{alias} = r.hi_{alias} THEN 'Medium' "
        f"WHEN {v} <= r.lo_{alias} + 1.0 * (r.hi_{alias} - r.lo_{alias}) / 3.0 THEN 'Low' "
        f"WHEN {v} <= r.lo_{alias} + 2.0 * (r.hi_{alias} - r.lo_{alias}) / 3.0 THEN 'Medium' ELSE 'High' END"
    )


GRADE_TRANSITION_CROSSTAB_SQL = f"""
WITH r AS (SELECT min({clean(G1)}) AS lo_a, max({clean(G1)}) AS hi_a,
                  min({clean(G2)}) AS lo_b, max({clean(G2)}) AS hi_b FROM learners),
t AS (SELECT {_band_sql(G1, 'a')} AS band1, {_band_sql(G2, 'b')} AS band2, {CLS} AS cls FROM learners, r),
k AS (SELECT band1, band2, cls FROM t WHERE band1 IS NOT NULL AND band2 IS NOT NULL AND cls IS NOT NULL),
p AS (SELECT DISTINCT band1, band2 FROM k),
classes(class) AS (VALUES ('Dropout'), ('Enrolled'), ('Graduate'))
SELECT p.band1, p.band2, c.class,
       CAST((SELECT count(*) FROM k WHERE k.band1 = p.band1 AND k.band2 = p.band2 AND k.cls = c.class) AS BIGINT) AS n
FROM p CROSS JOIN classes c
"""


def scatter_points(spark: SparkSession, base: str) -> DataFrame:
    """First- against second-semester grade per learner, coloured by outcome."""
    return cohorts.scatter_points(learners(spark, base))


SCATTER_POINTS_SQL = f"""
WITH t AS (SELECT learner_id, {clean(G1)} AS x, {clean(G2)} AS y, {CLS} AS class FROM learners),
r AS (SELECT min(x) AS x_min, max(x) AS x_max FROM t)
SELECT learner_id, x, y, class, x_min, x_max FROM t, r
WHERE x IS NOT NULL AND y IS NOT NULL AND class IS NOT NULL
"""


def learners_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Learner records whose outcome is Dropout, as stored."""
    return cohorts.filter_class(learners(spark, base), "Dropout")


LEARNERS_BY_STATUS_SQL = f"SELECT * FROM learners WHERE {CLS} = 'Dropout'"
