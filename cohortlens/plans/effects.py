"""What goes with dropping out: risk profiles, and the effect of money matters among similar learners.

The ``*_SQL`` constants restate each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets as P
from ..operators import effects as X
from ..operators.cohorts import band_of
from .sql_common import CLASS_OF_STATUS as CLS, clean
from .training import labelled_table

# Characteristics of a profile, in table order; those graded are taken by their quarter.
PROFILE_COLUMNS = (
    "Marital_status", "Daytime_evening_attendance", "Previous_qualification_grade", "Admission_grade", "Displaced", "Debtor",
    "Tuition_fees_up_to_date", "Gender", "Age_at_enrollment", "Curricular_units_1st_sem_grade", "Curricular_units_2nd_sem_grade",
)
GRADED = tuple(c for c in PROFILE_COLUMNS if c in P.KEY_NUMERIC)
MONEY = ("Scholarship_holder", "Debtor", "Tuition_fees_up_to_date")


def dropout_risk_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Combinations of up to three characteristics that each add to the dropout rate."""
    rows = labelled_table(spark, base)
    quarter = X.quarters(rows, GRADED)
    return X.risk_profiles(rows, {c: quarter.get(c, F.col(c)) for c in PROFILE_COLUMNS})


def financial_factor_effects(spark: SparkSession, base: str) -> DataFrame:
    """Dropout rates with and without scholarship, debt and paid fees, among learners of similar background."""
    rows = labelled_table(spark, base)
    alike = {"course": F.col(P.COURSE), "gender": F.col(P.GENDER), "age_band": band_of(F.col(P.AGE), list(P.AGE_EDGES)),
             "admission": X.quarters(rows, [P.ADMISSION])[P.ADMISSION]}
    return X.matched_effects(rows, MONEY, alike)


def _quarter(c: str) -> str:
    return f"CASE WHEN {clean(c)} <= q_{c}[1] THEN 'Q1' WHEN {clean(c)} <= q_{c}[2] THEN 'Q2' WHEN {clean(c)} <= q_{c}[3] THEN 'Q3' WHEN {clean(c)} IS NOT NULL THEN 'Q4' END"


_ROWS = f"""d AS (SELECT *, {CLS} AS class FROM (SELECT DISTINCT * FROM learners)),
q AS (SELECT {', '.join(f'quantile_cont({clean(c)}, [0.25, 0.5, 0.75]) AS q_{c}' for c in GRADED)} FROM d WHERE class IS NOT NULL),
t AS (SELECT d.*, q.*, row_number() OVER () AS id FROM d, q WHERE class IS NOT NULL)"""

DROPOUT_RISK_PROFILES_SQL = f"""
WITH {_ROWS},
m AS ({' UNION ALL '.join(f"SELECT id, class, {i} AS k, '{c}=' || {_quarter(c) if c in GRADED else c} AS mark FROM t" for i, c in enumerate(PROFILE_COLUMNS))}),
v AS (SELECT * FROM m WHERE mark IS NOT NULL),
p AS (SELECT class, [mark] AS held FROM v
      UNION ALL SELECT a.class, [a.mark, b.mark] FROM v a JOIN v b ON a.id = b.id AND a.k < b.k
      UNION ALL SELECT a.class, [a.mark, b.mark, c.mark] FROM v a JOIN v b ON a.id = b.id AND a.k < b.k JOIN v c ON b.id = c.id AND b.k < c.k),
o AS (SELECT count(*) AS n, count(*) FILTER (WHERE class = 'Dropout') / count(*) AS rate FROM t),
f AS (SELECT held, count(*) AS n, count(*) FILTER (WHERE class = 'Dropout') AS dropouts FROM p GROUP BY 1 HAVING count(*) * 100 >= (SELECT n FROM o)),
r AS (SELECT *, dropouts / n AS rate FROM f)
SELECT array_to_string(held, '; ') AS profile, n, dropouts, rate AS dropout_rate, rate / (SELECT rate FROM o) AS lift
FROM r WHERE rate > CASE WHEN len(held) = 1 THEN (SELECT rate FROM o)
                         ELSE (SELECT max(s.rate) FROM r s WHERE len(s.held) = len(r.held) - 1 AND list_has_all(r.held, s.held)) END
"""

_BAND = """CASE WHEN Age_at_enrollment < 18 THEN 0 WHEN Age_at_enrollment < 23 THEN 1 WHEN Age_at_enrollment < 28 THEN 2
 WHEN Age_at_enrollment < 33 THEN 3 WHEN Age_at_enrollment < 41 THEN 4 WHEN Age_at_enrollment IS NOT NULL THEN 5 END"""


def _effect_sql(factor: str) -> str:
    others = [f for f in MONEY if f != factor]
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in ["Course", "Gender", "band", "quarter", *others])
    return f"""SELECT '{factor}' AS factor, (SELECT count(*) FROM s WHERE {factor} = 1) AS n_with, (SELECT count(*) FROM s WHERE {factor} = 0) AS n_without,
 (SELECT avg(y) FROM s WHERE {factor} = 1) - (SELECT avg(y) FROM s WHERE {factor} = 0) AS raw_difference,
 count(*) AS n_matched, avg(y) AS rate_with, avg(other) AS rate_comparable, avg(y) - avg(other) AS difference
FROM (SELECT a.id, any_value(a.y) AS y, avg(b.y) AS other FROM s a JOIN s b ON a.{factor} = 1 AND b.{factor} = 0 AND {same} GROUP BY a.id)"""


FINANCIAL_FACTOR_EFFECTS_SQL = f"""
WITH {_ROWS},
s AS (SELECT *, {_BAND} AS band, {_quarter(P.ADMISSION)} AS quarter, CAST(class = 'Dropout' AS INT) AS y FROM t)
{' UNION ALL '.join(_effect_sql(f) for f in MONEY)}
"""
