"""Distribution, relationship and feature-preparation jobs over the learner table.

Each job reads the tables from ``base`` and returns a DataFrame; the
``*_SQL`` constants restate the result in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets as P
from ..operators import distributions as D, features as FE, relations as R
from ..sources.tables import intake_forms, learners
from .sql_common import CLASS_OF_STATUS as CLS, clean, unpivot_clean

NUM = P.LEARNER_NUMERIC
KEY = P.KEY_NUMERIC
CAT = P.KEY_CATEGORICAL
G1, G2 = P.GRADE1, P.GRADE2


def _classed_unpivot(cols) -> str:
    parts = [f"SELECT {CLS} AS class, '{c}' AS column_name, {clean(c)} AS value FROM learners" for c in cols]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE value IS NOT NULL AND class IS NOT NULL"


def _names(cols) -> str:
    return "(VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(cols)) + ")"


# ----------------------------------------------------------------- distributions

def grouped_stats_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Per outcome class: count, mean, median, std, min and max of the key numeric columns."""
    return D.grouped_stats(learners(spark, base), KEY)


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100.0, 0) / 100.0"


GROUPED_STATS_BY_STATUS_SQL = f"""
WITH l AS ({_classed_unpivot(KEY)}),
s AS (SELECT class, column_name, count(*) AS cnt, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
             stddev_samp(value) AS std, min(value) AS mn, max(value) AS mx FROM l GROUP BY 1, 2),
k AS (SELECT DISTINCT {CLS} AS class FROM learners WHERE {CLS} IS NOT NULL),
n(column_name, i) AS {_names(KEY)}
SELECT k.class, n.column_name, CAST(coalesce(s.cnt, 0) AS BIGINT) AS count, {_r2('s.mean')} AS mean,
       {_r2('s.median')} AS median, {_r2('s.std')} AS std, {_r2('s.mn')} AS min, {_r2('s.mx')} AS max
FROM k CROSS JOIN n LEFT JOIN s ON s.class = k.class AND s.column_name = n.column_name
"""


def column_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact quartiles and mean of the key numeric columns."""
    return D.column_quantiles(learners(spark, base), KEY)


COLUMN_QUANTILES_SQL = f"""
WITH l AS ({unpivot_clean(KEY)}),
n(column_name, i) AS {_names(KEY)},
p(prob, j) AS (VALUES (0.25::DOUBLE, 1), (0.5::DOUBLE, 2), (0.75::DOUBLE, 3)),
m AS (SELECT column_name, avg(value) AS mean, quantile_cont(value, [0.25, 0.5, 0.75]) AS qs FROM l GROUP BY 1)
SELECT n.column_name, p.prob, m.qs[p.j] AS value, m.mean
FROM n CROSS JOIN p LEFT JOIN m ON m.column_name = n.column_name
"""


def crosstab_counts(spark: SparkSession, base: str) -> DataFrame:
    """Learners by gender and outcome class, zero-filled."""
    return D.crosstab(learners(spark, base), "Gender")


def _crosstab_sql(col: str, percent: bool) -> str:
    pct = ", 100.0 * n / sum(n) OVER (PARTITION BY value) AS percent" if percent else ""
    return f"""
WITH t AS (SELECT {col} AS value, {CLS} AS class FROM learners),
k AS (SELECT value, class FROM t WHERE value IS NOT NULL AND class IS NOT NULL),
v AS (SELECT DISTINCT value FROM k),
c(class) AS (VALUES ('Dropout'), ('Enrolled'), ('Graduate')),
g AS (SELECT v.value, c.class, CAST((SELECT count(*) FROM k WHERE k.value = v.value AND k.class = c.class) AS BIGINT) AS n
      FROM v CROSS JOIN c)
SELECT value, class, n{pct} FROM g
"""


CROSSTAB_COUNTS_SQL = _crosstab_sql("Gender", False)


def crosstab_percent(spark: SparkSession, base: str) -> DataFrame:
    """Outcome shares within each gender value."""
    return D.crosstab(learners(spark, base), "Gender", percent=True)


CROSSTAB_PERCENT_SQL = _crosstab_sql("Gender", True)


def histogram(spark: SparkSession, base: str) -> DataFrame:
    """Thirty-bin histogram of admission grades."""
    return D.histogram(learners(spark, base), P.ADMISSION, 30)


def _hist_sql(value_sql: str, where: str, bins: int, by_class: bool) -> str:
    cls_sel = "class, " if by_class else ""
    cls_join = "AND t.class = k.class" if by_class else ""
    spine = "CROSS JOIN (SELECT DISTINCT class FROM t) k" if by_class else ""
    key = "k.class, " if by_class else ""
    return f"""
WITH t AS (SELECT {cls_sel}{value_sql} AS value FROM learners WHERE {where}),
t2 AS (SELECT * FROM t WHERE value IS NOT NULL),
r0 AS (SELECT min(value) AS lo0, max(value) AS hi0 FROM t2),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0 WHERE lo0 IS NOT NULL),
b AS (SELECT CAST(i AS INT) AS bin, lo + i * (hi - lo) / {float(bins)} AS lower,
             CASE WHEN i = {bins - 1} THEN hi ELSE lo + (i + 1) * (hi - lo) / {float(bins)} END AS upper
      FROM r, range({bins}) s(i))
SELECT {key}b.bin, b.lower, b.upper,
       CAST((SELECT count(*) FROM t2 t WHERE t.value >= b.lower
             AND (t.value < b.upper OR (b.bin = {bins - 1} AND t.value <= b.upper)) {cls_join}) AS BIGINT) AS n
FROM b {spine.replace('FROM t', 'FROM t2')}
"""


HISTOGRAM_SQL = _hist_sql(clean(P.ADMISSION), "TRUE", 30, False)


def grouped_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Thirty-bin histogram of first-semester grades per outcome class."""
    return D.grouped_histogram(learners(spark, base), G1, 30)


GROUPED_HISTOGRAM_SQL = _hist_sql(clean(G1), f"{CLS} IS NOT NULL", 30, True).replace(
    "SELECT class, ", f"SELECT {CLS} AS class, ", 1
)


def box_summary(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot numbers of age at enrolment, overall and per outcome class."""
    return D.box_summary(learners(spark, base), P.AGE)


BOX_SUMMARY_SQL = f"""
WITH t AS (SELECT 'All' AS grp, {clean(P.AGE)} AS value FROM learners
           UNION ALL SELECT {CLS}, {clean(P.AGE)} FROM learners),
v AS (SELECT * FROM t WHERE grp IS NOT NULL AND value IS NOT NULL),
q AS (SELECT grp, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY grp),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.grp AS "group", f.q1, f.median, f.q3, min(v.value) FILTER (WHERE v.value >= f.lo) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= f.hi) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS BIGINT) AS n_outliers,
       CAST(count(*) AS BIGINT) AS n
FROM v JOIN f USING (grp) GROUP BY f.grp, f.q1, f.median, f.q3
"""


def density_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Kernel density of admission grades per outcome class on a 100-point grid."""
    return D.density_by_class(learners(spark, base), P.ADMISSION, 100)


DENSITY_BY_CLASS_SQL = f"""
WITH v AS (SELECT {CLS} AS class, {clean(P.ADMISSION)} AS value FROM learners),
v2 AS (SELECT * FROM v WHERE class IS NOT NULL AND value IS NOT NULL),
s AS (SELECT class, count(*) AS n, stddev_samp(value) AS sd, min(value) AS mn, max(value) AS mx,
             quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM v2 GROUP BY class),
h AS (SELECT *, 1.059 * (CASE WHEN iqr = 0 THEN sd ELSE least(sd, iqr / 1.349) END) * pow(n, -0.2) AS h FROM s),
g AS (SELECT class, n, h, CAST(k AS INT) AS k, mn - 2 * h + k * (mx - mn + 4 * h) / 99.0 AS x
      FROM h, range(100) r(k) WHERE h IS NOT NULL AND h > 0)
SELECT g.class, g.k, g.x, sum(exp(-0.5 * ((g.x - v2.value) / g.h) * ((g.x - v2.value) / g.h)))
       / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v2 ON v2.class = g.class GROUP BY g.class, g.k, g.x, g.n, g.h
"""

# ---------------------------------------------------------------- relationships


def _corr_parts(pairs, diag: bool, with_n: bool) -> str:
    out = []
    for a, b in pairs:
        x, y = clean(a), clean(b)
        n = f", CAST(regr_count({y}, {x}) AS BIGINT) AS n_pairs" if with_n else ""
        if diag and a == b:
            r = f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 THEN 1.0 END"
        else:
            r = (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                 f"THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")
        out.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r{n} FROM learners")
    return " UNION ALL ".join(out)


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every pair of the key numeric columns."""
    return R.correlation_long(learners(spark, base), KEY)


CORRELATION_MATRIX_SQL = _corr_parts(
    [(a, b) for a in KEY for b in KEY], diag=True, with_n=True
)


def pair_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of the two semester grades."""
    return R.pair_correlation(learners(spark, base), G1, G2)


PAIR_CORRELATION_SQL = _corr_parts([(G1, G2)], diag=False, with_n=True).replace(
    "AS col_a", "AS x").replace("AS col_b", "AS y")


def high_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of numeric learner columns correlated above 0.7 in absolute value."""
    return R.high_correlations(learners(spark, base), NUM, 0.7)


HIGH_CORRELATIONS_SQL = (
    "SELECT * FROM (" + _corr_parts([(a, b) for i, a in enumerate(NUM) for b in NUM[i + 1:]], False, False)
    + ") WHERE abs(r) > 0.7"
)


def anova_by_status(spark: SparkSession, base: str) -> DataFrame:
    """One-way ANOVA of the key numeric columns across outcome classes."""
    return R.anova(learners(spark, base), KEY)


ANOVA_BY_STATUS_SQL = f"""
WITH l AS ({_classed_unpivot(KEY)}),
g AS (SELECT column_name, class, count(*) AS nk, avg(value) AS mk, var_pop(value) AS vk FROM l GROUP BY 1, 2),
c AS (SELECT column_name, count(*) AS k, sum(nk) AS n, sum(nk * mk) / sum(nk) AS grand, sum(nk * vk) AS ssw
      FROM g GROUP BY 1),
b AS (SELECT c.column_name, c.k, c.n, c.ssw, sum(g.nk * (g.mk - c.grand) * (g.mk - c.grand)) AS ssb
      FROM c JOIN g USING (column_name) GROUP BY 1, 2, 3, 4),
n(column_name, i) AS {_names(KEY)},
f AS (SELECT n.column_name, CASE WHEN b.k >= 2 AND b.n > b.k AND b.ssw > 0
               THEN (b.ssb / (b.k - 1)) / (b.ssw / (b.n - b.k)) END AS f_stat,
             CAST(b.k - 1 AS INT) AS df_between, CAST(b.n - b.k AS BIGINT) AS df_within
      FROM n LEFT JOIN b USING (column_name))
SELECT column_name, f_stat,
       CASE WHEN df_between = 2 AND f_stat IS NOT NULL THEN pow(1 + 2 * f_stat / df_within, -df_within / 2.0) END AS p_value,
       df_between, df_within,
       coalesce(CASE WHEN df_between = 2 AND f_stat IS NOT NULL
                     THEN pow(1 + 2 * f_stat / df_within, -df_within / 2.0) END < 0.05, FALSE) AS significant
FROM f
"""


def chi_square_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square independence of six categorical columns with the outcome class."""
    return R.chi_square(learners(spark, base), CAT)


def _chi_long() -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, {CLS} AS class FROM learners" for c in CAT]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE value IS NOT NULL AND class IS NOT NULL"


CHI_SQUARE_BY_STATUS_SQL = f"""
WITH l AS ({_chi_long()}),
o AS (SELECT column_name, value, class, count(*) AS o FROM l GROUP BY 1, 2, 3),
rv AS (SELECT column_name, value, sum(o) AS rt FROM o GROUP BY 1, 2),
cv AS (SELECT column_name, class, sum(o) AS ct FROM o GROUP BY 1, 2),
t AS (SELECT column_name, sum(ct) AS n, count(*) AS c FROM cv GROUP BY 1),
rc AS (SELECT column_name, count(*) AS r FROM rv GROUP BY 1),
cells AS (SELECT rv.column_name, rv.rt, cv.ct, coalesce(o.o, 0) AS o, t.n, (rc.r - 1) * (t.c - 1) AS dof
          FROM rv JOIN cv USING (column_name) JOIN t USING (column_name) JOIN rc USING (column_name)
          LEFT JOIN o ON o.column_name = rv.column_name AND o.value = rv.value AND o.class = cv.class),
x AS (SELECT column_name, max(dof) AS dof,
             sum(pow(abs(o - rt * ct / n) - CASE WHEN dof = 1 THEN least(0.5, abs(o - rt * ct / n)) ELSE 0 END, 2)
                 / (rt * ct / n)) AS chi2 FROM cells GROUP BY 1),
n(column_name, i) AS {_names(CAT)},
y AS (SELECT n.column_name, CASE WHEN x.dof = 0 THEN 0.0 ELSE x.chi2 END AS chi2, CAST(x.dof AS INT) AS dof
      FROM n LEFT JOIN x USING (column_name)),
p AS (SELECT column_name, chi2, dof,
             CASE WHEN dof = 0 THEN 1.0 WHEN dof % 2 = 0 THEN
               exp(-chi2 / 2) * (SELECT sum(pow(chi2 / 2, i) / exp(lgamma(i + 1))) FROM range(CAST(dof / 2 AS BIGINT)) s(i))
             END AS p_value FROM y)
SELECT column_name, chi2, p_value, dof, coalesce(p_value < 0.05, FALSE) AS significant FROM p
"""


def outlier_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fences, outlier counts and shares of every numeric learner column."""
    return FE.outlier_summary(learners(spark, base))


_FENCE_CTE = f"""
l AS ({unpivot_clean(NUM)}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
n(column_name, i) AS {_names(NUM)},
c AS (SELECT n.column_name, f.lower_fence, f.upper_fence,
             CAST((SELECT count(*) FROM l WHERE l.column_name = n.column_name
                   AND (l.value < f.lower_fence OR l.value > f.upper_fence)) AS BIGINT) AS capped
      FROM n LEFT JOIN f USING (column_name))
"""

OUTLIER_SUMMARY_SQL = f"""
WITH {_FENCE_CTE}
SELECT column_name, lower_fence, upper_fence, capped AS n_outliers,
       CASE WHEN (SELECT count(*) FROM learners) > 0 THEN 100.0 * capped / (SELECT count(*) FROM learners) END AS percent
FROM c
"""


def capped_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cells the 1.5 IQR capping changes, per numeric learner column and in total."""
    return FE.capped_counts(learners(spark, base))


CAPPED_COUNTS_SQL = f"""
WITH {_FENCE_CTE}
SELECT column_name, lower_fence, upper_fence, capped FROM c
UNION ALL SELECT '__total__', NULL, NULL, CAST(sum(capped) AS BIGINT) FROM c
"""


def mutual_information_binned(spark: SparkSession, base: str) -> DataFrame:
    """Binned mutual information of every numeric learner column with the outcome."""
    return R.mutual_information_binned(learners(spark, base), NUM, bins=10)


MUTUAL_INFORMATION_BINNED_SQL = f"""
WITH l AS ({_classed_unpivot(NUM)}),
r0 AS (SELECT column_name, min(value) AS lo0, max(value) AS hi0 FROM l GROUP BY 1),
r AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
e AS (SELECT column_name, CAST(i AS INT) AS bin, lo + i * (hi - lo) / 10.0 AS lower,
             CASE WHEN i = 9 THEN hi ELSE lo + (i + 1) * (hi - lo) / 10.0 END AS upper FROM r, range(10) s(i)),
b AS (SELECT l.column_name, l.class, e.bin FROM l JOIN e ON e.column_name = l.column_name
      AND l.value >= e.lower AND (l.value < e.upper OR (e.bin = 9 AND l.value <= e.upper))),
cell AS (SELECT column_name, bin, class, count(*) AS nbc FROM b GROUP BY 1, 2, 3),
m AS (SELECT *, sum(nbc) OVER (PARTITION BY column_name) AS n,
             sum(nbc) OVER (PARTITION BY column_name, bin) AS nb,
             sum(nbc) OVER (PARTITION BY column_name, class) AS nc FROM cell),
mi AS (SELECT column_name, sum(nbc / n * ln(nbc * n / (nb * nc))) AS mi, CAST(max(n) AS BIGINT) AS n FROM m GROUP BY 1),
o(column_name, i) AS {_names(NUM)}
SELECT mi.column_name, mi.mi, mi.n, CAST(row_number() OVER (ORDER BY mi.mi DESC, o.i) AS INT) AS position
FROM mi JOIN o USING (column_name)
"""


def top_informative_features(spark: SparkSession, base: str) -> DataFrame:
    """The fifteen learner columns most informative about the outcome (binned MI)."""
    return R.top_informative(learners(spark, base), 15, 10)


TOP_INFORMATIVE_FEATURES_SQL = (
    "SELECT position, column_name, mi FROM (" + MUTUAL_INFORMATION_BINNED_SQL + ") WHERE position <= 15"
)

# ---------------------------------------------------------------------- features


def iqr_cap(spark: SparkSession, base: str) -> DataFrame:
    """Every numeric learner column clamped to its 1.5 IQR fences."""
    return FE.iqr_cap(learners(spark, base), NUM)


def _cap_expr(c: str) -> str:
    v = clean(c)
    lo = f"(SELECT lower_fence FROM f WHERE column_name = '{c}')"
    hi = f"(SELECT upper_fence FROM f WHERE column_name = '{c}')"
    return f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} < {lo} THEN {lo} WHEN {v} > {hi} THEN {hi} ELSE {v} END AS {c}"


IQR_CAP_SQL = f"""
WITH l AS ({unpivot_clean(NUM)}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT learner_id, {", ".join(_cap_expr(c) for c in NUM)}, Status FROM learners
"""


def min_max_scale(spark: SparkSession, base: str) -> DataFrame:
    """Age, admission grade and both semester grades scaled to their range."""
    return FE.min_max_scale(learners(spark, base))


_MM = (P.AGE, P.ADMISSION, G1, G2)
MIN_MAX_SCALE_SQL = (
    "WITH r AS (SELECT " + ", ".join(f"min({clean(c)}) AS lo_{i}, max({clean(c)}) AS hi_{i}" for i, c in enumerate(_MM))
    + " FROM learners) SELECT learner_id, "
    + ", ".join(
        f"CASE WHEN {clean(c)} IS NULL THEN NULL WHEN hi_{i} = lo_{i} THEN 0.0 "
        f"ELSE ({clean(c)} - lo_{i}) / (hi_{i} - lo_{i}) END AS {c}" for i, c in enumerate(_MM)
    ) + " FROM learners, r"
)


def encode_binary(spark: SparkSession, base: str) -> DataFrame:
    """Gender as a two-valued text label, encoded 0/1 in sorted order."""
    df = learners(spark, base).select(
        P.ID,
        F.when(F.col("Gender") == 0, "Female").when(F.col("Gender") == 1, "Male").alias("gender_label"),
    )
    return FE.encode_binary(df, "gender_label")


ENCODE_BINARY_SQL = """
WITH t AS (SELECT learner_id, CASE WHEN Gender = 0 THEN 'Female' WHEN Gender = 1 THEN 'Male' END AS gender_label
           FROM learners),
k AS (SELECT count(DISTINCT gender_label) AS k, min(gender_label) AS z FROM t)
SELECT learner_id, gender_label, CASE WHEN gender_label IS NULL THEN NULL WHEN gender_label = z THEN 0 ELSE 1 END
       AS gender_label_encoded
FROM t, k WHERE k.k = 2
"""


def encode_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """One-hot flags of the text columns of each distinct intake form submission."""
    forms = intake_forms(spark, base).dropDuplicates(["form_id", "revision"])
    return FE.encode_one_hot_long(forms, ["form_id", "revision"], ["channel", "gender", "marital_status"])


ENCODE_ONE_HOT_SQL = """
WITH f AS (SELECT DISTINCT ON (form_id, revision) form_id, revision, channel, gender, marital_status FROM intake_forms),
r AS (SELECT form_id, revision, 'channel' AS column_name, channel AS v FROM f
      UNION ALL SELECT form_id, revision, 'gender', gender FROM f
      UNION ALL SELECT form_id, revision, 'marital_status', marital_status FROM f),
lv AS (SELECT DISTINCT column_name, v AS level FROM r WHERE v IS NOT NULL)
SELECT r.form_id, r.revision, r.column_name, lv.level, coalesce(CAST(r.v = lv.level AS INT), 0) AS flag
FROM r JOIN lv USING (column_name)
"""


def encode_target(spark: SparkSession, base: str) -> DataFrame:
    """Outcome classes with their integer labels and counts."""
    return FE.encode_target(learners(spark, base))


ENCODE_TARGET_SQL = f"""
WITH c AS (SELECT {CLS} AS class, count(*) AS n FROM learners WHERE {CLS} IS NOT NULL GROUP BY 1)
SELECT class, CAST(row_number() OVER (ORDER BY class) - 1 AS INT) AS label, CAST(n AS BIGINT) AS n FROM c
"""


def select_k_best(spark: SparkSession, base: str) -> DataFrame:
    """The twenty numeric learner columns with the highest ANOVA F against the outcome."""
    return FE.select_k_best(learners(spark, base), NUM, 20)


SELECT_K_BEST_SQL = f"""
WITH l AS ({_classed_unpivot(NUM)}),
g AS (SELECT column_name, class, count(*) AS nk, avg(value) AS mk, var_pop(value) AS vk FROM l GROUP BY 1, 2),
c AS (SELECT column_name, count(*) AS k, sum(nk) AS n, sum(nk * mk) / sum(nk) AS grand, sum(nk * vk) AS ssw
      FROM g GROUP BY 1),
b AS (SELECT c.column_name, c.k, c.n, c.ssw, sum(g.nk * (g.mk - c.grand) * (g.mk - c.grand)) AS ssb
      FROM c JOIN g USING (column_name) GROUP BY 1, 2, 3, 4),
o(column_name, i) AS {_names(NUM)},
f AS (SELECT o.column_name, o.i, CASE WHEN b.k >= 2 AND b.n > b.k AND b.ssw > 0
               THEN (b.ssb / (b.k - 1)) / (b.ssw / (b.n - b.k)) END AS f_stat FROM o LEFT JOIN b USING (column_name)),
rk AS (SELECT column_name, f_stat, CAST(row_number() OVER (ORDER BY f_stat DESC NULLS LAST, i DESC) AS INT) AS rank FROM f)
SELECT column_name, f_stat, rank, rank <= 20 AS selected FROM rk
"""


def preprocess_features(spark: SparkSession, base: str) -> DataFrame:
    """Capped feature array and integer label for every classed learner row."""
    return FE.preprocess(learners(spark, base), NUM)


PREPROCESS_FEATURES_SQL = f"""
WITH l AS ({unpivot_clean(NUM)}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
c AS (SELECT learner_id, {", ".join(_cap_expr(c) for c in NUM)}, {CLS} AS cls FROM learners)
SELECT learner_id, [{", ".join(NUM)}] AS features,
       CASE cls WHEN 'Dropout' THEN 0 WHEN 'Enrolled' THEN 1 ELSE 2 END AS label
FROM c WHERE cls IS NOT NULL
"""



def mutual_information_knn(spark: SparkSession, base: str) -> DataFrame:
    """Nearest-neighbour mutual information of every capped, min-max scaled
    numeric learner column with the outcome (three neighbours, tiny jitter)."""
    capped = FE.iqr_cap(learners(spark, base), NUM)
    return R.mutual_information_knn(capped, NUM, k=3)
