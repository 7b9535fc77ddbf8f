"""Cohorts, bands and dashboard KPIs over a labelled table.

Each operator computes its thresholds (quartiles, minimum and maximum) as a
one-row aggregate, broadcasts that single row to the fact table and finishes
with one aggregate pass.  No group of rows is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import CLASSES, EVENT_CLASS, clean_double, explode_rows, outcome_class
from ..functions.quantiles import exact_quantiles, quartile_fences


def _quantile_row(df: DataFrame, wanted) -> DataFrame:
    """One row with column ``alias`` = quantile ``q`` of ``col`` for each
    ``(alias, col, q)`` in ``wanted``; null when the column has no value."""
    cols = sorted({c for _, c, _ in wanted})
    probs = sorted({q for _, _, q in wanted})
    q = exact_quantiles(df, cols, probs)
    return q.agg(*[
        F.max(F.when((F.col("column_name") == c) & (F.col("prob") == float(p)), F.col("value"))).alias(a)
        for a, c, p in wanted
    ])


def _with_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Attach a one-row statistics frame to every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(row))


def risk_factor_table(
    df: DataFrame,
    grade_col: str = P.GRADE1,
    age_col: str = P.AGE,
    debt_col: str = P.DEBT,
    target: str = P.TARGET,
) -> DataFrame:
    """Dropout percent for low grades (<= Q1), older age (>= Q3) and debt.

    The debt factor is reported only when the debt flag takes at least two
    distinct values.  Severity levels are fixed labels of each factor.
    """
    thr = _quantile_row(df, [("g_q1", grade_col, 0.25), ("a_q3", age_col, 0.75)])
    base = df.select(
        clean_double(grade_col).alias("g"),
        clean_double(age_col).alias("a"),
        F.col(debt_col).cast("double").alias("d"),
        outcome_class(target).alias("cls"),
    )
    x = _with_row(base, thr)
    has = F.col("cls").isNotNull()
    drop = F.col("cls") == EVENT_CLASS
    low = F.col("g") <= F.col("g_q1")
    old = F.col("a") >= F.col("a_q3")
    debt = F.col("d") == 1
    agg = x.agg(
        F.max("g_q1").alias("g_q1"),
        F.max("a_q3").alias("a_q3"),
        F.count_if(low & has).alias("n1"), F.count_if(low & drop).alias("k1"),
        F.count_if(old & has).alias("n2"), F.count_if(old & drop).alias("k2"),
        F.count_if(debt & has).alias("n3"), F.count_if(debt & drop).alias("k3"),
        (F.min("d") < F.max("d")).alias("debt_varies"),
    )
    rows = explode_rows(["risk_factor", "threshold", "n", "k", "risk_level", "keep"], [
        [F.lit("Low 1st Semester Grades"), F.col("g_q1"), F.col("n1"), F.col("k1"), F.lit("Critical"), F.lit(True)],
        [F.lit("Older Students (>75th percentile)"), F.col("a_q3"), F.col("n2"), F.col("k2"),
         F.lit("Moderate"), F.lit(True)],
        [F.lit("Students with Debt"), F.lit(1.0), F.col("n3"), F.col("k3"), F.lit("High"),
         F.coalesce(F.col("debt_varies"), F.lit(False))],
    ])
    out = agg.select(rows).select("r.*").where("keep")
    pct = F.when(F.col("n") > 0, 100.0 * F.col("k") / F.col("n")).otherwise(F.lit(0.0))
    return out.select(
        "risk_factor", F.col("threshold").cast("double").alias("threshold"), F.col("n").cast("long").alias("n"),
        pct.alias("dropout_percent"), "risk_level",
    )


def cohort_dropout_rates(
    df: DataFrame, age_col: str = P.AGE, grade_col: str = P.GRADE1, target: str = P.TARGET
) -> DataFrame:
    """Dropout share for age strictly above Q3 and grade strictly below Q1.

    Only rows with a class count; a cohort without any dropout is omitted.
    """
    thr = _quantile_row(df, [("a_q3", age_col, 0.75), ("g_q1", grade_col, 0.25)])
    base = df.select(
        clean_double(age_col).alias("a"), clean_double(grade_col).alias("g"), outcome_class(target).alias("cls")
    ).where(F.col("cls").isNotNull())
    x = _with_row(base, thr)
    drop = F.col("cls") == EVENT_CLASS
    old = F.col("a") > F.col("a_q3")
    low = F.col("g") < F.col("g_q1")
    agg = x.agg(
        F.max("a_q3").alias("a_q3"), F.max("g_q1").alias("g_q1"),
        F.count_if(old).alias("n1"), F.count_if(old & drop).alias("k1"),
        F.count_if(low).alias("n2"), F.count_if(low & drop).alias("k2"),
    )
    thr_all = thr.agg(F.max("a_q3").alias("ta"), F.max("g_q1").alias("tg"))
    agg = agg.crossJoin(F.broadcast(thr_all))
    rows = explode_rows(["cohort", "threshold", "n", "dropouts"], [
        [F.lit("High Age"), F.col("ta"), F.col("n1"), F.col("k1")],
        [F.lit("Low 1st Sem Grade"), F.col("tg"), F.col("n2"), F.col("k2")],
    ])
    out = agg.select(rows).select("r.*").where(F.col("dropouts") > 0)
    return out.select(
        "cohort", F.col("threshold").cast("double").alias("threshold"), F.col("n").cast("long").alias("n"),
        F.col("dropouts").cast("long").alias("dropouts"),
        (F.col("dropouts") / F.col("n")).alias("dropout_rate"),
    )


def kpi_panel(
    df: DataFrame,
    grade_col: str = P.GRADE1,
    grade2_col: str = P.GRADE2,
    debt_col: str = P.DEBT,
    target: str = P.TARGET,
    high_risk=None,
    score=None,
) -> DataFrame:
    """High-risk count, dropout rate, total and mean academic score in one row.

    ``high_risk`` and ``score`` may be given as functions of the frame with
    a ``g_q1`` column (the Q1 of ``grade_col``) returning Columns; by default a
    row is high risk when its grade is below Q1 or it is a debtor, and the
    score is the mean of the two semester grades.
    """
    thr = _quantile_row(df, [("g_q1", grade_col, 0.25)])
    x = _with_row(df, thr)
    g1, g2 = clean_double(grade_col), clean_double(grade2_col)
    risk = high_risk(x) if high_risk else ((g1 < F.col("g_q1")) | (F.col(debt_col) == 1))
    sc = score(x) if score else F.when(g1.isNotNull() & g2.isNotNull(), (g1 + g2) / 2.0)
    cls = outcome_class(target)
    agg = x.agg(
        F.count(F.lit(1)).alias("total_learners"),
        F.count_if(F.coalesce(risk, F.lit(False))).alias("high_risk"),
        F.count_if(cls == EVENT_CLASS).alias("_drop"),
        F.avg(sc).alias("mean_score"),
    )
    return agg.select(
        F.col("total_learners").cast("long").alias("total_learners"),
        F.col("high_risk").cast("long").alias("high_risk"),
        F.when(F.col("total_learners") > 0, F.col("_drop") / F.col("total_learners")).alias("dropout_rate"),
        "mean_score",
    )


def band_labels(edges) -> list[str]:
    """Labels of left-closed integer bands: 'under e0', 'e0-(e1-1)', ..., 'eN+'."""
    edges = list(edges)
    labels = [f"under {edges[0]}"]
    for lo, hi in zip(edges, edges[1:]):
        labels.append(f"{lo}-{hi - 1}")
    labels.append(f"{edges[-1]}+")
    return labels


def band_of(value, edges) -> "F.Column":
    """Label of the left-closed band of ``value`` (a Column)."""
    labels = band_labels(edges)
    expr = F.when(value < edges[0], F.lit(labels[0]))
    for i in range(1, len(edges)):
        expr = expr.when(value < edges[i], F.lit(labels[i]))
    return F.when(value.isNotNull(), expr.otherwise(F.lit(labels[-1])))


def band_by_outcome(df: DataFrame, col: str = P.AGE, edges=P.AGE_EDGES, target: str = P.TARGET) -> DataFrame:
    """Counts by band and class, zero-filled over all bands and classes."""
    labels = band_labels(edges)
    base = df.select(band_of(F.col(col), list(edges)).alias("age_band"), outcome_class(target).alias("class"))
    base = base.where(F.col("age_band").isNotNull() & F.col("class").isNotNull())
    counts = base.groupBy("age_band").pivot("class", list(CLASSES)).count()
    spine = df.sparkSession.createDataFrame([(b,) for b in labels], "age_band string")
    wide = spine.join(F.broadcast(counts), "age_band", "left")
    stacked = wide.select(
        "age_band",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("class"), F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias("n"))
            for c in CLASSES
        ])).alias("r"),
    ).select("age_band", "r.class", "r.n")
    total = F.sum("n").over(Window.partitionBy("age_band"))
    return stacked.select(
        "age_band", "class", "n",
        F.when(total > 0, 100.0 * F.col("n") / total).otherwise(F.lit(0.0)).alias("percent"),
    )


def mean_score_by_outcome(
    df: DataFrame, score_cols=(P.GRADE1, P.GRADE2), target: str = P.TARGET
) -> DataFrame:
    """Mean of the per-row score (mean of ``score_cols``) per class present."""
    vals = [clean_double(c) for c in score_cols]
    present = None
    for v in vals:
        present = v.isNotNull() if present is None else present & v.isNotNull()
    total = vals[0]
    for v in vals[1:]:
        total = total + v
    score = F.when(present, total / float(len(vals)))
    base = df.select(outcome_class(target).alias("class"), score.alias("score")).where(F.col("class").isNotNull())
    return base.groupBy("class").agg(
        F.count("score").cast("long").alias("n"), F.avg("score").alias("mean_score")
    )


def outcome_kpis(df: DataFrame, target: str = P.TARGET, event: str = EVENT_CLASS) -> DataFrame:
    """Count per class (all three, even when empty), rate over all rows and
    the reduction target of half the event rate."""
    cls = outcome_class(target)
    agg = df.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(cls == c).alias(c) for c in CLASSES])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(c).cast("long").alias("n")) for c in CLASSES
    ])).alias("r")
    out = agg.select(F.col("total").cast("long").alias("total"), rows).select("r.class", "r.n", "total")
    rate = F.when(F.col("total") > 0, F.col("n") / F.col("total")).otherwise(F.lit(0.0))
    return out.select(
        "class", "n", "total", rate.alias("rate"),
        F.when(F.col("class") == event, rate / 2.0).alias("target_rate"),
    )


def quantile_cohort(
    df: DataFrame, col: str = P.AGE, q: float = 0.75, op: str = ">", id_col: str = P.ID
) -> DataFrame:
    """Rows whose value compares with its column's ``q`` quantile by ``op``."""
    if op not in (">", ">=", "<", "<="):
        raise ValueError(f"op must be one of >, >=, <, <=; got {op!r}")
    thr = _quantile_row(df, [("threshold", col, q)])
    x = _with_row(df.select(F.col(id_col), clean_double(col).alias("value")), thr)
    v, t = F.col("value"), F.col("threshold")
    cond = {">": v > t, ">=": v >= t, "<": v < t, "<=": v <= t}[op]
    return x.where(cond).select(id_col, "value", "threshold")


def outlier_rows(df: DataFrame, col: str = P.AGE, k: float = 1.5, id_col: str = P.ID) -> DataFrame:
    """Rows strictly outside the Tukey fences of ``col``."""
    fences = quartile_fences(df, [col], k=k).select("lower_fence", "upper_fence")
    x = _with_row(df.select(F.col(id_col), clean_double(col).alias("value")), fences)
    return x.where((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).select(
        id_col, "value", "lower_fence", "upper_fence"
    )


def _range_row(df: DataFrame, cols) -> DataFrame:
    return df.agg(*[
        agg(clean_double(c)).alias(f"{c}__{name}") for c in cols for name, agg in (("lo", F.min), ("hi", F.max))
    ])


def equal_width_band(value, lo, hi, labels=("Low", "Medium", "High")):
    """Right-closed equal-width band over ``[lo, hi]``; a constant range is the middle band."""
    n = len(labels)
    expr = None
    for i, lab in enumerate(labels[:-1]):
        cond = value <= lo + F.lit(float(i + 1)) * (hi - lo) / float(n)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    expr = expr.otherwise(F.lit(labels[-1]))
    middle = F.lit(labels[(n - 1) // 2]) if n % 2 else F.lit(labels[n // 2])
    return F.when(value.isNull(), F.lit(None).cast("string")).when(lo == hi, middle).otherwise(expr)


def grade_band_cut(df: DataFrame, col: str = P.GRADE1, id_col: str = P.ID) -> DataFrame:
    """Low / Medium / High band of every row by three equal-width intervals."""
    rng = _range_row(df, [col])
    x = _with_row(df.select(F.col(id_col), clean_double(col).alias("value")), rng)
    band = equal_width_band(F.col("value"), F.col(f"{col}__lo"), F.col(f"{col}__hi"))
    return x.select(id_col, "value", band.alias("band"))


def grade_transition_crosstab(
    df: DataFrame, before: str = P.GRADE1, after: str = P.GRADE2, target: str = P.TARGET
) -> DataFrame:
    """Counts by band of ``before`` x band of ``after`` x class, zero-filled
    within every observed band pair."""
    rng = _range_row(df, [before, after])
    x = _with_row(
        df.select(clean_double(before).alias("v1"), clean_double(after).alias("v2"),
                  outcome_class(target).alias("cls")),
        rng,
    )
    b1 = equal_width_band(F.col("v1"), F.col(f"{before}__lo"), F.col(f"{before}__hi"))
    b2 = equal_width_band(F.col("v2"), F.col(f"{after}__lo"), F.col(f"{after}__hi"))
    base = x.select(b1.alias("band1"), b2.alias("band2"), "cls").where(
        F.col("band1").isNotNull() & F.col("band2").isNotNull() & F.col("cls").isNotNull()
    )
    wide = base.groupBy("band1", "band2").pivot("cls", list(CLASSES)).count()
    return wide.select(
        "band1", "band2",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("class"), F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias("n"))
            for c in CLASSES
        ])).alias("r"),
    ).select("band1", "band2", "r.class", "r.n")


def scatter_points(
    df: DataFrame, x: str = P.GRADE1, y: str = P.GRADE2, target: str = P.TARGET, id_col: str = P.ID
) -> DataFrame:
    """Every classed row with both values, plus the range of ``x`` over the table."""
    rng = df.agg(F.min(clean_double(x)).alias("x_min"), F.max(clean_double(x)).alias("x_max"))
    base = df.select(
        F.col(id_col), clean_double(x).alias("x"), clean_double(y).alias("y"), outcome_class(target).alias("class")
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("class").isNotNull())
    return _with_row(base, rng).select(id_col, "x", "y", "class", "x_min", "x_max")


def filter_class(df: DataFrame, status: str = EVENT_CLASS, not_null=(), target: str = P.TARGET) -> DataFrame:
    """Rows of one class ('All' keeps every row), optionally with columns present."""
    out = df
    if status != "All":
        out = out.where(outcome_class(target) == status)
    for c in not_null:
        out = out.where(clean_double(c).isNotNull() if _is_floating(df, c) else F.col(c).isNotNull())
    return out


def _is_floating(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() in ("double", "float")


def retention_impact(df: DataFrame, accuracy, target: str = P.TARGET, gate: float = 0.8, share: float = 0.5):
    """Dropouts a model could help retain: ``floor(dropouts * accuracy * share)``
    and the improvement in points, only when accuracy exceeds ``gate``.

    ``accuracy`` is a number or a one-row DataFrame with an ``accuracy`` column.
    """
    agg = df.agg(
        F.count_if(F.lower(F.regexp_replace(F.col(target), r"^\s+|\s+$", "")) == "dropout")
        .cast("long").alias("dropouts"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )
    if isinstance(accuracy, DataFrame):
        agg = agg.crossJoin(F.broadcast(accuracy.select(F.col("accuracy").cast("double"))))
    else:
        agg = agg.withColumn("accuracy", F.lit(accuracy).cast("double"))
    ok = F.col("accuracy") > gate
    saved = F.when(ok, F.floor(F.col("dropouts") * F.col("accuracy") * share).cast("long"))
    return agg.select(
        "dropouts", "total", "accuracy", saved.alias("saved"),
        F.when(ok & (F.col("total") > 0), saved / F.col("total") * 100.0).alias("improvement_points"),
    )


__all__ = [
    "risk_factor_table", "cohort_dropout_rates", "kpi_panel", "band_by_outcome", "mean_score_by_outcome",
    "outcome_kpis", "quantile_cohort", "outlier_rows", "grade_band_cut", "grade_transition_crosstab",
    "scatter_points", "filter_class", "retention_impact", "band_labels",
]
