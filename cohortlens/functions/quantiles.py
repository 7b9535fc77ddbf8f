"""Exact, linearly interpolated quantiles that scale past one task's memory.

Spark's ``percentile`` aggregate is exact but keeps every distinct value of a
group in a single buffer.  For a continuous column over billions of rows that
buffer does not fit.  Here each wanted rank is bracketed instead:

1. one scan takes a mergeable sketch of every column, and reads two values
   from it that are sure to enclose the wanted rank;
2. a second scan counts the values below each bracket, and keeps only those
   inside, about one in a hundred for a continuous column;
3. these few are sorted, the two values at ``floor((n-1)q)`` and
   ``ceil((n-1)q)`` are picked and interpolated.

The answer is the same as pandas ``quantile`` or DuckDB ``quantile_cont``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import clean_double, long_form

SKETCH = 4000     # size of a KLL sketch; in 99 of 100 cases its ranks are off by at most 0.13%
MARGIN = 0.005    # distance of a bracket's ends from the wanted rank, which a sketch misses with no realistic chance
SMALL = 10_000    # values of a column up to which all are sorted


def value_counts_long(df: DataFrame, cols, keys=()) -> DataFrame:
    """``(keys..., column_name, value, _c)``: rows per distinct non-null value.

    One scan of the fact table; copies of a value combine map-side, so the
    result is as large as the number of distinct values, not of rows."""
    long = long_form(df, cols, keys=keys)
    return long.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("_c"))


def _about(df: DataFrame, cols, probs, keys) -> DataFrame:
    """Moments of each group's columns, and the ends ``_e0``, ``_e1``... of the brackets around each quantile in turn."""
    def edges(v):
        sketch = F.kll_sketch_agg_double(v, F.lit(SKETCH))
        for p in probs:
            for at, end in ((p - MARGIN, float("-inf")), (p + MARGIN, float("inf"))):
                # The outermost ranks have no margin beyond them, and small columns need no brackets.
                yield F.when(F.count(v) <= SMALL, F.lit(end)).otherwise(F.kll_sketch_get_quantile_double(sketch, F.lit(at)) if 0 < at < 1 else F.lit(end))

    def stats(c):
        v = clean_double(c)
        return F.struct(F.lit(c).alias("column_name"), F.count(v).alias("n"), F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
                        *[e.alias(f"_e{i}") for i, e in enumerate(edges(v))])

    columns = df.groupBy(*keys).agg(F.array(*[stats(c) for c in cols]).alias("_c"))
    return columns.select(*keys, F.explode("_c").alias("_c")).select(*keys, "_c.*").where("n > 0")


def bracketed(df: DataFrame, cols, about: DataFrame, probs, keys) -> DataFrame:
    """How many of each group's values equal each ``value`` inside a bracket, with a null ``value`` for all others.

    ``_below0``... count the values below each bracket and ``_ss`` sums squared deviations; both are partial."""
    v, inside = F.col("value"), F.lit(False)
    for k in range(len(probs)):
        inside = inside | ((v >= F.col(f"_e{2 * k}")) & (v <= F.col(f"_e{2 * k + 1}")))
    known = long_form(df, cols, keys=keys).join(about, [*keys, "column_name"])
    deviation = v - F.col("mean")
    return known.select("*", F.when(inside, v).alias("_inside")).groupBy(*keys, "column_name", F.col("_inside").alias("value")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(deviation * deviation).alias("_ss"),
        *[F.count_if(v < F.col(f"_e{2 * k}")).alias(f"_below{k}") for k in range(len(probs))])


def column_summary(df: DataFrame, cols, probs, group_cols=()) -> DataFrame:
    """Moments and exact quantiles of several columns of a wide table.

    Returns ``(group_cols..., column_name, n, mean, ss, min, max, quantiles)``
    for every group and column that has a value (null and NaN are none):
    ``ss`` is the sum of squared deviations from the mean, ``quantiles`` an
    array in the order of ``probs``."""
    keys, probs = list(group_cols), [float(p) for p in probs]
    # One row of a few numbers per group and column.  It is read once, as a sketch taken again may differ.
    about = _about(df, list(cols), probs, keys)
    about = F.broadcast(df.sparkSession.createDataFrame(about.collect(), about.schema))
    counts = bracketed(df, cols, about, probs, keys).join(about, [*keys, "column_name"])
    v, keys = F.col("value"), [*keys, "column_name"]
    each = F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"_below{k}").alias("below"), ((F.col("n") - 1) * p).alias("at"),
                 F.when((v >= F.col(f"_e{2 * k}")) & (v <= F.col(f"_e{2 * k + 1}")), F.col("_n")).otherwise(0).alias("n"))
        for k, p in enumerate(probs)])).alias("_q")
    group = Window.partitionBy(*keys, "_q.k")
    upto = group.orderBy(v.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = ["n", "mean", "min", "max"]
    ranked = counts.select(*keys, *moments, "_ss", "value", each).withColumn("_end", F.sum("_q.below").over(group) + F.sum("_q.n").over(upto))
    holds = lambda rank: (F.col("_end") - F.col("_q.n") <= rank) & (rank < F.col("_end"))
    low, high = F.floor("_q.at"), F.ceil("_q.at")
    picked = ranked.groupBy(*keys, "_q.k", *moments).agg(
        F.sum("_ss").alias("ss"), F.max(F.col("_q.at") - low).alias("_part"), F.max(F.when(holds(low), v)).alias("_a"), F.max(F.when(holds(high), v)).alias("_b"))
    value = F.coalesce(F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_part"), F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
    return picked.groupBy(*keys, *moments).agg(
        F.max("ss").alias("ss"), F.transform(F.sort_array(F.collect_list(F.struct("k", value.alias("value")))), lambda q: q["value"]).alias("quantiles"))


def exact_quantiles(df: DataFrame, cols, probs, group_cols=()) -> DataFrame:
    """Exact quantiles of several columns of a wide table.

    Returns ``(group_cols..., column_name, prob, value, n)`` for every group
    and column that has at least one non-null, non-NaN value."""
    probs = [float(p) for p in probs]
    found = column_summary(df, cols, probs, group_cols)
    return found.select(*group_cols, "column_name", "n", F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("quantiles").alias("value")))
                        .alias("_q")).select(*group_cols, "column_name", "_q.prob", "_q.value", "n")


def quartile_fences(df: DataFrame, cols, k: float = 1.5) -> DataFrame:
    """Tukey fences per column: ``(column_name, q1, q3, lower_fence, upper_fence)``."""
    q1, q3 = F.get("quantiles", F.lit(0)), F.get("quantiles", F.lit(1))
    return column_summary(df, cols, [0.25, 0.75]).select(
        "column_name", q1.alias("q1"), q3.alias("q3"), (q1 - F.lit(k) * (q3 - q1)).alias("lower_fence"), (q3 + F.lit(k) * (q3 - q1)).alias("upper_fence"))


def one_row(long: DataFrame, names, value_cols, name_col="column_name") -> DataFrame:
    """Pivot a per-column statistics table into a single row.

    Column ``{name}__{stat}`` holds ``stat`` of ``name``.  The result has
    exactly one row, so broadcasting it to a fact table is size-safe.
    """
    aggs = []
    for name in names:
        for vc in value_cols:
            aggs.append(F.max(F.when(F.col(name_col) == name, F.col(vc))).alias(f"{name}__{vc}"))
    return long.agg(*aggs)
