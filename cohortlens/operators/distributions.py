"""Distributions of numeric columns, overall and per outcome class.

Histograms, box plots and densities are summarised on the executors; only
bin counts, quartiles and grid values come back, never the raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import CLASSES, clean_double, explode_rows, outcome_class, round_half_even
from ..functions.quantiles import column_summary


def grouped_stats(df: DataFrame, cols=P.KEY_NUMERIC, target: str = P.TARGET, digits: int = 2) -> DataFrame:
    """Per class and column: count, mean, exact median, sample std, min, max."""
    cols = list(cols)
    keys = ["class", "column_name"]
    classed = df.select(outcome_class(target).alias("class"), *cols).where(F.col("class").isNotNull())
    found = column_summary(classed, cols, [0.5], ["class"])
    # Classes present whose values are all null still get a row with count 0.
    present = df.select(outcome_class(target).alias("class")).where(F.col("class").isNotNull()).groupBy(
        "class").agg(F.lit(1).alias("_o"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    spine = present.select("class").crossJoin(F.broadcast(names))
    out = spine.join(F.broadcast(found), keys, "left")
    std = F.when(F.col("n") >= 2, F.sqrt(F.col("ss") / (F.col("n") - 1)))

    def r(c):
        return round_half_even(c, digits)

    return out.select(
        "class", "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count"),
        r(F.col("mean")).alias("mean"), r(F.get("quantiles", F.lit(0))).alias("median"), r(std).alias("std"),
        r(F.col("min")).alias("min"), r(F.col("max")).alias("max"),
    )


def column_quantiles(df: DataFrame, cols=P.KEY_NUMERIC, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles and the mean of each column, one row per column and prob."""
    probs = [float(p) for p in probs]
    found = column_summary(df, cols, probs)
    spine = df.sparkSession.createDataFrame([(c, i, p) for c in cols for i, p in enumerate(probs)], "column_name string, i int, prob double")
    return spine.join(F.broadcast(found), "column_name", "left").select("column_name", "prob", F.get("quantiles", F.col("i")).alias("value"), "mean")


def crosstab(df: DataFrame, col: str = P.GENDER, target: str = P.TARGET, percent: bool = False) -> DataFrame:
    """Counts of each observed ``col`` value by the three classes, zero-filled;
    with ``percent`` also each value's class shares (summing to 100)."""
    base = df.select(F.col(col).alias("value"), outcome_class(target).alias("class")).where(
        F.col("value").isNotNull() & F.col("class").isNotNull()
    )
    wide = base.groupBy("value").pivot("class", list(CLASSES)).count()
    out = wide.select("value", explode_rows(
        ["class", "n"], [[F.lit(c), F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long")] for c in CLASSES]
    )).select("value", "r.class", "r.n")
    if percent:
        # The window runs over the aggregated table: three rows per value.
        total = F.sum("n").over(Window.partitionBy("value"))
        out = out.withColumn("percent", 100.0 * F.col("n") / total)
    return out


def _edges_row(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Histogram range of a value column: min and max, widened by 0.5 when equal."""
    agg = values.agg(F.min(value_col).alias("lo0"), F.max(value_col).alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    return agg.select(
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )


def edge(i, lo, hi, bins: int):
    """Edge ``i`` of ``bins`` equal-width bins: ``lo + i*(hi - lo)/bins``."""
    return lo + i * (hi - lo) / float(bins)


def bin_index(x, lo, hi, bins: int):
    """0-based bin of ``x``: ``e_i <= x < e_(i+1)``, the last bin closed at ``hi``.

    A first guess from the width is corrected against the exact edge
    expressions, so rounding never moves a value across an edge."""
    guess = F.least(F.greatest(F.floor((x - lo) / (hi - lo) * float(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    down = F.when((guess > 0) & (x < edge(guess, lo, hi, bins)), guess - 1).otherwise(guess)
    up = F.when((down < bins - 1) & (x >= edge(down + 1, lo, hi, bins)), down + 1).otherwise(down)
    return up


def histogram(df: DataFrame, col: str = P.ADMISSION, bins: int = 30) -> DataFrame:
    """Equal-width histogram, empty bins included; no rows without values."""
    vals = df.select(clean_double(col).alias("value")).where(F.col("value").isNotNull())
    rng = _edges_row(vals)
    binned = vals.crossJoin(F.broadcast(rng)).select(
        bin_index(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).cast("long").alias("n"))
    spine = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(
        F.broadcast(rng.where(F.col("lo").isNotNull()))
    )
    return spine.join(F.broadcast(counts), "bin", "left").select(
        "bin", edge(F.col("bin"), F.col("lo"), F.col("hi"), bins).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(edge(F.col("bin") + 1, F.col("lo"), F.col("hi"), bins))
        .alias("upper"),
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
    )


def grouped_histogram(
    df: DataFrame, col: str = P.GRADE1, bins: int = 30, target: str = P.TARGET
) -> DataFrame:
    """Histogram per class on edges shared by all classes."""
    vals = df.select(outcome_class(target).alias("class"), clean_double(col).alias("value")).where(
        F.col("class").isNotNull() & F.col("value").isNotNull()
    )
    rng = _edges_row(vals)
    binned = vals.crossJoin(F.broadcast(rng)).select(
        "class", bin_index(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin")
    )
    counts = binned.groupBy("class", "bin").agg(F.count(F.lit(1)).cast("long").alias("n"))
    present = vals.groupBy("class").agg(F.lit(1).alias("_o")).select("class")
    spine = (
        df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
        .crossJoin(F.broadcast(rng.where(F.col("lo").isNotNull())))
        .crossJoin(F.broadcast(present))
    )
    return spine.join(counts, ["class", "bin"], "left").select(
        "class", "bin", edge(F.col("bin"), F.col("lo"), F.col("hi"), bins).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(edge(F.col("bin") + 1, F.col("lo"), F.col("hi"), bins))
        .alias("upper"),
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
    )


def box_summary(df: DataFrame, col: str = P.AGE, target: str = P.TARGET, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count overall ('All') and per class."""
    vals = df.select(
        F.explode(F.array(F.lit("All"), outcome_class(target))).alias("group"), clean_double(col).alias("value")
    ).where(F.col("group").isNotNull() & F.col("value").isNotNull())
    q1, median, q3 = (F.get("quantiles", F.lit(i)) for i in range(3))
    fences = column_summary(vals, ["value"], [0.25, 0.5, 0.75], ["group"]).select(
        "group", "n", q1.alias("q1"), median.alias("median"), q3.alias("q3"), (q1 - k * (q3 - q1)).alias("_lo"), (q3 + k * (q3 - q1)).alias("_hi"))
    v = F.col("value")
    # One row per group (at most four), so the broadcasts are bounded.
    agg = vals.join(F.broadcast(fences.select("group", "_lo", "_hi")), "group").groupBy("group").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"),
    )
    return F.broadcast(fences).join(agg, "group").select(
        "group", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers", "n"
    )


def density_by_class(df: DataFrame, col: str = P.ADMISSION, points: int = 100, target: str = P.TARGET) -> DataFrame:
    """Gaussian kernel density per class on an even grid (violin plots).

    Bandwidth ``1.059 * min(s, iqr/1.349) * n^-0.2`` (``s`` alone when the IQR
    is 0).  Values are first counted per distinct value, so each grid point
    sums over distinct values weighted by their counts."""
    vals = df.select(outcome_class(target).alias("class"), clean_double(col).alias("value")).where(
        F.col("class").isNotNull() & F.col("value").isNotNull()
    )
    stats = vals.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"),
    )
    q = column_summary(vals, ["value"], [0.25, 0.75], ["class"]).select(
        "class", (F.get("quantiles", F.lit(1)) - F.get("quantiles", F.lit(0))).alias("iqr"))
    s, iqr = F.col("s"), F.col("iqr")
    spread = F.when(iqr == 0, s).otherwise(F.least(s, iqr / 1.349))
    bw = stats.join(q, "class").select(
        "class", "n", "vmin", "vmax",
        (1.059 * spread * F.pow(F.col("n").cast("double"), -0.2)).alias("h"),
    ).where(F.col("h").isNotNull() & (F.col("h") > 0))
    grid = bw.select(
        "class", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"), "vmin", "vmax",
    ).select(
        "class", "n", "h", F.col("k").cast("int").alias("k"),
        (F.col("vmin") - 2 * F.col("h")
         + F.col("k") * (F.col("vmax") - F.col("vmin") + 4 * F.col("h")) / float(points - 1)).alias("x"),
    )
    counts = vals.groupBy("class", "value").agg(F.count(F.lit(1)).alias("c"))
    # The grid has ``points`` rows per class (a few hundred in all): broadcast it.
    z = (F.col("x") - F.col("value")) / F.col("h")
    term = F.col("c") * F.exp(-0.5 * z * z)
    dens = counts.join(F.broadcast(grid), "class").groupBy("class", "k").agg(
        F.sum(term).alias("_s"), F.max("x").alias("x"), F.max("n").alias("n"), F.max("h").alias("h")
    )
    return dens.select(
        "class", "k", "x", (F.col("_s") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density")
    )
