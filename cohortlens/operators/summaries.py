"""Column summaries that are stored per delivery and merged when read.

A delivery of new records is summarised once, in one pass over it alone.  The
profile of everything so far merges the stored summaries, a few kilobytes per
column and delivery, so its cost does not depend on the records taken in before.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import clean_double, is_missing, is_numeric_type

DISTINCT_BITS = 14   # log2 of a distinct-count sketch's buckets: an error of about 1%
RANK_SKETCH = 1000   # size of a rank sketch: ranks are off by about 0.3%


def summarise(df: DataFrame, cols) -> DataFrame:
    """One row per column: counts, moments and sketches of its values, ready to be merged.

    Null and NaN are missing; text columns have counts only."""
    def stats(c: str):
        known = ~is_missing(df, c)
        number = is_numeric_type(df.schema[c].dataType)
        v = clean_double(c) if number else F.lit(None).cast("double")
        # Adding zero makes 0.0 of -0.0, which is the same value.
        stored = F.when(known, F.xxhash64(v + 0.0 if number else F.col(c)))
        return F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count_if(~known).alias("n_missing"),
            F.hll_sketch_agg(stored, F.lit(DISTINCT_BITS)).alias("distinct"), F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
            F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("ss"), F.kll_sketch_agg_double(v, F.lit(RANK_SKETCH)).alias("ranks"))

    return df.agg(F.array(*[stats(c) for c in cols]).alias("_c")).select(F.explode("_c").alias("_c")).select("_c.*")


def merge(parts: DataFrame) -> DataFrame:
    """The profile of all rows behind several summaries, one row per column.

    Counts, extremes, mean and deviation are exact; ``n_distinct`` and ``median`` come from the sketches."""
    column = Window.partitionBy("column_name")
    mean = F.try_divide(F.sum(F.col("n") * F.col("mean")).over(column), F.sum("n").over(column))
    apart = F.col("mean") - F.col("_mean")
    sums = parts.withColumn("_mean", mean).groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"), F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("n_distinct"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.max("_mean").alias("mean"), F.sum("n").alias("_n"),
        F.sum(F.col("ss") + F.col("n") * apart * apart).alias("_ss"), F.kll_merge_agg_double("ranks").alias("_ranks"))
    return sums.select(
        "column_name", "n_rows", "n_missing", "n_distinct", "min", "max", "mean",
        F.when(F.col("_n") > 1, F.sqrt(F.col("_ss") / (F.col("_n") - 1))).alias("stddev"),
        F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_ranks", F.lit(0.5))).alias("median"))


def take_in(df: DataFrame, store: str, delivery: int, cols) -> None:
    """Add a delivery's summary to ``store``.  Sent again, a delivery replaces its earlier version.

    Each call writes a folder of its own; nothing stored is changed, so a failed call leaves the profile as it was."""
    summarise(df, cols).write.parquet(f"{store}/delivery={delivery}/version={time.time_ns()}")


def profile(spark: SparkSession, store: str) -> DataFrame:
    """The profile of the newest version of every delivery in ``store``."""
    parts = spark.read.parquet(store)
    newest = F.max("version").over(Window.partitionBy("delivery"))
    return merge(parts.withColumn("_newest", newest).where("version = _newest"))
