"""Exact global positions and running totals without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  Here rows
are first cut into ordered buckets by a caller-supplied bucket expression
that is monotone in the sort order (for example a score range, or a
``(score, id range)`` pair).  Bucket sizes are totalled (a small table),
turned into offsets by a window over that small table, and each row's
position is its offset plus its rank inside its bucket.  Every bucket is
bounded by construction, so no task sees more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_folder


def small_table(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    Meant for dimension tables (a programme catalogue, run metadata); the
    row count is checked before the hint is given, and a larger table is
    joined by the usual shuffle instead."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def ordered_position(df: DataFrame, order: list[Column], bucket: Column, partition=()) -> DataFrame:
    """Add ``position`` (1-based, consecutive) following ``order`` within
    ``partition`` (a few keys such as a run id).

    ``bucket`` must be non-decreasing along ``order``; rows are ranked inside
    their bucket and shifted by the sizes of all earlier buckets."""
    partition = list(partition)
    with_b = df.withColumn("_bucket", bucket)
    sizes = with_b.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w_off = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_boff", F.coalesce(F.sum("_bn").over(w_off), F.lit(0)))
    inner = F.row_number().over(Window.partitionBy(*partition, "_bucket").orderBy(*order))
    ranked = with_b.withColumn("_inner", inner)
    out = ranked.join(offsets.select(*partition, "_bucket", "_boff"), partition + ["_bucket"])
    return out.withColumn("position", (F.col("_boff") + F.col("_inner"))).drop(
        "_bucket", "_boff", "_inner"
    )


def sorted_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position`` (1-based, consecutive) over all rows, for any spread of the sort values.

    The rows are dealt into sorted ranges of about equal size and written to
    the shared folder, so that a range keeps its rows when a task runs again."""
    path = new_folder(df.sparkSession, "sorted-ranges")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    saved = df.sparkSession.read.parquet(path)
    return ordered_position(saved, order, F.col("_range")).drop("_range")


def unit_bucket(score: Column, buckets: int = 1024) -> Column:
    """Bucket of a score in [0, 1] (values outside are clamped to the ends)."""
    return F.least(F.greatest(F.floor(score * float(buckets)), F.lit(0)), F.lit(buckets - 1)).cast("int")


def totals_below(
    counts: DataFrame, keys, score: str, sums, bucket: Column
) -> DataFrame:
    """For each ``(keys, score)`` row of an aggregated table, add ``{s}_below``:
    the sum of ``s`` over rows of the same keys with a strictly smaller score.

    ``bucket`` must be non-decreasing in ``score``."""
    keys = list(keys)
    with_b = counts.withColumn("_bucket", bucket)
    per_b = with_b.groupBy(*keys, "_bucket").agg(*[F.sum(s).alias(f"_bt_{s}") for s in sums])
    w_off = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_b.select(
        *keys, "_bucket", *[F.coalesce(F.sum(f"_bt_{s}").over(w_off), F.lit(0)).alias(f"_off_{s}") for s in sums]
    )
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    inner = with_b.select("*", *[F.coalesce(F.sum(s).over(w_in), F.lit(0)).alias(f"_in_{s}") for s in sums])
    out = inner.join(offsets, keys + ["_bucket"])
    return out.select(
        *[c for c in counts.columns],
        *[(F.col(f"_off_{s}") + F.col(f"_in_{s}")).alias(f"{s}_below") for s in sums],
    )


def running_before(df: DataFrame, keys, order, bucket: Column, weight: str) -> DataFrame:
    """Add ``before``: the sum of ``weight`` over rows of the same ``keys`` that
    come earlier in ``order``.  ``bucket`` must be non-decreasing along
    ``order``; rows with equal order values are summed in an arbitrary but
    fixed order, so give them distinct order values or zero weight."""
    keys = list(keys)
    with_b = df.withColumn("_bucket", bucket)
    per_b = with_b.groupBy(*keys, "_bucket").agg(F.sum(weight).alias("_bt"))
    w_off = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_b.select(*keys, "_bucket", F.coalesce(F.sum("_bt").over(w_off), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = with_b.withColumn("_in", F.coalesce(F.sum(weight).over(w_in), F.lit(0)))
    out = inner.join(offsets, keys + ["_bucket"])
    return out.withColumn("before", F.col("_off") + F.col("_in")).drop("_bucket", "_off", "_in")


def search_sorted(value: Column, edges: Column, n: int) -> Column:
    """How many of the ``n`` ascending ``edges`` lie strictly below ``value``.

    A balanced tree of comparisons against array elements: ``log2(n)``
    comparisons per row, generated as plain expressions so it stays inside
    whole-stage code generation (no per-element lambda)."""
    def pick(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.element_at(edges, mid + 1) < value, pick(mid + 1, hi)).otherwise(pick(lo, mid))

    return pick(0, n)
