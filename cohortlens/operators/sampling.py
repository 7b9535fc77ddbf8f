"""Stratified train/test splits and cross-validation folds.

Membership is decided by a seeded hash of the row, never by row order or
partitioning, so a rerun with the same seed gives the same split on any
cluster.  Class quotas are computed on the per-class count table (a few
rows); ranks inside a class are exact positions computed in hash-range
buckets, so no class is ever ranked by a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import ordered_position

_KEY_BUCKET = float(1 << 48)  # 4,096 buckets of keys in each class


def row_key(df: DataFrame, seed: int, salt: str = "") -> Column:
    """A 60-bit key from ``md5(seed:salt:row)``: the first 15 hex digits."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("string")
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), row_hash)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def class_quotas(counts: DataFrame, test: float) -> DataFrame:
    """Test rows per class: floor shares of ``ceil(test * n)``, the remainder
    going to the largest fractional parts (ties by class name)."""
    w_all = Window.partitionBy()
    n = F.sum("n_c").over(w_all)
    t = F.ceil(F.lit(test) * n)
    # Wide decimals: the product of two row counts does not fit 64 bits.
    wide = lambda c: c.cast("decimal(19,0)")
    base = counts.select("class", "n_c", t.alias("T"), wide(n).alias("n"), (wide(t) * wide(F.col("n_c"))).alias("share")).select(
        "class", "n_c", "T", F.expr("share div n").alias("q0"), (F.col("share") % F.col("n")).alias("frac"))
    # These windows run over one row per class.
    extra = F.col("T") - F.sum("q0").over(w_all)
    rank = F.row_number().over(Window.orderBy(F.desc("frac"), F.asc("class")))
    return base.select("class", "n_c", (F.col("q0") + F.when(rank <= extra, 1).otherwise(0)).cast("long").alias("quota"))


def split_thresholds(keyed: DataFrame, class_col: str = "class", test: float = 0.2) -> DataFrame:
    """For each class with test rows, the ``_threshold`` that its test rows' ``_key`` does not exceed.

    A class's test rows are its ``quota`` rows with the smallest key.  Rows are
    counted per key bucket (one aggregation), and the bucket holding each class's
    ``quota``-th key is ranked alone.  Only the class and the key are read."""
    bucket = F.floor(F.col("_key") / _KEY_BUCKET)
    per_b = keyed.groupBy(F.col(class_col).alias("class"), bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_bn"))
    quotas = class_quotas(per_b.groupBy("class").agg(F.sum("_bn").alias("n_c")), test)
    w = Window.partitionBy("class").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = per_b.withColumn("_end", F.sum("_bn").over(w)).withColumn("_start", F.col("_end") - F.col("_bn"))
    # The bucket that holds each class's quota-th key: one row per class.
    edge = ends.join(F.broadcast(quotas), "class").where(
        (F.col("quota") > 0) & (F.col("_start") < F.col("quota")) & (F.col("quota") <= F.col("_end"))
    ).select("class", "_b", "_start", "quota")
    inside = keyed.select(F.col(class_col).alias("class"), bucket.alias("_b"), "_key").join(
        F.broadcast(edge), ["class", "_b"])
    rank = F.row_number().over(Window.partitionBy("class").orderBy("_key"))
    return inside.withColumn("_r", F.col("_start") + rank).where(F.col("_r") == F.col("quota")).select(
        F.col("class").alias(class_col), F.col("_key").alias("_threshold"))


def stratified_split(df: DataFrame, class_col: str = "class", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping class shares exactly.

    Every row is labelled by comparing its seeded key with its class's
    threshold: a map-side join with a table of one row per class."""
    keyed = df.withColumn("_key", row_key(df, seed, "split"))
    out = keyed.join(F.broadcast(split_thresholds(keyed, class_col, test)), class_col, "left")
    split = F.when(F.col("_threshold").isNotNull() & (F.col("_key") <= F.col("_threshold")), "test").otherwise("train")
    return out.withColumn("split", split).drop("_key", "_threshold")


def write_split(df: DataFrame, path: str, class_col: str = "class", test: float = 0.2, seed: int = 42) -> DataFrame:
    """The rows of :func:`stratified_split`, written once to ``path`` and read back from there.

    Each row is written with its key.  What is read again to find the thresholds, one
    for each class, is two columns, and ``split`` is a comparison with them."""
    df.withColumn("_key", row_key(df, seed, "split")).write.mode("errorifexists").parquet(path)
    keyed = df.sparkSession.read.parquet(path)
    test_row = F.lit(False)
    for name, threshold in split_thresholds(keyed, class_col, test).collect():
        test_row = test_row | (F.col(class_col).eqNullSafe(name) & (F.col("_key") <= threshold))
    others = [c for c in df.columns if c != class_col]
    return keyed.select(class_col, *others, F.when(test_row, "test").otherwise("train").alias("split"))


def stratified_folds(df: DataFrame, class_col: str = "class", k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in ``0..k-1``; within each class fold sizes differ by at most one."""
    keyed = df.withColumn("_key", row_key(df, seed, "fold"))
    ranked = ordered_position(
        keyed, [F.col("_key")], F.floor(F.col("_key") / _KEY_BUCKET), partition=[class_col]
    )
    return ranked.withColumn("fold", ((F.col("position") - 1) % k).cast("int")).drop("_key", "position")


def expected_test_counts(class_counts: dict, test: float) -> dict:
    """The quota rule in plain Python, for checks on small tables."""
    n = sum(class_counts.values())
    t = math.ceil(test * n)
    base = {c: (t * m) // n for c, m in class_counts.items()}
    fr = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) / n - base[c]), c))
    for c in fr[: t - sum(base.values())]:
        base[c] += 1
    return base
