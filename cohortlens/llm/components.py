"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_folder


def _saved(spark: SparkSession, edges: DataFrame) -> DataFrame:
    path = new_folder(spark, "links")
    edges.write.parquet(path)
    return spark.read.schema("a long, b long").parquet(path)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang every larger (or every other) neighbour of a node on the least node near it."""
    around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    near = around.join(least, "a")
    if large:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    # The edge to the least node stays; it hangs the node itself.
    return near.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one node only, and none on a node that hangs itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)").isEmpty()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every linked node.

    ``links`` has two long columns, ``a`` and ``b``, in either order and with
    repeats.  Each step is written to the shared folder.  The number of steps
    grows with the logarithm of the longest chain; links that already lead
    straight to the least node take none."""
    edges = _saved(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while not _settled(edges):
        edges = _saved(spark, _star(_star(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
