"""Equal texts found through an extendible-hash index in shared files.

The leading bits of a text's hash choose its bucket.  A bucket with too many
texts is split by the next bit, which doubles the directory where it is not
deep enough, so no bucket outgrows its owner.  Each owner task writes whole
buckets, that is ranges of hashes, in order.  Texts with the same hash are
compared byte by byte, and different ones are chained under it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_folder

BUCKET = 500_000    # distinct texts in a bucket
HOT = 1000          # texts with more than one in HOT rows, of which there are fewer than HOT, are joined by broadcast


def normalised(text: Column) -> Column:
    """The text with every run of spaces, tabs and line ends made one space; null counts as empty."""
    # A space that stands alone needs no replacement, so few places match.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")


def text_hash(body: Column) -> Column:
    return F.xxhash64(body)


def directory(keys: DataFrame, most: int = BUCKET) -> tuple[DataFrame, int]:
    """The ``bucket`` of every ``prefix`` (leading bits of ``key``) in use, and the number of those bits.

    Buckets are numbered like the nodes of a binary tree with root 1.  One
    with more than ``most`` keys is split by its next bit, as often as needed,
    down to a sixteenth of what evenly spread keys would need."""
    bits = math.ceil(math.log2(max(keys.count() / most, 1))) + 4
    cells = keys.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("prefix")).agg(F.count("*").alias("n"))
    paths = cells.select("prefix", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftleft(1L, depth) + shiftright(prefix, {bits} - depth)"))
    fits = paths.groupBy("bucket", "depth").agg(F.sum("n").alias("n")).where((F.col("n") <= most) | (F.col("depth") == bits))
    return paths.join(fits.select("bucket"), "bucket").groupBy("prefix").agg(F.min("bucket").alias("bucket")), bits


def build(spark: SparkSession, docs: DataFrame, path: str, most: int = BUCKET) -> DataFrame:
    """Write the index of all texts to ``path``, which must not exist yet, and read it back.

    One row for each distinct normalised text: its ``bucket``, ``key`` (hash),
    ``link`` (place in the chain of its key), ``digest`` (SHA-256),
    ``keep_id`` (the least ``doc_id``) and ``group_size``."""
    body = normalised(F.col("text"))
    # Grouping by the text itself compares bytes; copies within a task are merged before anything is sent.
    texts = (docs.select(F.col("doc_id").cast("long"), body.alias("body")).withColumn("key", text_hash(F.col("body")))
             .groupBy("key", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    found = new_folder(spark, "distinct-texts")
    texts.select("key", F.unhex(F.sha2("body", 256)).alias("digest"), "keep_id", "group_size").write.parquet(found)
    entries = spark.read.parquet(found)
    buckets, bits = directory(entries, most)
    # The directory has at most 32 prefixes for every ``most`` texts.
    placed = entries.withColumn("prefix", F.shiftrightunsigned("key", 64 - bits)).join(F.broadcast(buckets), "prefix").drop("prefix")
    link = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("keep_id", "digest"))
    (placed.repartition("bucket").withColumn("link", link).sortWithinPartitions("bucket", "key", "link")
     .select("bucket", "key", "link", "digest", "keep_id", "group_size").write.parquet(path))
    return spark.read.parquet(path)


def look_up(docs: DataFrame, index: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text) of every row.

    ``keep_id`` is the least id among the indexed rows with the same text, and
    null with size 0 for a text that the index lacks.  Rows that share that id
    are all kept.  Rows without id are kept only where no equal text has one."""
    body = normalised(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long"), body.alias("body")).select(
        "doc_id", text_hash(F.col("body")).alias("key"), F.unhex(F.sha2("body", 256)).alias("digest"))
    many = (index.agg(F.sum("group_size")).first()[0] or 0) / HOT
    own = lambda side: F.struct("keep_id", "group_size").alias(side)
    hot = index.where(F.col("group_size") > many).select("key", "digest", own("hot"))
    rest = index.where(F.col("group_size") <= many).select(F.col("key").alias("at"), "digest", own("cold"))
    # Rows found among the hot texts go on under any key, so that they spread evenly.
    spread = rows.join(F.broadcast(hot), ["key", "digest"], "left").withColumn("at", F.when(F.col("hot").isNull(), F.col("key")).otherwise(F.xxhash64("doc_id", "key")))
    found = spread.join(rest, ["at", "digest"], "left").withColumn("text", F.coalesce("hot", "cold"))
    return found.select("doc_id", F.col("text.keep_id").alias("keep_id"), F.coalesce("text.group_size", F.lit(0)).cast("long").alias("group_size"),
                        (F.col("text").isNotNull() & F.col("doc_id").eqNullSafe(F.col("text.keep_id"))).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
