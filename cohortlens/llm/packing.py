"""Packing texts into token batches with as little padding as possible.

Texts are cut into pieces of at most one context.  Bucket borders are chosen
by dynamic programming over the histogram of all piece lengths, and batches
of a fixed token budget are filled inside each bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_folder
from .tokens import encoder, text_runs

LANE = 16_384  # pieces of a bucket that are numbered together


def token_counts(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text, with one end token each (null: only that)."""
    def run(batches):
        enc = encoder(spec)
        for batch in batches:
            for a, b in text_runs(batch.column(1)):
                _, sizes = enc.encode(batch.column(1).slice(a, b - a))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(sizes + 1, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long")


def bucket_borders(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The upper borders of at most ``buckets`` buckets that minimise padding in all.

    ``lengths`` are the distinct lengths in ascending order, ``counts`` how
    many pieces have each.  The last border is the greatest length."""
    if not lengths:
        return []
    size, below = np.array(lengths, dtype=float), np.append(0, np.cumsum(np.array(counts, dtype=float)))
    # best[j]: padded tokens of the first j lengths; a bucket over i..j-1 pads each piece to size[j-1].
    best = np.append(0, size * below[1:])
    cuts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        cost, cut = np.zeros(len(best)), np.zeros(len(best), dtype=int)
        for j in range(1, len(best)):
            tries = best[:j] + size[j - 1] * (below[j] - below[:j])
            cut[j] = tries.argmin()
            cost[j] = tries[cut[j]]
        best = cost
        cuts.append(cut)
    borders, j = [], len(lengths)
    for cut in [*reversed(cuts), np.zeros(len(best), dtype=int)]:
        if j == 0:
            break
        borders.append(lengths[j - 1])
        j = int(cut[j])
    return borders[::-1]


def pack(spark: SparkSession, docs: DataFrame, spec: str, context: int = 2048, budget: int = 65_536, buckets: int = 16) -> DataFrame:
    """The batch of every piece of every text.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` and ``n_tokens`` in the
    document, ``bucket`` (the length it is padded to), and ``lane`` and
    ``batch``, which with the bucket name the batch.  A batch holds at most
    ``budget`` tokens, padding included.  Long texts give several pieces;
    nothing is dropped.  Each lane ends with one batch that may not be full."""
    counted = new_folder(spark, "token-counts")
    token_counts(docs, spec).write.parquet(counted)
    long = F.col("n_tokens")
    pieces = (spark.read.schema("doc_id long, n_tokens long").parquet(counted)
              .withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((long - 1) / context).cast("long"))))
              .select("doc_id", "piece", (F.col("piece") * context).alias("start"),
                      F.least(F.lit(context), long - F.col("piece") * context).alias("n_tokens")))
    # One row a length, and no piece is longer than the context.
    found = pieces.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    lengths, counts = [r["n_tokens"] for r in found], [r["count"] for r in found]
    bucket, lanes, low = F.lit(None).cast("long"), F.lit(1), 0
    for border in bucket_borders(lengths, counts, buckets):
        inside = (long > low) & (long <= border)
        rows = sum(n for size, n in zip(lengths, counts) if low < size <= border)
        bucket, lanes = F.when(inside, border).otherwise(bucket), F.when(inside, -(-rows // LANE)).otherwise(lanes)
        low = border
    placed = pieces.withColumn("bucket", bucket).withColumn("lane", F.pmod(F.xxhash64("doc_id", "piece"), lanes))
    number = F.row_number().over(Window.partitionBy("bucket", "lane").orderBy("doc_id", "piece")) - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket")))
    return placed.withColumn("batch", F.floor(number / room).cast("long"))
