"""Token-id files: whole texts encoded once, kept as wavelet matrices.

Texts are put in ascending ``doc_id`` order, cut into shards of neighbouring
documents and written as one compressed Parquet file a shard.  A file's rows
are blocks of whole documents; each block is a wavelet matrix, so a reader
can fetch, count or locate ids without decoding the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from . import wavelet
from .tokens import encoder, text_runs

_LONGS, _BYTES = pa.list_(pa.int64()), pa.list_(pa.binary())
BLOCK = pa.schema({
    "shard": pa.int32(), "block": pa.int32(), "start": pa.int64(), "n_tokens": pa.int64(), "doc_ids": _LONGS,
    "doc_tokens": _LONGS, "zeros": _LONGS, "planes": _BYTES, "ranks": _BYTES})
DOCUMENT = pa.schema({"shard": pa.int32(), "doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()})
OCCURRENCE = pa.schema({"doc_id": pa.int64(), "position": pa.int64()})


def _encode(spec: str, end_id: int, block_tokens: int):
    def run(batches):
        enc, shard, block, start = encoder(spec), 0, 0, 0
        keys, counts, parts, size = [], [], [], 0

        def close():
            row = [shard, block, start, size, sum(keys, []), np.concatenate(counts), *wavelet.build(np.concatenate(parts))]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCK)], schema=BLOCK)

        for batch in batches:
            shard = batch.column(2)[0].as_py() if batch.num_rows else shard
            for a, b in text_runs(batch.column(1), 4 * block_tokens):
                ids, sizes = enc.encode(batch.column(1).slice(a, b - a))
                parts.append(np.insert(ids, np.cumsum(sizes), end_id))
                keys.append(batch.column(0).slice(a, b - a).to_pylist())
                counts.append(sizes + 1)
                size += len(parts[-1])
                if size >= block_tokens:
                    yield close()
                    block, start = block + 1, start + size
                    keys, counts, parts, size = [], [], [], 0
        if parts:
            yield close()

    return run


def write(docs: DataFrame, path: str, spec: str, end_id: int, block_tokens: int = 1 << 18) -> str:
    """Encode every text (null: empty) with ``end_id`` after each and write the shards to a new folder.

    Repeated rows are kept; rows with equal ``doc_id`` follow each other by
    text, and rows without one come first.  Other columns are not kept."""
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("shard", F.spark_partition_id())
     .mapInArrow(_encode(spec, end_id, block_tokens), from_arrow_schema(BLOCK))
     .write.option("compression", "zstd").parquet(path))
    return path


def _matrix(row: dict) -> wavelet.WaveletMatrix:
    return wavelet.WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"])


def _rows(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _documents(batches):
    for row in _rows(batches):
        ids = _matrix(row).decode().astype("<u4")
        ends = np.cumsum(row["doc_tokens"])
        starts = ends - row["doc_tokens"]
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(ends), row["shard"], dtype=np.int32)), pa.array(row["doc_ids"], pa.int64()),
            pa.array(starts + row["start"]), pa.array(row["doc_tokens"], pa.int64()), pa.array(sums, pa.int64()),
        ], schema=DOCUMENT)


def documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document as the files hold it: ``doc_id``, ids before it, its ids and their CRC-32."""
    blocks = spark.read.schema(from_arrow_schema(BLOCK)).parquet(path)
    # One row a shard, so the running total over shards is small at any input size.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
             .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    return (blocks.mapInArrow(_documents, from_arrow_schema(DOCUMENT)).join(F.broadcast(bases), "shard")
            .select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Where a token id stands: ``doc_id`` and position in the document, found by select."""
    def run(batches):
        for row in _rows(batches):
            matrix, ends = _matrix(row), np.cumsum(row["doc_tokens"])
            at = np.array([matrix.select(token, k) for k in range(matrix.rank(token))], dtype=np.int64)
            doc = np.searchsorted(ends, at, side="right")
            yield pa.RecordBatch.from_arrays([
                pa.array([row["doc_ids"][d] for d in doc], pa.int64()),
                pa.array(at - (ends - row["doc_tokens"])[doc]),
            ], schema=OCCURRENCE)

    return spark.read.schema(from_arrow_schema(BLOCK)).parquet(path).mapInArrow(run, from_arrow_schema(OCCURRENCE))
