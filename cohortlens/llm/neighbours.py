"""Nearest vectors by collision counting on single projections.

Vectors are projected on many random directions, and each projection is kept
as a sorted array.  Around the query's own projections windows are opened and
widened step by step (virtual rehashing); a vector that falls into the
windows of enough projections is compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
COLLISIONS = 0.7    # share of the projections in whose windows a vector must fall
FIRST, WIDER, LAST = 0.8, 1.15, 2.5  # half widths of the windows, in standard deviations of a projection
ENOUGH = 0.08        # share of a block compared exactly before the search of the block may end
BLOCK, QUERIES = 8192, 4096
FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def directions(size: int) -> np.ndarray:
    """Random directions in orthogonal sets, which repeat each other least."""
    rng = np.random.default_rng(7)
    sets = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-PROJECTIONS // size))]
    return np.concatenate(sets, axis=1)[:, :PROJECTIONS]


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """For each query the ids and cosines of its ``k`` nearest found, best first; ties to the smaller id."""
    size = np.sqrt((vectors * vectors).sum(axis=1))
    axes = directions(vectors.shape[1])
    spots = vectors / size[:, None] @ axes
    # All sorted arrays in one line, array j around 4 j: projections of unit vectors lie within 1 of 0.
    order = np.argsort(spots, axis=0).T
    base = 4.0 * np.arange(PROJECTIONS)
    line = (np.take_along_axis(spots.T, order, axis=1) + base[:, None]).ravel()
    order = order.ravel()
    spread = 1 / np.sqrt(vectors.shape[1])
    for query_id, query in zip(query_ids, queries):
        length = np.sqrt((query * query).sum())
        at = query / length @ axes + base
        hits = np.zeros(len(ids), dtype=np.int64)
        low = high = np.searchsorted(line, at)
        width = FIRST
        while True:
            wide = width * spread
            left = np.searchsorted(line, np.maximum(at - wide, base - 1.5))
            right = np.searchsorted(line, np.minimum(at + wide, base + 1.5), side="right")
            new = [order[a:b] for a, b in zip([*left, *high], [*low, *right])]
            hits += np.bincount(np.concatenate(new), minlength=len(ids))
            low, high = left, right
            chosen = np.flatnonzero((hits >= COLLISIONS * PROJECTIONS) & (ids != query_id))
            if len(chosen) >= max(4 * k, ENOUGH * len(ids)):
                break
            if width > LAST:  # the block is small or lies far away: compare all of it
                chosen = np.flatnonzero(ids != query_id)
                break
            width *= WIDER
        cosine = (vectors[chosen] * query).sum(axis=1) / (size[chosen] * length)
        best = np.lexsort((ids[chosen], -cosine))[:k]
        yield query_id, ids[chosen[best]], cosine[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and cosine ``score`` of each query's nearest vectors.

    Both tables have ``vec_id`` and ``embedding``; a query is not its own
    neighbour.  Rows whose vector is null, empty, zero or holds null or
    non-finite components take no part, and vectors meet only queries of
    their own dimension.  Every vector is indexed, in blocks of about 8,192, and
    every query meets every block; the search in a block is approximate."""
    def usable(rows):
        v = F.col("embedding").cast("array<double>")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return rows.select(F.col("vec_id").cast("long"), v.alias("embedding")).where(fine & F.col("vec_id").isNotNull()).withColumn("size", F.size("embedding"))

    data, asked = usable(vectors), usable(queries)
    blocks, parts = -(-data.count() // BLOCK) or 1, -(-asked.count() // QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = data.withColumn("block", own(blocks)).withColumn("part", every(parts))
    right = asked.withColumn("part", own(parts)).withColumn("block", every(blocks))

    def run(block: pa.Table, part: pa.Table) -> pa.Table:
        if not block.num_rows or not part.num_rows:
            return FOUND.empty_table()
        found = [*search(block["vec_id"].to_numpy(), _matrix(block["embedding"]), part["vec_id"].to_numpy(), _matrix(part["embedding"]), k)]
        return pa.table([np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
                         np.concatenate([i for _, i, _ in found]), np.concatenate([s for _, _, s in found])], schema=FOUND)

    keys = ["size", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
