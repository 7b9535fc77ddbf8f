"""Hard negatives: the most similar vectors of other labels, within a window below the positives.

Vectors are turned by a random rotation and reduced to a few one-bit codes:
the signs, then the signs of what they leave over, each stored with the
vector's alignment to it.  Counting common bits with an anchor gives an
estimate of the inner product, and the Cauchy-Schwarz inequality on what the
codes leave over a sure interval around it.  Only vectors whose interval
reaches the wanted range are scored, exactly and in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_folder

SCALE = 256             # components become whole numbers of this fraction
CODES, PLANES = 4, 7    # one-bit codes of a vector; bits of an anchor's components
MOST = float(1 << 55)   # scores beyond it count as this
BLOCK = 1 << 17         # vectors searched at once
SENT = 1 << 22          # components of the anchors sent to all tasks at once, 32 MB
FOUND = "anchor_id long, vec_id long, score long"


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


def _ones(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, dtype=np.int64)


class Codes:
    """Whole-number vectors of one size with their one-bit codes."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, width = vectors, vectors.shape[1]
        self.turn = np.linalg.qr(np.random.default_rng(11).standard_normal((width, width)))[0]
        rest, self.codes = vectors @ self.turn, []
        for _ in range(CODES):
            align = np.abs(rest).mean(axis=1)
            up = rest > 0
            bits = _packed(up)
            self.codes.append((bits, _ones(bits), align))
            rest = rest - np.where(up, align[:, None], -align[:, None])
        # A little is added for rounding.
        self.rest = np.sqrt((rest * rest).sum(axis=1)) + 1e-9 * (1 + np.abs(vectors).sum(axis=1))

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest inner product that each vector can have with the anchor."""
        turned = anchor @ self.turn
        half = 1 << (PLANES - 1)
        step = np.abs(turned).max() / (half - 1) or 1.0
        steps = np.rint(turned / step).astype(np.int64)
        lost = np.abs(turned - steps * step).sum()
        planes = _packed((steps + half >> np.arange(PLANES)[:, None] & 1).astype(bool))
        middle = np.zeros(len(self.vectors))
        apart = self.rest * np.sqrt((anchor * anchor).sum())
        for bits, ones, align in self.codes:
            common = sum(_ones(bits & plane) << k for k, plane in enumerate(planes)) - half * ones
            middle += align * (step * (2 * common - steps.sum()))
            apart += align * lost
        return middle - apart, middle + apart

    def scores(self, anchor: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.clip(self.vectors[at] @ anchor, -MOST, MOST).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The order from the highest score down, smaller ids first on a tie."""
    return np.lexsort((ids, -scores))


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th largest value; minus infinity if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _positives(codes: Codes, ids: np.ndarray, same: slice, anchor_id: int, anchor: np.ndarray, k: int, _):
    low, high = codes.bounds(anchor)
    other = np.zeros(len(ids), dtype=bool)
    other[same] = ids[same] != anchor_id
    at = np.flatnonzero(other & (high >= _kth(low[other], k)))
    scores = codes.scores(anchor, at)
    best = _best(ids[at], scores)[:k]
    return ids[at[best]], scores[best]


def _negatives(window: tuple[int, int]):
    def find(codes: Codes, ids: np.ndarray, same: slice, anchor_id: int, anchor: np.ndarray, k: int, positives: np.ndarray):
        """The first ``k`` below each positive, each vector once."""
        least, most = window[0] * positives, window[1] * positives
        low, high = codes.bounds(anchor)
        fits = (100 * high >= least.min()) & (100 * low <= most.max())
        fits[same] = False
        at = np.flatnonzero(fits)
        scores = codes.scores(anchor, at)
        best = _best(ids[at], scores)
        at, scores = at[best], scores[best]
        first, last = np.searchsorted(-100 * scores, -most), np.searchsorted(-100 * scores, -least, side="right")
        chosen = np.unique(np.concatenate([np.arange(a, min(a + k, b)) for a, b in zip(first, last)]))
        return ids[at[chosen]], scores[chosen]

    return find


def _whole(vectors: pa.ChunkedArray) -> np.ndarray:
    """All components in a row, in whole numbers."""
    return np.floor(vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False) * SCALE)


def _search(find, anchors, k: int):
    """Rows ``anchor_id``, ``vec_id`` and ``score`` that ``find`` picks for every anchor in every block of vectors."""
    def block(rows: pa.Table):
        sizes = rows["size"].to_numpy()
        for width in np.unique(sizes):
            part = rows.filter(pa.array(sizes == width))
            label, ids, whole = part["label"].to_numpy().astype(str), part["vec_id"].to_numpy(), _whole(part["vector"]).reshape(-1, width)
            # Rows that repeat an id, label and vector count once.
            order = np.lexsort((*whole.T, ids, label))
            label, ids, whole = label[order], ids[order], whole[order]
            new = np.append(True, (label[1:] != label[:-1]) | (ids[1:] != ids[:-1]) | (whole[1:] != whole[:-1]).any(axis=1))
            label, ids, codes = label[new], ids[new], Codes(whole[new])
            for anchor_id, anchor_label, anchor, positives in anchors.value:
                if len(anchor) != width:
                    continue
                same = slice(np.searchsorted(label, anchor_label), np.searchsorted(label, anchor_label, side="right"))
                found, scores = find(codes, ids, same, anchor_id, anchor, k, positives)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), anchor_id)), pa.array(found), pa.array(scores)],
                                                     ["anchor_id", "vec_id", "score"])

    def run(batches):
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= BLOCK:
                yield from block(pa.Table.from_batches(held))
                held, count = [], 0
        if count:
            yield from block(pa.Table.from_batches(held))

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``vector`` and its ``size`` of the rows that take part."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(v) > 0)
    return (vectors.where(fine & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select(F.col("vec_id").cast("long"), F.col("label").cast("string"), v.alias("vector"), F.size("embedding").alias("size")))


def mine(spark: SparkSession, vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Each anchor's nearest vectors of its own label, and for each of them the nearest ones of other labels in the window.

    Both tables have ``vec_id``, ``label`` and ``embedding``; ``anchors`` are rows of ``vectors``.
    Scores are inner products of the components times 256, rounded down, exact
    below 2^53 and cut at 2^55; the higher comes first, then the smaller id.  A negative scores between the
    two percentages of ``window`` of the positive's score.  Rows without id,
    label or vector, or with null or non-finite components, take no part, and
    vectors meet only anchors of their own size.  Anchors that share an id are searched as one.  Returned are ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    The vectors are read twice for every 4 million components of anchors, and never shuffled."""
    rows = usable(vectors)
    asked, result = new_folder(spark, "anchors"), new_folder(spark, "hard-negatives")
    chosen = usable(anchors).distinct()
    parts = -(-(chosen.agg(F.sum("size")).first()[0] or 0) // (SENT // 2)) or 1
    chosen.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).write.parquet(asked)
    chosen = spark.read.schema("vec_id long, label string, vector array<double>, size int, part long").parquet(asked)
    for part in range(parts):
        found = _mine_part(spark, rows, chosen.where(F.col("part") == part), positives, negatives, window)
        found.write.mode("append").parquet(result)
    return spark.read.parquet(result)


def _mine_part(spark: SparkSession, rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    share = spark.sparkContext.broadcast
    held = anchors.select("vec_id", "label", "vector", "size").toArrow()
    vectors = np.split(_whole(held["vector"]), np.cumsum(held["size"].to_numpy())[:-1])
    table = [*zip(held["vec_id"].to_pylist(), held["label"].to_pylist(), vectors)]
    first = rows.mapInArrow(_search(_positives, share([(*a, None) for a in table]), positives), FOUND).distinct()
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    path = new_folder(spark, "positives")
    first.withColumn("rank", rank("anchor_id")).where(F.col("rank") <= positives).drop("rank").write.parquet(path)
    near = spark.read.schema(FOUND).parquet(path)
    scores = {r.anchor_id: np.array(r.scores) for r in near.groupBy("anchor_id").agg(F.collect_set("score").alias("scores")).collect()}
    asked = [(*a, scores[a[0]]) for a in table if a[0] in scores]
    second = rows.mapInArrow(_search(_negatives(window), share(asked), negatives), FOUND).distinct()
    pairs = second.join(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "anchor_id")
    inside = (F.col("positive_score") * window[0] <= F.col("score") * 100) & (F.col("score") * 100 <= F.col("positive_score") * window[1])
    return (pairs.where(inside).withColumn("rank", rank("anchor_id", "positive_id")).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
