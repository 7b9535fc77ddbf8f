"""Near-duplicate texts by weighted min-hashing of word shingles.

Shingles of five words arrive at random times, sooner the more often they
occur, and each of 64 registers keeps the shingle that reaches it first
(ProbMinHash).  Two texts agree in a register with the chance of their
similarity.  Another 64 registers count each shingle once, as the final
comparison does, so that repeated passages hide no pair.  Texts that agree in
a band of either kind are compared in full.
"""

from __future__ import annotations

import hashlib
import re
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import small_table
from ..session import new_folder
from .components import components
from .tokens import text_runs

WORD = re.compile(r"\w+")
WORDS = 5           # in a shingle
SIMILAR = 0.8       # least share of shingles in common
REGISTERS, BAND = 64, 4
# Two similar texts differ in about 6 of 64 sketch bits; more than 18 has a chance of about 1 in 100,000.
APART = 18
# Parities of the shingles in each of 1,024 cells: two texts differ in no more cells than in shingles.
CELLS = 1024
SIGNATURE = "doc_id long, content binary, n int, sketch long, bands array<long>, parity array<long>"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of the lower-case words, and how often each occurs.

    A text of fewer than five words has one shingle, one without words none."""
    words = WORD.findall(text.lower())
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(h))
    if not size:
        return h, h.astype(np.int64)
    found = np.zeros(len(h) - size + 1, dtype=np.uint64)
    for i in range(size):
        found = _mix(found + h[i:i + len(found)])
    return np.unique(found, return_counts=True)


def registers(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """The winning element of each register (docs x REGISTERS); ``doc`` tells whose each element is.

    Every element sends arrivals of a Poisson process with its weight as rate
    to random registers, and stops once it comes later than all its
    document's registers were reached."""
    first = np.full(docs * REGISTERS, np.inf)
    winner = np.zeros(docs * REGISTERS, dtype=np.uint64)
    time, state = np.zeros(len(element)), element
    while len(element):
        state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
        chance = (state >> np.uint64(11)).astype(float) * 2.0 ** -53
        time = time - np.log1p(-chance) / weight
        at = doc * REGISTERS + (state & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = element[won]
        going = time < first.reshape(docs, REGISTERS).max(axis=1)[doc]
        doc, element, weight, time, state = doc[going], element[going], weight[going], time[going], state[going]
    return winner.reshape(docs, REGISTERS)


def _bands(won: np.ndarray) -> np.ndarray:
    """A hash of each band of registers."""
    bands = np.zeros((len(won), REGISTERS // BAND), dtype=np.uint64)
    for i in range(BAND):
        bands = _mix(bands + won[:, i::BAND] + np.arange(bands.shape[1], dtype=np.uint64))
    return bands


def _signatures(batches):
    for batch in batches:
        for a, b in text_runs(batch.column(1), 3_000_000):
            texts = [t or "" for t in batch.column(1).slice(a, b - a).to_pylist()]
            sets = [shingles(t) for t in texts]
            n = np.array([len(s) for s, _ in sets])
            weight = 1 + np.log(np.concatenate([c for _, c in sets]))
            doc, element = np.repeat(np.arange(len(n)), n), np.concatenate([s for s, _ in sets])
            cells = doc * CELLS + (_mix(element) % np.uint64(CELLS)).astype(np.int64)
            parity = np.packbits((np.bincount(cells, minlength=len(n) * CELLS) & 1).astype(bool)).view(np.int64)
            won = registers(doc, element, np.ones(len(element)), len(n))
            sketch = np.packbits((_mix(won) & np.uint64(1)).astype(bool), axis=1).view(">i8")[:, 0].astype(np.int64)
            # Only texts that repeat a shingle have other registers by weight, and only bands that differ are added.
            repeats = np.bincount(doc, weight > 1, minlength=len(n)) > 0
            own, weighted = repeats[doc], won.copy()
            weighted[repeats] = registers((np.cumsum(repeats) - 1)[doc[own]], element[own], weight[own], int(repeats.sum()))
            once, often = _bands(won), _bands(weighted)
            bands = np.concatenate([once, often], axis=1)
            use = np.concatenate([np.repeat(n[:, None] > 0, once.shape[1], axis=1), once != often], axis=1)
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(use.sum(axis=1))).astype(np.int32), bands[use].view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(a, b - a), pa.array([hashlib.md5(t.encode()).digest() for t in texts], pa.binary()),
                pa.array(n, pa.int32()), pa.array(sketch), lists,
                pa.ListArray.from_arrays(np.arange(0, len(parity) + 1, CELLS // 64, dtype=np.int32), parity),
            ], ["doc_id", "content", "n", "sketch", "bands", "parity"])


def _similar(batches):
    """Pairs whose texts share enough shingles."""
    last, own = None, None
    for batch in batches:
        a, b, left, right = (batch.column(i).to_pylist() for i in range(4))
        keep = []
        for i in range(len(a)):
            if a[i] != last:
                last, own = a[i], shingles(left[i])[0]
            other = shingles(right[i])[0]
            common = len(np.intersect1d(own, other, assume_unique=True))
            keep.append(common >= SIMILAR * (len(own) + len(other) - common))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(spark: SparkSession, docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of documents that are similar, compared in full.

    Up to a million documents in pairs, their ids are broadcast, so that the
    other texts are not shuffled."""
    path = new_folder(spark, "candidates")
    pairs.write.parquet(path)
    pairs = spark.read.schema("a long, b long").parquet(path)
    needed = pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select(F.col("b").alias("doc_id"))).distinct()
    texts = new_folder(spark, "candidate-texts")
    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .join(small_table(needed), "doc_id", "left_semi").write.option("compression", "zstd").parquet(texts))
    texts = spark.read.schema("doc_id long, text string").parquet(texts)
    return (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
            .select("a", "b", "left", "right").mapInArrow(_similar, "a long, b long"))


def _may_be_similar(x: str, y: str):
    """A cheap test that similar texts pass: sketches near each other, and sizes too."""
    size = lambda pick: pick(F.col(f"{x}.n"), F.col(f"{y}.n"))
    near = F.bit_count(F.col(f"{x}.sketch").bitwiseXOR(F.col(f"{y}.sketch"))) <= APART
    return near & (size(F.least) >= SIMILAR * size(F.greatest))


def _not_too_different(x: str, y: str):
    """False only if the texts differ in more shingles than similar texts of their sizes can."""
    cells = sum(F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i])) for i in range(CELLS // 64))
    return cells * (1 + SIMILAR) <= (F.col(f"{x}.n") + F.col(f"{y}.n")) * (1 - SIMILAR) + 1e-6


def classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: documents linked by similarity share the least id among them.

    Equal texts are one node of the search, null counting as empty.  Rows
    with equal ids count as one document; rows without id form no links and
    get the class of an equal text, if there is one, else null."""
    path = new_folder(spark, "signatures")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_signatures, SIGNATURE).write.parquet(path)
    signed = spark.read.schema(SIGNATURE).parquet(path)
    copies = signed.groupBy("content").agg(F.min("doc_id").alias("node"))
    path = new_folder(spark, "distinct-texts")
    (signed.groupBy("content").agg(F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n", "sketch", "bands", "parity")))
     .where("node is not null").drop("content").write.parquet(path))
    nodes = spark.read.schema("node long, n int, sketch long, bands array<long>, parity array<long>").parquet(path)
    members = nodes.select("node", "n", "sketch", F.explode("bands").alias("band"))
    # Each band value has a hub, another one in each band; all its texts are compared with the hub first.
    hubs = (members.groupBy("band").agg(F.min_by(F.struct("node", "n", "sketch"), F.xxhash64("node", "band")).alias("hub"), F.count("*").alias("size"))
            .where("size > 1").select("band", "hub.*"))
    first = (members.alias("m").join(hubs.alias("h"), "band").where((F.col("m.node") != F.col("h.node")) & _may_be_similar("m", "h"))
             .select(F.col("h.node").alias("a"), F.col("m.node").alias("b")).distinct())
    links = new_folder(spark, "similar")
    _verified(spark, docs, first).write.parquet(links)
    found = components(spark, spark.read.schema("a long, b long").parquet(links))
    # Texts not linked to their hub are compared with all others of the band that are not linked to them yet.
    path = new_folder(spark, "shared-bands")
    (members.join(hubs.select("band", F.col("node").alias("hub")), "band").join(found, "node", "left")
     .select("node", "band", "hub", F.coalesce("component", "node").alias("component")).write.parquet(path))
    placed = spark.read.schema("node long, band long, hub long, component long").parquet(path)
    main = placed.where("node = hub").select("band", F.col("component").alias("main")).distinct()
    apart = placed.join(main, "band").where("component != main").select("node", "band", "component")
    split = placed.where("node != hub").join(apart.select("band").distinct(), "band", "left_semi").select("node", "band", "component")
    looks = nodes.select("node", "n", "sketch", "parity")
    rest = (apart.join(looks, "node").alias("x").join(split.join(looks, "node").alias("y"), "band")
            .where((F.col("x.component") != F.col("y.component")) & _may_be_similar("x", "y") & _not_too_different("x", "y"))
            .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct())
    links = new_folder(spark, "similar")
    _verified(spark, docs, rest).write.parquet(links)
    found = components(spark, found.toDF("a", "b").unionAll(spark.read.schema("a long, b long").parquet(links)))
    return (signed.select("doc_id", "content").join(copies, "content").join(found, "node", "left")
            .select("doc_id", F.coalesce("component", "node").alias("class_id")))


def keep_one(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each class of near-duplicates: the one with the least id, or any if none has an id.

    Every row counts as a document of its own, also if ids repeat or are missing."""
    path, number = new_folder(spark, "numbered"), f"number_{uuid.uuid4().hex}"   # a name that no column of the documents has
    docs.withColumn(number, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    found = classes(spark, rows.select(F.col(number).alias("doc_id"), "text")).toDF("number", "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    kept = found.join(rows.select(F.col(number).alias("number"), "doc_id"), "number").groupBy("class_id").agg(F.min_by("number", order).alias("kept"))
    dropped = found.join(kept, "class_id").where("number != kept").select(F.col("number").alias(number))
    return rows.join(small_table(dropped), number, "left_anti").drop(number)
