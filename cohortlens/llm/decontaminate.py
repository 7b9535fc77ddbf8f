"""Benchmark questions in documents, even with other numbers, names and units.

Texts are reduced to templates: numbers, names and units become typed
placeholders.  Windows of template words are hash-joined between benchmark
and documents, and windows with replaced values count only if these map onto each
other consistently.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near_dup import _mix

WINDOW = 8          # template words that are joined at once
LITERAL = 4         # of which at least so many are no placeholders
LEAST = 13          # template words of a question that a document must hold
FILTER_BITS = 1 << 22

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons pound pounds ounce ounces "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years percent degree degrees dollar dollars euro euros cent cents".split())
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
_EDGES = ".,;:!?\"'()[]{}|*-–—«»“”„‘’…¿¡"
_NAME, _END, _NUMBER, _UNIT = 1, 2, 4, 8


class _Words(dict):
    """For each written word a hash of its plain form, with its kinds in the lowest four bits."""

    def __missing__(self, word: str) -> int:
        core = word.strip(_EDGES)
        kinds = (_NAME * core[:1].isupper() | _END * (not core or word.rstrip("\"')]»”’*|")[-1:] in (".", "!", "?", ":", "…", ""))
                 | _NUMBER * bool(NUMBER.fullmatch(core)) | _UNIT * (core.lower() in UNITS))
        code = xxhash.xxh3_64_intdigest(core.lower()) & ~15 | kinds
        if len(self) > 500_000:
            self.clear()
        self[word] = code
        return code


def template(text: str, words: _Words, starts: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words of a text, the value behind each placeholder (0 for a plain word), and all words in plain form.

    A name is a capitalised word inside a sentence; neighbouring names make
    one placeholder.  A unit counts only after a number.  Marks alone are
    skipped.  ``starts`` tells whether the text begins a sentence."""
    written = text.split()
    codes = np.fromiter(map(words.__getitem__, written), np.uint64, len(written))
    kinds, plain = codes & np.uint64(15), codes & ~np.uint64(15)
    is_a = lambda kind: (kinds & np.uint64(kind)) > 0
    after = lambda flags, start: np.append(start, flags[:-1])[:len(flags)]
    number = is_a(_NUMBER)
    unit = is_a(_UNIT) & after(number, False)
    name = is_a(_NAME) & ~after(is_a(_END), starts) & ~number & ~unit
    slot = number | unit | name
    kind = np.where(number, 1, np.where(unit, 2, 3)).astype(np.uint64)
    empty = plain == np.uint64(xxhash.xxh3_64_intdigest("") & ~15)
    keep = ~(name & after(name, False)) & ~empty
    return np.where(slot, kind, plain)[keep], np.where(slot, plain, 0).astype(np.uint64)[keep], plain[~empty]


def _windows(codes: np.ndarray, values: np.ndarray, there=None):
    """Hashes of a template's windows, or of those ``there`` lets through, their positions and the values of their slots."""
    n = max(0, len(codes) - WINDOW + 1)
    found, literal = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.int64)
    for i in range(WINDOW if n else 0):
        found = _mix(found + codes[i:i + n])
        literal += codes[i:i + n] > 3
    use = literal >= LITERAL
    at = np.flatnonzero(use if there is None else use & there(found))
    return found[at], at, values[at[:, None] + np.arange(WINDOW)] if len(at) else np.zeros((0, WINDOW), dtype=np.uint64)


def _sequences(plain: np.ndarray, lengths) -> np.ndarray:
    """Hashes of all sequences of plain words that have one of the lengths."""
    found, out = np.ones(len(plain), dtype=np.uint64), [np.zeros(0, dtype=np.uint64)]
    for i in range(min(len(plain), max(lengths, default=0))):
        found = _mix(found[:len(plain) - i] + plain[i:])
        if i + 1 in lengths:
            out.append(found)
    return np.concatenate(out)


def _questions(benchmark: DataFrame) -> DataFrame:
    """The windows of each question, their positions counted from its end, and how many a document must hold.

    Below a heading the first word looks like a name, so its windows are there
    in both forms.  A question with few windows is also there as one sequence
    of ``length`` plain words, at position 0."""
    def run(batches):
        words = _Words()
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                forms, counts = [], []
                for starts in (True, False):
                    codes, values, plain = template(text or "", words, starts)
                    if not starts and len(codes) and codes[0] == 3:
                        values[0] = 0
                    found, at, slots = _windows(codes, values)
                    forms += zip(found.view(np.int64).tolist(), (at - len(codes)).tolist(), slots.view(np.int64).tolist())
                    counts.append(len(at))
                enough = min([LEAST - WINDOW + 1, *filter(None, counts)]) if counts[0] else 1
                rows += [(item, *form, max(1, counts[0]), enough, None) for form in forms]
                if len(plain) and counts[0] < LEAST - WINDOW + 1:
                    whole = int(_sequences(plain, {len(plain)}).view(np.int64)[0])
                    rows.append((item, whole, 0, [0] * WINDOW, max(1, counts[0]), enough, len(plain)))
            names = ["item_id", "window", "at", "slots", "windows", "enough", "length"]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return (benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
            .mapInArrow(run, "item_id long, window long, at int, slots array<long>, windows int, enough int, length int").distinct())


def _document_windows(docs: DataFrame, keep, lengths: set[int]) -> DataFrame:
    """The windows of each document that the bitmap ``keep`` lets through, and its sequences of the given lengths."""
    def run(batches):
        there = lambda found: keep.value[(found % np.uint64(FILTER_BITS)).astype(np.int64)]
        words = _Words()
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part, found = batch.slice(a, 500), []
                for text in part.column(1).to_pylist():
                    codes, values, plain = template(text or "", words)
                    windows, at, slots = _windows(codes, values, there)
                    if lengths:
                        whole = _sequences(plain, lengths)
                        whole = np.unique(whole[there(whole)])
                        windows, at = np.append(windows, whole), np.append(at, np.zeros(len(whole), dtype=np.int64))
                        slots = np.append(slots, np.zeros((len(whole), WINDOW), dtype=np.uint64))
                    found.append((windows, at, slots.ravel()))
                slots = np.concatenate([s for *_, s in found]).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(at) for _, at, _ in found]))),
                    pa.array(np.concatenate([h for h, _, _ in found]).view(np.int64)),
                    pa.array(np.concatenate([at for _, at, _ in found]), pa.int32()),
                    pa.ListArray.from_arrays(np.arange(0, len(slots) + 1, WINDOW, dtype=np.int32), slots),
                ], ["doc_id", "window", "at", "slots"])

    return (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
            .mapInArrow(run, "doc_id long, window long, at int, slots array<long>"))


def find(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question: ``doc_id``, ``item_id``, ``windows`` in common, ``share`` of the question, ``exact``.

    A document holds a question if it has 13 of its template words in a row,
    or all if it has fewer, by windows of 8.  Questions too short for that, or
    with hardly a plain word, are found where all their words stand unchanged.
    Replaced values must map onto each other consistently, or else the words
    next to unchanged values must be enough.
    ``exact`` tells that no number, name or unit was changed.  Null texts
    hold nothing, and rows without id are not reported."""
    spark = docs.sparkSession
    questions = _questions(benchmark)
    lengths = {r.length for r in questions.where("length is not null").select("length").distinct().collect()}
    # A bitmap of fixed size tells most other windows of the documents apart before the join.
    bit = F.pmod(F.conv(F.hex("window"), 16, 10).cast("decimal(20,0)"), F.lit(FILTER_BITS)).cast("long")
    cells = questions.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).collect()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    for r in cells:
        bitmap[r.cell] = r.bits
    keep = np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)
    there = _document_windows(docs, spark.sparkContext.broadcast(keep), lengths)
    pairs = F.filter(F.arrays_zip(F.col("q.slots").alias("asked"), F.col("d.slots").alias("given")), lambda p: p["asked"] != 0)
    unchanged = F.forall("pairs", lambda p: p["asked"] == p["given"])
    placed = (there.alias("d").join(questions.alias("q"), "window")
              .select("doc_id", "item_id", (F.col("d.at") - F.col("q.at")).alias("shift"), F.col("q.at").alias("at"), "q.windows", "q.enough", pairs.alias("pairs"))
              .groupBy("doc_id", "item_id", "shift")
              .agg(F.collect_set("at").alias("at"), F.collect_set(F.when(unchanged, F.col("at"))).alias("kept"), F.first("windows").alias("windows"),
                   F.first("enough").alias("enough"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
              .withColumn("consistent", F.size(F.array_distinct(F.transform("pairs", lambda p: p["asked"]))) == F.size("pairs"))
              # Where values contradict each other, the windows without changed values must do alone.
              .where(F.col("consistent") | (F.size("kept") >= F.col("enough")))
              .withColumn("at", F.when(F.col("consistent"), F.col("at")).otherwise(F.col("kept"))))
    return (placed.withColumn("same", unchanged)
            .groupBy("doc_id", "item_id")
            .agg(F.array_distinct(F.flatten(F.collect_set("at"))).alias("at"), F.first("windows").alias("windows"), F.first("enough").alias("enough"),
                 F.bool_or("same").alias("exact"))
            .withColumn("found", F.when(F.array_contains("at", 0), F.col("windows")).otherwise(F.size("at")))
            .where(F.col("found") >= F.col("enough"))
            .select("doc_id", "item_id", F.col("found").alias("windows"), (F.col("found") / F.col("windows")).alias("share"), "exact"))
