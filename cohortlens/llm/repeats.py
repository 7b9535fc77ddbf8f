"""Passages that repeat across documents, found by sorting suffixes.

Texts are packed into runs, and every stretch of ``length`` bytes is filed
under the 16-byte string in it with the least hash, so equal stretches share
a string.  First only hashes of these strings are compared: a stretch whose
string no other document holds cannot repeat, and its text is never sent.
The others meet in buckets, where suffixes are sorted deep-shallow: a multikey
sort of the first bytes, then blind tries for the groups that agree so far.
Stretches with a string so common that it would overfill a bucket are filed
under a hash of all their bytes instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_folder
from .near_dup import _mix
from .tokens import text_runs

SEED, WORD = 16, 8         # bytes of the string a stretch is filed under, and bytes compared at once
SHALLOW = 16               # bytes compared by the multikey sort
RUN = 2_000_000            # bytes of text in a run
CELL = 8_000_000           # strings whose hashes are compared at once
BUCKET = 12_000_000        # bytes of stretches in a bucket
COMMON = 7_500_000         # bytes of stretches with the same string from which on they are spread
PART = 400_000             # stretches sorted at once
MOST = 200                 # equal neighbouring stretches in a piece
RUNS = "n_bytes long, n_pieces long, docs binary, sizes binary, text binary, starts binary, counts binary, seeds binary"
PIECES = "bucket long, run long, docs binary, starts binary, counts binary, seeds binary, text binary, spans binary"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _pack(*columns: np.ndarray) -> list[bytes]:
    press = zstandard.ZstdCompressor(level=3).compress
    return [press(np.ascontiguousarray(c).tobytes()) for c in columns]


def _unpack(value: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(value), dtype=kind)


def _steps(values: np.ndarray, kind) -> np.ndarray:
    """Mostly ascending numbers as differences, which compress well."""
    return np.diff(values, prepend=0).astype(kind)


def _words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on, as one number."""
    padded = np.append(data, np.zeros(WORD, dtype=np.uint8))
    return np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))


def _seed_hash(words: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """A hash of the 16 bytes from each position on, or from the given ones."""
    if at is None:
        return _mix(words + _mix(np.append(words[WORD:], np.zeros(WORD, dtype=np.uint64))))
    after = np.where(at + WORD < len(words), words[np.minimum(at + WORD, len(words) - 1)], np.uint64(0)) if len(at) else words[at]
    return _mix(words[at] + _mix(after))


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())


def stretches(data: np.ndarray, borders: np.ndarray, length: int):
    """Start, number and filing string of neighbouring stretches that are filed under the same string."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 3
    hashed = _seed_hash(_words_at(data))
    bits = np.uint64(len(data).bit_length())
    least, width, wanted = (hashed >> bits << bits) | np.arange(len(data), dtype=np.uint64), 1, length - SEED + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    seed = (least[:n] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.ones(n + 1, dtype=bool)
    inside[n] = False
    for end in borders[1:]:
        inside[max(0, end - length + 1):end] = False
    new = np.append(True, (seed[1:] != seed[:-1]) | ~inside[:n - 1])
    last = np.append(new[1:], True) | ~inside[1:]
    starts, ends = np.flatnonzero(new & inside[:n]), np.flatnonzero(last & inside[:n])
    return starts, ends - starts + 1, seed[starts]


def _fingerprints(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each byte range, from running sums of a polynomial."""
    base = np.uint64(0x9E3779B97F4A7C15)
    power = np.cumprod(np.full(len(data), base))
    back = np.cumprod(np.full(len(data), np.uint64(pow(int(base), -1, 1 << 64))))
    sums = np.append(np.uint64(0), np.cumsum(_mix(np.arange(1, 257, dtype=np.uint64))[data] * power))
    return _mix((sums[starts + sizes] - sums[starts]) * back[starts] + sizes.astype(np.uint64))


def _merged(owners: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ranges (owners, starts, ends) with those of an owner that overlap or touch made one."""
    order = np.lexsort((starts, owners))
    owners, starts, ends = owners[order], starts[order], ends[order]
    other = np.append(True, owners[1:] != owners[:-1])[:len(owners)]
    base = np.cumsum(other) << 32
    reach = np.maximum.accumulate(base + ends) - base
    new = np.flatnonzero(other | np.append(True, starts[1:] > reach[:-1])[:len(owners)])
    return np.stack([owners[new], starts[new], reach[np.append(new[1:], len(owners))[:len(new)] - 1]])


def _settled(ids: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which pieces equal one of a lesser document."""
    order = np.lexsort((ids, prints))
    group = np.flatnonzero(np.append(True, prints[order[1:]] != prints[order[:-1]])[:len(order)])
    later = np.zeros(len(ids), dtype=bool)
    later[order] = ids[order] > np.repeat(ids[order[group]], np.diff(np.append(group, len(order))))
    return later


def _runs(length: int):
    """Neighbouring texts in a row, compressed, with their stretches."""
    def run(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_binary()), b"")
            for a, b in text_runs(texts, RUN):
                part, ids = texts.slice(a, b - a), batch.column(0).slice(a, b - a).to_numpy()
                data, sizes = np.frombuffer(b"".join(part.to_pylist()), dtype=np.uint8), pc.binary_length(part).to_numpy()
                starts, counts, seeds = stretches(data, np.append(0, np.cumsum(sizes)), length)
                row = _pack(_steps(ids, np.int64), sizes.astype(np.int64), data, _steps(starts, np.int32),
                            counts.astype(np.uint8), (seeds - starts).astype(np.uint8))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (len(data), len(starts), *row)], _names(RUNS))

    return run


def _texts(row: dict):
    """Ids, bytes and borders of a run's texts."""
    borders = np.append(0, np.cumsum(_unpack(row["sizes"], np.int64)))
    return np.cumsum(_unpack(row["docs"], np.int64)), _unpack(row["text"], np.uint8), borders


def _pieces(row: dict, data: np.ndarray):
    """Start, number, filing string and its hash of a run's stretches."""
    starts = np.cumsum(_unpack(row["starts"], np.int32), dtype=np.int64)
    seeds = starts + _unpack(row["seeds"], np.uint8)
    return starts, _unpack(row["counts"], np.uint8).astype(np.int64), seeds, _mix(_seed_hash(_words_at(data), seeds))


def _owner(borders: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which text each position is in."""
    return np.searchsorted(borders, starts, side="right") - 1


def _in_cells(filed: np.ndarray, cells: int):
    """The distinct strings of a run by cell and 32 bits of their hash, and which one each stretch has."""
    low, high = np.uint64(0xFFFFFFFF), np.uint64(32)
    return np.unique(((filed >> high) % np.uint64(cells) << high) | (filed & low), return_inverse=True)


def _rows(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _strings(cells: int):
    """The hashes of a run's strings in each cell, and which of them several of its own documents hold."""
    def run(batches):
        for row in _rows(batches):
            ids, data, borders = _texts(row)
            starts, *_, filed = _pieces(row, data)
            strings, which = _in_cells(filed, cells)
            doc, first, several = ids[_owner(borders, starts)], np.zeros(len(strings), dtype=np.int64), np.zeros(len(strings), dtype=bool)
            first[which] = doc
            several[which[first[which] != doc]] = True
            edges = np.searchsorted(strings >> np.uint64(32), np.arange(cells + 1, dtype=np.uint64))
            low = strings.astype(np.uint32)
            rows = [(k, row["run"], *_pack(np.diff(low[a:b], prepend=np.uint32(0)), np.packbits(several[a:b])))
                    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["cell", "run", "strings", "several"])

    return run


def _shared(table: pa.Table) -> pa.Table:
    """Marks for the strings of each run that stand in several documents."""
    blocks = [np.cumsum(_unpack(v, np.uint32), dtype=np.uint32) for v in table["strings"].to_pylist()]
    strings = np.sort(np.concatenate(blocks))
    twice = np.unique(strings[1:][strings[1:] == strings[:-1]])
    marks, counts = [], []
    for own, several in zip(blocks, table["several"].to_pylist()):
        found = np.unpackbits(_unpack(several, np.uint8), count=len(own)).astype(bool)
        if len(twice):
            found |= twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own
        marks.append(np.packbits(found).tobytes())
        counts.append(int(found.sum()))
    return pa.table([table["run"], table["cell"], pa.array([len(b) for b in blocks]), pa.array(counts), pa.array(marks, pa.binary())],
                    names=["run", "cell", "size", "n", "marks"])


def _weigh(length: int, size: int):
    """Bytes filed under each string that has more than its share of a run.

    What the other runs hold of a string is less than ``COMMON`` in all."""
    def run(batches):
        for row in _rows(batches):
            ids, data, borders = _texts(row)
            starts, counts, _, filed = _pieces(row, data)
            least, sizes = COMMON * len(data) / size, counts + length - 1
            strings, which = np.unique(filed, return_inverse=True)
            some = np.flatnonzero((np.bincount(which, sizes, minlength=len(strings)) > least)[which])
            if len(some):
                some = some[~_settled(ids[_owner(borders, starts[some])], _fingerprints(data, starts[some], sizes[some]))]
                total = np.bincount(which[some], sizes[some], minlength=len(strings))
                often = total > least
                yield pa.RecordBatch.from_arrays([pa.array(strings[often].view(np.int64)), pa.array(total[often].astype(np.int64))], ["string", "size"])

    return run


def _split(data: np.ndarray, length: int, common: np.ndarray, starts, counts, seeds, filed):
    """The pieces, with those filed under a common string cut into single stretches, each filed under its own hash.

    Equal neighbours, as in a row of dashes, stay together."""
    wide = np.isin(filed, common)
    if not wide.any():
        return starts, counts, seeds, filed
    single, seed = _gather(starts[wide], counts[wide]), np.repeat(seeds[wide], counts[wide])
    prints = _fingerprints(data, single, np.full(len(single), length))
    new = np.append(True, (prints[1:] != prints[:-1]) | (single[1:] != single[:-1] + 1))
    first = np.flatnonzero(new)
    new |= (np.arange(len(single)) - first[np.cumsum(new) - 1]) % MOST == 0
    first = np.flatnonzero(new)
    # Any of a stretch's strings would do for the later comparison, if equal stretches share it.
    pieces = (single[first], np.diff(np.append(first, len(single))), seed[first], prints[first])
    return tuple(np.append(old[~wide], more) for old, more in zip((starts, counts, seeds, filed), pieces))


def _file(length: int, cells: int, buckets: int, common: np.ndarray):
    """The stretches of each run that may repeat, packed by bucket."""
    def run(batches):
        for row in _rows(batches):
            ids, data, borders = _texts(row)
            found = _pieces(row, data)
            marks = [np.unpackbits(np.frombuffer(m["marks"], dtype=np.uint8), count=m["size"]) for m in sorted(row["found"], key=lambda m: m["cell"])]
            some = np.concatenate(marks).astype(bool)[_in_cells(found[-1], cells)[1]]
            starts, counts, seeds, filed = _split(data, length, common, *(column[some] for column in found))
            doc = _owner(borders, starts)
            # Of equal pieces only those of the least document go on; the others are settled here.
            later = _settled(ids[doc], _fingerprints(data, starts, counts + length - 1))
            spans = _merged(doc[later], starts[later], starts[later] + counts[later] + length - 1)[1:]
            home = int(_mix(np.array([row["run"]], dtype=np.uint64))[0] % np.uint64(buckets))
            bucket = (filed % np.uint64(buckets)).astype(np.int64)
            order = np.flatnonzero(~later)[np.argsort(bucket[~later], kind="stable")]
            rows = []
            for k in np.union1d(bucket[order], home):
                own = order[slice(*np.searchsorted(bucket[order], [k, k + 1]))]
                rows.append((k, row["run"], *_pack(
                    _steps(ids[doc[own]], np.int64), _steps(starts[own], np.int32), counts[own].astype(np.uint8), (seeds[own] - starts[own]).astype(np.uint8),
                    data[_gather(starts[own], counts[own] + length - 1)], spans[:, :spans.shape[1] if k == home else 0].astype(np.int32))))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], _names(PIECES))

    return run


def _groups(order: np.ndarray, *keys: np.ndarray):
    """Positions sorted by their keys (the last one first), with the number of their group; what stands alone is left out."""
    rank = np.lexsort(keys) if len(keys) > 1 else np.argsort(keys[0])
    order, new = order[rank], np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[rank[1:]] != key[rank[:-1]]
    alone = new & np.append(new[1:], True)[:len(order)]
    return order[~alone], np.cumsum(new)[~alone]


def _alike(words: np.ndarray, at: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
    """How many of the ``length`` bytes from two positions on agree, if the shallow part does."""
    agree, going = np.full(len(at), length), np.arange(len(at))
    for offset in [*range(SHALLOW, length - WORD, WORD), length - WORD]:
        differ = words[at[going] + offset] ^ words[other[going] + offset]
        ends = differ != 0
        lowest = differ[ends] & -differ[ends]
        agree[going[ends]] = offset + (np.bitwise_count(lowest - np.uint64(1)) >> 3)
        going = going[~ends]
    return agree


def equal_suffixes(data: np.ndarray, at: np.ndarray, length: int):
    """Groups of two or more positions whose next ``length`` bytes are equal: the order of the positions and each group's start in it.

    After the shallow sort a blind trie is grown for all groups at once.  Each
    group's first suffix is a path; the others are compared with it once and
    leave it at the first byte that differs.  Those that leave at the same
    place with the same byte make a branch, which is grown in the same way."""
    words = _words_at(data)
    order, group = _groups(np.arange(len(at)), words[at])
    for offset in range(WORD, SHALLOW, WORD):
        order, group = _groups(order, words[at[order] + offset], group)
    leaves = []
    while len(order):
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        path = np.repeat(order[first], np.diff(np.append(first, len(order))))
        agree = _alike(words, at[order], at[path], length)
        same = agree == length
        leaves.append(_groups(order[same], group[same]))
        order, group, agree = order[~same], group[~same], agree[~same]
        order, group = _groups(order, data[at[order] + agree], agree, group)
    sizes = [np.unique(group, return_counts=True)[1] for _, group in leaves]
    ends = np.cumsum(np.concatenate([np.zeros(0, dtype=np.int64), *sizes]))
    return np.concatenate([np.zeros(0, dtype=np.int64), *(order for order, _ in leaves)]), np.append(0, ends)[:len(ends)].astype(np.int64)


def _repeated(data: np.ndarray, docs: np.ndarray, offsets: np.ndarray, counts: np.ndarray, length: int):
    """Piece, first and last number of neighbouring stretches in it that a lesser document has too."""
    piece = np.repeat(np.arange(len(counts)), counts)
    order, group = equal_suffixes(data, _gather(offsets, counts), length)
    found = np.zeros(len(piece) + 2, dtype=bool)
    if len(order):
        owner = docs[piece[order]]
        found[order + 1] = owner > np.repeat(np.minimum.reduceat(owner, group), np.diff(np.append(group, len(order))))
    border = np.append(True, piece[1:] != piece[:-1])[:len(piece)]
    first = np.flatnonzero(found[1:-1] & (~found[:-2] | border))
    last = np.flatnonzero(found[1:-1] & (~found[2:] | np.append(border[1:], True)[:len(piece)]))
    begin = np.cumsum(counts) - counts
    return piece[first], first - begin[piece[first]], last - begin[piece[last]]


def _settle(length: int):
    def run(table: pa.Table) -> pa.Table:
        column = lambda name, kind: [_unpack(b, kind) for b in table[name].to_pylist()]
        docs = [np.cumsum(d) for d in column("docs", np.int64)]
        runs = np.repeat(table["run"].to_numpy(), [len(d) for d in docs])
        docs, counts = np.concatenate(docs), np.concatenate(column("counts", np.uint8)).astype(np.int64)
        starts = np.concatenate([np.cumsum(s, dtype=np.int64) for s in column("starts", np.int32)])
        data = np.concatenate(column("text", np.uint8))
        offsets = np.cumsum(counts + length - 1) - counts - length + 1
        seed = _seed_hash(_words_at(data), offsets + np.concatenate(column("seeds", np.uint8)))
        order = np.lexsort((docs, seed))
        group = np.flatnonzero(np.append(True, seed[order[1:]] != seed[order[:-1]])[:len(order)])
        last = np.append(group[1:], len(order))[:len(group)] - 1
        shared = order[np.repeat(docs[order[group]] != docs[order[last]], last - group + 1)]
        parts = np.uint64(counts[shared].sum() // PART + 1)
        done = [s.reshape(2, -1) for s in column("spans", np.int32)]
        spans = [(np.repeat(table["run"].to_numpy(), [s.shape[1] for s in done]), *np.concatenate(done, axis=1))]
        for part in range(int(parts)):
            own = shared[seed[shared] % parts == part]
            piece, first, end = _repeated(data, docs[own], offsets[own], counts[own], length)
            piece = own[piece]
            spans.append((runs[piece], starts[piece] + first, starts[piece] + end + length))
        spans = _merged(*(np.concatenate(c).astype(np.int64) for c in zip(*spans)))
        return pa.table([spans[0], spans[1].astype(np.int32), spans[2].astype(np.int32)], names=["run", "start", "end"])

    return run


def _packed(docs: DataFrame, length: int) -> DataFrame:
    """The texts of all rows with an id in runs, written to the shared folder."""
    path = new_folder(docs.sparkSession, "text-runs")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    texts.mapInArrow(_runs(length), RUNS).withColumn("run", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.schema(RUNS + ", run long").parquet(path)


def _beside(runs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The runs with what was ``found`` for them, which grows with the texts and so is never broadcast."""
    return runs.join(found.hint("merge"), "run", how)


def _filed(runs: DataFrame, length: int) -> DataFrame:
    """The stretches that may repeat, packed by bucket."""
    spark = runs.sparkSession
    size, pieces = runs.agg(F.sum("n_bytes"), F.sum("n_pieces")).first()
    common, cells = [], (pieces or 0) // CELL + 1
    if (size or 0) > COMMON:
        common = (runs.mapInArrow(_weigh(length, size), "string long, size long").groupBy("string").agg(F.sum("size").alias("size"))
                  .where(F.col("size") > COMMON).select("string").collect())
    path = new_folder(spark, "shared-strings")
    (runs.mapInArrow(_strings(cells), "cell long, run long, strings binary, several binary").groupBy("cell")
     .applyInArrow(_shared, "run long, cell long, size long, n long, marks binary").write.parquet(path))
    marks = spark.read.schema("run long, cell long, size long, n long, marks binary").parquet(path)
    shared = marks.agg(F.sum("n")).first()[0]
    found = marks.groupBy("run").agg(F.collect_list(F.struct("cell", "size", "marks")).alias("found"))
    # A piece is about a filing string's share of the text and the rest of its last stretch.
    buckets = (shared or 0) * (length + 20) // BUCKET + 1
    common = np.array([r.string for r in common], dtype=np.int64).view(np.uint64)
    return _beside(runs, found, "inner").mapInArrow(_file(length, cells, buckets, common), PIECES)


def _spans(runs: DataFrame, length: int) -> DataFrame:
    """Byte ranges of the runs (``run``, ``start``, ``end``) made of stretches that documents with smaller ids have too."""
    return _filed(runs, length).groupBy("bucket").applyInArrow(_settle(length), "run long, start int, end int")


def _cut(batches):
    for row in _rows(batches):
        ids, data, borders = _texts(row)
        found = np.array([(s["start"], s["end"]) for s in row["found"] or ()], dtype=np.int64).reshape(-1, 2)
        ranges, text = _merged(np.zeros(len(found), dtype=np.int64), *found.T)[1:], data.tobytes()
        # A range may go on into the next texts.
        first, last = np.searchsorted(ranges[1], borders[:-1], side="right"), np.searchsorted(ranges[0], borders[1:])
        spans, kept = [], []
        for begin, end, a, b in zip(*(c.tolist() for c in (borders[:-1], borders[1:], first, last))):
            cuts = [begin, *np.clip(ranges[:, a:b], begin, end).T.ravel().tolist(), end]
            spans.append([[a - begin, b - begin] for a, b in zip(cuts[1:-1:2], cuts[2:-1:2])])
            kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.diff(borders)), pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_bytes", "spans", "kept"])


def remove(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` (maximal, as start and end) and the ``kept`` bytes of every row.

    Removed is each byte in a stretch of ``length`` bytes (24 or more) that a
    document with a smaller id has too.  Texts count as UTF-8, null as empty.
    Rows that share an id lose nothing to each other, rows without id nothing
    at all."""
    runs = _packed(docs, length)
    path = new_folder(docs.sparkSession, "repeated-spans")
    _spans(runs, length).write.parquet(path)
    spans = docs.sparkSession.read.schema("run long, start int, end int").parquet(path)
    found = spans.groupBy("run").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    cut = _beside(runs.select("run", "docs", "sizes", "text"), found, "left").mapInArrow(_cut, "doc_id long, n_bytes long, spans array<array<int>>, kept binary")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rest = docs.where("doc_id is null").select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long"), F.array().cast("array<array<int>>"), text)
    return cut.unionAll(rest)
