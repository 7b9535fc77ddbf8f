"""Repeated passages against a search of every stretch.  All texts are made up."""

import random

import numpy as np
import zstandard

from cohortlens.llm import repeats


def plain(rows, length):
    least = {}
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - length + 1):
            least[b[p:p + length]] = min(i, least.get(b[p:p + length], i))
    out = {}
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if least[b[p:p + length]] < i:
                gone[p:p + length] = b"\1" * length
        out[i] = (sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), bytes(c for c, g in zip(b, gone) if not g))
    return out


def test_removed_bytes_equal_a_search_of_every_stretch(spark, docs, monkeypatch):
    for name, value in {"BUCKET": 20_000, "COMMON": 5_000, "CELL": 500, "PART": 700, "RUN": 3_000}.items():
        monkeypatch.setattr(repeats, name, value)
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randrange(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (9, 12, 30, 80)]
    texts = [" ".join([text(rng.randrange(30)), rng.choice(shared), text(rng.randrange(30)), rng.choice(shared)[rng.randrange(40):]]) for _ in range(60)]
    texts += [texts[0]] * 4 + ["a" * 49, "a" * 50, "a" * 51, "a" * 200, "ab" * 60, None, "", "x", "b" * 49 + "a" * 50]
    rng.shuffle(texts)
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    want = plain(rows, 50)
    got = repeats.remove(docs(rows).repartition(4)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_bytes - len(r.kept), len(r.spans), bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_empty_table_and_rows_without_id(spark, docs):
    assert repeats.remove(docs([])).count() == 0
    got = repeats.remove(docs([(None, "c" * 60), (1, "c" * 60), (1, "c" * 60)])).collect()
    assert [len(r.kept) for r in got] == [60] * 3


def test_settled_copies_are_few_spans(spark, docs):
    rng = random.Random(7)
    text = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(200))
    runs = repeats._packed(docs([(i, text) for i in range(400)]).coalesce(1), 50)
    found = repeats._spans(runs, 50).collect()
    assert sorted((r.start, r.end) for r in found) == [(len(text), 400 * len(text))]


def test_texts_without_shared_strings_are_not_sent(spark, docs):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    rows = [(i, text(2000)) for i in range(20)] + [(20, text(50))] * 2
    rows += [(21, rows[20][1])]
    sent = repeats._filed(repeats._packed(docs(rows).repartition(4), 50), 50)
    assert sum(len(zstandard.ZstdDecompressor().decompress(r.text)) for r in sent.collect()) < 10_000


def test_equal_suffixes_equal_a_grouping():
    rng = np.random.default_rng(3)
    data = np.concatenate([np.tile(rng.integers(0, 3, 40), 9) for _ in range(40)]).astype(np.uint8)
    data[rng.integers(0, len(data), 150)] = 7
    at = rng.permutation(len(data) - 60)
    order, starts = repeats.equal_suffixes(data, at, 50)
    got = sorted(sorted(at[g].tolist()) for g in np.split(order, starts[1:]))
    want = {}
    for i in at.tolist():
        want.setdefault(data[i:i + 50].tobytes(), []).append(i)
    assert got == sorted(sorted(g) for g in want.values() if len(g) > 1)
    assert [len(x) for x in repeats.equal_suffixes(data, at[:0], 50)] == [0, 0]


def test_common_string_amid_different_words_is_spread(spark, docs, monkeypatch):
    for name, value in {"BUCKET": 80_000, "COMMON": 10_000}.items():
        monkeypatch.setattr(repeats, name, value)
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    rows = [(i, " ".join([text(9), "~ as everyone knows by now ~" + "-" * rng.randrange(40, 90), text(9)])) for i in range(1500)]
    rows += [(2000 + i, t[40:130]) for i, t in rows[:50]]
    sizes = {}
    for row in repeats._filed(repeats._packed(docs(rows), 50), 50).select("bucket", "text").collect():
        sizes[row.bucket] = sizes.get(row.bucket, 0) + len(zstandard.ZstdDecompressor().decompress(row.text))
    assert max(sizes.values()) < 2 * sum(sizes.values()) / len(sizes)
    want = plain(rows, 50)
    for r in repeats.remove(docs(rows)).collect():
        assert (r.n_bytes - len(r.kept), len(r.spans), bytes(r.kept)) == want[r.doc_id], r.doc_id
