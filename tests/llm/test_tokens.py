"""Token ids against the plain library, wavelet matrices against lists, files against both."""

import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm import packing, token_store
from cohortlens.llm.tokens import encoder, read_tokenizer
from cohortlens.llm.wavelet import WaveletMatrix

ODD = [None, "", " ", "\n", "a  b", "a   b \n c", "x\n\ny.\n z\tq", "\n  x  ", "it's 5kg\u00a0 of\u3000 x", "é è, à—“b” c",
       "tok <|endoftext|> b", "\x1c \x1c b", "Ġ Ġx", "word " * 5000, "x" * 30000, "don't 's", "a \u00a0 b\u2009 c"]


def plain(texts):
    found = encoder(read_tokenizer()).tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in found]


def pieces(texts):
    ids, sizes = encoder(read_tokenizer()).encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]


def test_ids_equal_the_library():
    assert pieces(ODD) == plain(ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t'.,;!ab1Zé\u00a0\u3000—s", max_size=25), min_size=1, max_size=5))
def test_ids_equal_the_library_on_random_texts(texts):
    assert pieces(texts) == plain(texts)


def test_wavelet_matrix_answers_as_a_list():
    rng = random.Random(1)
    for n, top in ((0, 1), (1, 1), (7, 2), (513, 5), (5000, 60000)):
        ids = [rng.randrange(top) for _ in range(n)]
        m = WaveletMatrix.of(np.array(ids, dtype=np.uint16))
        assert m.decode().tolist() == ids
        for i in rng.sample(range(n), min(n, 60)):
            assert m.access(i) == ids[i]
            k = ids[:i].count(ids[i])
            assert m.rank(ids[i], i) == k and m.select(ids[i], k) == i
        assert m.rank(top + 1) == 0


def test_files_give_back_every_document(spark, docs, folder):
    texts = ODD + ["same text"] * 3
    rows = [(7 * i % 101, t) for i, t in enumerate(texts)]
    path = token_store.write(docs(rows).repartition(3), folder(), read_tokenizer(), end_id=2, block_tokens=500)
    got = {r.doc_id: r for r in token_store.documents(spark, path).collect()}
    start = 0
    for doc_id, text in sorted(rows):
        ids = plain([text])[0] + [2]
        r = got.pop(doc_id)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert not got
    ends = token_store.occurrences(spark, path, 2).collect()
    assert sorted(r.doc_id for r in ends) == sorted(d for d, _ in rows)


def test_files_of_an_empty_table(spark, docs, folder):
    path = token_store.write(docs([]), folder(), read_tokenizer(), end_id=2)
    assert token_store.documents(spark, path).count() == 0


def padding(lengths, counts, borders):
    return sum(n * (min(b for b in borders if b >= size) - size) for size, n in zip(lengths, counts))


def test_borders_are_the_best_of_all():
    from itertools import combinations
    rng = random.Random(2)
    for _ in range(20):
        lengths = sorted(rng.sample(range(1, 60), 8))
        counts = [rng.randrange(1, 50) for _ in lengths]
        for k in (1, 2, 3, 8, 12):
            found = packing.bucket_borders(lengths, counts, k)
            tries = [[*c, lengths[-1]] for c in combinations(lengths[:-1], min(k, 8) - 1)]
            assert len(found) <= k and padding(lengths, counts, found) == min(padding(lengths, counts, t) for t in tries)
    assert packing.bucket_borders([], [], 4) == []


def test_packing_keeps_every_token_within_the_budget(spark, docs):
    rows = [(i, "word " * (i % 40)) for i in range(300)] + [(900, None), (901, "long " * 500), (901, "long " * 500)]
    got = packing.pack(spark, docs(rows), read_tokenizer(), context=64, budget=256, buckets=4).collect()
    total = sum(len(ids) + 1 for ids in plain([t for _, t in rows]))
    assert sum(r.n_tokens for r in got) == total
    batches = {}
    for r in got:
        assert 0 < r.n_tokens <= r.bucket <= 64 and r.start == 64 * r.piece
        batches.setdefault((r.bucket, r.lane, r.batch), []).append(r)
    assert all(len(b) * key[0] <= 256 for key, b in batches.items())
    assert packing.pack(spark, docs([]), read_tokenizer()).count() == 0


def test_rows_without_id_come_first(spark, docs, folder):
    path = token_store.write(docs([(2, "b"), (None, "some text"), (None, None), (2**60 + 1, "c")]), folder(), read_tokenizer(), 2)
    got = sorted(token_store.documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, 2, 2**60 + 1] and [r.start for r in got][:2] == [0, 1]
