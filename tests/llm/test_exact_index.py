"""Equal texts against a plain grouping, and the index's buckets and chains.  All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from cohortlens.llm import exact_index


def plain(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def resolved(spark, rows, folder, **options):
    return sorted((tuple(r) for r in exact_index.look_up(rows, exact_index.build(spark, rows, folder(), **options)).collect()), key=str)


def sample():
    rng = random.Random(2)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\x0bb", "a b", "a b ", " a b", "x" * 3_000_000, "x" * 3_000_000 + "y"]
    texts += [f"text {rng.randrange(150)}{rng.choice([' ', '  ', chr(10)])}end" for _ in range(600)] + ["the same text"] * 900
    rng.shuffle(texts)
    return [*enumerate(texts)] + [(3, "the same text"), (None, "a b"), (None, "only without id")]


def test_equal_texts(spark, docs, folder):
    rows = sample()
    table = docs(rows).withColumn("key", F.lit("own")).withColumn("keep_id", F.lit(0))
    assert resolved(spark, table, folder) == plain(rows)
    assert resolved(spark, docs([]), folder) == []


def test_texts_with_equal_hashes_are_chained(spark, docs, folder, monkeypatch):
    monkeypatch.setattr(exact_index, "text_hash", lambda body: F.octet_length(body).cast("long") % 4)
    rows = sample()
    assert resolved(spark, docs(rows), folder) == plain(rows)
    index = exact_index.build(spark, docs(rows), folder())
    assert index.groupBy("key").agg((F.max("link") != F.count("*")).alias("gap")).where("gap").count() == 0
    assert index.agg(F.max("link")).first()[0] > 20


def test_full_buckets_are_split(spark, docs, folder):
    rows = [(i, f"text {i}") for i in range(3000)]
    index = exact_index.build(spark, docs(rows), folder(), most=100)
    sizes = {r.bucket: r["count"] for r in index.groupBy("bucket").count().collect()}
    assert sum(sizes.values()) == 3000 and max(sizes.values()) <= 100
    for bucket in sizes:    # no bucket holds another, and none was split without need
        assert not any(other >> k == bucket for other in sizes for k in range(1, other.bit_length()))
        depth = bucket.bit_length() - 1
        parent = [n for other, n in sizes.items() if other >> max(other.bit_length() - depth, 0) == bucket >> 1]
        assert sum(parent) > 100
    assert index.where(F.expr("bucket != shiftleft(1L, length(bin(bucket)) - 1) + shiftrightunsigned(key, 65 - length(bin(bucket)))")).count() == 0


def test_other_texts_are_looked_up(spark, docs, folder):
    index = exact_index.build(spark, docs([(5, "old  text"), (7, "old text")]), folder())
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_index.look_up(docs([(9, "old text"), (8, "new text")]), index).collect()}
    assert got == {9: (5, 2, False), 8: (None, 0, False)}
