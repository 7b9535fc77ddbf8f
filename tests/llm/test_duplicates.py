"""Near-duplicate classes, benchmark leaks and nearest vectors against plain definitions.  All texts are made up."""

import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import decontaminate, near_dup, neighbours
from cohortlens.llm.components import components


def words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def edited(rng, text, changes):
    out = list(text)
    for i in rng.sample(range(len(out)), changes):
        out[i] = f"new{rng.randrange(10**6)}"
    return out


def plain_classes(rows):
    sets = {}
    for i, t in rows:
        w = re.findall(r"\w+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    text = dict(rows)
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if (text[a] or "") == (text[b] or "") or both and both >= 0.8 * len(sets[a] | sets[b]):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: root(i) for i in group}


def test_classes_equal_all_pairs(spark, docs):
    rng = random.Random(3)
    texts = []
    for size in (40, 120, 400):
        base = words(rng, size)
        chain = [base]
        for _ in range(12):  # neighbours in the chain are similar, its ends are not
            chain.append(edited(rng, chain[-1], max(1, size // 60)))
        texts += chain + [edited(rng, base, size // 4) for _ in range(3)]
    texts = [" ".join(t) for t in texts] + ["same words here"] * 30 + ["Same, words here!", None, "", "!?", "one", "two words"] + [" ".join(words(rng, 60)) for _ in range(40)]
    rng.shuffle(texts)
    rows = [*enumerate(texts)]
    got = {r.doc_id: r.class_id for r in near_dup.classes(spark, docs(rows)).collect()}
    assert got == plain_classes(rows)
    assert near_dup.classes(spark, docs([])).count() == 0
    assert sorted(map(str, near_dup.classes(spark, docs([(5, "a"), (5, "a"), (None, "b")])).collect())) == [
        "Row(doc_id=5, class_id=5)", "Row(doc_id=5, class_id=5)", "Row(doc_id=None, class_id=None)"]


def test_repeated_passages_hide_no_similar_pair(spark, docs):
    rng = random.Random(9)
    rows = []
    for i in range(12):
        base, more = " ".join(words(rng, 400)), " ".join(words(rng, 60))
        rows += [(2 * i, base), (2 * i + 1, " ".join([base] + [more] * 100))]
    got = {r.doc_id: r.class_id for r in near_dup.classes(spark, docs(rows)).collect()}
    assert got == plain_classes(rows) == {i: i // 2 * 2 for i in range(24)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{100 + i: 100 for i in range(40)}}


QUESTION = ("Yesterday afternoon the teacher told Maria that a train leaves the old station with 120 passengers and stops after 45 km "
            "where Maria counts them again and finds that 120 are still there, so how many had left before the bridge?")


def test_leaks_with_other_values_are_found_if_consistent(spark, docs):
    item = spark.createDataFrame([(1, QUESTION), (2, "too short"), (3, None)], "item_id long, text string")
    changed = QUESTION.replace("120", "77").replace("Maria", "Peter").replace("45 km", "9 miles")
    mixed = changed.replace("77 are", "81 are")
    rows = [(1, "Intro words here. " + QUESTION + " More text."), (2, changed), (3, mixed), (4, " ".join(QUESTION.split()[:9])), (5, "an unrelated text " * 20),
            (6, None), (7, ""), (8, "word " * 50_000 + ". " + QUESTION), (8, "word"), (None, QUESTION)]
    got = {r.doc_id: r for r in decontaminate.find(docs(rows), item).collect()}
    assert set(got) == {1, 2, 8} and got[1].exact and not got[2].exact and got[1].item_id == 1
    assert decontaminate.find(docs([]), item).count() == 0
    assert decontaminate.find(docs(rows), item.where("item_id = 2")).count() == 0


def test_leak_with_one_of_two_equal_values_changed(spark, docs):
    tail = " Then the driver closes all doors and waits until the signal turns green before the train rolls slowly out of the hall again."
    item = spark.createDataFrame([(1, QUESTION + tail)], "item_id long, text string")
    got = decontaminate.find(docs([(1, (QUESTION + tail).replace("120 are", "81 are"))]), item).collect()
    assert [(r.doc_id, r.exact) for r in got] == [(1, False)]


def test_short_questions_and_questions_below_a_heading(spark, docs):
    short, numbers, medium = "What is the capital of France?", "Add 3 4 5 6 7 8 9 10 11 12", "What is the total cost of 12 red apples?"
    item = spark.createDataFrame([(1, short), (2, numbers), (3, medium), (4, "?!")], "item_id long, text string")
    rows = [(1, "Easy questions\n" + short + " Paris."), (2, "What is the capital of Spain?"), (3, "first add 3 4 5 6 7 8 9 10 11 12, then stop"),
            (4, "Shopping list\n" + medium), (5, "Shopping list\n" + medium.replace("12", "15")), (6, "What is the total cost of living?"), (7, "?!")]
    got = {(r.doc_id, r.item_id): (r.share, r.exact) for r in decontaminate.find(docs(rows), item).collect()}
    assert got == {(1, 1): (1, True), (3, 2): (1, True), (4, 3): (1, True), (5, 3): (1, False)}


def test_nearest_vectors_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    data = rng.standard_normal((1500, 32))
    data[700:720] = data[3]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(2000, None), (2001, [0.0] * 32), (2002, [None] * 32), (2003, [float("nan")] * 32), (2004, []), (2005, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0 or vec_id = 3")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    data = data.astype(np.float32).astype(float)
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for q, found in got.items():
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(1500), -cosine.round(12)))[:5]
        assert np.allclose([s for _, s in found], [cosine[i] for i, _ in found]) and len(found) == 5
        hits += len({i for i, _ in found} & set(best.tolist()))
    assert set(got) == {*range(0, 1500, 50), 3} and hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[3]] == [700, 701, 702, 703, 704]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, docs, tmp_path):
    rng = random.Random(5)
    clean = [" ".join(words(rng, 80)) for _ in range(6)]
    rows = [(i, t, "en") for i, t in enumerate(clean)] + [(10, clean[0], "en"), (11, clean[1] + " end", None), (12, "123 !!", "en"), (13, None, "en"),
                                                         (14, "Before. " + QUESTION, "en"), (15, 'see token = "abcdef123456" ' + " ".join(words(rng, 50)), None)]
    docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, table, str(tmp_path)).write.parquet(path)
        table = spark.read.parquet(path)
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in table.collect()))
    everything = [0, 1, 2, 3, 4, 5, 10, 11, 14, 15]
    assert kept == [everything, [0, 1, 2, 3, 4, 5, 14, 15], [0, 1, 2, 3, 4, 5, 15], [0, 1, 2, 3, 4, 5, 15]]
    text = {r.doc_id: r.text for r in table.collect()}
    assert text[15].startswith('see [secret]" ') and [text[i] for i in range(6)] == clean
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 2, 3, 4, 5, 15}


def test_pipeline_stages_judge_each_row_where_ids_repeat_or_are_missing(spark, docs, tmp_path):
    rng = random.Random(10)
    a, b, c, d = (" ".join(words(rng, 80)) for _ in range(4))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = lambda table: sorted((r.doc_id or -1, r.text) for r in table.collect())
    named = corpus_pipeline.identify_language(spark, docs([(1, None, "en"), (1, a, "en"), (2, "12 !"), (2, b), (None, "12 !"), (None, c)]), str(tmp_path))
    assert texts(named) == sorted([(1, a), (2, b), (-1, c)])
    single = corpus_pipeline.drop_near_duplicates(spark, docs([(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a)]), str(tmp_path))
    assert texts(single) == sorted([(1, a), (2, b), (3, c), (-1, d)])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs([(1, a), (1, QUESTION), (None, QUESTION), (None, b)]), str(tmp_path))
    assert texts(clean) == sorted([(1, a), (-1, b)])


def test_pipeline_stages_keep_columns_of_any_name(spark, docs, tmp_path):
    rng = random.Random(11)
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Made-up texts, one with an invented credential.
    table = docs([(i, " ".join(words(rng, 60)) + " token=abcdef123", "en") for i in range(4)])
    extra = ["score", "lang_pred", "key", "spans", "blob", "_row", "row", "number", "doc", "class_id", "size"]
    for name in extra:
        table = table.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, table, str(tmp_path))
        assert got.columns == table.columns
        assert sorted(tuple(r) for r in got.select("doc_id", *extra).collect()) == [(i, *(f"{name}{i}" for name in extra)) for i in range(4)]
    assert {r.doc_id for r in corpus_pipeline.pack(spark, table, str(tmp_path)).collect()} == {0, 1, 2, 3}
