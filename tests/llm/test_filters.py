"""Language, URL, secret and placement operators on small tables.  All texts,
sites and credentials below are made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cohortlens.llm import language_id, secrets, sharding, url_filter

# Made-up sentences in two languages.
EN = ["the cat and the dog are in the house", "where is the old book", "this is a good day for the children", "they were reading the news"]
DE = ["die katze und der hund sind im haus", "wo ist das alte buch", "das ist ein guter tag für die kinder", "sie haben die zeitung gelesen"]


def labelled(docs):
    return docs([(i, t, lang) for i, (t, lang) in enumerate([(t, "en") for t in EN] + [(t, "de") for t in DE] + [(None, "en"), ("no label", None)])])


def test_languages_of_known_unseen_and_empty_texts(docs):
    model = language_id.fit(labelled(docs))
    rows = [(1, "the dog and the children"), (2, "der hund und die kinder"), (3, "THE houses"), (4, "gelesenen zeitungen"),
            (5, None), (6, ""), (7, "12 345 !?"), (8, "漢字"), (9, "the " * 300_000), (9, "the dog"), (None, "der hund")]
    got = [tuple(r) for r in language_id.predict(docs(rows).withColumn("score", F.lit("x")), model).collect()]
    by_id = {d: lang for d, lang, _ in got}
    assert len(got) == len(rows) and all(0 <= s <= 1 for *_, s in got)
    assert [by_id[i] for i in (1, 2, 3, 4, 5, 6, 7, 9, None)] == ["en", "de", "en", "de", "und", "und", "und", "en", "de"]
    assert by_id[8] in ("de", "en")


def test_unspaced_and_rare_languages_are_learned(docs):
    rng = random.Random(4)
    some = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    spaced = lambda letters: " ".join(some(letters, rng.randrange(2, 9)) for _ in range(60))
    # Made-up languages: two common ones with many words, one without spaces, one with few and short texts.
    common = [(spaced("abcdefgh"), "a") for _ in range(400)] + [(spaced("efghijkl"), "e") for _ in range(400)] + [(spaced("abcdefgh"), "a")] * 300
    rare = [(some("いろはにほへと", 200), "i") for _ in range(5)] + [(some("uvwabc", 5), "u") for _ in range(6)]
    model = language_id.fit(docs([(i, t, lang) for i, (t, lang) in enumerate(common + rare)]), texts=50, words=400, grams=400)
    rows = [(0, some("いろはにほへと", 300)), (1, spaced("uvwabc")), (2, spaced("abcdefgh")), (3, spaced("efghijkl"))]
    got = {r.doc_id: r.lang_pred for r in language_id.predict(docs(rows), model).collect()}
    assert got == {0: "i", 1: "u", 2: "a", 3: "e"}


def test_language_without_labelled_rows(docs):
    model = language_id.fit(docs([(1, "text")]))
    assert [tuple(r) for r in language_id.predict(docs([(1, "text")]), model).collect()] == [(1, "und", 0.0)]


def test_shards_are_even_and_stay_when_one_leaves():
    names = [f"n{i}" for i in range(20)]
    full, less = sharding.lookup_table(names, 2003), sharding.lookup_table(names[:-1], 2003)
    share = Counter(full)
    assert max(share.values()) - min(share.values()) <= 1
    moved = sum(a != b for a, b in zip(full, less) if a != 19)
    assert moved < 0.15 * 2003


def test_placement_keeps_rows_and_keys_together(docs):
    rows = docs([(i // 2, "x") for i in range(400)] + [(None, None)] * 3).withColumn("slot", F.lit("own"))
    got = sharding.place(rows, ["a", "b", "c"], slots=101).collect()
    assert len(got) == 403 and len({(r.doc_id, r.shard) for r in got}) == 201
    assert sharding.place(docs([]), ["a"]).count() == 0


def test_urls_are_split_ruled_and_judged(spark):
    bad, good = ["casino-win", "win-slots", "casino-bets"], ["cityschool", "gardening", "museum"]
    table = spark.createDataFrame([(f"http://{n}.example/{i}", int(n in bad)) for n in bad + good for i in range(3)] + [(None, 0), ("x", None)],
                                  "url string, blocked int")
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = ["http://casino-wins.net/1", "http://schoolgarden.net/a", "https://WWW.Example.ORG/es/1?q", "https://example.org/en", "http://notexample.org/es/2",
            "http://a.com/de/x#y", "http://a.com?x=/de/", "no url", None, "http://", "a://b://c/d", "http://org", "http://İ.ORG/x\ny?z"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(pages, url_filter.fit(table), rules).collect()}
    assert [got[i].verdict for i in (0, 1, 2, 3, 4, 5)] == ["block", "allow", "block", "allow", "allow", "block"]
    assert [got[i].rule for i in range(len(urls))] == [None, None, "example.org/es/", "org/", "org/", "com/de/", None, None, None, None, None, None, "org/"]
    parts = [(got[i].host, got[i].path) for i in (2, 6, 7, 8, 9, 10, 12)]
    assert parts == [("www.example.org", "/es/1"), ("a.com", ""), ("", ""), ("", ""), ("", ""), ("b:", "//c/d"), ("İ.org", "/x\ny")]


HEX = "0123456789abcdef" * 2
# Made-up credentials.
TEXTS = [f'token = "{HEX}" then', "AKIA" + "A" * 16 + " and AKIASHORT", "PassWord: hunter22, secret=abc", None, "", f"é😀 api_key='{HEX}{HEX}'",
         "paſſword=longenough", f"token={HEX}" * 3, "x" * 100_000 + " secret : zzzzzz", "token = \"\" secret = value1"]


def expected(text):
    """The three kinds of secret by their plain definition."""
    kinds = [("assign", r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least) in enumerate(kinds)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_secrets_in_every_version_and_only_new_ones_scanned(spark, docs, folder):
    ledger = folder()
    rows = [*enumerate(TEXTS), (50, TEXTS[0]), (50, TEXTS[0]), (None, TEXTS[0])]
    first = secrets.scan(spark, docs(rows[:5]), ledger).collect()
    assert len(first) == 5
    before = spark.read.parquet(ledger).count()
    got = secrets.scan(spark, docs(rows), ledger).collect()
    assert sorted((r.doc_id or -1, [tuple(s) for s in r.spans]) for r in got) == sorted((d or -1, expected(t)) for d, t in rows)
    scanned = spark.read.parquet(ledger)
    blobs = len({t or "" for t in TEXTS})
    assert before == 3 * 4 and scanned.count() == 3 * blobs == scanned.dropDuplicates(["blob", "rule", "version"]).count()
    newer = tuple(secrets.Rule(r.name, r.pattern, r.least, r.hint, version=2) if r.name == "hex" else r for r in secrets.RULES)
    secrets.scan(spark, docs(rows), ledger, newer).count()
    assert spark.read.parquet(ledger).count() == 4 * blobs
    assert secrets.scan(spark, docs([]), folder()).count() == 0


def test_redaction_covers_overlapping_spans(docs, spark, folder):
    found = secrets.scan(spark, docs([*enumerate(TEXTS)]), folder())
    got = docs([*enumerate(TEXTS)]).join(found.drop("blob"), "doc_id").select("doc_id", secrets.redact(F.col("text"), F.col("spans")).alias("t"))
    by_id = {r.doc_id: r.t for r in got.collect()}
    assert by_id[0] == '[secret]" then' and by_id[5] == "é😀 [secret]'" and by_id[3] is None and by_id[4] == ""
    assert by_id[2] == "[secret], secret=abc"
