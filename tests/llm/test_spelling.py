"""Spelling variants against a comparison of all pairs.  All words are made up."""

import random
from collections import Counter

from cohortlens.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plain(words, shortest, least, times):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= shortest and c >= least}
    out, form = {}, {}
    for w in n:
        near = sorted((v for v in n if one_apart(v, w)), key=lambda v: (-n[v], v))
        form[w] = near[0] if near and n[near[0]] >= times * n[w] else None
        out[w] = [form[w], None, n[w], len(near), n[form[w]] if form[w] else None]
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w][1] = root
    return {w: tuple(v) for w, v in out.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    words = []
    for base in ["anna", "bbbbbbb", "über", "abcabca", *("".join(rng.choice("abé") for _ in range(size)) for size in (7, 30, 63, 64, 65, 66, 300))]:
        words += [base] * rng.choice([40, 400])
        for _ in range(25):
            other = list(base)
            for _ in range(rng.choice([1, 1, 2])):
                at = rng.randrange(len(other))
                other[at:at + rng.choice([0, 1, 1])] = rng.choice(["", "a", "b", "é"])
            words += ["".join(other)] * rng.choice([1, 2, 3, 40])
    words += ["chainaaa"] * 200 + ["chainbaa"] * 60 + ["chainbba"] * 15 + ["chainbbb"] * 4 + ["chainbbbb"]
    rng.shuffle(words)
    found = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, root int")
    got = {r.word: tuple(r)[1:] for r in spelling.variants(spark, found, 4, 2, 3).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == plain(words, 4, 2, 3)
    assert got["chainbbb"][:2] == ("chainbba", "chainaaa")
    assert spelling.variants(spark, found.limit(0)).count() == 0


def test_a_word_of_a_hundred_thousand_letters(spark):
    long = "ab" * 50_000
    found = spark.createDataFrame([(long,)] * 20 + [(long[:-1],)] * 2, "word string")
    got = {len(r.word): (r.form, r.n_near) for r in spelling.variants(spark, found).collect()}
    assert got == {100_000: (None, 1), 99_999: (long, 1)}


def test_words_are_runs_of_letters(spark, docs):
    rows = docs([(1, "Zoë's ÀB-x9y\nZUG"), (2, None), (3, ""), (4, "123")])
    assert sorted((r.doc_id, r.word) for r in spelling.words(rows).collect()) == [(1, "s"), (1, "x"), (1, "y"), (1, "zoë"), (1, "zug"), (1, "Àb")]
