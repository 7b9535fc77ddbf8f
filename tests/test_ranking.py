"""Bucketed ranking helpers against brute force."""

import random

from pyspark.sql import functions as F

from cohortlens.functions.ranking import ordered_position, running_before, search_sorted, sorted_position, totals_below


def test_ordered_position_matches_sort(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice("ab"), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, s int, id int")
    got = ordered_position(df, [F.desc("s"), F.asc("id")], F.floor(-F.col("s") / 7), partition=["g"]).collect()
    want = {}
    for g in "ab":
        part = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        want.update({r[2]: i + 1 for i, r in enumerate(part)})
    assert {r["id"]: r["position"] for r in got} == want


def test_totals_and_running_before(spark):
    rnd = random.Random(5)
    rows = [(k, float(s), rnd.randint(0, 9)) for k in "xy" for s in rnd.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "k string, score double, c int")
    got = {(r["k"], r["score"]): r["c_below"] for r in
           totals_below(df, ["k"], "score", ["c"], F.floor(F.col("score") / 100)).collect()}
    run = {(r["k"], r["score"]): r["before"] for r in
           running_before(df, ["k"], [F.col("score")], F.floor(F.col("score") / 100), "c").collect()}
    for k, s, _ in rows:
        want = sum(c for k2, s2, c in rows if k2 == k and s2 < s)
        assert got[(k, s)] == want and run[(k, s)] == want


def test_search_sorted(spark):
    edges = [1.0, 2.0, 2.0, 5.0, 9.0]
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 1.5, 2.0, 3.0, 9.0, 10.0]], "v double")
    got = [r[0] for r in df.select(search_sorted(F.col("v"), F.array(*[F.lit(e) for e in edges]), 5)).collect()]
    assert got == [sum(e < v for e in edges) for v in [0.0, 1.0, 1.5, 2.0, 3.0, 9.0, 10.0]]


def test_sorted_position_with_ties_and_unrounded_values(spark):
    rows = [(i, 0.5 if i % 3 else 1 / (i + 1)) for i in range(500)]
    got = sorted_position(spark.createDataFrame(rows, "id long, p double"), [F.desc("p"), F.asc("id")]).collect()
    assert [r["id"] for r in sorted(got, key=lambda r: r["position"])] == [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert sorted(r["position"] for r in got) == list(range(1, 501))
