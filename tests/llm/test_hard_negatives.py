"""Hard negatives against scores of all pairs.  All vectors are made up."""

import math
import random

import numpy as np
import pytest

from cohortlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, anchors, k, n, window):
    fine = {(i, label): [math.floor(256 * float(np.float32(x))) for x in v] for i, v, label, _ in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for (a, label), v in fine.items():
        if a not in anchors:
            continue
        scored = sorted(((-sum(x * y for x, y in zip(v, w)), i, other) for (i, other), w in fine.items() if i != a and len(w) == len(v)))
        for p, i, _ in [s for s in scored if s[2] == label][:k]:
            inside = [s for s in scored if s[2] != label and window[0] * -p <= 100 * -s[0] <= window[1] * -p][:n]
            out += [(a, i, rank, j, -p, -s) for rank, (s, j, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [3, 64, 70])
def test_negatives_equal_all_pairs(spark, width):
    rng = random.Random(width)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(500):
        c = rng.choice(centres)
        v = [x + rng.gauss(0, 1) for x in c]
        size = math.sqrt(sum(x * x for x in v))
        rows.append((i, [x / size for x in v], rng.randrange(4), "own"))
    rows += [(500 + i, *rows[i][1:]) for i in range(40)]     # ties
    rows += [(600, None, 1, ""), (601, [], 1, ""), (602, rows[0][1], None, ""), (603, [None] * width, 1, ""), (604, [float("nan")] * width, 1, ""),
             (605, [float("inf")] * width, 1, ""), (606, [0.0] * width, 1, ""), (607, [0.5], 1, ""), (None, rows[0][1], 1, ""), (608, [1e30] + [0.0] * (width - 1), 9, "")]
    table = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(5)
    anchors = {i for i in range(0, 700, 25)} | {606, 607}
    got = hard_negatives.mine(spark, table, table.where(table.vec_id.isin(anchors)), 4, 6, (30, 90))
    rows = [r for r in rows if r[0] != 608]
    assert sorted(tuple(r) for r in got.where("negative_id != 608").collect()) == plain(rows, anchors, 4, 6, (30, 90))
    assert hard_negatives.mine(spark, table.limit(0), table.limit(0)).count() == 0
    assert hard_negatives.mine(spark, table, table.where("vec_id = 607")).count() == 0


def test_intervals_hold_and_rule_out_vectors():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.standard_normal((3000, 64)) / 8)
    codes = hard_negatives.Codes(vectors)
    apart = []
    for anchor in vectors[:20]:
        low, high = codes.bounds(anchor)
        scores = vectors @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        apart.append((high < np.sort(scores)[-5]).mean())
    assert np.mean(apart) > 0.5


def test_anchors_in_several_parts(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)], i % 3, "") for i in range(200)]
    table = spark.createDataFrame(rows, SCHEMA)
    whole = hard_negatives.mine(spark, table, table.where("vec_id % 10 = 0")).collect()
    monkeypatch.setattr(hard_negatives, "SENT", 80)
    assert sorted(hard_negatives.mine(spark, table, table.where("vec_id % 10 = 0")).collect()) == sorted(whole)
