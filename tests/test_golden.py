"""Small hand-checked cases for each numerical trap."""

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.quantiles import exact_quantiles, quartile_fences
from cohortlens.operators import cohorts, distributions, evaluation, features, profile


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_quartiles_and_fences(spark):
    df = _df(spark, [(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 100])], "learner_id long, x double")
    q = {r["prob"]: r["value"] for r in exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect()}
    assert q == {0.25: 2.25, 0.5: 3.5, 0.75: 4.75}
    f = quartile_fences(df, ["x"]).first()
    assert (f["lower_fence"], f["upper_fence"]) == (-1.5, 8.5)
    out = cohorts.outlier_rows(df, "x").collect()
    assert [r["value"] for r in out] == [100.0]
    capped = features.iqr_cap(df, ["x"]).orderBy("learner_id").collect()
    assert capped[-1]["x"] == 8.5


def test_quantiles_with_ties(spark):
    # Made-up values with heavy ties.
    vals = [float(i % 7) for i in range(1000)] + [1000.0]
    df = _df(spark, [(i, v) for i, v in enumerate(vals)], "learner_id long, x double")
    got = {r["prob"]: r["value"] for r in exact_quantiles(df, ["x"], [0.1, 0.33, 0.5, 0.9, 1.0]).collect()}
    s = sorted(vals)
    for p, v in got.items():
        pos = (len(s) - 1) * p
        lo, hi = int(pos // 1), min(int(pos // 1) + 1, len(s) - 1)
        assert v == pytest.approx(s[lo] + (s[hi] - s[lo]) * (pos - lo))


def test_flag_column_becomes_constant(spark):
    df = _df(spark, [(i, v) for i, v in enumerate([0, 0, 0, 0, 1])], "learner_id long, d int")
    f = quartile_fences(df, ["d"]).first()
    assert (f["lower_fence"], f["upper_fence"]) == (0.0, 0.0)
    assert {r["d"] for r in features.iqr_cap(df, ["d"]).collect()} == {0.0}


def test_equal_width_bands(spark):
    df = _df(spark, [(i, float(v)) for i, v in enumerate([0, 6, 6.0001, 12, 18])], "learner_id long, g double")
    bands = [r["band"] for r in cohorts.grade_band_cut(df, "g").orderBy("learner_id").collect()]
    assert bands == ["Low", "Low", "Medium", "Medium", "High"]
    same = _df(spark, [(1, 5.0), (2, 5.0), (3, None)], "learner_id long, g double")
    assert [r["band"] for r in cohorts.grade_band_cut(same, "g").orderBy("learner_id").collect()] == \
        ["Medium", "Medium", None]


def test_histogram_edges(spark):
    df = _df(spark, [(float(v),) for v in [0, 6, 6.0001, 12, 18]], "a double")
    counts = [r["n"] for r in distributions.histogram(df, "a", 3).orderBy("bin").collect()]
    assert counts == [1, 2, 2]
    const = _df(spark, [(4.0,), (4.0,)], "a double")
    rows = distributions.histogram(const, "a", 2).orderBy("bin").collect()
    assert rows[0]["lower"] == 3.5 and rows[-1]["upper"] == 4.5 and sum(r["n"] for r in rows) == 2


def test_duplicates_mode_onehot(spark):
    df = _df(spark, [(None,), (None,), (1,)], "x int")
    assert profile.duplicate_count(df).first()["duplicate_rows"] == 1
    cat = _df(spark, [("b",), ("b",), ("a",), ("a",)], "Status string")
    row = profile.categorical_profile(cat, ["Status"]).first()
    assert (row["n_distinct"], row["mode"], row["mode_count"]) == (2, "a", 2)
    oh = _df(spark, [(1, 1, "b"), (2, 1, "a"), (3, 1, None)], "form_id long, revision int, c string")
    flags = {(r["form_id"], r["level"]): r["flag"] for r in features.encode_one_hot_long(oh, ["form_id", "revision"], ["c"]).collect()}
    assert flags == {(1, "a"): 0, (1, "b"): 1, (2, "a"): 1, (2, "b"): 0, (3, "a"): 0, (3, "b"): 0}


def test_auc_with_ties(spark):
    df = _df(spark, [(1, "Enrolled", 0.1), (1, "Enrolled", 0.5), (1, "Dropout", 0.5), (1, "Dropout", 0.9)],
             "run_id long, label_class string, p_dropout double")
    assert evaluation.auc_binary(df).first()["auc"] == pytest.approx(0.875)


def test_rounding_and_retention(spark):
    df = _df(spark, [("Dropout", 0.125), ("Dropout", 1.015)], "Status string, v double")
    got = distributions.grouped_stats(df, ["v"]).first()
    assert (got["min"], got["max"]) == (0.12, 1.01)
    rows = [("Dropout",)] * 794 + [("Graduate",)] * (4424 - 794)
    learners = _df(spark, rows, "Status string")
    r = cohorts.retention_impact(learners, 0.85).first()
    assert r["saved"] == 337 and r["improvement_points"] == pytest.approx(7.6175, abs=1e-3)
    assert cohorts.retention_impact(learners, 0.8).first()["saved"] is None


def test_class_rule(spark):
    # Made-up status spellings: variants match, junk does not.
    df = _df(spark, [("\tDropout ",), ("graduate",), (" ENROLLED",), ("Drop out",), (None,)], "Status string")
    from cohortlens.functions.columns import outcome_class
    assert [r[0] for r in df.select(outcome_class("Status")).collect()] == ["Dropout", "Graduate", "Enrolled", None, None]


def test_profile_flags(spark):
    df = _df(spark, [(1, float("nan")), (2, None), (3, 1.0)], "learner_id long, x double")
    info = {r["column_name"]: r["non_null"] for r in profile.column_info(df).collect()}
    assert info == {"learner_id": 3, "x": 1}
    assert F is not None


def test_column_selection(spark):
    df = _df(spark, [(1, 2.0, "a", "Dropout")], "learner_id long, x double, t string, Status string")
    assert features.select_by_type(df, "numeric", exclude=("learner_id",)).columns == ["x"]
    assert features.select_by_type(df, "text").columns == ["t"]
    assert features.select_features(df, ["t", "missing", "x"], exclude=("Status",)).columns == ["t", "x"]


def test_value_counts_positions_many_values(spark):
    import random
    rnd = random.Random(3)
    # Made-up codes with many ties in their counts, spread over many prefixes.
    vals = [f"{rnd.choice('abcxyz')}{rnd.randint(0, 40)}" for _ in range(3000)]
    df = _df(spark, [(v,) for v in vals], "Status string")
    got = {r["value"]: (r["n"], r["position"]) for r in profile.value_counts(df).collect()}
    counts = {}
    for v in vals:
        counts[v] = counts.get(v, 0) + 1
    order = sorted(counts, key=lambda v: (-counts[v], v.encode()))
    assert got == {v: (counts[v], i + 1) for i, v in enumerate(order)}
