import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import summaries as S


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_merged_deliveries_equal_one_pass(spark, request, tmp_path, which):
    rows = spark.read.parquet(f"{request.getfixturevalue(which)}/learners.parquet")
    cols = [c for c in rows.columns if c != "learner_id"]
    for d in (2, 0, 1):
        S.take_in(rows.where(F.pmod(F.xxhash64("learner_id"), F.lit(3)) == d), str(tmp_path), d, cols)
    found = {r.column_name: r for r in S.profile(spark, str(tmp_path)).collect()}
    table = rows.toPandas()
    assert set(found) == set(cols)
    for c in cols:
        r, v = found[c], table[c].dropna()
        assert (r.n_rows, r.n_missing) == (len(table), table[c].isna().sum())
        assert abs(r.n_distinct - v.nunique()) <= 0.05 * v.nunique()
        if c == "Status":
            assert (r.min, r.max, r["mean"], r.stddev, r.median) == (None,) * 5
            continue
        assert (r.min, r.max) == (v.min(), v.max())
        assert math.isclose(r["mean"], v.mean(), rel_tol=1e-9, abs_tol=1e-12) and math.isclose(r.stddev, v.std(), rel_tol=1e-9)
        assert (v < r.median).mean() <= 0.51 and (v > r.median).mean() <= 0.51


def test_delivery_sent_again_replaces_the_first(spark, tmp_path):
    send = lambda delivery, values: S.take_in(spark.createDataFrame([(v,) for v in values], "x double"), str(tmp_path), delivery, ["x"])
    send(0, [1.0, 2.0])
    send(1, [])
    send(2, [5.0, float("nan"), None])
    send(0, [-0.0, 0.0, 4.0])
    r = S.profile(spark, str(tmp_path)).first()
    assert (r.n_rows, r.n_missing, r.n_distinct, r.min, r.max, r["mean"], r.median) == (6, 2, 3, 0.0, 5.0, 2.25, 0.0)
    assert math.isclose(r.stddev, pd.Series([0, 0, 4, 5]).std())


def test_columns_without_values(spark, tmp_path):
    S.take_in(spark.createDataFrame([(None, None)], "x double, s string"), str(tmp_path), 0, ["x", "s"])
    for r in S.profile(spark, str(tmp_path)).collect():
        assert (r.n_rows, r.n_missing, r.n_distinct, r["mean"], r.stddev, r.median) == (1, 1, 0, None, None, None)
