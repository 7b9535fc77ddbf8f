"""Bracketed quantiles against numpy, with ties, small groups and missing values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.functions import quantiles as Q

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(60_000).select(
        (F.when(F.col("id") < 3, "few").when(F.col("id") % 3 == 0, "a").otherwise("b")).alias("g"),
        F.when(F.rand(1) > 0.02, F.randn(2)).alias("smooth"), F.floor(F.rand(3) * 7).cast("int").alias("ties"),
        F.when(F.rand(4) < 0.9, F.lit(5.0)).otherwise(F.lit(float("nan"))).alias("same"), F.lit(None).cast("double").alias("none"),
    ).persist()


@pytest.mark.parametrize("keys", [[], ["g"]])
def test_quantiles_and_moments(table, keys):
    cols = ["smooth", "ties", "same", "none"]
    rows = table.toPandas()
    got = {(r.g if keys else None, r.column_name): r for r in Q.column_summary(table, cols, PROBS, keys).collect()}
    groups = rows.groupby("g") if keys else [(None, rows)]
    want = {(g, c): part[c].dropna().to_numpy(dtype=float) for g, part in groups for c in cols if part[c].notna().any()}
    assert got.keys() == want.keys()
    for key, v in want.items():
        r = got[key]
        assert r.n == len(v) and (r.min, r.max) == (v.min(), v.max())
        assert r.quantiles == pytest.approx(np.quantile(v, PROBS), rel=1e-12, abs=1e-12)
        assert (r.mean, r.ss) == pytest.approx((v.mean(), ((v - v.mean()) ** 2).sum()), rel=1e-9, abs=1e-9)


def test_few_values_are_sorted(table):
    about = Q._about(table, ["smooth"], [0.25, 0.5, 0.75], [])
    assert Q.bracketed(table, ["smooth"], about, [0.25, 0.5, 0.75], []).count() < 0.05 * 60_000


def test_empty_table(table):
    assert Q.column_summary(table.limit(0), ["smooth"], PROBS).count() == 0
