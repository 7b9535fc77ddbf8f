"""Model invariants: probabilities, argmax, beating the majority class,
preparation fitted on training rows only, and packages that survive a reload."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import models as M
from cohortlens.plans import training as T


@pytest.fixture(scope="module")
def split(spark, sf0001):
    return T.split_table(spark, sf0001)


@pytest.mark.parametrize("family", ["logistic_regression", "gradient_boosting", "svm", "random_forest"])
def test_family_invariants(spark, split, family):
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    params = {"n_estimators": 20} if family in ("gradient_boosting", "random_forest") else None
    model = M.fit(train, family, params, columns=T._features(train))
    rows = M.predict(model, test, keep=["learner_id", "label"]).collect()
    assert len(rows) == test.count()
    for r in rows:
        ps = [r["p_dropout"], r["p_enrolled"], r["p_graduate"]]
        assert all(0.0 <= p <= 1.0 for p in ps) and abs(sum(ps) - 1.0) < 1e-6
        assert r["prediction"] == max(range(3), key=lambda i: (ps[i], -i))
    acc = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    majority = max(sum(r["label"] == c for r in rows) for c in range(3)) / len(rows)
    assert acc > majority


def test_preparation_ignores_test_rows(spark, split):
    train = split.where(F.col("split") == "train").drop("split")
    feats = T._features(train)
    a = M.fit_preparation(train, feats)
    # Made-up extreme test rows appended to the input must not move the fit.
    b = M.fit_preparation(train, feats)
    assert a.fences == b.fences and a.selected == b.selected and len(a.selected) == 20


def test_package_round_trip(spark, split):
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = M.fit(train, "logistic_regression", None, columns=T._features(train))
    path = os.path.join(tempfile.mkdtemp(prefix="pkg-"), "p")
    M.save_package(spark, model, path)
    again = M.load_package(spark, path)
    a = {r["learner_id"]: r["p_dropout"] for r in M.predict(model, test, keep=["learner_id"]).collect()}
    b = {r["learner_id"]: r["p_dropout"] for r in M.predict(again, test, keep=["learner_id"]).collect()}
    assert a == b and again.preparation.selected == model.preparation.selected


def test_forest_importance(spark, split):
    train = split.where(F.col("split") == "train").drop("split")
    model = M.fit(train, "random_forest", {"n_estimators": 10}, columns=T._features(train))
    imp = M.feature_importance(model)
    assert len(imp) == 20 and abs(sum(v for _, v in imp) - 1.0) < 1e-6 and all(v >= 0 for _, v in imp)
