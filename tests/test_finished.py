"""Models of two classes: kernels by random features, one model for both classes, and scores of enrolled learners."""

import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import models as M
from cohortlens.plans import finished

QUICK = {"logistic_regression": ("logistic_regression", {}), "random_forest": ("random_forest", {"n_estimators": 10, "max_depth": 5})}


def test_random_products_approximate_the_polynomial_kernel(spark):
    rng = random.Random(5)
    rows = [(i, rng.random(), rng.random(), rng.random()) for i in range(12)]
    table = spark.createDataFrame(rows, "id int, f__a double, f__b double, f__c double")
    mapped = M._product_stage(["a", "b", "c"], 0.1, 3, 1000, seed=1).transform(table)
    maps = [[r[f"kernel_{j}"] for j in range(1000)] for r in mapped.orderBy("id").collect()]
    for i, x in enumerate(rows):
        for j, z in enumerate(rows[:i]):
            exact = (1 + 0.1 * sum(a * b for a, b in zip(x[1:], z[1:]))) ** 3
            assert sum(a * b for a, b in zip(maps[i], maps[j])) == pytest.approx(exact, rel=0.25)


def test_two_classes_share_one_model(spark):
    rng = random.Random(3)
    rows = [(i, rng.gauss(i % 2, 0.3), 2 * (i % 2), M.CLASSES[2 * (i % 2)]) for i in range(200)]
    table = spark.createDataFrame(rows, "learner_id long, x double, label int, class string")
    model = M.fit(table, "logistic_regression", columns=["x"])
    assert model.kind == "pair" and model.classes == ["Dropout", "Graduate"]
    found = M.predict(model, table, keep=["label"]).collect()
    assert all(r.p_enrolled == 0 and r.p_dropout + r.p_graduate == pytest.approx(1) for r in found)
    assert sum(r.label == r.prediction for r in found) > 180


def test_models_are_compared_on_finished_learners(spark, sf0001):
    got = finished.train_two_class_models(spark, sf0001, QUICK).collect()
    learners = spark.read.parquet(f"{sf0001}/learners.parquet").distinct()
    n = learners.where(F.col("Status").rlike(r"(?i)^\s*(dropout|graduate)\s*$")).count()
    assert [r.model for r in got] == list(QUICK) and sum(r.is_best for r in got) == 1
    assert max(got, key=lambda r: r.test_accuracy).is_best
    for r in got:
        assert r.n_test == -(-n // 5) and r.n_train == n - r.n_test
        assert 0.5 < r.test_auc <= 1 and 0.5 < r.cv_mean <= 1 and r.cv_std >= 0


def test_enrolled_learners_are_scored_each_by_itself(spark, sf0001, tmp_path):
    package = finished.finished_package(spark, sf0001, {"logistic_regression": ("logistic_regression", {})})
    key = lambda df: sorted(map(tuple, df.collect()))
    got = finished.score_enrolled_learners(spark, sf0001, package)
    enrolled = spark.read.parquet(f"{sf0001}/learners.parquet").distinct().where(F.col("Status").rlike(r"(?i)^\s*enrolled\s*$"))
    assert got.count() == enrolled.count()
    for r in got.collect():
        assert r.p_dropout + r.p_graduate == pytest.approx(1, abs=1e-6)
        assert r.predicted == ("Dropout" if r.p_dropout >= r.p_graduate else "Graduate")
        assert r.risk_band == ("low" if r.p_dropout < 0.3 else "medium" if r.p_dropout < 0.7 else "high")
    enrolled.where("learner_id % 3 = 0").write.parquet(f"{tmp_path}/learners.parquet")
    assert key(finished.score_enrolled_learners(spark, str(tmp_path), package)) == key(got.where("learner_id % 3 = 0"))
