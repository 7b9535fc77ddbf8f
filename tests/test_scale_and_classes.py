"""Counts of billions, columns without values, absent classes and repeatable fits on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import evaluation, models, profile, sampling
from cohortlens.plans import training
from cohortlens.streaming import forms as form_stream

BILLION = 10 ** 9


def test_quotas_of_billions(spark):
    counts = spark.createDataFrame([("Dropout", 18 * BILLION), ("Graduate", 7 * BILLION + 1)], "class string, n_c long")
    got = {r["class"]: r.quota for r in sampling.class_quotas(counts, 0.2).collect()}
    assert got == sampling.expected_test_counts({"Dropout": 18 * BILLION, "Graduate": 7 * BILLION + 1}, 0.2)


def test_auc_of_billions(spark):
    counts = spark.createDataFrame([(1, 0.2, BILLION, 5 * BILLION), (1, 0.9, 5 * BILLION, BILLION)], "run_id int, score double, pos long, neg long")
    assert evaluation._auc_from(counts, ["run_id"]).first()["auc"] == pytest.approx((5 * 5 + 0.5 * (5 + 5)) / 36)


def rows_of(spark, labels, n=240):
    rng = random.Random(2)
    rows = []
    for i in range(n):
        label = labels[i % len(labels)]
        rows.append((i, label + rng.gauss(0, 0.4), rng.random(), label, models.CLASSES[label], i % 5))
    return spark.createDataFrame(rows, "learner_id long, x double, y double, label int, class string, fold int")


SMALL = {"random_forest": {"n_estimators": 5, "max_depth": 4}, "gradient_boosting": {"n_estimators": 3}, "logistic_regression": {}, "svm": {}}


@pytest.mark.parametrize("family", SMALL)
def test_a_class_may_be_absent_and_partitions_do_not_matter(spark, family):
    for labels in ((0, 1), (0, 2)):
        table = rows_of(spark, labels)
        found = []
        for parts in (4, 7):
            model = models.fit(table.repartition(parts), family, SMALL[family], columns=["x", "y"])
            found.append(models.predict(model, table, keep=["learner_id", "label"]).orderBy("learner_id").collect())
        assert found[0] == found[1]
        assert sum(r.prediction == r.label for r in found[0]) > 0.8 * len(found[0])
        assert {r.prediction for r in found[0]} <= set(labels)


def test_two_classes_are_scored_by_roc_auc(spark, monkeypatch):
    monkeypatch.setattr(training, "_features", lambda df: ["x", "y"])
    folds = training.cv_scores(rows_of(spark, (0, 2)), "logistic_regression", k=2)
    assert all(0.95 < score <= 1 for _, _, score in folds)


def test_extreme_test_rows_do_not_change_the_preparation(spark):
    train = rows_of(spark, (0, 1, 2))
    extreme = train.limit(5).withColumn("x", F.lit(1e9))
    prep = models.fit_preparation(train, ["x", "y"])
    model = models.fit(train, "logistic_regression", columns=["x", "y"])
    models.predict(model, extreme).collect()
    assert model.preparation.ranges == prep.ranges and max(v for r in prep.ranges.values() for v in r) < 1e3


def test_form_table_may_be_a_folder_of_part_files(spark, sf0001, tmp_path):
    forms = spark.read.parquet(f"{sf0001}/intake_forms.parquet")
    forms.repartition(3).write.parquet(f"{tmp_path}/intake_forms.parquet")
    key = lambda df: sorted(map(tuple, df.select("form_id", "revision").collect()))
    assert key(form_stream.stream_latest_form_revisions(spark, str(tmp_path))) == key(form_stream.stream_latest_form_revisions(spark, sf0001))
