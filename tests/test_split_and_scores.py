"""Splits written once, and test rows or forms that are read once however many figures come from them."""

import datetime

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import models as M, sampling
from cohortlens.plans import training


def counted(spark, df, column):
    """``df`` with ``column`` passed through a function that counts the rows it sees."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf(df.schema[column].dataType)
    def same(value):
        seen.add(1)
        return value

    return df.withColumn(column, same.asNondeterministic()(column)), seen


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows; every tenth has no value.
    made = [(i, None if i % 10 == 0 else (i * 37 % 101) / 7 + i % 3, ["Dropout", "Enrolled", "Graduate"][i % 3], i % 3) for i in range(300)]
    return spark.createDataFrame(made, "learner_id long, x double, class string, label int")


def test_written_split_is_the_split_and_reads_its_rows_once(spark, rows, tmp_path):
    watched, seen = counted(spark, rows.repartition(3), "x")
    written = sampling.write_split(watched, f"{tmp_path}/split")
    expected = sampling.stratified_split(rows)
    assert written.columns == expected.columns
    assert sorted(written.collect(), key=lambda r: r.learner_id) == sorted(expected.collect(), key=lambda r: r.learner_id)
    assert seen.value == rows.count()


def test_test_rows_are_scored_once(spark, rows):
    model = M.fit(rows, "logistic_regression", columns=["x"])
    watched, seen = counted(spark, rows, "x")
    accuracy, auc = training._test_metrics(model, watched)
    assert seen.value == rows.count()
    assert 0 <= accuracy <= 1 and 0 <= auc <= 1
