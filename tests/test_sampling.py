"""Stratified split and folds: exact quotas, disjoint, independent of partitioning."""

from pyspark.sql import functions as F

from cohortlens.operators.sampling import expected_test_counts, stratified_folds, stratified_split


def _rows(spark, n=1003):
    # Made-up classed rows with uneven class shares.
    rows = [(i, ["Dropout", "Enrolled", "Graduate"][(i * 7) % 10 % 3 if i % 5 else 2], float(i % 17)) for i in range(n)]
    return spark.createDataFrame(rows, "learner_id long, class string, x double")


def test_split_quotas_and_partitioning(spark):
    df = _rows(spark)
    counts = {r["class"]: r["count"] for r in df.groupBy("class").count().collect()}
    want = expected_test_counts(counts, 0.2)
    a = stratified_split(df, "class", 0.2, 42)
    got = {r["class"]: r["count"] for r in a.where(F.col("split") == "test").groupBy("class").count().collect()}
    assert got == want
    assert a.count() == df.count() and a.select("learner_id").distinct().count() == df.count()
    b = stratified_split(df.repartition(7), "class", 0.2, 42)
    def key(d):
        return sorted((r["learner_id"], r["split"]) for r in d.select("learner_id", "split").collect())

    assert key(a) == key(b)
    c = stratified_split(df, "class", 0.2, 7)
    assert key(a) != key(c)


def test_folds_balanced(spark):
    df = _rows(spark, 503)
    f = stratified_folds(df, "class", 5, 42)
    sizes = {}
    for r in f.groupBy("class", "fold").count().collect():
        sizes.setdefault(r["class"], []).append(r["count"])
    for cls, s in sizes.items():
        assert max(s) - min(s) <= 1 and len(s) == 5
    assert f.count() == 503
