import pytest
from pyspark.sql import functions as F

from cohortlens.operators import models as M, registry as R
from cohortlens.plans import training as T


@pytest.fixture(scope="module")
def parts(spark, sf0001):
    split = T.split_table(spark, sf0001)
    return [split.where(F.col("split") == p).drop("split") for p in ("train", "test")]


def test_only_one_of_two_writers_deploys(spark, parts, tmp_path):
    root = str(tmp_path / "models")
    assert R.deployed(spark, root) == (0, None)
    with pytest.raises(LookupError):
        R.in_use(spark, root)
    one, two = (M.fit(parts[0], "logistic_regression", {"C": c}, columns=T._features(parts[0])) for c in (1.0, 2.0))
    assert R.deploy(spark, root, one, 0) and not R.deploy(spark, root, two, 0)
    assert R.in_use(spark, root)[1].params["C"] == 1.0
    assert R.deploy(spark, root, two, 1)
    number, model = R.in_use(spark, root)
    assert number == 2 and model.params["C"] == 2.0
    # A writer was lost before it wrote its package's path.
    (tmp_path / "models" / "deployed" / f"{3:012d}").touch()
    assert R.deployed(spark, root)[0] == 3 and R.in_use(spark, root)[1].params["C"] == 2.0


def test_retrained_model_is_deployed_only_if_better(spark, parts, tmp_path):
    train, test = parts
    root = str(tmp_path / "models")
    # The first model has seen one feature only, so the new one is better; a third fit is equal and stays out.
    R.deploy(spark, root, M.fit(train, "logistic_regression", columns=["GDP"]), 0)
    for better in (True, False):
        rows = {r.model: r for r in T.retrain_and_deploy(spark, root, train, test).collect()}
        assert rows["retrained"].deployed is better and rows["current"].deployed is not better
        assert (rows["retrained"].test_accuracy > rows["current"].test_accuracy) is better
        deployed = rows["retrained" if better else "current"]
        assert T._test_metrics(R.in_use(spark, root)[1], test)[0] == deployed.test_accuracy
        assert deployed.n_train == train.count() and deployed.n_test == test.count()


def test_stages_know_only_their_columns(spark, sf0001):
    known = T.known_by_stage(T._features(T.labelled_table(spark, sf0001)))
    assert {s: len(c) for s, c in known.items()} == {"enrolment": 24, "first_semester": 30, "second_semester": 36}
    rows = {r.stage: r for r in T.compare_detection_stages(spark, sf0001, "logistic_regression").collect()}
    assert len(rows) == 3 and all(r.auc_dropout > 0.5 and 0 <= r.recall_dropout <= 1 for r in rows.values())
