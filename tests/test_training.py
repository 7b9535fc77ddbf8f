import pytest

from cohortlens.plans import training as T
from oracle import assert_same


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_split_balance_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(T.split_balance(spark, base), base, T.SPLIT_BALANCE_SQL)


def test_cross_validate_shape(spark, sf0001):
    rows = T.cross_validate(spark, sf0001).orderBy("fold").collect()
    assert [r["fold"] for r in rows] == [0, 1, 2, 3, 4]
    scores = [r["score"] for r in rows]
    assert all(0.0 <= s <= 1.0 for s in scores)
    assert rows[0]["cv_mean"] == pytest.approx(sum(scores) / 5)
    train = T.stratified_folds(spark, sf0001).count()
    assert sum(r["n"] for r in rows) == train
