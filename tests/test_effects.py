import pytest
from pyspark.sql import functions as F

from cohortlens.operators import effects as X
from cohortlens.plans import effects as EP
from oracle import assert_same

CASES = [(EP.dropout_risk_profiles, EP.DROPOUT_RISK_PROFILES_SQL), (EP.financial_factor_effects, EP.FINANCIAL_FACTOR_EFFECTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def test_effect_among_comparable_rows(spark):
    # Group a: half of those with aid leave, all without; group b has no row without aid, so nothing to compare.
    rows = [("a", 1, "Dropout"), ("a", 1, "Graduate"), ("a", 0, "Dropout"), ("b", 1, "Dropout"), (None, None, "Dropout")]
    df = spark.createDataFrame(rows, "g string, aid int, class string")
    r = X.matched_effects(df, ["aid"], {"g": F.col("g")}).first()
    assert (r.n_with, r.n_without, r.n_matched, r.rate_with, r.rate_comparable, r.difference) == (3, 1, 2, 0.5, 1.0, -0.5)
    assert X.matched_effects(df.where("false"), ["aid"], {"g": F.col("g")}).isEmpty()


def test_profile_must_add_to_each_part(spark):
    # Only x and y together raise the risk beyond x alone; z adds nothing to x.
    rows = [(1, 1, 1, "Dropout")] * 4 + [(1, 0, 1, "Graduate")] * 4 + [(0, 1, 0, "Graduate")] * 4 + [(0, None, 0, "Graduate")] * 4
    df = spark.createDataFrame(rows, "x int, y int, z int, class string")
    found = {r.profile: (r.n, r.dropouts, r.lift) for r in X.risk_profiles(df, {c: F.col(c) for c in "xyz"}).collect()}
    assert found == {"x=1": (8, 4, 2.0), "z=1": (8, 4, 2.0), "y=1": (8, 4, 2.0), "x=1; y=1": (4, 4, 4.0), "y=1; z=1": (4, 4, 4.0)}
