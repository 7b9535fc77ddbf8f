import pytest

from cohortlens.plans import forms as FP
from oracle import assert_same

CASES = [
    (FP.latest_form_revisions, FP.LATEST_FORM_REVISIONS_SQL),
    (FP.validate_form_ranges, FP.VALIDATE_FORM_RANGES_SQL),
    (FP.align_form_features, FP.ALIGN_FORM_FEATURES_SQL),
    (FP.late_form_arrivals, FP.LATE_FORM_ARRIVALS_SQL),
    (FP.learner_form_activity, FP.LEARNER_FORM_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)
