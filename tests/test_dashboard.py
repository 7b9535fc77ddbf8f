import pytest

from cohortlens.plans import dashboard as D
from oracle import assert_same

CASES = [
    (D.risk_factor_table, D.RISK_FACTOR_TABLE_SQL),
    (D.cohort_dropout_rates, D.COHORT_DROPOUT_RATES_SQL),
    (D.kpi_panel, D.KPI_PANEL_SQL),
    (D.age_band_by_outcome, D.AGE_BAND_BY_OUTCOME_SQL),
    (D.mean_score_by_outcome, D.MEAN_SCORE_BY_OUTCOME_SQL),
    (D.outcome_kpis, D.OUTCOME_KPIS_SQL),
    (D.quantile_cohort, D.QUANTILE_COHORT_SQL),
    (D.outlier_rows, D.OUTLIER_ROWS_SQL),
    (D.grade_band_cut, D.GRADE_BAND_CUT_SQL),
    (D.grade_transition_crosstab, D.GRADE_TRANSITION_CROSSTAB_SQL),
    (D.scatter_points, D.SCATTER_POINTS_SQL),
    (D.learners_by_status, D.LEARNERS_BY_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)
