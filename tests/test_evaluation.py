import pytest

from cohortlens.plans import evaluation as V
from oracle import assert_same

CASES = [
    (V.accuracy_by_run, V.ACCURACY_BY_RUN_SQL),
    (V.auc_dropout_by_run, V.AUC_DROPOUT_BY_RUN_SQL),
    (V.auc_ovr_weighted, V.AUC_OVR_WEIGHTED_SQL),
    (V.roc_curve, V.ROC_CURVE_SQL),
    (V.confusion_matrix, V.CONFUSION_MATRIX_SQL),
    (V.classification_report, V.CLASSIFICATION_REPORT_SQL),
    (V.leaderboard, V.LEADERBOARD_SQL),
    (V.model_summary, V.MODEL_SUMMARY_SQL),
    (V.select_best_run, V.SELECT_BEST_RUN_SQL),
    (V.retention_impact, V.RETENTION_IMPACT_SQL),
    (V.calibration_by_band, V.CALIBRATION_BY_BAND_SQL),
    (V.run_agreement, V.RUN_AGREEMENT_SQL),
    (V.probability_breakdown, V.PROBABILITY_BREAKDOWN_SQL),
    (V.risk_tier, V.RISK_TIER_SQL),
    (V.risk_band, V.RISK_BAND_SQL),
    (V.dropout_rate_by_programme, V.DROPOUT_RATE_BY_PROGRAMME_SQL),
    (V.faculty_outcome_shares, V.FACULTY_OUTCOME_SHARES_SQL),
    (V.orphan_course_records, V.ORPHAN_COURSE_RECORDS_SQL),
    (V.accuracy_by_programme, V.ACCURACY_BY_PROGRAMME_SQL),
    (V.at_risk_list, V.AT_RISK_LIST_SQL),
    (V.programme_risk_summary, V.PROGRAMME_RISK_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)
