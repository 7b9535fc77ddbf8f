import pytest

from cohortlens.plans import analysis as A
from oracle import assert_same

CASES = [
    (A.grouped_stats_by_status, A.GROUPED_STATS_BY_STATUS_SQL),
    (A.column_quantiles, A.COLUMN_QUANTILES_SQL),
    (A.crosstab_counts, A.CROSSTAB_COUNTS_SQL),
    (A.crosstab_percent, A.CROSSTAB_PERCENT_SQL),
    (A.histogram, A.HISTOGRAM_SQL),
    (A.grouped_histogram, A.GROUPED_HISTOGRAM_SQL),
    (A.box_summary, A.BOX_SUMMARY_SQL),
    (A.density_by_class, A.DENSITY_BY_CLASS_SQL),
    (A.correlation_matrix, A.CORRELATION_MATRIX_SQL),
    (A.pair_correlation, A.PAIR_CORRELATION_SQL),
    (A.high_correlations, A.HIGH_CORRELATIONS_SQL),
    (A.anova_by_status, A.ANOVA_BY_STATUS_SQL),
    (A.chi_square_by_status, A.CHI_SQUARE_BY_STATUS_SQL),
    (A.outlier_summary, A.OUTLIER_SUMMARY_SQL),
    (A.capped_counts, A.CAPPED_COUNTS_SQL),
    (A.mutual_information_binned, A.MUTUAL_INFORMATION_BINNED_SQL),
    (A.top_informative_features, A.TOP_INFORMATIVE_FEATURES_SQL),
    (A.iqr_cap, A.IQR_CAP_SQL),
    (A.min_max_scale, A.MIN_MAX_SCALE_SQL),
    (A.encode_binary, A.ENCODE_BINARY_SQL),
    (A.encode_one_hot, A.ENCODE_ONE_HOT_SQL),
    (A.encode_target, A.ENCODE_TARGET_SQL),
    (A.select_k_best, A.SELECT_K_BEST_SQL),
    (A.preprocess_features, A.PREPROCESS_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)
