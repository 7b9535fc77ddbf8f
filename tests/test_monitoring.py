import pytest

from cohortlens.operators import monitoring as M
from cohortlens.plans import monitoring as MP
from oracle import assert_same

CASES = [
    (MP.outlier_rows_by_column, MP.OUTLIER_ROWS_BY_COLUMN_SQL),
    (MP.score_drift_by_run, MP.SCORE_DRIFT_BY_RUN_SQL),
    (MP.dropout_monitoring_cube, MP.DROPOUT_MONITORING_CUBE_SQL),
    (MP.form_feature_drift, MP.FORM_FEATURE_DRIFT_SQL),
    (MP.early_warning_alerts, MP.EARLY_WARNING_ALERTS_SQL),
    (MP.refresh_learner_records, MP.REFRESH_LEARNER_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def test_refreshing_twice_changes_nothing(spark, sf0001):
    learners, forms = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("learners", "intake_forms"))
    once = M.refresh_learner_records(learners, forms)
    twice = M.refresh_learner_records(once, forms)
    assert once.exceptAll(twice).isEmpty() and once.count() == learners.count() == twice.count()


def test_drift_distance_of_half_overlapping_values(spark, sf0001):
    form, learner = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("intake_forms", "learners"))
    valid, record = M.FO.current_checked(form).where("valid").select(form.columns).first().asDict(), learner.first().asDict()
    forms = spark.createDataFrame([valid | {"form_id": i, "age": a} for i, a in ((1, 21), (2, 22))], form.schema)
    learners = spark.createDataFrame([record | {"Age_at_enrollment": a} for a in (22, 23)], learner.schema)
    found = M.form_feature_drift(forms, learners).where("feature = 'Age_at_enrollment'").first()
    assert (found.n_forms, found.form_mean, found.record_mean, found.distance) == (2, 21.5, 22.5, 0.5)


def test_risk_factors_of_an_alert(spark):
    runs = spark.createDataFrame([(1, "ok", "2026-01-01")], "run_id long, status string, trained_at string")
    scores = spark.createDataFrame([(1, i, 0.9) for i in range(4)], "run_id long, learner_id long, p_dropout double")
    programmes = spark.createDataFrame([], "course int, programme string")
    rows = [(0, 7, 5.0, 40, 1), (1, 7, 15.0, 20, 1), (2, 7, 15.0, 20, 0), (3, 7, 15.0, 20, 0), (4, 7, 15.0, 20, 0)]
    schema = "learner_id long, Course int, Curricular_units_1st_sem_grade double, Age_at_enrollment int, Debtor int"

    def factors(rows):
        found = M.early_warning_alerts(scores, runs, spark.createDataFrame(rows, schema), programmes)
        return {r.learner_id: r.factors for r in found.collect()}

    grades, debt, age = "Low 1st Semester Grades", "Students with Debt", "Older Students (>75th percentile)"
    assert factors(rows)[0] == [grades, debt, age]
    # Debt that everyone has tells learners apart no more.
    assert factors([(*r[:4], 1) for r in rows])[0] == [grades, age]


def test_predictions_are_held_against_outcomes_by_month(spark):
    scores = spark.createDataFrame([
        (1, "2024-01-05 10:00:00", "Dropout", 0.9), (2, "2024-01-31 23:59:59", "Graduate", 0.2),
        (3, "2024-01-09 00:00:00", "Graduate", 0.1), (4, "2024-01-09 00:00:00", "Dropout", 0.8), (None, "2024-02-01 00:00:00", "Dropout", 0.7),
    ], "learner_id long, at string, predicted string, p_dropout double").selectExpr("learner_id", "CAST(at AS timestamp) AS submitted_at", "predicted", "p_dropout")
    records = spark.createDataFrame([(1, " dropout"), (1, "Dropout"), (2, "Dropout"), (3, "GRADUATE"), (4, "Dropout"), (4, "Enrolled"), (None, "Dropout")], "learner_id long, Status string")
    got = {str(r.month): tuple(r)[1:] for r in M.monthly_agreement(M.with_outcomes(scores, records)).collect()}
    assert got["2024-01-01"] == pytest.approx((4, 3, 2 / 3, 0.4, 2 / 3, 0.5))
    assert got["2024-02-01"] == (1, 0, None, None, None, None)
