"""Jobs that evaluate stored scoring runs and list learners at risk.

Scores come from ``model_scores``; the truth is the learner's outcome in
``learners``; run metadata is ``model_runs``.  The ``*_SQL`` constants state
the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalogue as C, cohorts, evaluation as E
from ..sources.tables import learners, model_runs, model_scores, programmes
from .sql_common import CLASS_OF_STATUS as CLS


def _pred(spark: SparkSession, base: str) -> DataFrame:
    return E.labelled_scores(model_scores(spark, base), learners(spark, base))


LABELS_CTE = f"""lab AS (
  SELECT learner_id, min(c) AS label_class FROM (SELECT learner_id, {CLS} AS c FROM learners)
  GROUP BY learner_id HAVING min(c) = max(c)
), pred AS (SELECT s.*, lab.label_class FROM model_scores s JOIN lab USING (learner_id))"""


def accuracy_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Share of correct predictions of each stored scoring run."""
    return E.accuracy(_pred(spark, base))


ACCURACY_BY_RUN_SQL = f"""
WITH {LABELS_CTE}
SELECT run_id, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE predicted = label_class) AS BIGINT) AS correct,
       count(*) FILTER (WHERE predicted = label_class) / count(*) AS accuracy
FROM pred GROUP BY run_id
"""


def auc_dropout_by_run(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC of each run's dropout probability."""
    return E.auc_binary(_pred(spark, base), "Dropout")


def _auc_sql(score: str, positive: str, keys: str = "run_id") -> str:
    return f"""
c AS (SELECT {keys}, {score} AS score, count(*) FILTER (WHERE label_class = '{positive}') AS pos,
             count(*) FILTER (WHERE label_class <> '{positive}') AS neg
      FROM pred WHERE {score} IS NOT NULL GROUP BY ALL),
w AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY {keys} ORDER BY score DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above FROM c),
a AS (SELECT {keys}, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
             sum(neg * (pos_above + 0.5 * pos)) AS wins FROM w GROUP BY ALL)"""


AUC_DROPOUT_BY_RUN_SQL = f"""
WITH {LABELS_CTE}, {_auc_sql('p_dropout', 'Dropout')}
SELECT run_id, n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc FROM a
"""


def auc_ovr_weighted(spark: SparkSession, base: str) -> DataFrame:
    """One-vs-rest AUC per class and their support-weighted mean, per run."""
    return E.auc_ovr(_pred(spark, base))


AUC_OVR_WEIGHTED_SQL = f"""
WITH {LABELS_CTE},
ok AS (SELECT * FROM pred WHERE p_dropout IS NOT NULL AND p_enrolled IS NOT NULL AND p_graduate IS NOT NULL),
l AS (SELECT run_id, label_class, 'Dropout' AS class, p_dropout AS score FROM ok
      UNION ALL SELECT run_id, label_class, 'Enrolled', p_enrolled FROM ok
      UNION ALL SELECT run_id, label_class, 'Graduate', p_graduate FROM ok),
c AS (SELECT run_id, class, score, count(*) FILTER (WHERE label_class = class) AS pos,
             count(*) FILTER (WHERE label_class <> class) AS neg FROM l GROUP BY ALL),
w AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY run_id, class ORDER BY score DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above FROM c),
a AS (SELECT run_id, class, CAST(sum(pos) AS BIGINT) AS support, sum(neg) AS n_neg,
             sum(neg * (pos_above + 0.5 * pos)) AS wins FROM w GROUP BY ALL),
per AS (SELECT run_id, class, support, CASE WHEN support > 0 AND n_neg > 0 THEN wins / (support * n_neg) END AS auc FROM a)
SELECT * FROM per
UNION ALL
SELECT run_id, 'weighted', CAST(sum(support) FILTER (WHERE support > 0 AND auc IS NOT NULL) AS BIGINT),
       sum(support * auc) FILTER (WHERE support > 0 AND auc IS NOT NULL)
       / sum(support) FILTER (WHERE support > 0 AND auc IS NOT NULL)
FROM per GROUP BY run_id
"""


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of each run's dropout probability, one per distinct threshold."""
    return E.roc_curve(_pred(spark, base), "Dropout")


ROC_CURVE_SQL = f"""
WITH {LABELS_CTE},
c AS (SELECT run_id, p_dropout AS score, count(*) FILTER (WHERE label_class = 'Dropout') AS pos,
             count(*) FILTER (WHERE label_class <> 'Dropout') AS neg FROM pred WHERE p_dropout IS NOT NULL GROUP BY ALL),
w AS (SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS fp,
             sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N FROM c)
SELECT run_id, score AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM w
UNION ALL SELECT DISTINCT run_id, NULL, 0.0, 0.0 FROM c
"""


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Actual by predicted class counts of each run."""
    return E.confusion(_pred(spark, base))


CONFUSION_MATRIX_SQL = f"""
WITH {LABELS_CTE},
k(c) AS (VALUES ('Dropout'), ('Enrolled'), ('Graduate')),
r AS (SELECT DISTINCT run_id FROM pred)
SELECT r.run_id, a.c AS actual, b.c AS predicted,
       CAST((SELECT count(*) FROM pred WHERE pred.run_id = r.run_id AND label_class = a.c AND pred.predicted = b.c)
            AS BIGINT) AS n
FROM r, k a, k b
"""


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and F1 per class with averages, for each run."""
    return E.classification_report(_pred(spark, base))


def _r3(x: str) -> str:
    return f"round_even(({x}) * 1000.0, 0) / 1000.0"


CLASSIFICATION_REPORT_SQL = f"""
WITH {LABELS_CTE},
k(c) AS (VALUES ('Dropout'), ('Enrolled'), ('Graduate')),
s AS (SELECT run_id, k.c, count(*) FILTER (WHERE label_class = k.c AND predicted = k.c) AS tp,
             count(*) FILTER (WHERE predicted = k.c) AS pp, count(*) FILTER (WHERE label_class = k.c) AS sp
      FROM pred, k GROUP BY run_id, k.c),
m AS (SELECT run_id, c, sp,
             CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS p, CASE WHEN sp > 0 THEN tp / sp ELSE 0.0 END AS r FROM s),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM m),
t AS (SELECT run_id, count(*) AS n_all, count(*) FILTER (WHERE predicted = label_class) / count(*) AS acc
      FROM pred GROUP BY run_id),
rows AS (
  SELECT run_id, c AS row_label, p, r, f1, sp AS support FROM f
  UNION ALL SELECT run_id, 'accuracy', acc, acc, acc, n_all FROM t
  UNION ALL SELECT f.run_id, 'macro avg', avg(p), avg(r), avg(f1), max(t.n_all) FROM f JOIN t USING (run_id) GROUP BY f.run_id
  UNION ALL SELECT f.run_id, 'weighted avg',
         CASE WHEN sum(sp) > 0 THEN sum(p * sp) / sum(sp) ELSE 0.0 END,
         CASE WHEN sum(sp) > 0 THEN sum(r * sp) / sum(sp) ELSE 0.0 END,
         CASE WHEN sum(sp) > 0 THEN sum(f1 * sp) / sum(sp) ELSE 0.0 END, max(t.n_all)
  FROM f JOIN t USING (run_id) GROUP BY f.run_id)
SELECT run_id, row_label, {_r3('p')} AS precision, {_r3('r')} AS recall, {_r3('f1')} AS f1,
       CAST(support AS BIGINT) AS support FROM rows
"""


def leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, weighted AUC and cross-validation figures of every ok run."""
    return E.leaderboard(_pred(spark, base), model_runs(spark, base))


def _r4(x: str) -> str:
    return f"round_even(({x}) * 10000.0, 0) / 10000.0"


_LEADER_CTE = f"""
acc AS (SELECT run_id, count(*) FILTER (WHERE predicted = label_class) / count(*) AS accuracy FROM pred GROUP BY 1),
wauc AS ({AUC_OVR_WEIGHTED_SQL.replace('WITH ' + LABELS_CTE + ',', 'WITH ')}),
cv AS (SELECT run_id, (SELECT avg(x) FROM unnest(cv_scores) t(x)) AS cv_mean,
              (SELECT stddev_pop(x) FROM unnest(cv_scores) t(x)) AS cv_std FROM model_runs),
lb AS (SELECT r.run_id, r.family, r.mode, r.trained_at, r.feature_names, r.class_names, acc.accuracy,
              wauc.auc, cv.cv_mean, cv.cv_std
       FROM model_runs r LEFT JOIN acc USING (run_id) LEFT JOIN wauc ON wauc.run_id = r.run_id AND wauc.class = 'weighted'
       LEFT JOIN cv ON cv.run_id = r.run_id WHERE r.status = 'ok')"""

LEADERBOARD_SQL = f"""
WITH {LABELS_CTE}, {_LEADER_CTE}
SELECT run_id, family, mode, {_r4('accuracy')} AS accuracy, {_r4('auc')} AS auc, {_r4('cv_mean')} AS cv_mean,
       {_r4('cv_std')} AS cv_std FROM lb
"""


def model_summary(spark: SparkSession, base: str) -> DataFrame:
    """The best stored run by accuracy with its figures and sizes."""
    return E.model_summary(_pred(spark, base), model_runs(spark, base), "accuracy")


MODEL_SUMMARY_SQL = f"""
WITH {LABELS_CTE}, {_LEADER_CTE}
SELECT run_id, family, mode, {_r4('accuracy')} AS accuracy, {_r4('auc')} AS auc, {_r4('cv_mean')} AS cv_mean,
       CAST(len(feature_names) AS INT) AS n_features, CAST(len(class_names) AS INT) AS n_classes
FROM lb ORDER BY accuracy DESC NULLS LAST, trained_at, run_id LIMIT 1
"""


def select_best_run(spark: SparkSession, base: str) -> DataFrame:
    """The ok run with the best test accuracy."""
    return E.select_best(_pred(spark, base), model_runs(spark, base), "accuracy")


SELECT_BEST_RUN_SQL = f"""
WITH {LABELS_CTE}, {_LEADER_CTE}
SELECT run_id, family, mode, 'accuracy' AS metric, accuracy AS value
FROM lb ORDER BY accuracy DESC NULLS LAST, trained_at, run_id LIMIT 1
"""


def retention_impact(spark: SparkSession, base: str) -> DataFrame:
    """Dropouts the best stored model could help retain, if its accuracy passes 0.8."""
    board = E.leaderboard(_pred(spark, base), model_runs(spark, base))
    best = board.agg(F.max("accuracy").alias("accuracy"))
    return cohorts.retention_impact(learners(spark, base), best)


RETENTION_IMPACT_SQL = f"""
WITH {LABELS_CTE}, {_LEADER_CTE},
b AS (SELECT max({_r4('accuracy')}) AS accuracy FROM lb),
d AS (SELECT count(*) FILTER (WHERE lower(regexp_replace(Status, '^\\s+|\\s+$', '', 'g')) = 'dropout') AS dropouts,
             count(*) AS total FROM learners)
SELECT CAST(dropouts AS BIGINT) AS dropouts, CAST(total AS BIGINT) AS total, accuracy,
       CASE WHEN accuracy > 0.8 THEN CAST(floor(dropouts * accuracy * 0.5) AS BIGINT) END AS saved,
       CASE WHEN accuracy > 0.8 AND total > 0 THEN floor(dropouts * accuracy * 0.5) / total * 100.0 END
         AS improvement_points
FROM d, b
"""


def calibration_by_band(spark: SparkSession, base: str) -> DataFrame:
    """Predicted against observed dropout rate per risk band, per run."""
    return E.calibration_by_band(_pred(spark, base))


CALIBRATION_BY_BAND_SQL = f"""
WITH {LABELS_CTE},
b AS (SELECT run_id, CASE WHEN p_dropout < 0.3 THEN 'low' WHEN p_dropout < 0.7 THEN 'medium' ELSE 'high' END AS band,
             p_dropout, CASE WHEN label_class = 'Dropout' THEN 1.0 ELSE 0.0 END AS y FROM pred WHERE p_dropout IS NOT NULL)
SELECT run_id, band, CAST(count(*) AS BIGINT) AS n, avg(p_dropout) AS mean_p_dropout, avg(y) AS observed_rate,
       avg(p_dropout) - avg(y) AS gap FROM b GROUP BY run_id, band
"""


def run_agreement(spark: SparkSession, base: str) -> DataFrame:
    """How often each pair of stored runs predicts the same class for a learner."""
    return E.run_agreement(model_scores(spark, base))


RUN_AGREEMENT_SQL = """
SELECT a.run_id AS run_a, b.run_id AS run_b, CAST(count(*) AS BIGINT) AS n_common,
       CAST(count(*) FILTER (WHERE a.predicted = b.predicted) AS BIGINT) AS n_agree,
       count(*) FILTER (WHERE a.predicted = b.predicted) / count(*) AS agreement,
       CAST(count(*) FILTER (WHERE a.p_dropout >= 0.7 AND b.p_dropout >= 0.7) AS BIGINT) AS both_high
FROM model_scores a JOIN model_scores b ON a.learner_id = b.learner_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
"""


def probability_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Class probabilities of every stored score, most probable first."""
    return E.probability_breakdown(model_scores(spark, base))


PROBABILITY_BREAKDOWN_SQL = """
WITH s AS (SELECT * FROM model_scores WHERE p_dropout IS NOT NULL AND p_enrolled IS NOT NULL AND p_graduate IS NOT NULL),
l AS (SELECT run_id, learner_id, 'Dropout' AS class, 0 AS i, p_dropout AS probability, p_dropout AS ev FROM s
      UNION ALL SELECT run_id, learner_id, 'Enrolled', 1, p_enrolled, p_dropout FROM s
      UNION ALL SELECT run_id, learner_id, 'Graduate', 2, p_graduate, p_dropout FROM s)
SELECT run_id, learner_id, class, probability,
       CAST(row_number() OVER (PARTITION BY run_id, learner_id ORDER BY probability DESC, i) AS INT) AS position,
       ev AS event_probability FROM l
"""


def risk_tier(spark: SparkSession, base: str) -> DataFrame:
    """Risk tier and action plan of every stored score from its predicted class."""
    s = model_scores(spark, base)
    tier, plan = E.risk_tier_of(F.col("predicted"))
    return s.select("run_id", "learner_id", "predicted", tier.alias("risk_tier"), plan.alias("action_plan"))


RISK_TIER_SQL = """
SELECT run_id, learner_id, predicted,
       CASE predicted WHEN 'Dropout' THEN 'high' WHEN 'Enrolled' THEN 'moderate' ELSE 'low' END AS risk_tier,
       CASE predicted WHEN 'Dropout' THEN 'immediate' WHEN 'Enrolled' THEN 'preventive' ELSE 'maintenance' END
         AS action_plan
FROM model_scores
"""


def risk_band(spark: SparkSession, base: str) -> DataFrame:
    """Risk band and 70% marker of every stored score from its dropout probability."""
    s = model_scores(spark, base)
    p = F.col("p_dropout")
    return s.select("run_id", "learner_id", (p * 100.0).alias("risk_pct"), E.risk_band_of(p).alias("band"),
                    F.when(p.isNotNull(), p >= 0.70).alias("at_marker"))


RISK_BAND_SQL = """
SELECT run_id, learner_id, 100.0 * p_dropout AS risk_pct,
       CASE WHEN p_dropout IS NULL THEN NULL WHEN p_dropout < 0.3 THEN 'low' WHEN p_dropout < 0.7 THEN 'medium'
            ELSE 'high' END AS band,
       CASE WHEN p_dropout IS NULL THEN NULL ELSE p_dropout >= 0.7 END AS at_marker
FROM model_scores
"""


def dropout_rate_by_programme(spark: SparkSession, base: str) -> DataFrame:
    """Learner counts and dropout rate per programme code, orphan codes included."""
    return C.dropout_rate_by_programme(learners(spark, base), programmes(spark, base))


DROPOUT_RATE_BY_PROGRAMME_SQL = f"""
WITH t AS (SELECT Course AS course, {CLS} AS cls FROM learners),
a AS (SELECT course, count(*) AS n, count(cls) AS nl, count(*) FILTER (WHERE cls = 'Dropout') AS d FROM t GROUP BY course)
SELECT a.course, p.programme, p.faculty, CAST(n AS BIGINT) AS n, CAST(nl AS BIGINT) AS n_labelled,
       CAST(d AS BIGINT) AS dropouts, CASE WHEN nl > 0 THEN d / nl END AS dropout_rate, p.places
FROM a LEFT JOIN programmes p ON p.course = a.course
"""


def faculty_outcome_shares(spark: SparkSession, base: str) -> DataFrame:
    """Outcome shares per faculty and attendance mode."""
    return C.faculty_outcome_shares(learners(spark, base), programmes(spark, base))


FACULTY_OUTCOME_SHARES_SQL = f"""
WITH t AS (SELECT p.faculty, p.attendance, {CLS} AS class FROM learners l JOIN programmes p ON p.course = l.Course),
k AS (SELECT * FROM t WHERE class IS NOT NULL),
fa AS (SELECT DISTINCT faculty, attendance FROM k),
c(class) AS (VALUES ('Dropout'), ('Enrolled'), ('Graduate')),
g AS (SELECT fa.faculty, fa.attendance, c.class,
             (SELECT count(*) FROM k WHERE k.faculty = fa.faculty AND k.attendance = fa.attendance AND k.class = c.class) AS n
      FROM fa, c)
SELECT faculty, attendance, class, CAST(n AS BIGINT) AS n,
       100.0 * n / sum(n) OVER (PARTITION BY faculty, attendance) AS percent FROM g
"""


def orphan_course_records(spark: SparkSession, base: str) -> DataFrame:
    """Learner records whose programme code is missing from the catalogue."""
    return C.orphan_course_records(learners(spark, base), programmes(spark, base))


ORPHAN_COURSE_RECORDS_SQL = """
SELECT learner_id, Course, Status FROM learners
WHERE Course IS NOT NULL AND Course NOT IN (SELECT course FROM programmes)
"""


def accuracy_by_programme(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of each stored run within each programme."""
    return C.accuracy_by_programme(model_scores(spark, base), learners(spark, base), programmes(spark, base))


ACCURACY_BY_PROGRAMME_SQL = f"""
WITH {LABELS_CTE},
lc AS (SELECT learner_id, min(Course) AS course FROM learners GROUP BY learner_id),
j AS (SELECT pred.run_id, lc.course, pred.predicted, pred.label_class FROM pred JOIN lc USING (learner_id)),
a AS (SELECT run_id, course, count(*) AS n, count(*) FILTER (WHERE predicted = label_class) AS correct,
             count(*) FILTER (WHERE label_class = 'Dropout') AS d FROM j GROUP BY run_id, course)
SELECT a.run_id, a.course, p.programme, CAST(n AS BIGINT) AS n, CAST(correct AS BIGINT) AS correct,
       correct / n AS accuracy, d / n AS dropout_share
FROM a LEFT JOIN programmes p ON p.course = a.course
"""

def latest_ok_run(runs: DataFrame) -> DataFrame:
    """One row: the most recently trained run that finished ok."""
    return runs.where(F.col("status") == "ok").orderBy(F.desc("trained_at"), F.desc("run_id")).limit(1).select("run_id")


def at_risk_list(spark: SparkSession, base: str) -> DataFrame:
    """Learners the latest ok run rates at 70% dropout risk or more, with their programme."""
    run = latest_ok_run(model_runs(spark, base))
    return C.at_risk_list(model_scores(spark, base), learners(spark, base), programmes(spark, base), run)


AT_RISK_LIST_SQL = f"""
WITH lc AS (SELECT learner_id, min(Course) AS course FROM learners GROUP BY learner_id),
r AS (SELECT run_id FROM model_runs WHERE status = 'ok' ORDER BY trained_at DESC, run_id DESC LIMIT 1),
s AS (SELECT learner_id, p_dropout, predicted FROM model_scores WHERE run_id = (SELECT run_id FROM r) AND p_dropout >= 0.7)
SELECT s.learner_id, s.p_dropout, s.predicted, lc.course, p.programme,
       CAST(row_number() OVER (ORDER BY s.p_dropout DESC, s.learner_id) AS INT) AS position
FROM s LEFT JOIN lc USING (learner_id) LEFT JOIN programmes p ON p.course = lc.course
"""


def programme_risk_summary(spark: SparkSession, base: str) -> DataFrame:
    """Predicted against observed dropout per programme for the latest ok run."""
    run = latest_ok_run(model_runs(spark, base))
    return C.programme_risk_summary(model_scores(spark, base), learners(spark, base), programmes(spark, base), run)


PROGRAMME_RISK_SUMMARY_SQL = f"""
WITH lab AS (
  SELECT learner_id, min(c) AS label_class FROM (SELECT learner_id, {CLS} AS c FROM learners)
  GROUP BY learner_id HAVING min(c) = max(c)),
lc AS (SELECT learner_id, min(Course) AS course FROM learners GROUP BY learner_id),
r AS (SELECT run_id FROM model_runs WHERE status = 'ok' ORDER BY trained_at DESC, run_id DESC LIMIT 1),
s AS (SELECT learner_id, p_dropout FROM model_scores WHERE run_id = (SELECT run_id FROM r) AND p_dropout IS NOT NULL),
j AS (SELECT s.p_dropout, lc.course, lab.label_class FROM s LEFT JOIN lc USING (learner_id) LEFT JOIN lab USING (learner_id)),
a AS (SELECT course, count(*) AS n_scored, avg(p_dropout) AS mean_p_dropout,
             avg(CASE WHEN p_dropout >= 0.7 THEN 1.0 ELSE 0.0 END) AS share_at_marker,
             count(label_class) AS n_labelled, count(*) FILTER (WHERE label_class = 'Dropout') AS d FROM j GROUP BY course)
SELECT a.course, p.programme, p.places, CAST(n_scored AS BIGINT) AS n_scored, mean_p_dropout, share_at_marker,
       CAST(n_labelled AS BIGINT) AS n_labelled, CASE WHEN n_labelled > 0 THEN d / n_labelled END AS observed_dropout_rate
FROM a LEFT JOIN programmes p ON p.course = a.course
"""
