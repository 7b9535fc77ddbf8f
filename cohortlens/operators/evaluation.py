"""Evaluate stored predictions: accuracy, AUC, ROC, confusion and reports.

Operators take a predictions table with one row per scored record:
``model`` key, the true class name, the predicted class name and one
probability column per class.  All metrics are aggregates over that table;
rank-based metrics (AUC, ROC) work on counts per distinct score and use
range-bucketed running totals, so no window ever spans a whole model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import CLASSES, EVENT_CLASS, explode_rows, outcome_class, round_half_even
from ..functions.ranking import totals_below, unit_bucket

PROB_COLS = {"Dropout": "p_dropout", "Enrolled": "p_enrolled", "Graduate": "p_graduate"}


def learner_labels(learners: DataFrame, id_col: str = P.ID, target: str = P.TARGET) -> DataFrame:
    """One label per learner: the only class among its rows.

    Rows without a class are ignored; learners with no class, or with several,
    get no label.  The aggregation combines copies map-side, so a learner repeated
    many times costs one row per map task."""
    return (
        learners.select(id_col, outcome_class(target).alias("c"))
        .groupBy(id_col)
        .agg(F.min("c").alias("_mn"), F.max("c").alias("_mx"))
        .where(F.col("_mn") == F.col("_mx"))
        .select(id_col, F.col("_mn").alias("label_class"))
    )


def labelled_scores(scores: DataFrame, learners: DataFrame, id_col: str = P.ID) -> DataFrame:
    """Scores joined to their learner's label (unlabelled learners left out)."""
    return scores.join(learner_labels(learners, id_col), id_col)


def accuracy(pred: DataFrame, model: str = "run_id", label: str = "label_class", predicted: str = "predicted"):
    """Share of rows whose prediction equals the label, per model."""
    return pred.groupBy(model).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(F.col(predicted) == F.col(label)).cast("long").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("n"))


def _score_counts(pred: DataFrame, model: str, label: str, positive: str, score_col: str) -> DataFrame:
    """Positive and negative rows per model and distinct score."""
    return (
        pred.where(F.col(score_col).isNotNull())
        .groupBy(model, F.col(score_col).alias("score"))
        .agg(F.count_if(F.col(label) == positive).alias("pos"), F.count_if(F.col(label) != positive).alias("neg"))
    )


def _auc_from(counts: DataFrame, model_keys) -> DataFrame:
    """AUC per ``model_keys`` from ``(keys, score, pos, neg)`` counts."""
    keys = list(model_keys)
    below = totals_below(counts, keys, "score", ["pos"], unit_bucket(F.col("score")))
    tot = below.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    j = below.join(tot, keys)
    # Positives strictly above a negative's score, plus half the tied positives.
    wins = F.col("neg") * (F.col("P") - F.col("pos_below") - F.col("pos") + 0.5 * F.col("pos"))
    per = j.groupBy(*keys).agg(
        F.max("P").cast("long").alias("n_pos"), F.max("N").cast("long").alias("n_neg"), F.sum(wins).alias("_w")
    )
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return per.select(*keys, "n_pos", "n_neg", F.when(ok, F.col("_w") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def auc_binary(pred: DataFrame, positive: str = EVENT_CLASS, model: str = "run_id", label: str = "label_class",
               score_col: str | None = None) -> DataFrame:
    """``(model, n_pos, n_neg, auc)`` of one class's probability."""
    score_col = score_col or PROB_COLS[positive]
    return _auc_from(_score_counts(pred, model, label, positive, score_col), [model])


def auc_ovr(pred: DataFrame, model: str = "run_id", label: str = "label_class", classes=CLASSES,
            prob_cols=PROB_COLS) -> DataFrame:
    """One-vs-rest AUC per class and the support-weighted mean (class 'weighted').

    Rows with any null probability are left out of every class."""
    ok = None
    for c in classes:
        cond = F.col(prob_cols[c]).isNotNull()
        ok = cond if ok is None else ok & cond
    rows = pred.where(ok).select(
        model, label, explode_rows(["class", "score"], [[F.lit(c), F.col(prob_cols[c])] for c in classes], "k")
    ).select(model, label, "k.class", "k.score")
    counts = rows.groupBy(model, "class", "score").agg(
        F.count_if(F.col(label) == F.col("class")).alias("pos"), F.count_if(F.col(label) != F.col("class")).alias("neg")
    )
    per = _auc_from(counts, [model, "class"]).select(model, "class", F.col("n_pos").alias("support"), "auc")
    use = (F.col("support") > 0) & F.col("auc").isNotNull()
    weighted = per.groupBy(model).agg(
        F.lit("weighted").alias("class"),
        F.sum(F.when(use, F.col("support"))).cast("long").alias("support"),
        (F.sum(F.when(use, F.col("support") * F.col("auc"))) / F.sum(F.when(use, F.col("support")))).alias("auc"),
    )
    return per.unionByName(weighted)


def roc_curve(pred: DataFrame, positive: str = EVENT_CLASS, model: str = "run_id", label: str = "label_class",
              score_col: str | None = None) -> DataFrame:
    """One ROC point per model and distinct score (rows with score >= t), plus
    a starting point with a null threshold at (0, 0)."""
    score_col = score_col or PROB_COLS[positive]
    counts = _score_counts(pred, model, label, positive, score_col)
    below = totals_below(counts, [model], "score", ["pos", "neg"], unit_bucket(F.col("score")))
    tot = counts.groupBy(model).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    j = below.join(tot, model)
    fpr = F.when(F.col("N") > 0, (F.col("N") - F.col("neg_below")) / F.col("N"))
    tpr = F.when(F.col("P") > 0, (F.col("P") - F.col("pos_below")) / F.col("P"))
    points = j.select(model, F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
    start = tot.select(model, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
                       F.lit(0.0).alias("tpr"))
    return points.unionByName(start)


def confusion(pred: DataFrame, model: str = "run_id", label: str = "label_class", predicted: str = "predicted",
              classes=CLASSES) -> DataFrame:
    """Actual by predicted counts per model, all K x K pairs, zeros included."""
    counts = pred.groupBy(model, F.col(label).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    models = pred.select(model).distinct()
    pairs = pred.sparkSession.createDataFrame([(a, b) for a in classes for b in classes], "actual string, predicted string")
    spine = models.crossJoin(F.broadcast(pairs))
    return spine.join(counts, [model, "actual", "predicted"], "left").select(
        model, "actual", "predicted", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")
    )


def classification_report(pred: DataFrame, model: str = "run_id", label: str = "label_class",
                          predicted: str = "predicted", classes=CLASSES, digits: int = 3) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    aggs = [F.count(F.lit(1)).alias("_all"), F.count_if(F.col(label) == F.col(predicted)).alias("_ok")]
    for i, c in enumerate(classes):
        aggs += [
            F.count_if((F.col(label) == c) & (F.col(predicted) == c)).alias(f"tp{i}"),
            F.count_if(F.col(predicted) == c).alias(f"pp{i}"),
            F.count_if(F.col(label) == c).alias(f"sp{i}"),
        ]
    per = pred.groupBy(model).agg(*aggs)

    def div(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    cols = []
    for i in range(len(classes)):
        p = div(F.col(f"tp{i}"), F.col(f"pp{i}"))
        r = div(F.col(f"tp{i}"), F.col(f"sp{i}"))
        cols += [p.alias(f"p{i}"), r.alias(f"r{i}"), div(2 * p * r, p + r).alias(f"f{i}")]
    per = per.select("*", *cols)
    k = float(len(classes))
    acc = div(F.col("_ok"), F.col("_all"))
    rows = [[F.lit(c), F.col(f"p{i}"), F.col(f"r{i}"), F.col(f"f{i}"), F.col(f"sp{i}").cast("long")]
            for i, c in enumerate(classes)]
    rows.append([F.lit("accuracy"), acc, acc, acc, F.col("_all").cast("long")])
    rows.append([F.lit("macro avg")] + [sum(F.col(f"{m}{i}") for i in range(len(classes))) / k for m in "prf"]
                + [F.col("_all").cast("long")])
    wsum = sum(F.col(f"sp{i}") for i in range(len(classes)))
    rows.append([F.lit("weighted avg")]
                + [div(sum(F.col(f"{m}{i}") * F.col(f"sp{i}") for i in range(len(classes))), wsum) for m in "prf"]
                + [F.col("_all").cast("long")])
    out = per.select(model, explode_rows(["row_label", "precision", "recall", "f1", "support"], rows)).select(
        model, "r.*"
    )
    return out.select(model, "row_label", *[round_half_even(F.col(c), digits).alias(c)
                                             for c in ("precision", "recall", "f1")], "support")


def cv_stats(runs: DataFrame, scores_col: str = "cv_scores") -> DataFrame:
    """Mean and population standard deviation of each run's fold scores (nulls ignored)."""
    s = F.filter(scores_col, lambda x: x.isNotNull())
    n = F.size(s)
    mean = F.aggregate(s, F.lit(0.0), lambda a, x: a + x) / n
    var = F.aggregate(s, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n
    has = F.col(scores_col).isNotNull() & (n > 0)
    return runs.select("*", F.when(has, mean).alias("cv_mean"), F.when(has, F.sqrt(var)).alias("cv_std"))


def leaderboard_raw(pred: DataFrame, runs: DataFrame) -> DataFrame:
    """Unrounded accuracy, weighted AUC and CV statistics per ok run."""
    ok_runs = cv_stats(runs.where(F.col("status") == "ok"))
    acc = accuracy(pred).select("run_id", "accuracy")
    w = auc_ovr(pred).where(F.col("class") == "weighted").select("run_id", "auc")
    return ok_runs.join(acc, "run_id", "left").join(w, "run_id", "left")


def leaderboard(pred: DataFrame, runs: DataFrame, digits: int = 4) -> DataFrame:
    raw = leaderboard_raw(pred, runs)
    return raw.select("run_id", "family", "mode", *[round_half_even(F.col(c), digits).alias(c)
                                                   for c in ("accuracy", "auc", "cv_mean", "cv_std")])


def model_summary(pred: DataFrame, runs: DataFrame, metric: str = "accuracy", digits: int = 4) -> DataFrame:
    """The best ok run by ``metric`` (ties: earliest trained, then smallest id)."""
    raw = leaderboard_raw(pred, runs)
    best = raw.orderBy(F.desc_nulls_last(metric), F.asc("trained_at"), F.asc("run_id")).limit(1)
    return best.select(
        "run_id", "family", "mode", *[round_half_even(F.col(c), digits).alias(c) for c in ("accuracy", "auc", "cv_mean")],
        F.size("feature_names").cast("int").alias("n_features"), F.size("class_names").cast("int").alias("n_classes"),
    )


def select_best(pred: DataFrame, runs: DataFrame, metric: str = "accuracy") -> DataFrame:
    """The ok run with the largest ``metric`` value; ties go to the earliest listed run."""
    raw = leaderboard_raw(pred, runs)
    best = raw.orderBy(F.desc_nulls_last(metric), F.asc("trained_at"), F.asc("run_id")).limit(1)
    return best.select("run_id", "family", "mode", F.lit(metric).alias("metric"), F.col(metric).alias("value"))


def risk_band_of(p, edges=P.RISK_BAND_EDGES, names=P.RISK_BAND_NAMES):
    """Left-closed band of an event probability."""
    expr = F.when(p < edges[0], F.lit(names[0]))
    for e, n in zip(edges[1:], names[1:-1]):
        expr = expr.when(p < e, F.lit(n))
    return F.when(p.isNotNull(), expr.otherwise(F.lit(names[-1])))


def risk_tier_of(predicted):
    """``(tier, plan)`` columns from the predicted class."""
    tier = plan = None
    for cls, t, a in P.RISK_TIERS:
        tier = F.when(predicted == cls, F.lit(t)) if tier is None else tier.when(predicted == cls, F.lit(t))
        plan = F.when(predicted == cls, F.lit(a)) if plan is None else plan.when(predicted == cls, F.lit(a))
    return tier.otherwise(F.lit(P.DEFAULT_TIER[0])), plan.otherwise(F.lit(P.DEFAULT_TIER[1]))


def calibration_by_band(pred: DataFrame, model: str = "run_id", label: str = "label_class") -> DataFrame:
    """Mean predicted event probability against the observed event rate per band."""
    p = F.col(PROB_COLS[EVENT_CLASS])
    rows = pred.where(p.isNotNull()).select(model, risk_band_of(p).alias("band"), p.alias("p"),
                                            (F.col(label) == EVENT_CLASS).cast("double").alias("y"))
    agg = rows.groupBy(model, "band").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("p").alias("mean_p_dropout"), F.avg("y").alias("observed_rate")
    )
    return agg.withColumn("gap", F.col("mean_p_dropout") - F.col("observed_rate"))


def probability_breakdown(scores: DataFrame, classes=CLASSES, prob_cols=PROB_COLS) -> DataFrame:
    """One row per score row and class, most probable first (ties by class order)."""
    ok = None
    for c in classes:
        cond = F.col(prob_cols[c]).isNotNull()
        ok = cond if ok is None else ok & cond
    items = F.array(*[F.struct((-F.col(prob_cols[c])).alias("neg"), F.lit(i).alias("i"), F.lit(c).alias("class"),
                               F.col(prob_cols[c]).alias("probability")) for i, c in enumerate(classes)])
    return scores.where(ok).select(
        "run_id", "learner_id", F.posexplode(F.array_sort(items)).alias("pos", "it"),
        F.col(prob_cols[EVENT_CLASS]).alias("event_probability"),
    ).select("run_id", "learner_id", "it.class", "it.probability", (F.col("pos") + 1).cast("int").alias("position"),
             "event_probability")


def run_agreement(scores: DataFrame, high: float = P.RISK_MARKER) -> DataFrame:
    """Agreement of every pair of runs on the learners both scored.

    Runs are pivoted into columns per learner (one shuffle on learner id),
    then one aggregate counts each pair: no learner's runs are expanded into
    pairs of rows."""
    runs = sorted(r[0] for r in scores.select("run_id").distinct().collect())
    wide = scores.groupBy("learner_id").pivot("run_id", runs).agg(
        F.first("predicted").alias("pred"), F.first(PROB_COLS[EVENT_CLASS]).alias("p"),
        F.count(F.lit(1)).alias("n"),
    )
    aggs, rows = [], []
    for i, a in enumerate(runs):
        for b in runs[i + 1:]:
            both = (F.col(f"{a}_n") > 0) & (F.col(f"{b}_n") > 0)
            aggs += [
                F.count_if(both).alias(f"c_{a}_{b}"),
                F.count_if(both & (F.col(f"{a}_pred") == F.col(f"{b}_pred"))).alias(f"g_{a}_{b}"),
                F.count_if(both & (F.col(f"{a}_p") >= high) & (F.col(f"{b}_p") >= high)).alias(f"h_{a}_{b}"),
            ]
            rows.append([F.lit(a).cast("long"), F.lit(b).cast("long"), F.col(f"c_{a}_{b}").cast("long"),
                         F.col(f"g_{a}_{b}").cast("long"), F.col(f"h_{a}_{b}").cast("long")])
    if not rows:
        return scores.sparkSession.createDataFrame(
            [], "run_a bigint, run_b bigint, n_common bigint, n_agree bigint, agreement double, both_high bigint")
    out = wide.agg(*aggs).select(explode_rows(["run_a", "run_b", "n_common", "n_agree", "both_high"], rows)).select("r.*")
    return out.where(F.col("n_common") > 0).select(
        "run_a", "run_b", "n_common", "n_agree", (F.col("n_agree") / F.col("n_common")).alias("agreement"), "both_high"
    )

