"""Train, compare, tune and score outcome classifiers on the learner table.

The labelled, de-duplicated learner rows and their stratified split are
written once to the cluster's shared checkpoint folder and read back, which
cuts the lineage before the many iterative fits that follow.
"""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import CLASSES, EVENT_CLASS, label_class, numeric_columns
from ..operators import evaluation as E, features as FE, linear_models as L, models as M, preparation as PR, registry as R, sampling as S
from ..session import new_folder
from ..sources.tables import learners
from .sql_common import CLASS_OF_STATUS as CLS


def labelled_learners(df: DataFrame) -> DataFrame:
    """Distinct learner rows with a class, plus ``class`` and ``label``."""
    return FE.labelled(df.distinct())


def labelled_table(spark: SparkSession, base: str) -> DataFrame:
    """Distinct labelled learner rows, written once to the shared folder.

    De-duplicating all columns is a full shuffle; the split reads these rows
    several times, so they are materialised rather than recomputed."""
    path = new_folder(spark, "labelled")
    labelled_learners(learners(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def split_table(spark: SparkSession, base: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """The labelled learners with their ``split``, written to the shared folder."""
    return S.write_split(labelled_learners(learners(spark, base)), new_folder(spark, "split"), "class", test, seed)


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """80/20 train/test split of the labelled learners, stratified by class."""
    rows = labelled_table(spark, base)
    return S.stratified_split(rows, "class", 0.2, 42).select(P.ID, "class", "split")


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Five class-balanced folds of the training learners."""
    rows = labelled_table(spark, base)
    train = S.stratified_split(rows, "class", 0.2, 42).where(F.col("split") == "train").drop("split")
    return S.stratified_folds(train, "class", 5, 42).select(P.ID, "class", "fold")


def split_balance(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split and class, split sizes, class count and the CV metric it implies."""
    rows = labelled_table(spark, base)
    split = S.stratified_split(rows, "class", 0.2, 42)
    counts = split.groupBy("split", "class").agg(F.count(F.lit(1)).cast("long").alias("n"))
    sizes = counts.groupBy("split").agg(F.sum("n").cast("long").alias("split_size"))
    k = counts.agg(F.countDistinct("class").cast("int").alias("n_classes"))
    out = counts.join(sizes, "split").crossJoin(F.broadcast(k))
    return out.select("split", "class", "n", "split_size", "n_classes",
                      F.when(F.col("n_classes") > 2, "accuracy").otherwise("auc").alias("cv_metric"))


SPLIT_BALANCE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM learners),
c AS (SELECT {CLS.replace('Status', 'd.Status')} AS class, count(*) AS n_c FROM d WHERE {CLS.replace('Status', 'd.Status')} IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS T, sum(n_c) AS n FROM c),
q0 AS (SELECT c.class, c.n_c, floor(t.T * c.n_c / t.n) AS q, t.T * c.n_c / t.n - floor(t.T * c.n_c / t.n) AS frac, t.T
       FROM c, t),
q AS (SELECT class, n_c, q + CASE WHEN row_number() OVER (ORDER BY frac DESC, class) <= T - sum(q) OVER () THEN 1 ELSE 0 END
             AS quota FROM q0),
r AS (SELECT 'test' AS split, class, CAST(quota AS BIGINT) AS n FROM q
      UNION ALL SELECT 'train', class, CAST(n_c - quota AS BIGINT) FROM q)
SELECT split, class, n, CAST(sum(n) OVER (PARTITION BY split) AS BIGINT) AS split_size,
       CAST((SELECT count(*) FROM c) AS INT) AS n_classes,
       CASE WHEN (SELECT count(*) FROM c) > 2 THEN 'accuracy' ELSE 'auc' END AS cv_metric
FROM r WHERE n > 0
"""


def _features(df: DataFrame) -> list:
    return numeric_columns(df, exclude=(P.ID, "label"))


def _test_predictions(model: M.FittedModel, test: DataFrame) -> DataFrame:
    out = M.predict(model, test, keep=[P.ID, "label"])
    return out.select(P.ID, F.col("label").cast("int").alias("label"), "prediction", *M.PROB_NAMES)


def fit_family(spark: SparkSession, base: str, family: str, params=None) -> DataFrame:
    """Fit ``family`` on the training split; predictions for the test split."""
    split = split_table(spark, base)
    feats = _features(split.drop("split"))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = M.fit(train, family, params, columns=feats)
    return _test_predictions(model, test)


def fit_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Random forest (100 trees) fitted on the training learners, test predictions."""
    return fit_family(spark, base, "random_forest")


def fit_gradient_boosting(spark: SparkSession, base: str) -> DataFrame:
    """Gradient-boosted trees (100 stages, rate 0.1, depth 3), test predictions."""
    return fit_family(spark, base, "gradient_boosting")


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    """One-vs-rest logistic regression (C = 1, L2), test predictions."""
    return fit_family(spark, base, "logistic_regression")


def fit_svm(spark: SparkSession, base: str) -> DataFrame:
    """Linear SVM per class with calibrated probabilities, test predictions."""
    return fit_family(spark, base, "svm")


def _accuracy(pred: DataFrame) -> float:
    r = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    return float(r["a"]) if r["a"] is not None else None


def _two_class_auc(pred: DataFrame, labels: list) -> float | None:
    """ROC AUC of the later of two classes; None if a class has no rows."""
    positive = CLASSES[labels[-1]]
    named = pred.withColumn("run_id", F.lit(1)).withColumn("label_class", label_class(F.col("label")))
    found = E.auc_binary(named, positive).first()
    return found["auc"] if found else None


def fold_vectors(train: DataFrame, preps: dict) -> dict:
    """The prepared training rows of each fold, persisted for all trials of a search."""
    return {fold: M.training_vectors(train.where(F.col("fold") != fold), PipelineModel(stages=prep.stages())).persist()
            for fold, prep in preps.items()}


def fold_preparations(train: DataFrame, k: int = 5) -> dict:
    """Preparation of each fold, fitted on the other folds only.

    It depends on the rows, not on the model, so one set serves every trial
    and family of a search."""
    return PR.fit_fold_preparations(train, _features(train.drop("fold", "split")), range(k))


def _labels(train: DataFrame) -> list:
    return sorted(r["label"] for r in train.select("label").distinct().collect())


def linear_cv_scores(train: DataFrame, settings: list, labels: list, preps: dict) -> list:
    """Fold sizes and accuracies of several logistic regressions, all fitted in the same passes."""
    rows = L.fold_features(train, preps).persist()
    try:
        return L.cross_validated(rows, [{**M.DEFAULT_PARAMS["logistic_regression"], **s} for s in settings], labels)
    finally:
        rows.unpersist()


def cv_scores(train: DataFrame, family: str, params=None, k: int = 5, seed: int = 42, parallel: int = 5,
              preps: dict | None = None, vectors: dict | None = None):
    """Fold sizes and scores of ``family`` on ``train`` (with its ``fold`` column).

    The score is accuracy, or ROC AUC if ``train`` has no more than two classes.

    Each fold's preparation and model are fitted on the other folds only
    (``preps`` may hold those preparations already).  Folds are fitted
    concurrently; each fit is its own set of Spark jobs, but logistic
    regressions are fitted together."""
    feats = _features(train.drop("fold", "split"))
    labels = _labels(train)
    if family == "logistic_regression" and len(labels) > 2:
        return linear_cv_scores(train, [params or {}], labels, preps or fold_preparations(train, k))[0]

    def one(fold: int):
        fit_rows = train.where(F.col("fold") != fold)
        held = train.where(F.col("fold") == fold)
        model = M.fit(fit_rows, family, params, columns=feats, seed=seed, prep=(preps or {}).get(fold),
                      vectors=(vectors or {}).get(fold))
        pred = M.predict(model, held, keep=["label"])
        n = held.count()
        return fold, n, _accuracy(pred) if len(labels) > 2 else _two_class_auc(pred, labels)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return sorted(pool.map(one, range(k)))


def _folded_train(spark: SparkSession, base: str) -> DataFrame:
    split = split_table(spark, base)
    train = split.where(F.col("split") == "train").drop("split")
    folded = S.stratified_folds(train, "class", 5, 42)
    path = new_folder(spark, "folds")
    folded.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _pop_std(xs):
    xs = [x for x in xs if x is not None]
    if not xs:
        return None, None
    m = sum(xs) / len(xs)
    return m, (sum((x - m) ** 2 for x in xs) / len(xs)) ** 0.5


def cross_validate(spark: SparkSession, base: str, family: str = "logistic_regression") -> DataFrame:
    """Five-fold cross-validated accuracy of one family on the training learners."""
    folds = cv_scores(_folded_train(spark, base), family)
    mean, std = _pop_std([s for _, _, s in folds])
    rows = [(f, n, s, mean, std) for f, n, s in folds]
    return spark.createDataFrame(rows, "fold int, n bigint, score double, cv_mean double, cv_std double")


def tune_trials(train: DataFrame, family: str, trials: int = 20, seed: int = 42, preps: dict | None = None,
                vectors: dict | None = None):
    """Seeded search: the first half of the trials are random draws from the
    space, later ones redraw around the best so far.  A failing trial is
    recorded with a null score and never stops the search.  All trials are
    written with their fold scores to the shared folder.

    Logistic regressions are fitted in three groups, each in one go; trials of
    other families run one after another."""
    rnd = random.Random(f"{seed}:{family}")
    first, labels = (trials + 1) // 2, _labels(train)
    together = family == "logistic_regression" and len(labels) > 2
    later = trials - first
    groups = [first, later // 2, later - later // 2] if together else [first] + [1] * later
    preps = preps or fold_preparations(train)
    out, record = [], []
    for size in groups:
        scored = [o for o in out if o[2] is not None]
        group = [M.sample_params(family, rnd) for _ in range(size)]
        if scored:
            best = max(scored, key=lambda o: o[2])[1]
            group = [_near(family, best, rnd) for _ in group]
        for params, folds in zip(group, _group_scores(train, family, group, labels if together else None, preps, vectors)):
            score, t = _pop_std([s for _, _, s in folds])[0], len(out) + 1
            out.append((t, params, score))
            record.append((family, t, json.dumps(params, sort_keys=True), [s for _, _, s in folds], score))
    train.sparkSession.createDataFrame(
        record, "family string, trial int, params string, fold_scores array<double>, score double",
    ).write.parquet(new_folder(train.sparkSession, f"trials-{family}"))
    return out


def _group_scores(train: DataFrame, family: str, group: list, labels, preps: dict, vectors) -> list:
    """Fold scores of each trial of a group, none where it failed; with ``labels``, all are fitted together."""
    if labels and group:
        return linear_cv_scores(train, group, labels, preps)
    found = []
    for params in group:
        try:
            found.append(cv_scores(train, family, params, preps=preps, vectors=vectors))
        except Exception:
            found.append([])
    return found


def _near(family: str, best: dict, rnd: random.Random) -> dict:
    """A draw from the space pulled halfway towards the best parameters."""
    fresh = M.sample_params(family, rnd)
    mixed = {}
    for key, v in best.items():
        f = fresh[key]
        if isinstance(v, float) and isinstance(f, float) and v > 0 and f > 0:
            mixed[key] = float((v * f) ** 0.5)
        elif isinstance(v, int) and isinstance(f, int) and not isinstance(v, bool):
            mixed[key] = int(round((v + f) / 2))
        else:
            mixed[key] = v if rnd.random() < 0.5 else f
    return mixed


def _trials_frame(spark, trials) -> DataFrame:
    scored = [s for _, _, s in trials if s is not None]
    best = max(scored) if scored else None
    best_trial = next((t for t, _, s in trials if s is not None and s == best), None)
    rows = [(t, json.dumps(p, sort_keys=True), s, t == best_trial) for t, p, s in trials]
    return spark.createDataFrame(rows, "trial int, params string, score double, is_best boolean")


def tune_hyperparameters(spark: SparkSession, base: str, family: str = "logistic_regression",
                         trials: int = 20, seed: int = 42) -> DataFrame:
    """Every trial of a seeded cross-validated search of one family, best marked.

    The best trial is refitted on all training rows and saved as a package."""
    train = _folded_train(spark, base)
    preps = fold_preparations(train)
    vectors = {} if family == "logistic_regression" else fold_vectors(train, preps)
    out = tune_trials(train, family, trials, seed, preps, vectors)
    for rows in vectors.values():
        rows.unpersist()
    frame = _trials_frame(spark, out)
    best = [p for t, p, s in out if s is not None]
    if best:
        scored = [(s, -t, p) for t, p, s in out if s is not None]
        params = max(scored)[2]
        model = M.fit(train.drop("fold"), family, params, columns=_features(train.drop("fold")), seed=seed)
        M.save_package(spark, model, new_folder(spark, f"tuned-{family}"))
    return frame


def _test_metrics(model: M.FittedModel, test: DataFrame):
    """Accuracy and weighted one-vs-rest AUC.  The rows are scored once and kept for both."""
    pred = M.predict(model, test, keep=["label"]).persist()
    try:
        named = pred.withColumn("run_id", F.lit(1)).withColumn("label_class", label_class(F.col("label")))
        return _accuracy(pred), E.auc_ovr(named).where(F.col("class") == "weighted").first()["auc"]
    finally:
        pred.unpersist()


def train_compare_default_models(spark: SparkSession, base: str,
                                 families=("random_forest", "gradient_boosting", "logistic_regression")) -> DataFrame:
    """Fit the default families, cross-validate them, compare on the test split
    and save the best (by test accuracy) as a model package."""
    split = split_table(spark, base)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    folded = S.stratified_folds(train, "class", 5, 42)
    path = new_folder(spark, "folds")
    folded.write.mode("errorifexists").parquet(path)
    folded = spark.read.parquet(path)
    feats = _features(train)
    n_train, n_test = train.count(), test.count()
    preps = fold_preparations(folded)
    full_prep = M.fit_preparation(train, feats)
    vectors = fold_vectors(folded, preps)

    def fit_one(fam: str):
        model = M.fit(train, fam, None, columns=feats, prep=full_prep)
        return model, *_test_metrics(model, test)

    # The fits are many small jobs, so those of all families share the cluster.
    with ThreadPoolExecutor(max_workers=2 * len(families)) as pool:
        fits = {fam: pool.submit(fit_one, fam) for fam in families}
        folds = {fam: pool.submit(cv_scores, folded, fam, preps=preps, vectors=vectors) for fam in families}
    for kept in vectors.values():
        kept.unpersist()
    rows, models = [], {}
    for fam in families:
        model, acc, auc = fits[fam].result()
        mean, std = _pop_std([s for _, _, s in folds[fam].result()])
        model.metrics = {"test_accuracy": acc, "test_auc": auc, "cv_mean": mean, "cv_std": std}
        models[fam] = model
        rows.append([fam, acc, auc, mean, std, n_train, n_test])
    best = max(range(len(rows)), key=lambda i: (rows[i][1] if rows[i][1] is not None else -1, -i))
    M.save_package(spark, models[rows[best][0]], new_folder(spark, "best-package"))
    out = [tuple(r) + (i == best,) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, "model string, test_accuracy double, test_auc double, cv_mean double, "
                                      "cv_std double, n_train bigint, n_test bigint, is_best boolean")


def tune_compare_models(spark: SparkSession, base: str, families=M.FAMILIES, trials: int = 20,
                        seed: int = 42) -> DataFrame:
    """Search each family, refit its best trial, compare on the test split and
    save the winner (by test AUC) as a model package."""
    split = split_table(spark, base)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    folded = S.stratified_folds(train, "class", 5, 42)
    path = new_folder(spark, "folds")
    folded.write.mode("errorifexists").parquet(path)
    folded = spark.read.parquet(path)
    feats = _features(train)
    preps = fold_preparations(folded)
    full_prep = M.fit_preparation(train, feats)
    rows, models = [], {}
    for fam in families:
        try:
            out = tune_trials(folded, fam, trials, seed, preps=preps)
            scored = [(s, -t, p) for t, p, s in out if s is not None]
            if not scored:
                raise RuntimeError("every trial failed")
            cv_best, _, params = max(scored)
            model = M.fit(train, fam, params, columns=feats, seed=seed, prep=full_prep)
            acc, auc = _test_metrics(model, test)
            models[fam] = model
            rows.append([fam, "ok", None, json.dumps(params, sort_keys=True), cv_best, acc, auc, len(out)])
        except Exception as exc:
            rows.append([fam, "failed", f"{type(exc).__name__}: {exc}", None, None, None, None, trials])
    ok = [i for i, r in enumerate(rows) if r[1] == "ok" and r[6] is not None]
    best = max(ok, key=lambda i: (rows[i][6], -i)) if ok else None
    if best is not None:
        M.save_package(spark, models[rows[best][0]], new_folder(spark, "tuned-best-package"))
    out = [tuple(r) + (i == best,) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, "family string, status string, error string, best_params string, "
                                      "cv_best double, test_accuracy double, test_auc double, trials_run int, "
                                      "is_best boolean")


def feature_importance(spark: SparkSession, base: str, family: str = "random_forest") -> DataFrame:
    """Impurity importance of the selected features of a fitted tree model."""
    split = split_table(spark, base)
    train = split.where(F.col("split") == "train").drop("split")
    model = M.fit(train, family, None, columns=_features(train))
    pairs = sorted(M.feature_importance(model), key=lambda x: (-x[1], x[0]))
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "feature string, importance double, position int")


def retrain_and_deploy(spark: SparkSession, registry: str, train: DataFrame, test: DataFrame, seed: int = 42) -> DataFrame:
    """Fit the deployed model's family anew on ``train`` and deploy it if it is more accurate on ``test``.

    If someone else deploys a package meanwhile, the new model is held against that one."""
    number, current = R.in_use(spark, registry)
    fresh = M.fit(train, current.family, current.params, columns=_features(train), seed=seed)
    accuracy, auc = _test_metrics(fresh, test)
    fresh.metrics = {"test_accuracy": accuracy, "test_auc": auc, "n_train": train.count()}
    while True:
        before, before_auc = _test_metrics(current, test)
        better = accuracy > before
        if not better or R.deploy(spark, registry, fresh, number):
            break
        number, current = R.in_use(spark, registry)
    n_test = test.count()
    rows = [("current", current.metrics.get("n_train"), n_test, before, before_auc, not better),
            ("retrained", fresh.metrics["n_train"], n_test, accuracy, auc, better)]
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, test_accuracy double, test_auc double, deployed boolean")


def known_by_stage(columns) -> dict:
    """The columns known at enrolment, after the first and after the second semester."""
    first = [c for c in columns if not c.startswith("Curricular_units_2nd_sem")]
    return {"enrolment": [c for c in first if not c.startswith("Curricular_units")], "first_semester": first, "second_semester": list(columns)}


def compare_detection_stages(spark: SparkSession, base: str, family: str = "gradient_boosting") -> DataFrame:
    """How well dropouts are told apart with what is known at each stage of a course.

    Every stage has a preparation and model of its own; all are judged on the same test learners."""
    split = split_table(spark, base)
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    n_test = test.count()

    def judge(stage: str, known: list):
        # A fit orders rows by all their columns, so later ones are left out before it.
        model = M.fit(train.select(P.ID, "class", "label", *known), family, columns=known)
        pred = M.predict(model, test, keep=["label"]).persist()
        event = F.col("label") == CLASSES.index(EVENT_CLASS)
        found = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                         F.avg(F.when(event, (F.col("prediction") == F.col("label")).cast("double"))).alias("recall")).first()
        auc = E.auc_binary(pred.select(F.lit(1).alias("run_id"), label_class(F.col("label")).alias("label_class"), "p_dropout")).first()
        pred.unpersist()
        return stage, len(known), n_test, found["accuracy"], auc["auc"] if auc else None, found["recall"]

    stages = known_by_stage(_features(train))
    with ThreadPoolExecutor(max_workers=len(stages)) as pool:
        rows = list(pool.map(judge, stages, stages.values()))
    return spark.createDataFrame(rows, "stage string, n_columns int, n_test bigint, test_accuracy double, auc_dropout double, recall_dropout double")
