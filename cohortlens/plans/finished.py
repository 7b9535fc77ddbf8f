"""Tell future dropouts from future graduates, learning from finished learners only.

Learners who are still enrolled have no outcome yet.  They are left out of
training, and the best model then estimates how each of them will end.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import label_class, outcome_class
from ..operators import evaluation as E, models as M, sampling as S
from ..session import new_folder
from ..sources.tables import learners
from . import training as T

OPEN_CLASS = "Enrolled"

# The compared models: name, family and the parameters that differ from the family's own.
MODELS = {
    "random_forest": ("random_forest", {}),
    "gradient_boosting": ("gradient_boosting", {}),
    "logistic_regression": ("logistic_regression", {}),
    "svm_linear": ("svm", {"kernel": "linear"}),
    "svm_rbf": ("svm", {"kernel": "rbf"}),
    "svm_poly": ("svm", {"kernel": "poly", "degree": 3}),
}


def finished_split(spark: SparkSession, base: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the distinct learners who dropped out or graduated."""
    rows, split = new_folder(spark, "finished"), new_folder(spark, "finished-split")
    T.labelled_learners(learners(spark, base)).where(F.col("class") != OPEN_CLASS).write.parquet(rows)
    S.stratified_split(spark.read.parquet(rows), "class", 0.2, seed).write.parquet(split)
    kept = spark.read.parquet(split)
    return tuple(kept.where(F.col("split") == part).drop("split") for part in ("train", "test"))


def fit_and_judge(train: DataFrame, test: DataFrame, prep: M.Preparation, family: str, params: dict, seed: int = 42) -> M.FittedModel:
    """A fitted model with its accuracy, and ROC AUC of the dropout probability, on ``test``."""
    model = M.fit(train, family, params, seed=seed, prep=prep)
    pred = M.predict(model, test, keep=["label"]).persist()
    right = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("share")).first()
    auc = E.auc_binary(pred.select(F.lit(1).alias("run_id"), label_class(F.col("label")).alias("label_class"), "p_dropout")).first()
    pred.unpersist()
    model.metrics = {"test_accuracy": right["share"], "test_auc": auc["auc"] if auc else None}
    return model


def most_accurate(fitted: dict) -> str:
    """The name of the model with the highest test accuracy, the first of equals."""
    return max(fitted, key=lambda name: fitted[name].metrics["test_accuracy"] or 0.0)


def train_two_class_models(spark: SparkSession, base: str, models: dict = MODELS, seed: int = 42) -> DataFrame:
    """Fit, cross-validate and compare models on finished learners, and save the most accurate.

    Each fold has a preparation of its own, fitted on the other folds.  The
    fits are many small jobs, so those of all models share the cluster."""
    train, test = finished_split(spark, base, seed)
    path = new_folder(spark, "finished-folds")
    S.stratified_folds(train, "class", 5, seed).write.parquet(path)
    folded = spark.read.parquet(path)
    prep, preps = M.fit_preparation(train, T._features(train)), T.fold_preparations(folded)
    vectors = T.fold_vectors(folded, preps)
    with ThreadPoolExecutor(max_workers=2 * len(models)) as pool:
        fits = {name: pool.submit(fit_and_judge, train, test, prep, *setting, seed) for name, setting in models.items()}
        folds = {name: pool.submit(T.cv_scores, folded, family, params, seed=seed, preps=preps, vectors=vectors)
                 for name, (family, params) in models.items()}
    for kept in vectors.values():
        kept.unpersist()
    fitted = {name: fit.result() for name, fit in fits.items()}
    for name, model in fitted.items():
        mean, spread = T._pop_std([score for _, _, score in folds[name].result()])
        model.metrics |= {"cv_mean": mean, "cv_std": spread}
    best = most_accurate(fitted)
    M.save_package(spark, fitted[best], new_folder(spark, "finished-package"))
    n_train, n_test = train.count(), test.count()
    rows = [(name, *(m.metrics[k] for k in ("test_accuracy", "test_auc", "cv_mean", "cv_std")), n_train, n_test, name == best)
            for name, m in fitted.items()]
    return spark.createDataFrame(rows, "model string, test_accuracy double, test_auc double, cv_mean double, "
                                       "cv_std double, n_train bigint, n_test bigint, is_best boolean")


def finished_package(spark: SparkSession, base: str, models: dict = MODELS, seed: int = 42) -> str:
    """The path of a package with the model that :func:`train_two_class_models` finds best."""
    train, test = finished_split(spark, base, seed)
    prep = M.fit_preparation(train, T._features(train))
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        fits = {name: pool.submit(fit_and_judge, train, test, prep, *setting, seed) for name, setting in models.items()}
    fitted = {name: fit.result() for name, fit in fits.items()}
    return M.save_package(spark, fitted[most_accurate(fitted)], new_folder(spark, "finished-package"))


def score_enrolled_learners(spark: SparkSession, base: str, package: str | None = None) -> DataFrame:
    """How each distinct record of a learner still enrolled is likely to end; the scores are written.

    Without ``package``, the models are fitted and compared first."""
    model = M.load_package(spark, package or finished_package(spark, base))
    enrolled = learners(spark, base).where(outcome_class() == OPEN_CLASS).distinct()
    scored = M.predict(model, enrolled, keep=[P.ID]).select(
        P.ID, "p_dropout", "p_graduate", label_class(F.col("prediction")).alias("predicted"),
        E.risk_band_of(F.col("p_dropout"), edges=(0.30, 0.70)).alias("risk_band"))
    out = new_folder(spark, "scored-enrolled")
    scored.write.parquet(out)
    return spark.read.parquet(out)
