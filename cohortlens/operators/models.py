"""Outcome classifiers on Spark MLlib, with preparation fitted on training rows.

Preparation (Tukey capping, min-max scaling, top-k ANOVA selection, zero
fill) is fitted from a few aggregates of the training rows and saved as
``SQLTransformer`` stages with the fitted constants written into the SQL, so
a saved package reapplies exactly the same preparation when scoring.

Families:

* ``random_forest`` - deep trees that are grown and saved in parts.
* ``gradient_boosting`` - trees of all classes, grown together from histograms
  and saved with the metadata.
* ``logistic_regression`` - one binary model per class (one-vs-rest), all
  fitted in the same passes over the rows and saved as SQL.
* ``svm`` - one linear SVM per class on the prepared features, or on random
  Fourier features for an RBF kernel, or on random products for a polynomial
  one; each margin is calibrated into a probability by a logistic fit on
  held-out rows (Platt scaling).  All are fitted in the same passes.

Where only two classes have rows, the families that fit one model per class
fit a single one, and the other class has the rest of the probability.
"""

from __future__ import annotations

import json
import math
import random
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.columns import CLASSES
from ..session import new_folder
from .forests import bins_of, forest_shares, grow
from .linear_models import Problem, calibrated, fit_many, fold_features
from .preparation import Preparation, fit_preparation
from .trees import boost, boosted_shares

FAMILIES = ("random_forest", "gradient_boosting", "logistic_regression", "svm")

# Reference settings of each family when no parameters are given.
DEFAULT_PARAMS = {
    "random_forest": {"n_estimators": 100, "max_depth": None, "min_samples_leaf": 1, "max_features": "sqrt"},
    "gradient_boosting": {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3, "min_samples_leaf": 1},
    "logistic_regression": {"C": 1.0, "penalty": "l2"},
    "svm": {"C": 1.0, "kernel": "linear", "gamma": 0.1},
}

PROB_NAMES = ("p_dropout", "p_enrolled", "p_graduate")
FIT_ROWS, FIT_LEAST = 100_000, 4  # training rows in a partition, and least partitions; not the cluster's, as trees depend on them
MAX_TREE_DEPTH = 30  # levels of a tree without a limit of its own
KERNEL_FEATURES = 200  # random features that stand for a kernel


def _q(name: str) -> str:
    return f"`{name}`"


@dataclass
class FittedModel:
    """A fitted package: the pipeline plus what scoring needs to read it."""

    family: str
    params: dict
    preparation: Preparation
    pipeline: PipelineModel
    kind: str  # "multiclass" (one probability vector), "ovr" (one per class) or "pair" (one for the later of two classes)
    classes: list = field(default_factory=lambda: list(CLASSES))
    metrics: dict = field(default_factory=dict)
    seed: int = 42
    boosted: dict | None = None  # the trees of gradient boosting
    forest: dict | None = None  # a random forest: the folder of its trees, and what leads to them

    def metadata(self) -> dict:
        return {"family": self.family, "params": self.params, "kind": self.kind, "classes": self.classes,
                "preparation": self.preparation.to_json(), "metrics": self.metrics, "seed": self.seed, "boosted": self.boosted, "forest": self.forest,
                "selected_features": self.preparation.selected, "n_classes": len(self.classes)}


def _fourier_stage(selected, gamma: float, n_features: int, seed: int, prefix: str = "f__") -> SQLTransformer:
    """Random Fourier features ``sqrt(2/D) cos(w.x + b)`` with ``w ~ N(0, 2 gamma)``
    (Rahimi and Recht, 2007): an explicit map whose inner products
    approximate the RBF kernel, so a linear SVM on it scales like a linear one."""
    rng = random.Random(seed)
    scale = math.sqrt(2.0 * gamma)
    exprs = []
    for j in range(n_features):
        terms = " + ".join(f"{rng.gauss(0.0, 1.0) * scale!r} * {_q(prefix + c)}" for c in selected)
        b = rng.uniform(0.0, 2.0 * math.pi)
        exprs.append(f"{math.sqrt(2.0 / n_features)!r} * cos({terms} + {b!r}) AS `kernel_{j}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def _product_stage(selected, gamma: float, degree: int, n_features: int, seed: int, prefix: str = "f__") -> SQLTransformer:
    """Products of ``degree`` sums of the features and a constant under random signs
    (Kar and Karnick, 2012): an explicit map whose inner products approximate the
    polynomial kernel ``(gamma x.z + 1) ** degree`` with as many features at any degree."""
    rng = random.Random(seed)
    exprs = []
    for j in range(n_features):
        sums = []
        for _ in range(degree):
            signed = " ".join(f"{rng.choice('+-')} {_q(prefix + c)}" for c in selected)
            sums.append(f"({rng.choice((-1.0, 1.0))!r} + {math.sqrt(gamma)!r} * (0.0 {signed}))")
        exprs.append(f"{1.0 / math.sqrt(n_features)!r} * {' * '.join(sums)} AS `kernel_{j}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def _kernel_stages(params: dict, selected, seed: int) -> list:
    """Stages that map prepared features to those of the kernel; none for a linear one."""
    kernel, gamma = params.get("kernel", "linear"), float(params.get("gamma", 0.1))
    if kernel == "linear":
        return []
    if kernel == "rbf":
        mapped = _fourier_stage(selected, gamma, KERNEL_FEATURES, seed)
    elif kernel == "poly":
        mapped = _product_stage(selected, gamma, int(params.get("degree", 3)), KERNEL_FEATURES, seed)
    else:
        raise ValueError(f"unknown kernel {kernel!r}")
    return [mapped, VectorAssembler(inputCols=[f"kernel_{j}" for j in range(KERNEL_FEATURES)], outputCol="features")]


def fit(train: DataFrame, family: str, params: dict | None = None, columns=None, seed: int = 42,
        k_best: int = 20, prep: Preparation | None = None, vectors: DataFrame | None = None) -> FittedModel:
    """Fit preparation and a model of ``family`` on training rows.

    ``train`` has the raw feature columns, ``class`` and integer ``label``.
    A preparation already fitted on the same rows may be passed in (it does
    not depend on the model's parameters), and so may the rows that
    :func:`training_vectors` made with it.  Rows are placed and ordered by
    their own hash, so a fit depends on the rows and the seed alone.  A class
    without rows gets probability 0."""
    params = {**DEFAULT_PARAMS[family], **(params or {})}
    prep = prep or fit_preparation(train, columns, top=k_best)
    if family == "logistic_regression":
        return _fit_logistic(train, params, prep, seed, vectors)
    if family == "svm":
        return _fit_svm(train, params, prep, seed)
    if family == "gradient_boosting":
        return _fit_boosted(train, params, prep, seed, vectors)
    if family != "random_forest":
        raise ValueError(f"unknown family {family!r}")
    return _fit_forest(train, params, prep, seed, vectors)


def _fit_forest(train: DataFrame, params: dict, prep: Preparation, seed: int, vectors: DataFrame | None) -> FittedModel:
    """A random forest, with its trees in a folder of their own."""
    if vectors is None:
        rows = train.select(F.xxhash64(*train.columns).alias("_row"), "label", prep.features().alias("x0"))
    else:
        rows = vectors.select("_row", "label", vector_to_array("features").alias("x0"))
    n, tried = len(prep.selected), params.get("max_features", "sqrt")
    tried = {"sqrt": math.ceil(math.sqrt(n)), "log2": max(1, math.ceil(math.log2(n))), "all": n, None: n}[tried]
    depth = MAX_TREE_DEPTH if params.get("max_depth") is None else int(min(params["max_depth"], MAX_TREE_DEPTH))
    forest = grow(rows, new_folder(train.sparkSession, "forest"), int(params["n_estimators"]), depth, tried,
                  int(params.get("min_samples_leaf", 1)), seed)
    classes = [CLASSES[r["label"]] for r in rows.select("label").distinct().orderBy("label").collect()]
    return FittedModel("random_forest", params, prep, PipelineModel(stages=prep.stages()), "multiclass", classes, seed=seed, forest=forest)


def _prepared(train: DataFrame, prep: Preparation, vectors: DataFrame | None) -> DataFrame:
    """``label``, ``fold`` and the features ``x0`` of all rows."""
    if vectors is not None:
        return vectors.select("label", F.lit(-1).alias("fold"), vector_to_array("features").alias("x0"))
    return fold_features(train.withColumn("fold", F.lit(-1)), {0: prep})


def _fit_boosted(train: DataFrame, params: dict, prep: Preparation, seed: int, vectors: DataFrame | None) -> FittedModel:
    """Boosted trees of all classes that have rows."""
    trees = boost(_prepared(train, prep, vectors), int(params["n_estimators"]), float(params["learning_rate"]),
                  int(params["max_depth"]), int(params.get("min_samples_leaf", 1)))
    classes = [CLASSES[i] for i in trees["labels"]]
    return FittedModel("gradient_boosting", params, prep, PipelineModel(stages=prep.stages()), "multiclass", classes, seed=seed, boosted=trees)


def _fit_logistic(train: DataFrame, params: dict, prep: Preparation, seed: int, vectors: DataFrame | None) -> FittedModel:
    """One logistic regression per class, or one for the later of two classes."""
    rows = _prepared(train, prep, vectors)
    if vectors is None:
        rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = sorted(r["label"] for r in rows.select("label").distinct().collect())
        if not labels:
            raise ValueError("there are no rows to fit a model on")
        kind, present = ("pair", labels[1:]) if len(labels) == 2 else ("ovr", labels)
        weights = fit_many(rows, [Problem(0, y, float(params["C"]), params.get("penalty", "l2")) for y in present])
    finally:
        if vectors is None:
            rows.unpersist()
    if np.isnan(weights).any():
        raise RuntimeError("a logistic regression did not converge")
    stages = [*prep.stages(), _logistic_stage(prep.selected, dict(zip(present, weights)))]
    return FittedModel("logistic_regression", params, prep, PipelineModel(stages=stages), kind, [CLASSES[i] for i in labels], seed=seed)


def _fit_svm(train: DataFrame, params: dict, prep: Preparation, seed: int) -> FittedModel:
    """One SVM per class, or one for the later of two classes, calibrated on a fifth of the rows."""
    stages, columns = prep.stages(), [f"f__{c}" for c in prep.selected]
    held_out = F.pmod(F.xxhash64(F.xxhash64(*train.columns), F.lit(seed)), F.lit(5)) == 0
    keyed = train.withColumn("fold", F.when(held_out, 0).otherwise(1))
    kernel = _kernel_stages(params, prep.selected, seed)
    if kernel:
        stages, columns = stages[:-1] + kernel, [f"kernel_{j}" for j in range(KERNEL_FEATURES)]
        rows = PipelineModel(stages=stages).transform(keyed).select("label", "fold", vector_to_array("features").alias("x0"))
    else:
        rows = fold_features(keyed, {0: prep})
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = sorted(r["label"] for r in rows.where("fold = 1").select("label").distinct().collect())
        if not labels:
            raise ValueError("there are no rows to fit a model on")
        kind, present = ("pair", labels[1:]) if len(labels) == 2 else ("ovr", labels)
        weights = fit_many(rows, [Problem(0, y, float(params["C"]), loss="hinge") for y in present])
        if len(labels) > 1:
            weights = calibrated(rows, 0, present, weights)
    finally:
        rows.unpersist()
    if np.isnan(weights).any():
        raise RuntimeError("an SVM did not converge")
    stages.append(_logistic_stage(columns, dict(zip(present, weights)), prefix=""))
    return FittedModel("svm", params, prep, PipelineModel(stages=stages), kind, [CLASSES[i] for i in labels], seed=seed)


def _logistic_stage(selected, weights: dict, prefix: str = "f__") -> SQLTransformer:
    """Probability ``prob_<label>`` of each label from its coefficients, intercept last."""
    exprs = []
    for label, w in weights.items():
        # Ten digits: the order in which partitions are summed shows only beyond them.
        *slopes, intercept = [float(f"{v:.10g}") for v in w]
        if math.isinf(intercept):  # all rows have the label, or none
            exprs.append(f"CAST({float(intercept > 0)!r} AS DOUBLE) AS prob_{label}")
        else:
            terms = "".join(f" + CAST({v!r} AS DOUBLE) * {_q(prefix + c)}" for v, c in zip(slopes, selected))
            exprs.append(f"1.0D / (1.0D + exp(-(CAST({intercept!r} AS DOUBLE){terms}))) AS prob_{label}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def training_vectors(train: DataFrame, prep_model: PipelineModel) -> DataFrame:
    """Prepared rows for fitting, in a placement and order that only the rows decide."""
    keyed = train.withColumn("_row", F.xxhash64(*train.columns))
    parts = max(FIT_LEAST, -(-train.count() // FIT_ROWS))
    return (prep_model.transform(keyed).select("_row", "features", "label")
            .repartition(parts, "_row").sortWithinPartitions("_row"))


def _positive(scored: DataFrame, label: int) -> Column:
    """Probability of a label, from MLlib's pair of probabilities or a plain column."""
    prob = F.col(f"prob_{label}")
    return prob if scored.schema[f"prob_{label}"].dataType == DoubleType() else F.element_at(vector_to_array(prob), 2)


def predict(model: FittedModel, df: DataFrame, keep=()) -> DataFrame:
    """Class probabilities (``p_dropout``, ``p_enrolled``, ``p_graduate``) and
    the predicted label (the most probable class, ties to the lower index)."""
    out = model.pipeline.transform(df)
    k = len(CLASSES)
    if model.boosted:
        out = out.withColumn("prob_all", boosted_shares(vector_to_array("features"), model.boosted, k))
    if model.forest:
        out = forest_shares(out.select(*keep, bins_of(vector_to_array("features"), model.forest).alias("_bins")), model.forest)
    if model.kind == "multiclass":
        raw = [F.coalesce(F.get("prob_all", F.lit(i)), F.lit(0.0)) for i in range(k)]
    elif model.kind == "pair":
        later = _positive(out, CLASSES.index(model.classes[1]))
        share = dict(zip(model.classes, (1.0 - later, later)))
        raw = [share.get(c, F.lit(0.0)) for c in CLASSES]
    else:
        raw = [_positive(out, i) if f"prob_{i}" in out.columns else F.lit(0.0) for i in range(k)]
    total = sum(raw[1:], raw[0])
    probs = [F.when(total > 0, r / total).otherwise(F.lit(1.0 / k)) for r in raw]
    out = out.select(*keep, *[p.alias(n) for p, n in zip(probs, PROB_NAMES)])
    best = F.when((F.col(PROB_NAMES[0]) >= F.col(PROB_NAMES[1])) & (F.col(PROB_NAMES[0]) >= F.col(PROB_NAMES[2])), 0) \
        .when(F.col(PROB_NAMES[1]) >= F.col(PROB_NAMES[2]), 1).otherwise(2)
    return out.withColumn("prediction", best.cast("int"))


def save_package(spark, model: FittedModel, path: str) -> str:
    """Write the pipeline and a JSON metadata file below ``path``, which must
    not exist yet (a package is never written over another)."""
    model.pipeline.write().save(f"{path}/pipeline")
    if model.forest:
        spark.read.parquet(model.forest["folder"]).write.parquet(f"{path}/trees")
    meta = json.dumps(model.metadata(), default=str)
    spark.createDataFrame([(meta,)], "metadata string").coalesce(1).write.mode("errorifexists").json(f"{path}/metadata")
    return path


def load_package(spark, path: str) -> FittedModel:
    """Load a package written by :func:`save_package`."""
    meta = json.loads(spark.read.json(f"{path}/metadata").first()["metadata"])
    prep = Preparation(**meta["preparation"])
    prep.fences = {c: tuple(v) for c, v in prep.fences.items()}
    prep.ranges = {c: tuple(v) for c, v in prep.ranges.items()}
    pipeline = PipelineModel.load(f"{path}/pipeline")
    forest = {**meta["forest"], "folder": f"{path}/trees"} if meta.get("forest") else None
    return FittedModel(meta["family"], meta["params"], prep, pipeline, meta["kind"], meta["classes"],
                       meta.get("metrics", {}), meta.get("seed", 42), meta.get("boosted"), forest)


def feature_importance(model: FittedModel) -> list:
    """``(feature, importance)`` of tree models."""
    if model.family not in ("random_forest", "gradient_boosting"):
        return []
    return list(zip(model.preparation.selected, (model.boosted or model.forest)["importance"]))


def sample_params(family: str, rnd: random.Random) -> dict:
    """One draw from the search space of ``family`` (log-uniform where noted)."""
    def logu(lo, hi):
        return float(math.exp(rnd.uniform(math.log(lo), math.log(hi))))

    if family == "random_forest":
        return {"n_estimators": rnd.randint(50, 300), "max_depth": rnd.randint(3, 20),
                "min_samples_leaf": rnd.randint(1, 10), "max_features": rnd.choice(["sqrt", "log2", "all"])}
    if family == "gradient_boosting":
        return {"n_estimators": rnd.randint(50, 200), "learning_rate": logu(0.01, 0.3),
                "max_depth": rnd.randint(3, 10), "min_samples_leaf": rnd.randint(1, 10)}
    if family == "logistic_regression":
        return {"C": logu(0.001, 100.0), "penalty": rnd.choice(["l1", "l2"])}
    if family == "svm":
        return {"C": logu(0.1, 100.0), "gamma": logu(0.001, 1.0), "kernel": rnd.choice(["linear", "rbf"])}
    raise ValueError(f"unknown family {family!r}")

