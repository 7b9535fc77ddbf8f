"""Learner outcomes by programme, joined to the programme catalogue.

Learner rows are aggregated per course code before the join, so the join
sees one row per course, not one per learner; the catalogue is broadcast
only after its size has been checked (see ``small_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import CLASSES, EVENT_CLASS, explode_rows, outcome_class
from ..functions.ranking import small_table, sorted_position
from .evaluation import learner_labels


def dropout_rate_by_programme(learners: DataFrame, programmes: DataFrame, target: str = P.TARGET) -> DataFrame:
    """Rows, labelled rows, dropouts and dropout rate per course code, with the
    programme's name, faculty and places (null for codes without a programme)."""
    cls = outcome_class(target)
    per = learners.groupBy(F.col(P.COURSE).alias("course")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count(cls).cast("long").alias("n_labelled"),
        F.count_if(cls == EVENT_CLASS).cast("long").alias("dropouts"),
    )
    cat = small_table(programmes.select("course", "programme", "faculty", "places"))
    out = per.join(cat, "course", "left")
    return out.select(
        "course", "programme", "faculty", "n", "n_labelled", "dropouts",
        F.when(F.col("n_labelled") > 0, F.col("dropouts") / F.col("n_labelled")).alias("dropout_rate"), "places",
    )


def faculty_outcome_shares(learners: DataFrame, programmes: DataFrame, target: str = P.TARGET) -> DataFrame:
    """Class counts and shares per faculty and attendance mode, zero-filled."""
    per = learners.select(F.col(P.COURSE).alias("course"), outcome_class(target).alias("class")).where(
        F.col("class").isNotNull() & F.col("course").isNotNull()
    ).groupBy("course").pivot("class", list(CLASSES)).count()
    cat = small_table(programmes.select("course", "faculty", "attendance"))
    joined = per.join(cat, "course")
    grouped = joined.groupBy("faculty", "attendance").agg(
        *[F.sum(F.coalesce(F.col(f"`{c}`"), F.lit(0))).cast("long").alias(c) for c in CLASSES]
    )
    total = sum(F.col(c) for c in CLASSES)
    out = grouped.select("faculty", "attendance", total.alias("_t"), explode_rows(
        ["class", "n"], [[F.lit(c), F.col(c)] for c in CLASSES]
    ))
    return out.where(F.col("_t") > 0).select(
        "faculty", "attendance", "r.class", "r.n", (100.0 * F.col("r.n") / F.col("_t")).alias("percent")
    )


def orphan_course_records(learners: DataFrame, programmes: DataFrame) -> DataFrame:
    """Learner rows whose non-null course code has no programme."""
    codes = small_table(programmes.select("course"))
    rows = learners.select(P.ID, P.COURSE, P.TARGET).where(F.col(P.COURSE).isNotNull())
    return rows.join(codes, rows[P.COURSE] == codes["course"], "left_anti")


def learner_course(learners: DataFrame) -> DataFrame:
    """Smallest non-null course code per learner (null when none)."""
    return learners.groupBy(P.ID).agg(F.min(P.COURSE).alias("course"))


def accuracy_by_programme(scores: DataFrame, learners: DataFrame, programmes: DataFrame) -> DataFrame:
    """Accuracy and dropout share of each run within each course."""
    per_learner = learner_labels(learners).join(learner_course(learners), P.ID)
    scored = scores.select("run_id", P.ID, "predicted").join(per_learner, P.ID)
    agg = scored.groupBy("run_id", "course").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(F.col("predicted") == F.col("label_class")).cast("long").alias("correct"),
        F.count_if(F.col("label_class") == EVENT_CLASS).alias("_d"),
    )
    cat = small_table(programmes.select("course", "programme"))
    return agg.join(cat, "course", "left").select(
        "run_id", "course", "programme", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy"),
        (F.col("_d") / F.col("n")).alias("dropout_share"),
    )


def at_risk_list(scores: DataFrame, learners: DataFrame, programmes: DataFrame, run,
                 marker: float = P.RISK_MARKER) -> DataFrame:
    """Learners a run rates at or above the risk marker, highest risk first.

    ``run`` is a run id, or a one-row DataFrame with a ``run_id`` column.
    Positions are exact and consecutive; no single task ranks the list, and
    only the scores are sorted."""
    ranked = sorted_position(risky_scores(scores, run, marker), [F.desc("p_dropout"), F.asc(P.ID)])
    with_course = ranked.join(learner_course(learners), P.ID, "left")
    cat = small_table(programmes.select("course", "programme"))
    return with_course.join(cat, "course", "left").select(
        P.ID, "p_dropout", "predicted", F.col("course").cast("int").alias("course"), "programme",
        F.col("position").cast("int").alias("position"))


def risky_scores(scores: DataFrame, run, marker: float = P.RISK_MARKER) -> DataFrame:
    """A run's scores at or above the risk marker."""
    p = F.col("p_dropout")
    risky = scores.where(p.isNotNull() & (p >= marker))
    if isinstance(run, DataFrame):
        risky = risky.join(F.broadcast(run.select("run_id")), "run_id")
    else:
        risky = risky.where(F.col("run_id") == run)
    return risky.select(P.ID, "p_dropout", "predicted")


def programme_risk_summary(scores: DataFrame, learners: DataFrame, programmes: DataFrame, run,
                           marker: float = P.RISK_MARKER) -> DataFrame:
    """Per course of a run: scored learners, mean predicted dropout probability,
    share at or above the risk marker, and the observed dropout rate of the
    labelled ones, with the programme's name and places.

    Scores are reduced per learner-course pair before the catalogue join, and
    the run is a one-row frame or an id."""
    s = scores.where(F.col("p_dropout").isNotNull())
    if isinstance(run, DataFrame):
        s = s.join(F.broadcast(run.select("run_id")), "run_id")
    else:
        s = s.where(F.col("run_id") == run)
    per_learner = learner_course(learners).join(learner_labels(learners), P.ID, "left")
    j = s.select(P.ID, "p_dropout").join(per_learner, P.ID, "left")
    agg = j.groupBy("course").agg(
        F.count(F.lit(1)).cast("long").alias("n_scored"),
        F.avg("p_dropout").alias("mean_p_dropout"),
        F.avg((F.col("p_dropout") >= marker).cast("double")).alias("share_at_marker"),
        F.count("label_class").cast("long").alias("n_labelled"),
        F.count_if(F.col("label_class") == EVENT_CLASS).alias("_d"),
    )
    cat = small_table(programmes.select("course", "programme", "places"))
    return agg.join(cat, "course", "left").select(
        "course", "programme", "places", "n_scored", "mean_p_dropout", "share_at_marker", "n_labelled",
        F.when(F.col("n_labelled") > 0, F.col("_d") / F.col("n_labelled")).alias("observed_dropout_rate"),
    )
