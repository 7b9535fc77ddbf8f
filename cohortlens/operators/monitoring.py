"""Follow-up of learners, scoring runs and incoming forms between retrainings.

Fact tables are reduced per learner, per run or per distinct value before
any join; thresholds and shares are one-row tables that are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import CLASSES, EVENT_CLASS, clean_double, explode_rows, numeric_columns, outcome_class
from ..functions.quantiles import exact_quantiles, value_counts_long
from ..functions.ranking import small_table, totals_below
from . import forms as FO
from .cohorts import _quantile_row, _with_row, band_of
from .evaluation import learner_labels
from .features import fence_row

ALL, UNKNOWN = "All", "unknown"
RISK_FACTORS = ("Low 1st Semester Grades", "Students with Debt", "Older Students (>75th percentile)")
FORM_FEATURES = tuple(FO.FEATURE_BINDING.values())


def outlier_rows_by_column(df: DataFrame, cols=None, k: float = 1.5, id_col: str = P.ID) -> DataFrame:
    """One row per input row and numeric column whose value lies strictly outside the column's Tukey fences."""
    cols = list(cols or numeric_columns(df))
    x = _with_row(df.select(id_col, *[clean_double(c).alias(c) for c in cols]), fence_row(df, cols, k))
    cells = []
    for c in cols:
        v, lo, hi = F.col(c), F.col(f"{c}__lower_fence"), F.col(f"{c}__upper_fence")
        cells.append(F.when((v < lo) | (v > hi), F.struct(
            F.lit(c).alias("column_name"), v.alias("value"), lo.alias("lower_fence"), hi.alias("upper_fence"))))
    return x.select(id_col, F.explode(F.array(*cells)).alias("r")).where("r is not null").select(id_col, "r.*")


def score_drift_by_run(scores: DataFrame, learners: DataFrame) -> DataFrame:
    """Predicted class shares and dropout-probability quartiles of each run against the observed class shares."""
    observed = learner_labels(learners).agg(
        *[(F.count_if(F.col("label_class") == c) / F.nullif(F.count(F.lit(1)), F.lit(0))).alias(f"observed_{c}") for c in CLASSES])
    shares = scores.groupBy("run_id").agg(
        *[(F.count_if(F.col("predicted") == c) / F.count(F.lit(1))).alias(f"share_{c}") for c in CLASSES])
    probs = (0.25, 0.5, 0.75)
    quartiles = exact_quantiles(scores, ["p_dropout"], probs, group_cols=["run_id"]).groupBy("run_id").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(f"q{int(100 * p)}") for p in probs])
    wide = _with_row(shares.join(quartiles, "run_id", "left"), observed)
    rows = [[F.lit(f"share_{c.lower()}"), F.col(f"share_{c}"), F.col(f"observed_{c}")] for c in CLASSES]
    rows += [[F.lit(f"p_dropout_q{int(100 * p)}"), F.col(f"q{int(100 * p)}"), F.col(f"observed_{EVENT_CLASS}")] for p in probs]
    return wide.select("run_id", explode_rows(["measure", "value", "observed"], rows)).select(
        "run_id", "r.*", (F.col("r.value") - F.col("r.observed")).alias("shift"))


def dropout_monitoring_cube(learners: DataFrame, programmes: DataFrame) -> DataFrame:
    """Class counts, dropout rate and mean score by faculty, age band, gender and low grades, with every subtotal.

    Rows are first counted per course and band, so the cube expands a small table."""
    g1, g2 = clean_double(P.GRADE1), clean_double(P.GRADE2)
    known = lambda c: F.coalesce(c, F.lit(UNKNOWN))
    low = F.when(F.col("g1") <= F.col("g_q1"), "yes").when(F.col("g1") > F.col("g_q1"), "no")
    rows = _with_row(learners.select(
        F.col(P.COURSE).alias("course"), known(band_of(F.col(P.AGE), P.AGE_EDGES)).alias("age_band"),
        known(F.when(F.col(P.GENDER) == 1, "male").when(F.col(P.GENDER) == 0, "female")).alias("gender"),
        g1.alias("g1"), ((g1 + g2) / 2.0).alias("score"), outcome_class(P.TARGET).alias("class"),
    ).where("class is not null"), _quantile_row(learners, [("g_q1", P.GRADE1, 0.25)]))
    counts = rows.groupBy("course", "age_band", "gender", known(low).alias("low_grade")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("class") == c).alias(c) for c in CLASSES],
        F.sum("score").alias("total"), F.count("score").alias("scored"))
    named = counts.join(small_table(programmes.select("course", "faculty")), "course", "left").withColumn("faculty", known(F.col("faculty")))
    dims = ["faculty", "age_band", "gender", "low_grade"]
    cube = named.cube(*dims).agg(*[F.sum(c).alias(c) for c in ("n", *CLASSES, "total", "scored")])
    return cube.select(
        *[F.coalesce(d, F.lit(ALL)).alias(d) for d in dims], "n",
        F.col("Dropout").alias("dropouts"), F.col("Enrolled").alias("enrolled"), F.col("Graduate").alias("graduates"),
        (F.col("Dropout") / F.col("n")).alias("dropout_rate"),
        F.when(F.col("scored") > 0, F.col("total") / F.col("scored")).alias("mean_score"))


def _value_bucket(value):
    """Fine steps over the range of form values; values beyond it share the end buckets."""
    return F.floor(F.greatest(F.least(value, F.lit(128.0)), F.lit(-1.0)) * 32)


def form_feature_drift(forms: DataFrame, learners: DataFrame) -> DataFrame:
    """Per month and feature: means of valid current forms and of the records, and the largest
    gap between their cumulative shares (the two-sample Kolmogorov-Smirnov distance).

    The gap is largest at a form value or just below one, so only form values are looked at."""
    month = F.trunc(F.to_date("submitted_at"), "month").alias("month")
    bound = FO.bind_features(FO.current_checked(forms).where("valid"), keep=["submitted_at"]).select(month, *FORM_FEATURES)
    ours = value_counts_long(bound, FORM_FEATURES, keys=["month"]).withColumnRenamed("_c", "here")
    theirs = value_counts_long(learners, FORM_FEATURES).withColumnRenamed("_c", "there")
    both = theirs.unionByName(ours.select("column_name", "value", F.lit(0).cast("long").alias("there"))).groupBy(
        "column_name", "value").agg(F.sum("there").alias("there"))
    records = theirs.groupBy("column_name").agg(
        F.sum("there").alias("n_records"), (F.sum(F.col("value") * F.col("there")) / F.sum("there")).alias("record_mean"))
    months = ours.groupBy("month", "column_name").agg(
        F.sum("here").alias("n_forms"), (F.sum(F.col("value") * F.col("here")) / F.sum("here")).alias("form_mean"))
    x = (totals_below(ours, ["month", "column_name"], "value", ["here"], _value_bucket(F.col("value")))
         .join(totals_below(both, ["column_name"], "value", ["there"], _value_bucket(F.col("value"))), ["column_name", "value"])
         .join(F.broadcast(months), ["month", "column_name"]).join(F.broadcast(records), "column_name", "left"))
    gap = lambda ours, theirs: F.abs(ours / F.col("n_forms") - theirs / F.col("n_records"))
    return x.groupBy("month", F.col("column_name").alias("feature")).agg(
        F.first("n_forms").alias("n_forms"), F.first("form_mean").alias("form_mean"), F.first("record_mean").alias("record_mean"),
        F.max(F.greatest(gap(F.col("here_below"), F.col("there_below")),
                         gap(F.col("here_below") + F.col("here"), F.col("there_below") + F.col("there")))).alias("distance"))


def early_warning_alerts(scores: DataFrame, runs: DataFrame, learners: DataFrame, programmes: DataFrame,
                         marker: float = P.RISK_MARKER) -> DataFrame:
    """Learners the newest scored run puts at or above the marker, their probability in the run before, and their risk factors.

    Debt is a risk factor only if some learners have it and others do not."""
    newest = (runs.where("status = 'ok'").join(scores.select("run_id").distinct(), "run_id", "left_semi")
              .orderBy(F.desc("trained_at"), F.desc("run_id")).limit(2))
    # Two rows at most, so one window over all of them is fine.
    newest = newest.select("run_id", F.row_number().over(Window.orderBy(F.desc("trained_at"), F.desc("run_id"))).alias("age"))
    risk = scores.join(F.broadcast(newest), "run_id").groupBy(P.ID).agg(
        F.max(F.when(F.col("age") == 1, clean_double("p_dropout"))).alias("p_dropout"),
        F.max(F.when(F.col("age") == 2, clean_double("p_dropout"))).alias("previous_p_dropout")).where(F.col("p_dropout") >= marker)
    limits = _quantile_row(learners, [("g_q1", P.GRADE1, 0.25), ("a_q3", P.AGE, 0.75)])
    limits = limits.crossJoin(F.broadcast(learners.agg((F.min(P.DEBT) < F.max(P.DEBT)).alias("debt_varies"))))
    holds = (clean_double(P.GRADE1) <= F.col("g_q1"), (F.col(P.DEBT) == 1) & F.col("debt_varies"), clean_double(P.AGE) >= F.col("a_q3"))
    about = _with_row(learners.select(P.ID, P.COURSE, P.GRADE1, P.AGE, P.DEBT), limits).groupBy(P.ID).agg(
        F.min(P.COURSE).alias("course"), *[F.max(h).alias(f"f{i}") for i, h in enumerate(holds)])
    factors = F.array_compact(F.array(*[F.when(F.col(f"f{i}"), F.lit(name)) for i, name in enumerate(RISK_FACTORS)]))
    return (risk.join(about, P.ID, "left").join(small_table(programmes.select("course", "programme")), "course", "left")
            .select(P.ID, "p_dropout", "previous_p_dropout",
                    (~F.coalesce(F.col("previous_p_dropout") >= marker, F.lit(False))).alias("is_new"),
                    F.col("course").cast("int").alias("course"), "programme", factors.alias("factors")))


def refresh_learner_records(learners: DataFrame, forms: DataFrame) -> DataFrame:
    """Learner records with age and semester results from each learner's newest valid form; other cells stay as they are."""
    current = FO.current_checked(forms).where(F.col("valid") & F.col("learner_id").isNotNull())
    fields = list(FO.FEATURE_BINDING)
    newest = current.groupBy(F.col("learner_id").alias("_of")).agg(
        F.max_by(F.struct(*fields), F.struct("submitted_at", "form_id")).alias("_form"))
    source = {feature: field for field, feature in FO.FEATURE_BINDING.items()}
    cell = lambda f: F.when(F.col("_of").isNotNull(), F.col(f"_form.{source[f.name]}").cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
    joined = learners.join(newest, learners[P.ID] == newest["_of"], "left")
    return joined.select(*[cell(f) if f.name in source else F.col(f.name) for f in learners.schema.fields])


def with_outcomes(scores: DataFrame, learners: DataFrame) -> DataFrame:
    """Scored forms with the ``outcome`` of their learner: the only class among the learner's records, else null."""
    outcomes = learner_labels(learners).select(P.ID, F.col("label_class").alias("outcome"))
    return scores.join(outcomes, P.ID, "left")


def monthly_agreement(log: DataFrame) -> DataFrame:
    """Forms, outcomes, accuracy and dropout recall by the month in which the forms were submitted.

    Forms without an outcome count in ``n_forms`` only; a share of no forms is null."""
    known = F.col("outcome").isNotNull()
    dropped = F.col("outcome") == EVENT_CLASS
    right = (F.col("predicted") == F.col("outcome")).cast("double")
    return log.groupBy(F.trunc(F.to_date("submitted_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_forms"),
        F.count("outcome").alias("n_outcome"),
        F.avg(dropped.cast("double")).alias("dropout_rate"),
        F.avg(F.when(known, F.col("p_dropout"))).alias("mean_p_dropout"),
        F.avg(right).alias("accuracy"),
        F.avg(F.when(dropped, right)).alias("dropout_recall"),
    )
