"""Data-quality profiling of a wide table.

Per-column statistics are computed in a single aggregate over the wide row
(Catalyst does not fuse one aggregate per column, so they are all put in one
``agg``) and then unpivoted into a small long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from .. import presets as P
from ..functions.columns import (
    CLASSES, EVENT_CLASS, explode_rows, is_missing, long_form, numeric_columns, outcome_class,
)
from ..functions.ranking import sorted_position
from ..functions.quantiles import column_summary, quartile_fences


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Name, 1-based position, type and non-null count (NaN counts as null)."""
    aggs = [F.count_if(~is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    rows = explode_rows(
        ["column_name", "position", "data_type", "non_null"],
        [
            [F.lit(f.name), F.lit(i + 1), F.lit(f.dataType.simpleString()), F.col(f"c{i}").cast("long")]
            for i, f in enumerate(df.schema.fields)
        ],
    )
    return df.agg(*aggs).select(rows).select("r.*")


def missing_counts(df: DataFrame) -> DataFrame:
    """Null or NaN cells per column, plus a ``__total__`` row."""
    aggs = [F.count_if(is_missing(df, c)).cast("long").alias(f"c{i}") for i, c in enumerate(df.columns)]
    total = sum((F.col(f"c{i}") for i in range(len(df.columns))), F.lit(0).cast("long"))
    rows = explode_rows(
        ["column_name", "missing"],
        [[F.lit(c), F.col(f"c{i}")] for i, c in enumerate(df.columns)] + [[F.lit("__total__"), total]],
    )
    return df.agg(*aggs).select(rows).select("r.*")


def _distinct_rows(df: DataFrame, cols) -> DataFrame:
    """Distinct rows over ``cols`` (null equals null, NaN equals NaN).

    Copies collapse map-side before the shuffle, so a hot group of copies
    costs one row per map task, not one task."""
    return df.select(*cols).groupBy(*cols).agg(F.lit(1).alias("_one")).select("_one")


def duplicate_count(df: DataFrame, cols=None) -> DataFrame:
    """Rows minus distinct rows over ``cols`` (all columns by default)."""
    cols = list(cols or df.columns)
    total = df.agg(F.count(F.lit(1)).alias("n"))
    distinct = _distinct_rows(df, cols).agg(F.count(F.lit(1)).alias("d"))
    return total.crossJoin(distinct).select(
        (F.col("n") - F.col("d")).cast("long").alias("duplicate_rows"), F.col("d").cast("long").alias("distinct_rows")
    )


def describe_numeric(df: DataFrame, cols=None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    cols = list(cols or numeric_columns(df))
    found = column_summary(df, cols, [0.25, 0.5, 0.75])
    spine = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    quartile = lambda i: F.get("quantiles", F.lit(i)).alias(f"q{25 * (i + 1)}")
    std = F.when(F.col("n") >= 2, F.sqrt(F.col("ss") / (F.col("n") - 1)))
    return spine.join(F.broadcast(found), "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("count"), "mean", std.alias("std"), "min", *map(quartile, range(3)), "max")


def distinct_values(df: DataFrame, col: str = P.TARGET) -> DataFrame:
    """Distinct values of ``col`` as stored, cast to string (null kept once)."""
    return df.select(F.col(col).cast("string").alias("value")).distinct()


def categorical_profile(df: DataFrame, cols=P.CATEGORICAL_CODES) -> DataFrame:
    """Distinct non-null count, mode (ties to the smallest value) and its count."""
    cols = list(cols)
    parts = []
    for c in cols:
        numeric = not df.schema[c].dataType.typeName() == "string"
        parts.append(F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("v_num"),
            F.col(c).cast("string").alias("v_str"),
        ))
    long = df.select(F.explode(F.array(*parts)).alias("kv")).select("kv.*").where(F.col("v_str").isNotNull())
    counts = long.groupBy("column_name", "v_num", "v_str").agg(F.count(F.lit(1)).alias("cnt"))
    best = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.min_by(F.struct("v_str", "cnt"), F.struct(-F.col("cnt"), F.col("v_num"), F.col("v_str"))).alias("m"),
    )
    spine = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = spine.join(F.broadcast(best), "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("n_distinct"), F.lit(0).cast("long")).alias("n_distinct"),
        F.coalesce(F.col("m.v_str"), F.lit("N/A")).alias("mode"),
        F.coalesce(F.col("m.cnt"), F.lit(0).cast("long")).alias("mode_count"),
    )


def low_cardinality_columns(df: DataFrame, below: int = 20, cols=None) -> DataFrame:
    """Numeric columns with fewer than ``below`` distinct non-null values.

    A column without values has none.  Values are combined map-side, so the
    shuffle carries each distinct value once per task.
    """
    cols = list(cols or numeric_columns(df))
    counted = long_form(df, cols).groupBy("column_name", "value").agg(F.lit(1).alias("_o")).groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")).where(F.col("n_distinct") < below)


def capped_cells(df: DataFrame, cols=None, k: float = 1.5) -> DataFrame:
    """Per column, cells strictly outside the Tukey fences: ``(column_name, lower_fence, upper_fence, capped)``."""
    cols = list(cols or numeric_columns(df))
    # One row per column: bounded broadcasts.
    fences = F.broadcast(quartile_fences(df, cols, k).select("column_name", "lower_fence", "upper_fence"))
    outside = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    counts = long_form(df, cols).join(fences, "column_name").groupBy("column_name", "lower_fence", "upper_fence").agg(F.count_if(outside).alias("capped"))
    spine = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return spine.join(F.broadcast(counts), "column_name", "left").select(
        "column_name", "lower_fence", "upper_fence", F.coalesce("capped", F.lit(0)).cast("long").alias("capped"))


def _row_summary(df: DataFrame, target: str) -> DataFrame:
    """One pass: rows, missing cells, rows per class and classes present."""
    cls = outcome_class(target)
    total = sum((F.count_if(is_missing(df, c)) for c in df.columns), F.lit(0).cast("long"))
    agg = df.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), total.cast("long").alias("missing_cells"),
        *[F.count_if(cls == c).cast("long").alias(f"{c.lower()}_count") for c in CLASSES],
    )
    present = sum((F.when(F.col(f"{c.lower()}_count") > 0, 1).otherwise(0) for c in CLASSES), F.lit(0))
    return agg.withColumn("n_classes", present.cast("int"))


def data_health(df: DataFrame, target: str = P.TARGET, k: float = 1.5) -> DataFrame:
    """One-row health card: shape, missing cells, duplicates, cells outside the
    fences and the number of classes present."""
    base = _row_summary(df, target)
    dup = duplicate_count(df).select("duplicate_rows")
    cap = capped_cells(df, k=k).agg(F.sum("capped").cast("long").alias("capped_cells"))
    return base.crossJoin(dup).crossJoin(cap).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"), "missing_cells", "duplicate_rows",
        F.coalesce(F.col("capped_cells"), F.lit(0).cast("long")).alias("capped_cells"), "n_classes",
        *[f"{c.lower()}_count" for c in CLASSES],
    )


def dashboard_overview(df: DataFrame, target: str = P.TARGET, k: float = 1.5) -> DataFrame:
    """The overview page in one row: health card plus class counts and rates."""
    health = data_health(df, target=target, k=k)
    rate = F.when(F.col("n_rows") > 0, F.col(f"{EVENT_CLASS.lower()}_count") / F.col("n_rows")).otherwise(
        F.lit(0.0)
    )
    return health.select(
        F.col("n_rows").alias("total_rows"), F.col("n_columns").alias("total_columns"), "missing_cells",
        "duplicate_rows", "capped_cells", F.col("n_classes").alias("class_count"),
        "dropout_count", "enrolled_count", "graduate_count",
        rate.alias("dropout_rate"), (rate / 2.0).alias("target_rate"),
    )


def preview(df: DataFrame, n: int = 10, status: str = "All", id_col: str = P.ID, target: str = P.TARGET):
    """The ``n`` rows with the smallest id (ties by the other columns, nulls
    first), optionally of one status.  A top-k, not a full sort."""
    out = df
    if status != "All":
        out = out.where(F.lower(F.regexp_replace(F.col(target), r"^\s+|\s+$", "")) == status.lower())
    order = [F.col(id_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in df.columns if c != id_col]
    return out.orderBy(*order).limit(n)


def value_counts(df: DataFrame, col: str = P.TARGET) -> DataFrame:
    """Count and percent of each non-null value, with its frequency position.

    Positions are exact and consecutive (count descending, value ascending)
    and computed in buckets of ``(count, first two characters)``, an order
    consistent with the ranking, so no single task ranks every distinct
    value; the total is a one-row aggregate broadcast back."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")).agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    total = counts.agg(F.sum("n").alias("_total"))
    ranked = sorted_position(counts, [F.desc("n"), F.asc("value")])
    return ranked.crossJoin(F.broadcast(total)).select(
        "value", "n", (100.0 * F.col("n") / F.col("_total")).alias("percent"), F.col("position").cast("int")
    )


def approx_quantiles(df: DataFrame, cols=None, probs=(0.25, 0.5, 0.75), eps: float = 0.01) -> DataFrame:
    """Quantiles within rank error ``eps`` from a mergeable sketch (one pass)."""
    cols = list(cols or numeric_columns(df))
    accuracy = int(max(1.0, 10.0 / eps))
    long = long_form(df, cols)
    agg = long.groupBy("column_name").agg(
        F.percentile_approx("value", F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("qs"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )
    spine = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    full = spine.join(F.broadcast(agg), "column_name", "left")
    return full.select(
        "column_name",
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("i", "prob"),
        "qs", "n",
    ).select(
        "column_name", "prob", F.element_at("qs", F.col("i") + 1).alias("value"),
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
    )


def approx_distinct_by(df: DataFrame, by: str = P.COURSE, of: str = P.ID, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``of`` values per ``by`` group."""
    return df.groupBy(F.col(by).alias("course")).agg(
        F.approx_count_distinct(of, rsd).cast("long").alias("approx_learners")
    )
