"""Feature preparation: capping, scaling, encoding, selection and splits.

Fitted statistics (fences, ranges, levels, F scores) are small tables
computed by aggregates; applying them is a projection over the fact table
with a one-row broadcast, so preparation never shuffles the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import class_label, clean_double, numeric_columns, outcome_class
from ..functions.quantiles import quartile_fences
from .profile import capped_cells
from .relations import _class_moments


def fence_row(df: DataFrame, cols, k: float = 1.5) -> DataFrame:
    """One row holding ``{col}__lower_fence`` and ``{col}__upper_fence`` per column."""
    fences = quartile_fences(df, cols, k=k)
    return fences.agg(*[
        F.max(F.when(F.col("column_name") == c, F.col(s))).alias(f"{c}__{s}")
        for c in cols for s in ("lower_fence", "upper_fence")
    ])


def clamp(x, lo, hi):
    """Clamp to ``[lo, hi]``; null stays null (unlike ``least(greatest(...))``)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x < lo, lo).when(x > hi, hi).otherwise(x)


def apply_caps(df: DataFrame, fences: DataFrame, cols) -> DataFrame:
    """Clamp ``cols`` of ``df`` to a one-row fence table; other columns unchanged."""
    x = df.crossJoin(F.broadcast(fences))
    out = []
    for c in df.columns:
        if c in cols:
            out.append(clamp(clean_double(c), F.col(f"{c}__lower_fence"), F.col(f"{c}__upper_fence")).alias(c))
        else:
            out.append(F.col(c))
    return x.select(*out)


def iqr_cap(df: DataFrame, cols=None, k: float = 1.5) -> DataFrame:
    """Clamp every numeric column to its Tukey fences; all rows kept, capped
    columns returned as double, nulls and NaN as null."""
    cols = list(cols or numeric_columns(df))
    return apply_caps(df, fence_row(df, cols, k), cols)


def capped_counts(df: DataFrame, cols=None, k: float = 1.5) -> DataFrame:
    """Cells capping would change, per column and in a ``__total__`` row."""
    per = capped_cells(df, cols, k)
    total = per.agg(
        F.lit("__total__").alias("column_name"), F.lit(None).cast("double").alias("lower_fence"),
        F.lit(None).cast("double").alias("upper_fence"), F.sum("capped").cast("long").alias("capped"),
    )
    return per.unionByName(total)


def outlier_summary(df: DataFrame, cols=None, k: float = 1.5) -> DataFrame:
    """Per column: fences, outlying values and their percent of all rows."""
    per = capped_cells(df, cols, k)
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    return per.crossJoin(total).select(
        "column_name", "lower_fence", "upper_fence", F.col("capped").alias("n_outliers"),
        F.when(F.col("_rows") > 0, 100.0 * F.col("capped") / F.col("_rows")).alias("percent"),
    )


def range_row(df: DataFrame, cols) -> DataFrame:
    """One row with ``{col}__min`` and ``{col}__max`` of each column."""
    return df.agg(*[a(clean_double(c)).alias(f"{c}__{n}") for c in cols for n, a in (("min", F.min), ("max", F.max))])


def apply_min_max(df: DataFrame, ranges: DataFrame, cols, keep=()) -> DataFrame:
    """``(x - min)/(max - min)``, 0 when the range is empty; values are not clipped."""
    x = df.crossJoin(F.broadcast(ranges))
    out = [F.col(c) for c in keep]
    for c in cols:
        lo, hi = F.col(f"{c}__min"), F.col(f"{c}__max")
        v = clean_double(c)
        out.append(F.when(v.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0))
                   .otherwise((v - lo) / (hi - lo)).alias(c))
    return x.select(*out)


def min_max_scale(df: DataFrame, cols=(P.AGE, P.ADMISSION, P.GRADE1, P.GRADE2), id_col: str = P.ID) -> DataFrame:
    cols = list(cols)
    return apply_min_max(df, range_row(df, cols), cols, keep=[id_col])


def encode_binary(df: DataFrame, col: str, id_col: str = P.ID) -> DataFrame:
    """0/1 code of a two-valued text column in sorted value order.

    The level table (the distinct values) is tiny by definition of a binary
    column; when the column does not have exactly two values no rows come back."""
    levels = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.lit(1).alias("_o")).agg(
        F.count(F.lit(1)).alias("_k"), F.min(col).alias("_zero")
    )
    x = df.select(id_col, col).crossJoin(F.broadcast(levels)).where(F.col("_k") == 2)
    code = F.when(F.col(col).isNull(), F.lit(None).cast("int")).when(F.col(col) == F.col("_zero"), F.lit(0)).otherwise(F.lit(1))
    return x.select(id_col, col, code.alias(f"{col}_encoded"))


def one_hot_levels(df: DataFrame, cols) -> DataFrame:
    """One row with the distinct non-null levels of each column as stored, as arrays."""
    return df.agg(*[F.collect_set(F.col(c).cast("string")).alias(c) for c in cols])


def encode_one_hot_long(df: DataFrame, keys, cols) -> DataFrame:
    """One flag per record, column and level (none dropped; null gives zeros).

    The levels are the distinct values of categorical columns.  They go to
    every task as one row, so records are encoded where they are: a join by
    column name would move all of them into one task per column."""
    levels = one_hot_levels(df, cols).select(F.struct("*").alias("_levels"))
    parts = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"), F.col(f"_levels.`{c}`").alias("levels"))
                                for c in cols]))
    recs = df.crossJoin(F.broadcast(levels)).select(*keys, parts.alias("kv"))
    out = recs.select(*keys, "kv.column_name", "kv.v", F.explode("kv.levels").alias("level"))
    return out.select(
        *keys, "column_name", "level",
        F.coalesce((F.col("v") == F.col("level")).cast("int"), F.lit(0)).alias("flag"),
    )


def encode_target(df: DataFrame, target: str = P.TARGET) -> DataFrame:
    """Classes present, sorted, with their integer labels and row counts."""
    counts = df.select(outcome_class(target).alias("class")).where(F.col("class").isNotNull()).groupBy("class").agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    # The ranking window runs over at most three rows.
    return counts.select("class", (F.row_number().over(Window.orderBy("class")) - 1).cast("int").alias("label"), "n")


def anova_scores(df: DataFrame, cols, target: str = P.TARGET) -> DataFrame:
    """One-way ANOVA F of each column against the class: ``(column_name, f_stat)``."""
    m = _class_moments(df, cols, target)
    per = m.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("k"), F.sum("nk").alias("n"),
        (F.sum(F.col("nk") * F.col("mk")) / F.sum("nk")).alias("grand"),
        F.sum(F.col("nk") * F.col("vk")).alias("ssw"),
        F.collect_list(F.struct("nk", "mk")).alias("groups"),
    )
    ssb = F.aggregate("groups", F.lit(0.0),
                      lambda acc, g: acc + g["nk"] * (g["mk"] - F.col("grand")) * (g["mk"] - F.col("grand")))
    ok = (F.col("k") >= 2) & (F.col("n") > F.col("k")) & (F.col("ssw") > 0)
    return per.select("column_name", F.when(ok, (ssb / (F.col("k") - 1)) / (F.col("ssw") / (F.col("n") - F.col("k"))))
                      .alias("f_stat"))


def select_k_best(df: DataFrame, cols=None, k: int = 20, target: str = P.TARGET) -> DataFrame:
    """Rank columns by ANOVA F (null last, ties to the later column); keep the top ``k``."""
    cols = list(cols or numeric_columns(df))
    scores = anova_scores(df, cols, target)
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _i int")
    full = order.join(F.broadcast(scores), "column_name", "left")
    # The ranking window runs over one row per feature.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("f_stat"), F.desc("_i")))
    out = full.select("column_name", "f_stat", rank.cast("int").alias("rank"), "_i")
    return out.select("column_name", "f_stat", "rank", (F.col("rank") <= min(k, len(cols))).alias("selected"))


def labelled(df: DataFrame, target: str = P.TARGET) -> DataFrame:
    """Rows with a class, plus ``class`` and integer ``label`` columns."""
    out = df.withColumn("class", outcome_class(target)).where(F.col("class").isNotNull())
    return out.withColumn("label", class_label(F.col("class")))


def preprocess(df: DataFrame, cols=None, k: float = 1.5, target: str = P.TARGET, id_col: str = P.ID) -> DataFrame:
    """Capped feature array and label per classed row.

    Fences come from all rows of ``df`` (use :mod:`cohortlens.plans.training`
    for preparation fitted on training rows only)."""
    cols = list(cols or numeric_columns(df, exclude=(id_col,)))
    capped = apply_caps(df, fence_row(df, cols, k), cols)
    lab = labelled(capped, target)
    return lab.select(id_col, F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
                      F.col("label").cast("int").alias("label"))



def select_by_type(df: DataFrame, kind: str = "numeric", exclude=(P.TARGET,)) -> DataFrame:
    """The numeric (integer and floating) or the text columns, minus ``exclude``."""
    if kind == "numeric":
        cols = numeric_columns(df, exclude=tuple(exclude))
    elif kind == "text":
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in set(exclude)]
    else:
        raise ValueError("kind must be 'numeric' or 'text'")
    return df.select(*cols)


def select_features(df: DataFrame, wanted, exclude=()) -> DataFrame:
    """Listed columns that exist, in list order, minus ``exclude``."""
    have = set(df.columns)
    return df.select(*[c for c in wanted if c in have and c not in set(exclude)])
