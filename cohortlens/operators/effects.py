"""Which characteristics go with an outcome: profiles of raised risk, and effects among comparable rows.

Rows are counted per combination of characteristics before anything else, so
the rest of the work depends on how many combinations there are, not on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import EVENT_CLASS, clean_double
from ..functions.quantiles import column_summary

LONGEST = 3       # most characteristics in a profile
LEAST_SHARE = 100  # a profile is held by at least one row in so many


def quarters(df: DataFrame, cols) -> dict:
    """For each column, an expression that gives a value's quarter, ``Q1`` to ``Q4``; null for null and NaN.

    A value equal to a quartile belongs to the lower quarter."""
    found = {r["column_name"]: r["quantiles"] for r in column_summary(df, cols, [0.25, 0.5, 0.75]).collect()}

    def quarter(c: str) -> Column:
        v, (q1, q2, q3) = clean_double(c), found.get(c, (0.0, 0.0, 0.0))
        return F.when(v <= q1, "Q1").when(v <= q2, "Q2").when(v <= q3, "Q3").when(v.isNotNull(), "Q4")

    return {c: quarter(c) for c in cols}


def risk_profiles(df: DataFrame, marks: dict, event: str = EVENT_CLASS, class_col: str = "class") -> DataFrame:
    """Combinations of characteristics, each of which adds to the rate of ``event``.

    ``marks`` gives each characteristic's name and value; null values are none.
    Returned are the profiles of up to three characteristics that one row in a
    hundred holds, and whose rate exceeds that of every profile with one
    characteristic less: ``(profile, n, dropouts, dropout_rate, lift)``."""
    named = F.array_compact(F.array(*[F.concat(F.lit(f"{name}="), value.cast("string")) for name, value in marks.items()]))
    cells = df.groupBy(named.alias("marks")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(class_col) == event).alias("dropouts"))
    level = cells.select("*", F.array().cast("array<string>").alias("held"), F.lit(-1).alias("last"))
    levels = level
    for _ in range(LONGEST):
        level = level.select("marks", "n", "dropouts", "held", "last", F.posexplode("marks").alias("at", "mark")).where("at > last").select(
            "marks", "n", "dropouts", F.concat("held", F.array("mark")).alias("held"), F.col("at").alias("last"))
        levels = levels.unionByName(level)
    counted = levels.groupBy("held").agg(F.sum("n").alias("n"), F.sum("dropouts").alias("dropouts"))
    # The empty profile stands for all rows.
    overall = counted.where(F.size("held") == 0).select(F.col("n").alias("_all"), (F.col("dropouts") / F.col("n")).alias("_rate"))
    common = counted.join(F.broadcast(overall), F.col("n") * LEAST_SHARE >= F.col("_all")).withColumn("dropout_rate", F.col("dropouts") / F.col("n"))
    shorter = F.transform(F.sequence(F.lit(0), F.size("held") - 1), lambda i: F.filter("held", lambda _, at: at != i))
    with_shorter = common.where(F.size("held") > 0).select("*", F.explode(shorter).alias("_less"))
    less = common.select(F.col("held").alias("_less"), F.col("dropout_rate").alias("_less_rate"))
    kept = with_shorter.join(less, "_less").groupBy("held", "n", "dropouts", "dropout_rate", "_rate").agg(F.max("_less_rate").alias("_less_rate"))
    return kept.where("dropout_rate > _less_rate").select(
        F.array_join("held", "; ").alias("profile"), "n", "dropouts", "dropout_rate", (F.col("dropout_rate") / F.col("_rate")).alias("lift"))


def matched_effects(df: DataFrame, factors, alike: dict, event: str = EVENT_CLASS, class_col: str = "class") -> DataFrame:
    """Difference that each 0/1 factor makes to the rate of ``event`` among comparable rows.

    Rows are comparable if they agree in every expression of ``alike`` and in the
    other factors, where missing equals missing.  Each row with the factor is held
    against the mean of its comparable rows without it; rows that have none count
    in the raw difference only.  A table without rows gives none."""
    factors, keys = list(factors), list(alike)
    cells = df.groupBy(*[e.alias(k) for k, e in alike.items()], *factors).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(class_col) == event).alias("events"))
    each = F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("value"), F.array(*[F.col(o).cast("double") for o in factors if o != f]).alias("others"))
        for f in factors])).alias("_f")
    having = lambda value, c: F.sum(F.when(F.col("_f.value") == value, F.col(c)).otherwise(0))
    groups = cells.select(*keys, "n", "events", each).groupBy(*keys, "_f.factor", "_f.others").agg(
        having(1, "n").alias("n1"), having(1, "events").alias("e1"), having(0, "n").alias("n0"), having(0, "events").alias("e0"))
    matched = lambda c: F.sum(F.when((F.col("n0") > 0) & (F.col("n1") > 0), c).otherwise(0))
    sums = groups.groupBy("factor").agg(
        F.sum("n1").alias("n_with"), F.sum("n0").alias("n_without"),
        (F.try_divide(F.sum("e1"), F.sum("n1")) - F.try_divide(F.sum("e0"), F.sum("n0"))).alias("raw_difference"),
        matched(F.col("n1")).alias("n_matched"), matched(F.col("e1")).alias("_with"),
        matched(F.col("n1") * F.try_divide("e0", "n0")).alias("_comparable"))
    out = sums.withColumns({"rate_with": F.try_divide("_with", "n_matched"), "rate_comparable": F.try_divide("_comparable", "n_matched")})
    return out.withColumn("difference", F.col("rate_with") - F.col("rate_comparable")).drop("_with", "_comparable")
