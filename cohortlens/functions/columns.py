"""Column expressions shared by every operator.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, NumericType, ShortType, ByteType

# The outcome classes of the learner table, in label order (0, 1, 2).
CLASSES = ("Dropout", "Enrolled", "Graduate")
EVENT_CLASS = "Dropout"

_WS = r"^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _WS, "")


def outcome_class(col: str | Column = "Status", classes=CLASSES) -> Column:
    """Canonical class of a raw status value.

    The value is trimmed of white space and matched case-insensitively to one
    of ``classes``; anything else, null included, has no class (null).
    """
    folded = F.lower(strip_ws(col))
    expr = None
    for name in classes:
        cond = folded == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def class_label(cls: Column, classes=CLASSES) -> Column:
    """Integer label of a canonical class (its index in ``classes``)."""
    expr = None
    for i, name in enumerate(classes):
        expr = F.when(cls == name, F.lit(i)) if expr is None else expr.when(cls == name, F.lit(i))
    return expr


def label_class(label: Column, classes=CLASSES) -> Column:
    """Inverse of :func:`class_label`."""
    return F.element_at(F.array(*[F.lit(c) for c in classes]), label.cast("int") + 1)


def clean_double(c: str | Column) -> Column:
    """Cast to double with NaN turned into null, so NaN never compares."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def round_half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals as the nearest multiple of 10^-digits,
    halves of the scaled binary value going to even (1.015 -> 1.01)."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.col(name).isNull() | F.isnan(F.col(name))
    return F.col(name).isNull()


_NUMERIC = (IntegerType, LongType, DoubleType, FloatType, ShortType, ByteType)


def numeric_columns(df: DataFrame, exclude=("learner_id",)) -> list[str]:
    """Integer and floating columns in table order, minus ``exclude``."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, _NUMERIC) and f.name not in set(exclude)
    ]


def is_numeric_type(dtype) -> bool:
    return isinstance(dtype, NumericType)


def long_form(df: DataFrame, cols, keys=(), name_col="column_name", value_col="value") -> DataFrame:
    """Unpivot ``cols`` into ``(keys..., column_name, value)`` as clean doubles.

    Null and NaN values are dropped.  The unpivot is a single Expand-like
    generator inside one stage, so a wide table is scanned once.
    """
    cols = list(cols)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias(name_col), clean_double(c).alias(value_col)) for c in cols])
    ).alias("_kv")
    return (
        df.select(*[F.col(k) for k in keys], pairs)
        .select(*keys, f"_kv.{name_col}", f"_kv.{value_col}")
        .where(F.col(value_col).isNotNull())
    )


def explode_rows(names, rows, alias="r") -> Column:
    """Turn one wide row into several: each entry of ``rows`` is a list of
    Columns named by ``names``.  Select ``f"{alias}.*"`` afterwards."""
    return F.explode(
        F.array(*[F.struct(*[c.alias(n) for n, c in zip(names, row)]) for row in rows])
    ).alias(alias)
