"""Delimited exports in and out: ingest with a fixed schema, export with a round trip.

Reading never infers a schema: the learner export's column names and types
are fixed, and rows that do not parse are kept (as a corrupt-record column)
so they can be quarantined rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import presets as P
from ..functions.columns import clean_double, outcome_class

# Delimited-text options shared by writer and reader: semicolon separated,
# a header line, RFC 4180 style quoting (a quote inside a value is doubled),
# values may span lines inside quotes, and white space around values is kept.
DELIMITED = {
    "sep": ";", "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


# Reading only: an empty field is null and a quoted empty field is an empty
# string (the writer emits nothing for null and "" for an empty string).
READ_ONLY = {"nullValue": "\u0001", "emptyValue": ""}


def learner_struct() -> StructType:
    return StructType.fromDDL(P.learner_schema())


def read_delimited(spark: SparkSession, path: str, schema: StructType, corrupt_col: str | None = None) -> DataFrame:
    """Read semicolon-delimited text with a fixed schema (never inferred)."""
    reader = spark.read.options(**DELIMITED).options(**READ_ONLY)
    if corrupt_col:
        schema = StructType(schema.fields + [StructField(corrupt_col, StringType(), True)])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_col)
    return reader.schema(schema).csv(path)


def export_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write the whole table to a new folder: ``parquet`` or ``delimited``."""
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    elif fmt == "delimited":
        df.write.mode("errorifexists").options(**DELIMITED).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return read_delimited(spark, path, schema)


def validate_learners(raw: DataFrame, corrupt_col: str | None = None):
    """Split raw learner rows into ``(accepted, quarantine)``.

    Accepted rows keep every column, with NaN as null and Status in its
    canonical spelling.  A row is rejected when its Status has no class, its
    age is outside 15-70, a semester grade is outside 0-20 or it did not
    parse; the quarantine keeps the row and its reasons."""
    cls = outcome_class(P.TARGET)
    age = F.col(P.AGE)
    g1, g2 = clean_double(P.GRADE1), clean_double(P.GRADE2)
    reasons = F.array_compact(F.array(
        F.when(cls.isNull(), F.lit("status")),
        F.when(age.isNotNull() & ~age.between(15, 70), F.lit("age")),
        F.when(g1.isNotNull() & ~g1.between(0, 20), F.lit("sem1_grade")),
        F.when(g2.isNotNull() & ~g2.between(0, 20), F.lit("sem2_grade")),
        *([F.when(F.col(corrupt_col).isNotNull(), F.lit("malformed"))] if corrupt_col else []),
    ))
    checked = raw.withColumn("_reasons", reasons)
    names = [n for n, _ in P.LEARNER_COLUMNS]
    out = []
    for n, t in P.LEARNER_COLUMNS:
        if n == P.TARGET:
            out.append(cls.alias(n))
        elif t == "double":
            out.append(clean_double(n).alias(n))
        else:
            out.append(F.col(n))
    accepted = checked.where(F.size("_reasons") == 0).select(*out)
    quarantine = checked.where(F.size("_reasons") > 0).select(*names, F.col("_reasons").alias("reasons"))
    return accepted, quarantine


def ingest_delimited(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read a learner export, validate it, write ``accepted`` and ``quarantine``
    tables below ``out_dir`` and return the accepted table."""
    raw = read_delimited(spark, path, learner_struct(), corrupt_col="_corrupt")
    accepted, quarantine = validate_learners(raw, "_corrupt")
    accepted.write.mode("errorifexists").parquet(f"{out_dir}/accepted")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/accepted")
