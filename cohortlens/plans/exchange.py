"""Export the learner table and ingest learner exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_folder
from ..sources import io
from ..sources.tables import learners


def export_learner_table(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Write the whole learner table to a new folder and read it back."""
    df = learners(spark, base)
    path = io.export_table(df, new_folder(spark, f"export-{fmt}"), fmt)
    return io.read_back(spark, path, df.schema, fmt)


EXPORT_LEARNER_TABLE_SQL = "SELECT * FROM learners"


def ingest_learner_records(spark: SparkSession, export_path: str) -> DataFrame:
    """Ingest a semicolon-delimited learner export: accepted rows are returned
    and written with the quarantine to a new folder."""
    return io.ingest_delimited(spark, export_path, new_folder(spark, "ingest"))
