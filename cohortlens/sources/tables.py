"""Readers for the tables the library works on.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def learners(spark: SparkSession, base: str) -> DataFrame:
    """Enrolment records: one row per learner (copies possible), with Status."""
    return read_table(spark, base, "learners")


def programmes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "programmes")


def intake_forms(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "intake_forms")


def model_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_scores")


def model_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_runs")
