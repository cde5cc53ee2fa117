"""Reading the stored tables of a data folder (one Parquet file or folder each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.schemas import ALERT_RECORD, TICK_RECORD


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def tick_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw tick topic as stored: one row per delivered record."""
    return read_table(spark, root, "tick_records").select(*TICK_RECORD.fieldNames())


def alert_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw alert topic as stored: one row per delivered record."""
    return read_table(spark, root, "alert_records").select(*ALERT_RECORD.fieldNames())


def quote_polls(spark: SparkSession, root: str) -> DataFrame:
    """Stored quote-service responses, one row per poll."""
    return read_table(spark, root, "quote_polls")


def model_runs(spark: SparkSession, root: str) -> DataFrame:
    """The training-run table."""
    return read_table(spark, root, "model_runs")


def experiments(spark: SparkSession, root: str) -> DataFrame:
    """The experiment table."""
    return read_table(spark, root, "experiments")
