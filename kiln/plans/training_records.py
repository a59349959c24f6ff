"""Metrics of every training epoch, kept as a table for later comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.session import job_path

HISTORY_SCHEMA = "run string, epoch int, train_loss double, val_loss double, val_accuracy double"


def history_path(spark: SparkSession, run: str, tables_dir: str) -> str:
    return job_path(spark, "history", run, source=tables_dir)


def store_history(spark: SparkSession, run: str, rows: list[tuple], tables_dir: str) -> None:
    """Write one row per epoch: epoch, train loss, validation loss and accuracy (None without validation rows)."""
    table = spark.createDataFrame([(run, *row) for row in rows], HISTORY_SCHEMA)
    table.coalesce(1).write.mode("overwrite").parquet(history_path(spark, run, tables_dir))


def read_history(spark: SparkSession, runs: list[str], tables_dir: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(*[history_path(spark, run, tables_dir) for run in runs])
