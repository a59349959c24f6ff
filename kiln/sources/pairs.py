"""Regression pairs: one-value input and target lists, cleaned to doubles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table


def single_finite(values: Column) -> Column:
    """True when a list holds exactly one value and it is finite (not NaN or infinite)."""
    v = F.element_at(values, 1).cast("double")
    return (values.isNotNull() & (F.size(values) == 1) & v.isNotNull() & ~F.isnan(v)
            & (F.abs(v) != F.lit(float("inf"))))


def read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "regression_pairs")


def clean_pairs(raw: DataFrame, need_y: bool = True) -> DataFrame:
    """One row per pair_id whose x (and y) hold one finite value: ``id, x, y`` doubles."""
    cond = single_finite(F.col("x"))
    if need_y:
        cond = cond & single_finite(F.col("y"))
    out = raw.where(cond).select(
        F.col("pair_id").alias("id"),
        F.element_at("x", 1).cast("double").alias("x"),
        F.element_at("y", 1).cast("double").alias("y") if need_y else F.lit(None).cast("double").alias("y"),
    )
    return out.dropDuplicates(["id"])


def dropped_pair_count(raw: DataFrame) -> int:
    """Number of distinct pair ids left out by :func:`clean_pairs`."""
    bad = ~(single_finite(F.col("x")) & single_finite(F.col("y")))
    return int(raw.where(bad).select("pair_id").distinct().count())
