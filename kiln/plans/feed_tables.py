"""Batch jobs over feed records (the streaming jobs live in ``kiln.streaming``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.pixels import tensor
from kiln.plans.report import note
from kiln.sources.feed import IMAGE_VALUES, read_feed


def reshape_tensor(spark: SparkSession, tables_dir: str, shape: tuple[int, ...] = (-1, 28, 28)) -> DataFrame:
    """Feed images as ``[len / 784, 28, 28]`` tensors; other sizes are counted, not reshaped."""
    raw = read_feed(spark, tables_dir).select("record_id", "image")
    fits = (F.size("image") > 0) & (F.pmod(F.size("image"), F.lit(IMAGE_VALUES)) == 0)
    records = raw.where(fits).dropDuplicates(["record_id"])
    misfit = raw.where(F.col("image").isNotNull() & ~fits).select("record_id").distinct().count()
    note(f"reshape_tensor: {misfit} images do not fit shape {list(shape)}")
    return records.select("record_id", tensor(F.col("image"), list(shape)).alias("tensor"))


RESHAPE_TENSOR_SQL = """
SELECT DISTINCT record_id,
  {'shape': [(len(image) // 784)::INTEGER, 28, 28], 'values': list_transform(image, lambda v: v::DOUBLE)} AS tensor
FROM feed_records WHERE len(image) > 0 AND len(image) % 784 = 0
"""
