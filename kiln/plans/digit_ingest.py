"""Ingest raw digit scans into a clean example table partitioned by split.

Each distinct image_id lands either in the clean table (partitioned by the
normalised split, pixels as 784 ints) or in the quarantine table with the
first failed check.  Both are rewritten on every run, so a rerun replaces
earlier output.  Readers of one split touch only that split's folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.pixels import unpack_bytes
from kiln.plans.report import note
from kiln.session import file_stamp, job_path, path_exists
from kiln.sources.digits import first_failed_check, normalized_split, read_digits
from kiln.sources.tables import table_path

CLEAN_COLUMNS = ("image_id", "writer_id", "split", "label", "pixels", "captured_at", "loaded_at")


def ingest_digits(raw: DataFrame, clean_path: str, quarantine_path: str) -> tuple[int, int]:
    """Check, de-duplicate and write the clean and quarantine tables; return their row counts."""
    checked = raw.select(
        "image_id", "writer_id", normalized_split().alias("split_norm"), "split", "label", "height", "width",
        "pixels", "captured_at", "loaded_at",
    ).withColumn("reason", first_failed_check()).dropDuplicates(["image_id"])
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    clean = checked.where(F.col("reason").isNull()).select(
        "image_id", "writer_id", F.col("split_norm").alias("split"), "label", "pixels", "captured_at", "loaded_at")
    clean = unpack_bytes(clean, "pixels", "pixel_values").drop("pixels").withColumnRenamed("pixel_values", "pixels")
    clean.select(*CLEAN_COLUMNS).write.mode("overwrite").partitionBy("split").parquet(clean_path)
    quarantine = checked.where(F.col("reason").isNotNull()).select("image_id", "reason")
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    counts = checked.groupBy(F.col("reason").isNull().alias("ok")).count().collect()
    checked.unpersist()
    by = {r["ok"]: r["count"] for r in counts}
    return int(by.get(True, 0)), int(by.get(False, 0))


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


def _table_dir(spark: SparkSession, tables_dir: str) -> str:
    """Default folder of the clean table; scans that were replaced or added to get a new one."""
    source = table_path(tables_dir, "digit_images")
    return job_path(spark, "tables", "digit_images", source=f"{source}?{file_stamp(spark, source)}")


def digit_images_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean digit table (partitioned by split) and quarantine; return the clean rows."""
    base = out_dir or _table_dir(spark, tables_dir)
    n_clean, n_bad = ingest_digits(read_digits(spark, tables_dir), f"{base}/clean", f"{base}/quarantine")
    note(f"digit_images_ingest: {n_clean} clean scans, {n_bad} quarantined")
    return read_clean(spark, f"{base}/clean")


def read_split(spark: SparkSession, tables_dir: str, split: str = "test", out_dir: str | None = None) -> DataFrame:
    """Rows of one split of the clean digit table, reading only that split's partition.

    :func:`digit_images_ingest` writes the table; it is run first only if the table is
    not there yet.  A split name that does not exist gives no rows.
    """
    base = out_dir or _table_dir(spark, tables_dir)
    if not all(path_exists(spark, f"{base}/{part}/_SUCCESS") for part in ("clean", "quarantine")):
        digit_images_ingest(spark, tables_dir, base)
    wanted = split.strip().lower()
    return read_clean(spark, f"{base}/clean").where(F.col("split") == wanted).select("image_id", "label", "pixels")


_BYTES = "list_transform(range(784), lambda i: ('0x' || substr(hex(pixels), 2 * i + 1, 2))::INTEGER)"

DIGIT_IMAGES_INGEST_SQL = f"""
SELECT DISTINCT image_id, writer_id, lower(trim(split)) AS split, label, {_BYTES} AS pixels, captured_at, loaded_at
FROM digit_images
WHERE pixels IS NOT NULL AND octet_length(pixels) = 784 AND height = 28 AND width = 28
  AND (label IS NULL OR label BETWEEN 0 AND 9) AND lower(trim(split)) IN ('train', 'test')
"""

READ_SPLIT_SQL = f"""
SELECT DISTINCT image_id, label, {_BYTES} AS pixels FROM digit_images
WHERE pixels IS NOT NULL AND octet_length(pixels) = 784 AND height = 28 AND width = 28
  AND (label IS NULL OR label BETWEEN 0 AND 9) AND lower(trim(split)) = 'test'
"""

QUARANTINE_SQL = """
SELECT DISTINCT image_id,
  CASE WHEN pixels IS NULL THEN 'pixels_missing'
       WHEN octet_length(pixels) <> 784 OR height <> 28 OR width <> 28 THEN 'bad_size'
       WHEN label IS NOT NULL AND label NOT BETWEEN 0 AND 9 THEN 'bad_label'
       WHEN split IS NULL OR lower(trim(split)) NOT IN ('train', 'test') THEN 'bad_split' END AS reason
FROM digit_images
WHERE NOT (pixels IS NOT NULL AND octet_length(pixels) = 784 AND height = 28 AND width = 28
  AND (label IS NULL OR label BETWEEN 0 AND 9) AND split IS NOT NULL AND lower(trim(split)) IN ('train', 'test'))
"""
