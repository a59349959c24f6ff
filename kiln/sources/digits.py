"""Digit scans: the checks every job applies, and the clean example table.

Raw scans arrive with repeated rows, split names in mixed case with stray
spaces, missing or out-of-range labels, and pixel payloads of the wrong size.
Each job states which checks it needs; :func:`digit_examples` applies them
before anything else, so filters reach the Parquet scan, and keeps one row per
``image_id`` (repeated rows of an id are identical copies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.pixels import bytes_to_vectors, unpack_bytes
from kiln.sources.tables import read_table

SIDE = 28
IMAGE_BYTES = SIDE * SIDE
SPLITS = ("train", "test")
# Examples that a task holds as features: 125 MB.
TRAINING_ROWS = 20_000
# Reasons for quarantine, in the order the checks are applied.
QUARANTINE_REASONS = ("pixels_missing", "bad_size", "bad_label", "bad_split")
# Problem kinds counted by the quality report, in report order.
QUALITY_PROBLEMS = ("repeated_row", "pixels_missing", "bad_size", "label_missing",
                    "bad_label", "bad_split", "late_load")


def normalized_split(split: Column | None = None) -> Column:
    """Split name with surrounding spaces removed and lower-cased."""
    return F.lower(F.trim(F.col("split") if split is None else split))


def pixels_ok() -> Column:
    return F.col("pixels").isNotNull() & (F.length("pixels") == IMAGE_BYTES)


def dims_ok() -> Column:
    return (F.col("height") == SIDE) & (F.col("width") == SIDE)


def digit_label_ok() -> Column:
    return F.col("label").between(0, 9)


def split_ok() -> Column:
    return normalized_split().isin(*SPLITS)


def read_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "digit_images")


def digit_examples(
    raw: DataFrame,
    *,
    size: bool = True,
    dims: bool = True,
    labels: str | None = "digit",
    splits: tuple[str, ...] | None = None,
    columns: tuple[str, ...] = ("image_id", "label", "pixels"),
    dedupe: bool = True,
) -> DataFrame:
    """One row per ``image_id`` of the scans that pass the chosen checks.

    ``size`` requires exactly 784 pixel bytes, ``dims`` a declared 28x28 size.
    ``labels`` is ``"digit"`` (0-9), ``"digit_or_null"``, ``"non_negative"`` or
    None (any).  ``splits`` keeps rows whose normalised split is listed; the
    ``split`` column of the result is then the normalised name.
    """
    cond = F.lit(True)
    if size:
        cond = cond & pixels_ok()
    if dims:
        cond = cond & dims_ok()
    if labels == "digit":
        cond = cond & digit_label_ok()
    elif labels == "digit_or_null":
        cond = cond & (F.col("label").isNull() | digit_label_ok())
    elif labels == "non_negative":
        cond = cond & (F.col("label") >= 0)
    elif labels is not None:
        raise ValueError(f"unknown label rule {labels!r}")
    if splits is not None:
        cond = cond & normalized_split().isin(*splits)
    cols = [normalized_split().alias("split") if c == "split" else F.col(c) for c in columns]
    rows = raw.where(cond).select(*cols)
    return one_row_per_copy(rows) if dedupe else rows


def one_row_per_copy(rows: DataFrame) -> DataFrame:
    """Drop repeated rows.

    Repeated rows of an image_id are identical copies, so ``distinct`` over the
    projected columns keeps one per id.  It runs as a hash aggregation whose
    map-side partial step folds local copies before the shuffle, so an id
    repeated in a third of all rows still costs one row per task.
    """
    return rows.distinct()


def clean_digits(spark: SparkSession, tables_dir: str, split: str | None = None,
                 columns: tuple[str, ...] = ("image_id", "label", "pixels")) -> DataFrame:
    """Labelled (0-9), 784-byte, 28x28 examples, optionally of one split."""
    splits = None if split is None else (split,)
    return digit_examples(read_digits(spark, tables_dir), splits=splits, columns=columns)


def in_small_parts(examples: DataFrame, most: int) -> DataFrame:
    """Deal examples to tasks of :data:`TRAINING_ROWS` rows or so, if there are many.

    ``most`` is a number that they do not exceed.  Bytes are packed well in a shuffle, but
    as features, which training keeps, each takes eight: parts that suit a shuffle are
    too large for that.
    """
    parts = -(-most // TRAINING_ROWS)
    return examples if parts <= examples.sparkSession.sparkContext.defaultParallelism else examples.repartition(parts, "image_id")


def with_features(examples: DataFrame, src: str = "pixels", dst: str = "features") -> DataFrame:
    """Append ``dst``: the pixel bytes divided by 255, as an array of doubles."""
    return unpack_bytes(examples, src, dst, divisor=255.0)


def with_vectors(examples: DataFrame) -> DataFrame:
    """Replace ``pixels`` by ``features``: the bytes divided by 255, as the vector that MLlib takes."""
    return bytes_to_vectors(examples, "pixels", "features", divisor=255.0, size=IMAGE_BYTES)


def quality_report(raw: DataFrame) -> DataFrame:
    """Row counts per problem kind over all raw rows, repeats included.

    A row may count under several problems; all kinds appear, 0 where none.
    """
    size_bad = F.col("pixels").isNotNull() & (
        (F.length("pixels") != F.col("height") * F.col("width")) | ~dims_ok()
    )
    late = F.col("loaded_at") > F.col("captured_at") + F.expr("INTERVAL 1 DAY")
    flags = {
        "pixels_missing": F.col("pixels").isNull(),
        "bad_size": size_bad,
        "label_missing": F.col("label").isNull(),
        "bad_label": F.col("label").isNotNull() & ~digit_label_ok(),
        "bad_split": F.col("split").isNull() | ~split_ok(),
        "late_load": late,
    }
    aggs = [(F.count("*") - F.count_distinct("image_id")).alias("repeated_row")]
    aggs += [F.count(F.when(cond, True)).alias(name) for name, cond in flags.items()]
    wide = raw.agg(*aggs)
    stacked = ", ".join(f"'{p}', `{p}`" for p in QUALITY_PROBLEMS)
    return wide.selectExpr(f"stack({len(QUALITY_PROBLEMS)}, {stacked}) as (problem, n_rows)").select(
        "problem", F.col("n_rows").cast("bigint"))


def first_failed_check() -> Column:
    """The first failed ingest check, in :data:`QUARANTINE_REASONS` order, or NULL."""
    return (
        F.when(F.col("pixels").isNull(), F.lit("pixels_missing"))
        .when((F.length("pixels") != IMAGE_BYTES) | ~dims_ok(), F.lit("bad_size"))
        .when(F.col("label").isNotNull() & ~digit_label_ok(), F.lit("bad_label"))
        .when(F.col("split").isNull() | ~split_ok(), F.lit("bad_split"))
    )
