"""Digit-scan table jobs: counts, checks, encodings, splits, batches and reports.

Each job reads ``digit_images`` from ``tables_dir``, applies the checks it
needs before anything else (so the filters reach the Parquet scan), and keeps
one row per image_id.  The ``*_SQL`` constants state the same results in
DuckDB SQL over the stored tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.pixels import from_vector, nest_rows, to_vector, unpack_bytes
from kiln.functions.scores import one_hot
from kiln.operators import metrics, sampling
from kiln.plans.report import note, store_rejects
from kiln.sources.synthetic import random_labeled as build_random_labeled
from kiln.sources.synthetic import with_parity
from kiln.sources.tables import read_table
from kiln.sources.digits import (
    IMAGE_BYTES, SIDE, clean_digits, digit_examples, quality_report, read_digits, with_features,
)

# Shared DuckDB fragments: the clean-example filters of the jobs below.
_CLEAN = ("pixels IS NOT NULL AND octet_length(pixels) = 784 AND height = 28 AND width = 28 "
          "AND label BETWEEN 0 AND 9")
_BYTES = "list_transform(range(784), lambda i: ('0x' || substr(hex(pixels), 2 * i + 1, 2))::INTEGER)"
_BUCKET = "(('0x' || substr(md5('12345:' || image_id::VARCHAR), 1, 8))::BIGINT % 10000)"


def digit_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scan rows (repeats included) and distinct scans, with no filter."""
    raw = read_digits(spark, tables_dir)
    return raw.agg(F.count("*").alias("n_rows"), F.count_distinct("image_id").alias("n_images"))


DIGIT_ROW_COUNT_SQL = "SELECT count(*) AS n_rows, count(DISTINCT image_id) AS n_images FROM digit_images"


def digit_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per problem kind, so a load can be judged before training."""
    return quality_report(read_digits(spark, tables_dir))


DIGIT_QUALITY_REPORT_SQL = """
SELECT 'repeated_row' AS problem, count(*) - count(DISTINCT image_id) AS n_rows FROM digit_images
UNION ALL SELECT 'pixels_missing', count(*) FILTER (WHERE pixels IS NULL) FROM digit_images
UNION ALL SELECT 'bad_size', count(*) FILTER (WHERE pixels IS NOT NULL AND
    (octet_length(pixels) <> height * width OR height <> 28 OR width <> 28)) FROM digit_images
UNION ALL SELECT 'label_missing', count(*) FILTER (WHERE label IS NULL) FROM digit_images
UNION ALL SELECT 'bad_label', count(*) FILTER (WHERE label IS NOT NULL AND label NOT BETWEEN 0 AND 9) FROM digit_images
UNION ALL SELECT 'bad_split', count(*) FILTER (WHERE split IS NULL OR lower(trim(split)) NOT IN ('train', 'test'))
    FROM digit_images
UNION ALL SELECT 'late_load', count(*) FILTER (WHERE loaded_at > captured_at + INTERVAL 1 DAY) FROM digit_images
"""


def class_balance_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct usable scans per normalised split and label, unlabelled (NULL) included."""
    ex = digit_examples(read_digits(spark, tables_dir), labels="digit_or_null", splits=("train", "test"),
                        columns=("image_id", "split", "label"))
    return ex.groupBy("split", "label").agg(F.count("*").alias("n_images"))


CLASS_BALANCE_BY_SPLIT_SQL = """
SELECT split, label, count(*) AS n_images FROM (
  SELECT DISTINCT image_id, lower(trim(split)) AS split, label FROM digit_images
  WHERE pixels IS NOT NULL AND octet_length(pixels) = 784 AND height = 28 AND width = 28
    AND (label IS NULL OR label BETWEEN 0 AND 9) AND lower(trim(split)) IN ('train', 'test'))
GROUP BY split, label
"""


def labeled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard example table: id, features (bytes / 255) and label, any split."""
    ex = with_features(clean_digits(spark, tables_dir))
    return ex.select(F.col("image_id").alias("id"), "features", "label")


LABELED_TABLE_SQL = f"""
SELECT DISTINCT image_id AS id, list_transform({_BYTES}, lambda v: v / 255.0) AS features, label
FROM digit_images WHERE {_CLEAN}
"""


def scale_pixels(spark: SparkSession, tables_dir: str, divisor: float = 255.0) -> DataFrame:
    """Every byte of a 784-byte scan as ``byte / divisor``, in stored order."""
    ex = digit_examples(read_digits(spark, tables_dir), dims=False, labels=None, columns=("image_id", "pixels"))
    return unpack_bytes(ex, "pixels", "scaled", divisor=divisor, keep=["image_id"])


SCALE_PIXELS_SQL = f"""
SELECT DISTINCT image_id, list_transform({_BYTES}, lambda v: v / 255.0) AS scaled
FROM digit_images WHERE pixels IS NOT NULL AND octet_length(pixels) = 784
"""


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled pixels as the dense ML vector trainers take, shown converted back to an array."""
    scaled = scale_pixels(spark, tables_dir)
    vectors = scaled.select("image_id", to_vector(F.col("scaled")).alias("vector"))
    return vectors.select("image_id", from_vector(F.col("vector")).alias("features"))


FEATURE_VECTORS_SQL = SCALE_PIXELS_SQL.replace("AS scaled", "AS features")


def flatten_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 28x28 scan as nested rows (``image``) and as one row-major array (``flat``)."""
    raw = read_digits(spark, tables_dir)
    ex = digit_examples(raw, labels=None, columns=("image_id", "pixels"))
    ints = unpack_bytes(ex, "pixels", "flat", keep=["image_id"])
    out = ints.select("image_id", nest_rows(F.col("flat"), SIDE, SIDE).alias("image"), "flat")
    left_out = raw.where(~(F.col("pixels").isNotNull() & (F.length("pixels") == IMAGE_BYTES)
                           & (F.col("height") == SIDE) & (F.col("width") == SIDE)))
    note(f"flatten_image: {left_out.select('image_id').distinct().count()} scans left out for size")
    return out


FLATTEN_IMAGE_SQL = f"""
SELECT image_id, list_transform(range(28), lambda r: flat[28 * r + 1: 28 * r + 28]) AS image, flat FROM (
  SELECT DISTINCT image_id, {_BYTES} AS flat FROM digit_images
  WHERE pixels IS NOT NULL AND octet_length(pixels) = 784 AND height = 28 AND width = 28)
"""


def one_hot_labels(spark: SparkSession, tables_dir: str, depth: int = 10) -> DataFrame:
    """Labels as ``depth`` one-hot doubles; NULL stays NULL, out-of-range labels are reported."""
    raw = read_digits(spark, tables_dir)
    ex = digit_examples(raw, size=False, dims=False, labels=None, columns=("image_id", "label"))
    bad = ex.where(F.col("label").isNotNull() & ~F.col("label").between(0, depth - 1))
    store_rejects(bad.select("image_id", "label"), "one_hot_labels", f"scans have labels outside 0-{depth - 1}", tables_dir, "image_id")
    good = ex.where(F.col("label").isNull() | F.col("label").between(0, depth - 1))
    return good.select("image_id", "label", one_hot(F.col("label"), depth).alias("encoded"))


ONE_HOT_LABELS_SQL = """
SELECT image_id, label,
  CASE WHEN label IS NULL THEN NULL ELSE list_transform(range(10), lambda k: CASE WHEN k = label THEN 1.0 ELSE 0.0 END)
  END AS encoded
FROM (SELECT DISTINCT image_id, label FROM digit_images WHERE label IS NULL OR label BETWEEN 0 AND 9)
"""


def fit_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot codes whose width is learned: the largest label present plus one, none dropped.

    MLlib's ``OneHotEncoder`` (keeping the last class) learns the width in one
    aggregation pass; codes are returned as arrays of doubles.
    """
    ex = digit_examples(read_digits(spark, tables_dir), size=False, dims=False, labels="non_negative",
                        columns=("image_id", "label"))
    if ex.isEmpty():
        return ex.select("image_id", "label", F.lit(None).cast("array<double>").alias("encoded"))
    encoder = OneHotEncoder(inputCols=["label"], outputCols=["_code"], dropLast=False, handleInvalid="error")
    coded = encoder.fit(ex).transform(ex)
    return coded.select("image_id", "label", from_vector(F.col("_code")).alias("encoded"))


FIT_ONE_HOT_SQL = """
WITH ex AS (SELECT DISTINCT image_id, label FROM digit_images WHERE label >= 0),
w AS (SELECT max(label) + 1 AS width FROM ex)
SELECT image_id, label, list_transform(range(width), lambda k: CASE WHEN k = label THEN 1.0 ELSE 0.0 END) AS encoded
FROM ex, w
"""


def hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test part of each clean example from a seeded md5 bucket (seed 12345, 80%)."""
    ex = clean_digits(spark, tables_dir, columns=("image_id",))
    return sampling.hash_split(ex, "image_id").select("image_id", "bucket", "part")


HASH_SPLIT_SQL = f"""
SELECT image_id, {_BUCKET} AS bucket, CASE WHEN {_BUCKET} < 8000 THEN 'train' ELSE 'test' END AS part
FROM (SELECT DISTINCT image_id FROM digit_images WHERE {_CLEAN})
"""


def head_percent(spark: SparkSession, tables_dir: str, pct: float = 10.0) -> DataFrame:
    """The first ``pct`` percent of clean train examples by image_id (a prefix, not a sample)."""
    ex = clean_digits(spark, tables_dir, split="train", columns=("image_id", "label"))
    return sampling.head_percent(ex, "image_id", pct)


HEAD_PERCENT_SQL = f"""
WITH ex AS (SELECT DISTINCT image_id, label FROM digit_images WHERE {_CLEAN} AND lower(trim(split)) = 'train'),
ranked AS (SELECT image_id, label, row_number() OVER (ORDER BY image_id) AS r FROM ex)
SELECT image_id, label FROM ranked WHERE r <= (SELECT floor(count(*) * 10 / 100.0 + 0.5) FROM ex)
"""


def native_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 seeded ``randomSplit`` of clean examples; membership may depend on partitioning."""
    ex = clean_digits(spark, tables_dir, columns=("image_id",))
    return sampling.native_random_split(ex, (0.8, 0.2), sampling.DEFAULT_SEED)


def take_first(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw rows by image_id (repeats are separate rows), as a top-n."""
    raw = read_digits(spark, tables_dir).select("image_id", "writer_id", "split", "label")
    return raw.orderBy("image_id").limit(n)


TAKE_FIRST_SQL = """
SELECT image_id, writer_id, split, label FROM digit_images ORDER BY image_id LIMIT 10
"""


def range_parity_preview(spark: SparkSession, tables_dir: str, take: int = 10, modulus: int = 2) -> DataFrame:
    """Smoke job: any ``take`` raw rows with ``image_id mod modulus``, stopping early."""
    rows = read_digits(spark, tables_dir).select("image_id").limit(take)
    return with_parity(rows, "image_id", modulus)


def mini_batches(spark: SparkSession, tables_dir: str, size: int = 32) -> DataFrame:
    """Clean examples in image_id order cut into consecutive batches of ``size``, stacked."""
    ex = clean_digits(spark, tables_dir, columns=("image_id", "label"))
    batched = sampling.mini_batches(ex, "image_id", size)
    return sampling.stack_batches(batched, "image_id", ["label"]).select(
        "batch_id", F.col("n_rows").cast("int"), "image_ids", "labels")


MINI_BATCHES_SQL = f"""
WITH ex AS (SELECT DISTINCT image_id, label FROM digit_images WHERE {_CLEAN}),
r AS (SELECT image_id, label, (row_number() OVER (ORDER BY image_id) - 1) // 32 AS batch_id FROM ex)
SELECT batch_id, count(*)::INTEGER AS n_rows, list(image_id ORDER BY image_id) AS image_ids,
       list(label ORDER BY image_id) AS labels
FROM r GROUP BY batch_id
"""


def epoch_shuffle(spark: SparkSession, tables_dir: str, epochs: int = 3) -> DataFrame:
    """A new reproducible order of the clean train examples for each epoch 1..epochs."""
    ex = clean_digits(spark, tables_dir, split="train", columns=("image_id",))
    return sampling.epoch_shuffle(ex, "image_id", epochs, sampling.DEFAULT_SEED)


EPOCH_SHUFFLE_SQL = f"""
WITH ex AS (SELECT DISTINCT image_id FROM digit_images WHERE {_CLEAN} AND lower(trim(split)) = 'train'),
e AS (SELECT range::INTEGER AS epoch FROM range(1, 4))
SELECT epoch, image_id,
  row_number() OVER (PARTITION BY epoch ORDER BY md5('12345:' || epoch || ':' || image_id), image_id) AS position
FROM ex, e
"""


def feed_records_from_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean train scans as feed records: a [1, 28, 28] image in [0, 1] and a one-hot label."""
    ex = with_features(clean_digits(spark, tables_dir, split="train"), dst="image")
    return ex.select(
        F.col("image_id").alias("record_id"),
        F.array(F.lit(1), F.lit(SIDE), F.lit(SIDE)).alias("shape"),
        "image",
        one_hot(F.col("label"), 10).alias("label"),
    )


FEED_RECORDS_FROM_IMAGES_SQL = f"""
SELECT DISTINCT image_id AS record_id, [1, 28, 28] AS shape,
  list_transform({_BYTES}, lambda v: v / 255.0) AS image,
  list_transform(range(10), lambda k: CASE WHEN k = label THEN 1.0 ELSE 0.0 END) AS label
FROM digit_images WHERE {_CLEAN} AND lower(trim(split)) = 'train'
"""


def duplicate_pixels_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct scans with byte-identical pixels, flagging groups across splits.

    Scans are grouped on a SHA-256 digest of the pixels, so the shuffles carry
    32 bytes per scan instead of the payload.
    """
    raw = read_digits(spark, tables_dir).where(F.col("pixels").isNotNull())
    keyed = raw.select("image_id", F.sha2("pixels", 256).alias("digest"),
                       F.lower(F.trim("split")).alias("split")).dropDuplicates(["image_id"])
    groups = keyed.groupBy("digest").agg(
        F.count("*").alias("n"),
        F.array_sort(F.collect_list("image_id")).alias("image_ids"),
        F.array_sort(F.collect_set("split")).alias("splits"),
    ).where(F.col("n") >= 2)
    return groups.select("image_ids", "n", "splits", (F.size("splits") > 1).alias("cross_split"))


DUPLICATE_PIXELS_REPORT_SQL = """
WITH ex AS (SELECT DISTINCT image_id, pixels, lower(trim(split)) AS split FROM digit_images WHERE pixels IS NOT NULL)
SELECT list_sort(list(image_id)) AS image_ids, count(*) AS n,
  list_sort(list_distinct(list(split) FILTER (WHERE split IS NOT NULL))) AS splits,
  len(list_distinct(list(split) FILTER (WHERE split IS NOT NULL))) > 1 AS cross_split
FROM ex GROUP BY pixels HAVING count(*) >= 2
"""


def mean_image_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label, the element-wise mean of the scaled images of its clean examples.

    Tasks sum scaled pixels per label in NumPy and ship one partial row per
    label, so a class holding most of the scans costs one row per task.
    """
    ex = clean_digits(spark, tables_dir).select("label", "pixels")
    means = metrics.class_vector_means(ex, "label", "pixels", IMAGE_BYTES, divisor=255.0)
    return means.select("label", F.col("n").cast("bigint"), F.col("means").alias("mean_pixels"))


MEAN_IMAGE_BY_CLASS_SQL = f"""
WITH ex AS (SELECT DISTINCT image_id, label, {_BYTES} AS px FROM digit_images WHERE {_CLEAN}),
cells AS (SELECT label, unnest(range(784)) AS pos, unnest(px) / 255.0 AS v FROM ex),
m AS (SELECT label, pos, avg(v) AS mean, count(*) AS n FROM cells GROUP BY label, pos)
SELECT label, max(n) AS n, list(mean ORDER BY pos) AS mean_pixels FROM m GROUP BY label
"""


def widen_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean examples as one double column per one-hot class (y_0..y_9) and pixel (x_0..x_783)."""
    ex = with_features(clean_digits(spark, tables_dir))
    return widen(ex, "image_id")


def widen(ex: DataFrame, id_col: str, classes: int = 10, width: int = IMAGE_BYTES) -> DataFrame:
    """Spread ``label`` and ``features`` into scalar columns, labels first, in one select."""
    labels = [(F.col("label") == k).cast("double").alias(f"y_{k}") for k in range(classes)]
    pixels = [F.col("features")[j].alias(f"x_{j}") for j in range(width)]
    return ex.select(F.col(id_col).alias("id"), *labels, *pixels)


def pixel_columns(width: int = IMAGE_BYTES) -> list[str]:
    return [f"x_{j}" for j in range(width)]


def assemble(wide: DataFrame, inputs: list[str], id_col: str = "id", keep: list[str] | None = None) -> DataFrame:
    """Pack the named numeric columns into ``features`` (an array), refusing label columns.

    Label columns among the inputs fail the job before any data is read.  A
    NULL in any input fails the job while the row is packed, naming its id,
    so no separate checking pass is needed.  ``keep`` names further columns
    carried along (for example the label columns).
    """
    labels = [c for c in inputs if c.startswith("y_") or c == "label"]
    if labels:
        raise ValueError(f"label columns may not be features: {labels}")
    values = F.array(*[F.col(c).cast("double") for c in inputs])
    has_null = F.exists(values, lambda v: v.isNull())
    message = F.concat(F.lit(f"row {id_col}="), F.col(id_col).cast("string"),
                       F.lit(" has a NULL among the feature columns"))
    features = F.when(has_null, F.raise_error(message).cast("array<double>")).otherwise(values)
    return wide.select(id_col, *(keep or []), features.alias("features"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widened clean examples packed back into a feature array from x_0..x_783 only."""
    return assemble(widen_examples(spark, tables_dir), pixel_columns())


ASSEMBLE_FEATURES_SQL = LABELED_TABLE_SQL.replace(", label\n", "\n")


def range_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster health check: spread plant_species over the executors and count there."""
    rows = read_table(spark, tables_dir, "plant_species")
    spread = rows.repartition(spark.sparkContext.defaultParallelism)
    return spread.agg(F.count("*").alias("n_rows"))


RANGE_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM plant_species"


def random_labeled(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Seeded negative-control rows: per distinct image_id, 784 uniform features and a label."""
    return build_random_labeled(read_digits(spark, tables_dir), "image_id", seed=seed)


def scaled_examples(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    return with_features(clean_digits(spark, tables_dir, split=split))



def writer_split_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per writer, clean scans in the train and test splits, flagging writers found in both.

    A writer whose scans sit in both splits lets a model be tested on
    handwriting it has seen; writer-independent evaluation needs them apart.
    One writer may hold a large share of the scans: the counts are partial
    aggregates combined map-side before the shuffle.
    """
    ex = digit_examples(read_digits(spark, tables_dir), labels="digit_or_null", splits=("train", "test"),
                        columns=("image_id", "writer_id", "split"))
    per_writer = ex.groupBy("writer_id").agg(
        F.count(F.when(F.col("split") == "train", True)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", True)).alias("n_test"))
    return per_writer.withColumn("in_both", (F.col("n_train") > 0) & (F.col("n_test") > 0))


WRITER_SPLIT_OVERLAP_SQL = """
WITH ex AS (
  SELECT DISTINCT image_id, writer_id, lower(trim(split)) AS split FROM digit_images
  WHERE pixels IS NOT NULL AND octet_length(pixels) = 784 AND height = 28 AND width = 28
    AND (label IS NULL OR label BETWEEN 0 AND 9) AND lower(trim(split)) IN ('train', 'test'))
SELECT writer_id, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
       count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0 AS in_both
FROM ex GROUP BY writer_id
"""
