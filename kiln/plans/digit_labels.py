"""Labels of digit scans in a table of their own, with predictions where a scan has none."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.hashing import md5_prefix_int, seeded_text
from kiln.functions.pixels import unpack_bytes
from kiln.operators import logistic
from kiln.operators.sampling import DEFAULT_SEED
from kiln.session import job_path
from kiln.sources.digits import digit_examples, digit_label_ok, in_small_parts, read_digits, with_vectors
from kiln.sources.keyed_tables import store_keyed


def predicted_labels(scans: DataFrame, folds: int = 5) -> DataFrame:
    """image_id, stored_label and prediction of every scan, by a model that did not learn from it.

    Scans are dealt to ``folds`` by a seeded md5; the quick logistic model of a fold
    learns from the stored labels of all others.
    """
    fold = F.pmod(md5_prefix_int(seeded_text(DEFAULT_SEED, "image_id")), F.lit(folds)).cast("int")
    data = in_small_parts(scans, scans.count()).withColumn("fold", fold).persist(StorageLevel.MEMORY_AND_DISK)
    found = []
    for own in range(folds):
        learned = data.where((F.col("fold") != own) & F.col("stored_label").isNotNull())
        model = logistic.fit_logistic(with_vectors(learned), "lr_quick", label="stored_label")
        found.append(logistic.predict(model, with_vectors(data.where(F.col("fold") == own)), keep=["image_id", "stored_label"]))
    data.unpersist()
    return reduce(DataFrame.unionAll, found)


def digit_labels_complete(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every usable scan with its stored label, or a predicted one where that is missing, for training.

    Labels go to the table ``<out_dir>/labels``, which has no pixels, and pixels to
    ``<out_dir>/pixels``; both are stored by image_id, so labels can be replaced and
    attached again without moving pixels.  Returns image_id, pixels, stored_label,
    prediction and label.
    """
    target = out_dir or job_path(spark, "tables", "digit_labels", source=tables_dir)
    stored = F.when(digit_label_ok(), F.col("label")).alias("stored_label")
    scans = digit_examples(read_digits(spark, tables_dir), labels=None).select("image_id", stored, "pixels")
    pixels = store_keyed(scans, f"{target}/pixels", "image_id")
    labels = predicted_labels(pixels).withColumn("label", F.coalesce("stored_label", "prediction"))
    return attach_stored_labels(pixels.drop("stored_label"), store_keyed(labels, f"{target}/labels", "image_id"))


def attach_stored_labels(pixels: DataFrame, labels: DataFrame) -> DataFrame:
    """Scans with their labels by image_id; scans without a label row are left out."""
    joined = unpack_bytes(pixels.join(labels, "image_id"), "pixels", "values")
    return joined.select("image_id", F.col("values").alias("pixels"), "stored_label", "prediction", "label")
