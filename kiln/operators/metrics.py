"""Evaluation aggregates: accuracy, confusion counts, cross-entropy, squared error.

Every metric is a partial-then-final hash aggregation, so a key holding a
large share of rows (one writer, one class) is combined map-side before the
shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.scores import log_sum_exp
from kiln.operators.network import batch_matrix
from kiln.session import ship_package

PROB_FLOOR = 1e-7


def correct(label: str = "label", prediction: str = "prediction") -> Column:
    return (F.col(label) == F.col(prediction)).cast("int")


def accuracy_by(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n``, ``n_correct`` and ``accuracy`` (a fraction) per group of ``by``."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"), F.sum(correct(label, prediction)).cast("bigint").alias("n_correct")
    ).withColumn("accuracy", F.col("n_correct") / F.col("n"))


def accuracy_with_total(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-label accuracy plus one row with NULL label covering all rows."""
    return df.rollup(label).agg(
        F.count("*").alias("n"), F.sum(correct(label, prediction)).cast("bigint").alias("n_correct")
    ).withColumn("accuracy", F.col("n_correct") / F.col("n")).select(
        F.col(label).cast("int").alias(label), "n", "n_correct", "accuracy")


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Share of rows whose prediction equals the label."""
    row = df.agg(F.avg(correct(label, prediction).cast("double")).alias("a")).first()
    return float(row["a"]) if row and row["a"] is not None else float("nan")


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.groupBy(label, prediction).agg(F.count("*").alias("n"))


def row_cross_entropy_logits(scores: Column, label: Column) -> Column:
    """``ln sum exp z - z[label]`` for index labels."""
    return log_sum_exp(scores) - F.element_at(scores, label + 1)


def row_cross_entropy_probs(probs: Column, label: Column) -> Column:
    """``-ln(max(p[label], 1e-7))`` for index labels."""
    return -F.log(F.greatest(F.element_at(probs, label + 1), F.lit(PROB_FLOOR)))


def row_cross_entropy_one_hot(probs: Column, one_hot: Column) -> Column:
    """``-sum_k y_k ln(max(p_k, 1e-7))`` for one-hot labels."""
    terms = F.zip_with(probs, one_hot, lambda p, y: -y * F.log(F.greatest(p, F.lit(PROB_FLOOR))))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def mean_squared_error(df: DataFrame, target: str = "y", prediction: str = "prediction") -> DataFrame:
    return df.agg(F.count("*").alias("n"),
                  F.avg(F.pow(F.col(target) - F.col(prediction), 2)).alias("mse"))


def class_vector_means(df: DataFrame, label: str, values: str, width: int, divisor: float = 1.0) -> DataFrame:
    """Per label: row count and element-wise mean of a fixed-width vector column.

    Each Arrow batch is summed per label in NumPy, so a task emits at most one
    partial row per label present; only those partial sums are exploded and
    combined across tasks.  ``values`` holds bytes (read as 0-255) or numbers;
    every value is divided by ``divisor``.
    """
    ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            x, ok = batch_matrix(batch, values, width, divisor)
            labels = batch.column(batch.schema.get_field_index(label)).to_numpy(zero_copy_only=False)[ok]
            if len(labels) == 0:
                continue
            keys, inverse = np.unique(labels, return_inverse=True)
            sums = np.zeros((len(keys), width))
            np.add.at(sums, inverse, x)
            counts = np.bincount(inverse, minlength=len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.astype(np.int32)), pa.array(counts.astype(np.int64)),
                 pa.array(list(sums), pa.list_(pa.float64()))], names=["label", "n", "sums"])

    partial = df.select(label, values).mapInArrow(run, "label int, n bigint, sums array<double>")
    counts = partial.groupBy("label").agg(F.sum("n").alias("n"))
    cells = partial.select("label", F.posexplode("sums").alias("pos", "v")).groupBy("label", "pos").agg(
        F.sum("v").alias("total"))
    means = cells.join(counts, "label").select("label", "pos", (F.col("total") / F.col("n")).alias("mean"), "n")
    return means.groupBy("label").agg(
        F.first("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "mean"))), lambda s: s["mean"]).alias("means"),
    )
