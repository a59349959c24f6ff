"""Class-score jobs over stored score vectors: softmax, argmax and cross-entropy.

The scores are the first 10 elements of each ``embeddings`` row; all work is
built-in array functions, so it stays in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.scores import argmax, first_k, softmax
from kiln.operators import metrics
from kiln.sources.tables import read_table

CLASSES = 10


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    emb = read_table(spark, tables_dir, "embeddings")
    return emb.select("vec_id", first_k(F.col("embedding"), CLASSES).alias("z"), "label")


def softmax_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row, softmax probabilities of the 10 scores (NULL for NULL or short scores)."""
    return _scores(spark, tables_dir).select("vec_id", softmax(F.col("z")).alias("probabilities"))


def argmax_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row, the zero-based index of the largest of the 10 scores, lowest on ties."""
    return _scores(spark, tables_dir).select("vec_id", argmax(F.col("z")).alias("prediction"))


def cross_entropy_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-entropy of the scores against labels 0-9, from logits and from probabilities."""
    rows = _scores(spark, tables_dir).where(F.col("z").isNotNull() & F.col("label").between(0, CLASSES - 1))
    probs = softmax(F.col("z"))
    return rows.agg(
        F.count("*").alias("n"),
        F.avg(metrics.row_cross_entropy_logits(F.col("z"), F.col("label"))).alias("loss_from_logits"),
        F.avg(metrics.row_cross_entropy_probs(probs, F.col("label"))).alias("loss_from_probabilities"),
    )


_Z = "CASE WHEN len(embedding) >= 10 THEN list_transform(embedding[1:10], lambda v: v::DOUBLE) END"

SOFTMAX_SCORES_SQL = f"""
WITH s AS (SELECT vec_id, {_Z} AS z FROM embeddings)
SELECT vec_id, list_transform(z, lambda v: exp(v - list_max(z)) / list_sum(list_transform(z, lambda u: exp(u - list_max(z)))))
  AS probabilities
FROM s
"""

ARGMAX_SCORES_SQL = f"""
WITH s AS (SELECT vec_id, {_Z} AS z FROM embeddings)
SELECT vec_id, (list_position(z, list_max(z)) - 1)::INTEGER AS prediction FROM s
"""

CROSS_ENTROPY_LOSS_SQL = f"""
WITH s AS (SELECT vec_id, {_Z} AS z, label FROM embeddings),
r AS (
  SELECT z, label, list_max(z) + ln(list_sum(list_transform(z, lambda v: exp(v - list_max(z))))) AS lse FROM s
  WHERE z IS NOT NULL AND label BETWEEN 0 AND 9)
SELECT count(*) AS n, avg(lse - z[label + 1]) AS loss_from_logits,
       avg(-ln(greatest(exp(z[label + 1] - lse), 1e-7))) AS loss_from_probabilities
FROM r
"""
