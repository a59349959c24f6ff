"""Regression-pair jobs: cleaning, stand-in pairs, epoch replay, and the 1-10-1 network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import metrics, network, sampling
from kiln.plans.report import note
from kiln.sources.pairs import clean_pairs, dropped_pair_count, read_pairs
from kiln.sources.synthetic import linear_pairs as build_linear_pairs
from kiln.sources.tables import read_table

LINE_MODEL = "line_mlp"


def regression_pairs_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pair_id with one finite x and one finite y, as doubles; drops are counted."""
    raw = read_pairs(spark, tables_dir)
    note(f"regression_pairs_clean: {dropped_pair_count(raw)} pairs dropped as malformed")
    return clean_pairs(raw)


REGRESSION_PAIRS_CLEAN_SQL = """
SELECT DISTINCT pair_id AS id, x[1]::DOUBLE AS x, y[1]::DOUBLE AS y FROM regression_pairs
WHERE x IS NOT NULL AND y IS NOT NULL AND len(x) = 1 AND len(y) = 1
  AND x[1] IS NOT NULL AND y[1] IS NOT NULL AND isfinite(x[1]) AND isfinite(y[1])
"""


def linear_pairs(spark: SparkSession, tables_dir: str, n: int = 100, slope: float = 2.0) -> DataFrame:
    """Stand-in pairs ``(pair_id mod n, slope * x)``, one per distinct pair_id."""
    return build_linear_pairs(read_pairs(spark, tables_dir), "pair_id", n, slope)


LINEAR_PAIRS_SQL = """
SELECT DISTINCT pair_id AS id, (((pair_id % 100) + 100) % 100)::DOUBLE AS x,
       2.0 * (((pair_id % 100) + 100) % 100)::DOUBLE AS y
FROM regression_pairs
"""


def repeat_epochs(spark: SparkSession, tables_dir: str, epochs: int = 5, batch_size: int = 32,
                  steps: int = 5) -> DataFrame:
    """Clean pairs ranked by pair_id in batches of 32, replayed for 5 epochs, batches below 5."""
    pairs = clean_pairs(read_pairs(spark, tables_dir)).select(F.col("id").alias("pair_id"))
    batched = sampling.mini_batches(pairs, "pair_id", batch_size)
    return sampling.repeat_epochs(batched, epochs, steps).select("epoch", "batch_id", "pair_id")


REPEAT_EPOCHS_SQL = """
WITH ex AS (
  SELECT DISTINCT pair_id FROM regression_pairs
  WHERE x IS NOT NULL AND y IS NOT NULL AND len(x) = 1 AND len(y) = 1
    AND x[1] IS NOT NULL AND y[1] IS NOT NULL AND isfinite(x[1]) AND isfinite(y[1])),
r AS (SELECT pair_id, (row_number() OVER (ORDER BY pair_id) - 1) // 32 AS batch_id FROM ex)
SELECT e.range::INTEGER AS epoch, r.batch_id, r.pair_id FROM r, range(1, 6) e WHERE r.batch_id < 5
"""


def line_network(spark: SparkSession, tables_dir: str) -> network.DenseNet:
    return network.read_network(read_table(spark, tables_dir, "net_weights"), LINE_MODEL)


def _score_pairs(pairs: DataFrame, net: network.DenseNet, keep: list[str]) -> DataFrame:
    inputs = pairs.withColumn("_x", F.array("x"))
    scored = network.score(inputs, net, "_x", keep, outputs=("output",))
    return scored.withColumnRenamed("output", "prediction")


def line_mlp_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the saved 1-10-1 ``line_mlp`` for pairs with one finite x."""
    pairs = clean_pairs(read_pairs(spark, tables_dir), need_y=False).withColumnRenamed("id", "pair_id")
    return _score_pairs(pairs, line_network(spark, tables_dir), ["pair_id", "x"])


def mean_squared_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of ``line_mlp`` on clean pairs."""
    pairs = clean_pairs(read_pairs(spark, tables_dir)).withColumnRenamed("id", "pair_id")
    scored = _score_pairs(pairs, line_network(spark, tables_dir), ["pair_id", "x", "y"])
    return metrics.mean_squared_error(scored, "y", "prediction")


_LINE_SQL = """
WITH ex AS (
  SELECT DISTINCT pair_id, x[1]::DOUBLE AS x, y[1]::DOUBLE AS y FROM regression_pairs
  WHERE x IS NOT NULL AND len(x) = 1 AND x[1] IS NOT NULL AND isfinite(x[1]) {where}),
w AS (SELECT * FROM net_weights WHERE model_name = 'line_mlp'),
h AS (
  SELECT ex.pair_id, k.col AS j, greatest(ex.x * k.value + b.value, 0) AS h
  FROM ex JOIN w k ON k.layer = 0 AND k.kind = 'kernel' JOIN w b ON b.layer = 0 AND b.kind = 'bias' AND b.col = k.col),
o AS (
  SELECT h.pair_id, sum(h.h * k.value) + any_value(b.value) AS prediction
  FROM h JOIN w k ON k.layer = 1 AND k.kind = 'kernel' AND k.row = h.j
  JOIN w b ON b.layer = 1 AND b.kind = 'bias' GROUP BY h.pair_id)
"""

LINE_MLP_SCORE_SQL = _LINE_SQL.format(where="") + """
SELECT ex.pair_id, ex.x, o.prediction FROM ex JOIN o USING (pair_id)
"""

MEAN_SQUARED_ERROR_SQL = _LINE_SQL.format(
    where="AND y IS NOT NULL AND len(y) = 1 AND y[1] IS NOT NULL AND isfinite(y[1])") + """
SELECT count(*) AS n, avg((ex.y - o.prediction) ^ 2) AS mse FROM ex JOIN o USING (pair_id)
"""
