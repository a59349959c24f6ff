"""Networks inside ML pipelines: fitted, saved, reloaded and scored as one unit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from kiln.operators.network_stage import NetworkClassifier
from kiln.plans.digit_pipeline import digit_network_pipeline


def _points(spark):
    """Made-up points whose class is the quadrant they lie in."""
    source = np.random.default_rng(3)
    points = source.uniform(-1, 1, (800, 2))
    rows = [(i, float(a), float(b), int(a > 0) + 2 * int(b > 0)) for i, (a, b) in enumerate(points)]
    return spark.createDataFrame(rows, "id long, a double, b double, quadrant int")


def test_a_pipeline_predicts_the_same_after_reloading(spark, tmp_path):
    points = _points(spark)
    network = NetworkClassifier(labelCol="quadrant", predictionCol="found", hidden=[16], maxIter=12, stepSize=0.01, batchSize=16)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), network]).fit(points)
    fitted.write().save(str(tmp_path / "pipeline"))
    loaded = PipelineModel.load(str(tmp_path / "pipeline"))
    before, after = (model.transform(points).select("id", "quadrant", "found").orderBy("id").collect() for model in (fitted, loaded))
    assert before == after
    assert np.mean([row.quadrant == row.found for row in after]) > 0.9
    assert NetworkClassifier.load(_saved(network, tmp_path)).getOrDefault("hidden") == [16]


def _saved(stage, folder) -> str:
    stage.write().save(str(folder / "stage"))
    return str(folder / "stage")


def test_odd_features_and_labels(spark):
    rows = spark.createDataFrame([(i, [float(i % 2), 1.0], i % 2) for i in range(40)], "id long, features array<double>, label int")
    model = NetworkClassifier(hidden=[4]).fit(rows)
    odd = spark.createDataFrame([(1, None), (2, [1.0]), (3, [1.0, 1.0])], "id long, features array<double>")
    assert [row.prediction is None for row in model.transform(odd).orderBy("id").collect()] == [True, True, False]
    for wrong in (rows.withColumn("label", F.lit(None).cast("int")), rows.withColumn("label", F.lit(-1)), rows.limit(0)):
        with pytest.raises(ValueError, match="label"):
            NetworkClassifier().fit(wrong)


def test_digits_from_raw_bytes(spark, sf_small, tmp_path):
    scored = digit_network_pipeline(spark, sf_small, str(tmp_path / "model")).collect()
    assert len({row.image_id for row in scored}) == len(scored) >= 100
    assert np.mean([row.label == row.prediction for row in scored]) >= 0.85
