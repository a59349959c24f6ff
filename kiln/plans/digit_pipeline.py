"""The digit network as a stage of an ML pipeline."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.network_stage import NetworkClassifier
from kiln.operators.stages import PixelScaler
from kiln.session import job_path
from kiln.sources.digits import clean_digits


def digit_network_pipeline(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit pixel scaling and a 784-128-10 dropout network as one pipeline, save it, and score the test split with the reload.

    Learns from the clean train split.  Returns image_id, label and prediction.
    """
    path = model_path or job_path(spark, "models", "digit_network_pipeline", source=tables_dir)
    stages = [PixelScaler(inputCol="pixels", outputCol="features"), NetworkClassifier(idCol="image_id", hidden=[128], dropout=0.2)]
    Pipeline(stages=stages).fit(clean_digits(spark, tables_dir, split="train")).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(clean_digits(spark, tables_dir, split="test"))
    return scored.select("image_id", "label", F.col("prediction").cast("int").alias("prediction"))
