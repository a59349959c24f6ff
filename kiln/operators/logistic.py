"""Multinomial logistic regression presets on MLlib.

MLlib fits on executors (gradients are tree-aggregated), so only the
coefficient matrix reaches the Spark driver.  Features arrive as ML vectors, or as
arrays of doubles, which are converted at this boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.pixels import to_vector


@dataclass(frozen=True)
class LogisticPreset:
    name: str
    max_iter: int
    reg: float
    elastic_net: float


# Iterations, regularisation and elastic-net mix of the three standard settings.
PRESETS = {
    "lr_strong": LogisticPreset("lr_strong", 10, 0.3, 0.8),
    "lr_full": LogisticPreset("lr_full", 20, 0.01, 0.5),
    "lr_quick": LogisticPreset("lr_quick", 10, 0.01, 0.5),
}


def estimator(preset: str | LogisticPreset, features: str = "features", label: str = "label") -> LogisticRegression:
    p = PRESETS[preset] if isinstance(preset, str) else preset
    return LogisticRegression(
        maxIter=p.max_iter, regParam=p.reg, elasticNetParam=p.elastic_net,
        family="multinomial", featuresCol=features, labelCol=label,
    )


def as_vectors(df: DataFrame, src: str = "features", dst: str = "features") -> DataFrame:
    """Set ``dst`` to the column ``src`` as ML vectors."""
    return df.withColumn(dst, F.col(src) if isinstance(df.schema[src].dataType, VectorUDT) else to_vector(F.col(src)))


def fit_logistic(train: DataFrame, preset: str | LogisticPreset = "lr_quick",
                 features: str = "features", label: str = "label") -> LogisticRegressionModel:
    """Fit the preset on ``train`` (features as vectors or arrays of doubles, integer label)."""
    data = as_vectors(train.select(features, F.col(label).cast("double").alias(label)), features, features)
    return estimator(preset, features, label).fit(data)


def predict(model: LogisticRegressionModel, df: DataFrame, features: str = "features",
            keep: list[str] | None = None) -> DataFrame:
    """Append an integer ``prediction`` to ``df`` (features as vectors or arrays of doubles)."""
    keep = [c for c in df.columns if c != features] if keep is None else keep
    scored = model.transform(as_vectors(df.select(*keep, features), features, features))
    return scored.select(*keep, F.col("prediction").cast("int").alias("prediction"))


def save_model(model: LogisticRegressionModel, path: str) -> str:
    """Write the model to ``path``, replacing what is there."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> LogisticRegressionModel:
    """Read a model written by :func:`save_model`; a missing path raises a clear error."""
    try:
        return LogisticRegressionModel.load(path)
    except Exception as exc:
        raise FileNotFoundError(f"no logistic model can be read at {path!r}: {exc}") from exc
