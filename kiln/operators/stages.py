"""Persistable pipeline stages wrapping the column operators.

Stages save their parameters with Spark ML's default writer, so a fitted
``PipelineModel`` holding them (and MLlib models) saves and reloads as one
unit and scores new rows exactly as before saving.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.pixels import to_vector, unpack_bytes


class PixelScaler(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pixel bytes to an ML vector of ``byte / divisor`` values, in stored order."""

    divisor = Param(Params._dummy(), "divisor", "value every byte is divided by",
                    typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol: str = "pixels", outputCol: str = "features", divisor: float = 255.0):
        super().__init__()
        self._setDefault(divisor=255.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tmp = f"_{self.getOutputCol()}_values"
        scaled = unpack_bytes(dataset, self.getInputCol(), tmp, divisor=self.getOrDefault(self.divisor))
        return scaled.withColumn(self.getOutputCol(), to_vector(F.col(tmp))).drop(tmp)


class LabelCaster(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """An integer label column as the double label MLlib estimators take."""

    @keyword_only
    def __init__(self, inputCol: str = "label", outputCol: str = "label_value"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), F.col(self.getInputCol()).cast("double"))
