"""Dense networks as pipeline stages: an estimator, and a model that saves and loads itself.

A ``Pipeline`` can hold a network beside MLlib's own stages; the fitted pipeline is
saved and reloaded as one unit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators import network
from kiln.session import ship_package

MODEL = "network_stage"


def _values(dataset: DataFrame, features: str) -> Column:
    """Features as an array, whether they are stored as a vector or an array."""
    return vector_to_array(F.col(features)) if isinstance(dataset.schema[features].dataType, VectorUDT) else F.col(features)


class NetworkClassifier(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasStepSize, HasSeed,
                        DefaultParamsReadable, DefaultParamsWritable):
    """A ReLU network with softmax output, trained in ``maxIter`` shard-averaged epochs of Adam.

    ``hidden`` lists the sizes of the hidden layers; the first and last layer follow
    from the data, whose labels are 0, 1, 2 and so on.  ``idCol`` names a unique column,
    which deals the rows to the shards.
    """

    idCol = Param(Params._dummy(), "idCol", "unique column that deals rows to shards", typeConverter=TypeConverters.toString)
    hidden = Param(Params._dummy(), "hidden", "sizes of the hidden layers", typeConverter=TypeConverters.toListInt)
    dropout = Param(Params._dummy(), "dropout", "share of hidden values left out in training", typeConverter=TypeConverters.toFloat)
    batchSize = Param(Params._dummy(), "batchSize", "rows of one step", typeConverter=TypeConverters.toInt)
    shards = Param(Params._dummy(), "shards", "least number of shards", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction", idCol: str = "id",
                 hidden: list[int] | None = None, dropout: float = 0.0, batchSize: int = 32, shards: int = 4, maxIter: int = 5,
                 stepSize: float = 0.001, seed: int = 12345):
        super().__init__()
        self._setDefault(hidden=[128], idCol="id", dropout=0.0, batchSize=32, shards=4, maxIter=5, stepSize=0.001, seed=12345)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        key, label = self.getOrDefault("idCol"), self.getLabelCol()
        rows = dataset.select(F.col(key).alias("_key"), _values(dataset, self.getFeaturesCol()).alias("_x"), F.col(label).cast("int").alias("_y"))
        width, least, most, missing = rows.agg(F.max(F.size("_x")), F.min("_y"), F.max("_y"), F.count_if(F.col("_x").isNull() | F.col("_y").isNull())).first()
        if missing or most is None or least < 0:
            raise ValueError("every row needs features and a label of 0 or more")
        data = network.TrainingData(rows, "_x", "_y", width=width)
        cfg = network.AveragedConfig(
            epochs=self.getMaxIter(), shards=self.getOrDefault("shards"), shard_rows=network.SHARD_ROWS, batch_size=self.getOrDefault("batchSize"),
            lr=self.getStepSize(), dropout=self.getOrDefault("dropout"), seed=self.getSeed())
        init = network.init_network([width, *self.getOrDefault("hidden"), most + 1], cfg.seed)
        if init.n_weights > network.MAX_WEIGHTS:
            raise ValueError(f"a network of {init.n_weights} weights is too large to send to every executor")
        net, _ = network.train_averaged(data, "_key", init, cfg)
        return self._copyValues(NetworkModel(net))


class NetworkModel(Model, HasFeaturesCol, HasPredictionCol, MLReadable, MLWritable):
    """A trained network; appends the label with the highest score, the lowest on ties, and NULL for rows of another width."""

    def __init__(self, net: network.DenseNet | None = None):
        super().__init__()
        self.net = net

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        ship_package(spark)
        sent = spark.sparkContext.broadcast(self.net)

        @F.pandas_udf("double")
        def predict(values: pd.Series) -> pd.Series:
            fits = np.array([x is not None and len(x) == sent.value.sizes[0] for x in values], bool)
            found = np.full(len(values), np.nan)
            if fits.any():
                found[fits] = network.argmax_rows(sent.value.logits(np.stack(values[fits].to_list())))
            return pd.Series(found)  # NaN becomes NULL

        return dataset.withColumn(self.getPredictionCol(), predict(_values(dataset, self.getFeaturesCol())))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    """The stage's settings, and its weights as a weights table."""

    def __init__(self, model: NetworkModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        network.write_weights(network.weights_frame(self.sparkSession, self.model.net, MODEL), f"{path}/weights")


class _Reader(MLReader):
    def load(self, path: str) -> NetworkModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = NetworkModel(network.read_network(network.read_weights(self.sparkSession, f"{path}/weights"), MODEL))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
