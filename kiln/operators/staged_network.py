"""A staged digit network (pack pixel columns, then dense layers) saved and loaded as one unit.

The unit is a folder with the weights table and a description that names the packed
columns and carries a digest of the weights.  The description is written last, so a
save that broke off, or mixed old and new files, is noticed on loading.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from kiln.operators import network

MODEL = "staged_network"


def _digest(net: network.DenseNet) -> str:
    return hashlib.sha256(net.flat().tobytes()).hexdigest()


def save_staged(spark: SparkSession, path: str, inputs: list[str], net: network.DenseNet) -> None:
    """Write the fitted stages below ``path``, replacing a unit saved there before."""
    network.write_weights(network.weights_frame(spark, net, MODEL), f"{path}/weights")
    unit = json.dumps({"inputs": inputs, "sizes": net.sizes, "weights_sha256": _digest(net)})
    spark.createDataFrame([(unit,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/stages")


def load_staged(spark: SparkSession, path: str) -> tuple[list[str], network.DenseNet]:
    """The packed columns and the network saved at ``path``; raises ValueError if they are missing or incomplete."""
    try:
        line = spark.read.text(f"{path}/stages").first()
        net = network.read_network(network.read_weights(spark, f"{path}/weights"), MODEL)
    except (AnalysisException, ValueError) as error:
        raise ValueError(f"{path} holds no whole staged network") from error
    unit = json.loads(line["value"]) if line else {}
    if unit.get("weights_sha256") != _digest(net):
        raise ValueError(f"{path} holds no whole staged network: weights and description differ")
    return unit["inputs"], net
