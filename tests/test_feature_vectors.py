"""Feature vectors made straight from pixel bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kiln.functions.pixels import bytes_to_vectors
from kiln.operators import logistic
from kiln.plans import digit_logistic
from kiln.sources.digits import with_features


def test_vectors_hold_the_scaled_bytes(spark):
    cells = [bytes([0, 255, 51]), None, bytes(3), b"\x01", bytes([7, 8, 9])]
    rows = spark.createDataFrame([(k, None if c is None else bytearray(c)) for k, c in enumerate(cells)], "id int, raw binary").coalesce(1)
    found = {r.id: r.v for r in bytes_to_vectors(rows, "raw", "v", 255.0, size=3).collect()}
    for k, cell in enumerate(cells):
        if cell is None or len(cell) != 3:
            assert found[k] is None
        else:
            assert found[k].toArray().tolist() == [b / 255.0 for b in cell]


def test_logistic_training_takes_vectors_and_finds_the_same_model(spark, sf_tiny, monkeypatch):
    models, fit = [], logistic.fit_logistic

    def both(train, preset):
        assert train.schema["features"].dataType.typeName() == "vectorudt"
        models.append(fit(train, preset))
        return models[-1]

    monkeypatch.setattr(logistic, "fit_logistic", both)
    parted = digit_logistic._split_examples(spark, sf_tiny, "train")
    digit_logistic._fit_and_hold_out(parted, "lr_quick")
    plain = fit(with_features(parted.where(F.col("part") == "train")), "lr_quick")
    np.testing.assert_allclose(models[0].coefficientMatrix.toArray(), plain.coefficientMatrix.toArray(), atol=1e-9)
