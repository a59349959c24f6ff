"""Scoring holds few rows at once."""

from __future__ import annotations

from kiln.operators import network
from tests.test_training_scale import _numbers


class Watched(network.DenseNet):
    """Refuses more rows than a task should hold at once."""

    def logits(self, x):
        assert len(x) <= 1024
        return super().logits(x)


def test_scoring_takes_few_rows_at_once(spark):
    net = network.init_network([2, 3, 2], 1)
    rows = _numbers(spark, 5000).coalesce(1)
    scored = network.score(rows, Watched(net.kernels, net.biases), "x", ["id"], outputs=("prediction",))
    assert scored.where("prediction IS NOT NULL").distinct().count() == 5000
