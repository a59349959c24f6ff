"""Shards of a training: their number, their tasks and their steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kiln.operators import network


def _numbers(spark, rows: int, width: int = 2):
    x = F.array(*[F.pmod(F.xxhash64("id", F.lit(k)), F.lit(100)) / 100.0 for k in range(width)])
    return spark.range(rows).select("id", x.alias("x"), (F.col("id") % 2).cast("int").alias("y"))


def _captured(monkeypatch) -> list:
    """Tables of shard results, as training hands them on to be averaged."""
    seen, added_up = [], network._added_up
    monkeypatch.setattr(network, "_added_up", lambda parts: seen.append(parts) or added_up(parts))
    return seen


def test_every_shard_has_a_task_of_its_own(spark, monkeypatch):
    seen = _captured(monkeypatch)
    data = network.TrainingData(_numbers(spark, 4000), "x", "y", width=2)
    network.train_averaged(data, "id", network.init_network([2, 3, 2], 1), network.AveragedConfig(epochs=1, shards=12))
    places = seen[0].select("source", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(places) == len({row.task for row in places}) == 12


def test_a_growing_training_adds_shards_early(spark, monkeypatch):
    seen = _captured(monkeypatch)
    data = network.TrainingData(_numbers(spark, 100_001), "x", "y", width=2)
    cfg = network.AveragedConfig(epochs=1, batch_size=1000, shard_rows=network.SHARD_ROWS)
    network.train_averaged(data, "id", network.init_network([2, 3, 2], 1), cfg)
    assert seen[0].select("source").distinct().count() == 6


def test_the_place_of_a_row_in_an_epoch_is_computed_once(spark, monkeypatch, capsys):
    seen = _captured(monkeypatch)
    data = network.TrainingData(_numbers(spark, 400), "x", "y", width=2)
    network.train_averaged(data, "id", network.init_network([2, 3, 2], 1), network.AveragedConfig(epochs=1))
    capsys.readouterr()
    seen[0].explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if "Sort [_shard" in line]
    assert sorts and not any("md5" in line for line in sorts)


def test_a_step_changes_weights_in_place():
    net = network.init_network([5, 4, 3], 1)
    x, y = np.random.default_rng(1).random((6, 5)), np.array([0, 1, 2, 0, 1, 2])
    zeros = np.zeros(net.n_weights)
    state = {"net": net, "m": zeros, "v": zeros, "t": 0}
    run = network._ShardRun(0, state, network.InputSpec("x", "y", 5, None, "softmax"), network.AveragedConfig(batch_size=6))
    run.begin(1)
    weights = run.w
    run.add(x.astype(np.float32), y)
    assert run.w is weights and weights.dtype == np.float32
    expected = network.AdamState.zeros(net.n_weights).step(net.flat(), network.loss_and_grad(net, x, y)[1] / 6)
    np.testing.assert_allclose(weights, expected, atol=1e-5)
    assert not zeros.any()


def test_a_step_is_taken_in_small_parts(monkeypatch):
    net = network.init_network([50, 4, 3], 1)
    x, y = np.random.default_rng(1).random((6, 50)), np.array([0, 1, 2, 0, 1, 2])
    expected = network.AdamState.zeros(net.n_weights).step(net.flat(), network.loss_and_grad(net, x, y)[1] / 6)
    sizes, apply = [], network.AdamState.apply
    monkeypatch.setattr(network, "ADAM_PART", 40)
    monkeypatch.setattr(network.AdamState, "apply", lambda self, w, *rest: sizes.append(w.size) or apply(self, w, *rest))
    zeros = np.zeros(net.n_weights)
    run = network._ShardRun(0, {"net": net, "m": zeros, "v": zeros, "t": 0}, network.InputSpec("x", "y", 50, None, "softmax"),
                            network.AveragedConfig(batch_size=6))
    run.begin(1)
    run.add(x.astype(np.float32), y)
    assert max(sizes) == 40 and sum(sizes) == net.n_weights
    np.testing.assert_allclose(run.w, expected, atol=1e-5)
