"""Network gradients, synchronous steps and shard-averaged training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import network
from kiln.plans import digit_network
from kiln.sources.digits import clean_digits


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    net = network.init_network([6, 5, 4, 3], 1)
    x = rng.random((7, 6))
    y = rng.integers(0, 3, 7)
    _, grad, _ = network.loss_and_grad(net, x, y)
    w = net.flat()
    eps = 1e-6
    for i in rng.choice(len(w), 25, replace=False):
        up, down = w.copy(), w.copy()
        up[i] += eps
        down[i] -= eps
        f_up = network.loss_and_grad(net.with_flat(up), x, y)[0]
        f_down = network.loss_and_grad(net.with_flat(down), x, y)[0]
        assert abs((f_up - f_down) / (2 * eps) - grad[i]) < 1e-5
    _, g_mse, _ = network.loss_and_grad(network.init_network([1, 4, 1], 2), x[:, :1], x[:, 1], "mse")
    assert g_mse.shape == (network.init_network([1, 4, 1], 2).n_weights,)


def test_ties_take_the_lowest_index():
    z = np.array([[1.0, 3.0, 3.0 - 1e-13, 0.0], [2.0, 1.0, 2.0, 0.5]])
    assert network.argmax_rows(z).tolist() == [1, 0]


def test_sync_steps_do_not_depend_on_partitioning(spark, sf_small):
    ex = clean_digits(spark, sf_small, split="train")
    net = digit_network.digit_network(spark, sf_small)
    results = []
    for parts in (1, 5):
        data = network.TrainingData(ex.repartition(parts), "pixels", "label", divisor=255.0)
        _, history = network.sync_steps(data, net, 2, network.AdamState.zeros(net.n_weights))
        results.append(history)
    for (s1, l1, a1), (s2, l2, a2) in zip(*results):
        assert s1 == s2 and abs(l1 - l2) < 1e-9 and abs(a1 - a2) < 1e-12
    losses = [h[1] for h in results[0]]
    assert losses[-1] < losses[0]


def test_averaged_training_is_cluster_size_free(spark, sf_tiny):
    ex = clean_digits(spark, sf_tiny, split="train")
    cfg = network.AveragedConfig(epochs=2, shards=3, dropout=0.2, seed=5)
    nets = []
    for parts in (1, 6):
        data = network.TrainingData(ex.repartition(parts), "pixels", "label", divisor=255.0)
        net, _ = network.train_averaged(data, "image_id", network.init_network([784, 16, 10], 5), cfg)
        nets.append(net.flat())
    assert np.allclose(nets[0], nets[1], atol=1e-12)


def test_weights_round_trip(spark, sf_tiny, tmp_path):
    net = digit_network.digit_network(spark, sf_tiny)
    path = str(tmp_path / "w")
    network.write_weights(network.weights_frame(spark, net, "digit_mlp"), path)
    back = network.read_network(network.read_weights(spark, path), "digit_mlp")
    assert all(np.array_equal(a, b) for a, b in zip(net.kernels + net.biases, back.kernels + back.biases))
    assert network.read_weights(spark, path).where(F.col("kind") == "bias").count() == 138


def test_local_epochs_match_per_epoch_jobs_on_one_shard(spark, sf_tiny):
    ex = clean_digits(spark, sf_tiny, split="train")
    data = network.TrainingData(ex.repartition(3), "pixels", "label", divisor=255.0)
    init = network.init_network([784, 8, 10], 3)
    nets = []
    for local in (1, 3):
        cfg = network.AveragedConfig(epochs=3, shards=1, dropout=0.5, seed=9, local_epochs=local)
        net, _ = network.train_averaged(data, "image_id", init, cfg)
        nets.append(net.flat())
    assert np.allclose(nets[0], nets[1], atol=1e-12)


@pytest.mark.parametrize("settings", [
    {"shards": 4, "epochs": 6}, {"shards": 1, "shard_rows": 200, "epochs": 6},
    {"shards": 64, "epochs": 60, "local_epochs": 10},  # as many steps in each of the smaller shards
])
def test_any_number_of_shards_learns(spark, sf_small, settings):
    ex = clean_digits(spark, sf_small, split="train").persist()
    data = network.TrainingData(ex, "pixels", "label", divisor=255.0)
    cfg = network.AveragedConfig(batch_size=4, lr=0.003, seed=5, **settings)
    net, history = network.train_averaged(data, "image_id", network.init_network([784, 32, 10], 5), cfg)
    _, accuracy, _, _ = network.full_batch_pass(data, net, with_grad=False)
    ex.unpersist()
    assert accuracy >= 0.9 and history[-1][1] < history[0][1]


def test_averages_weigh_shards_by_their_rows(spark, sf_tiny):
    """One step for each shard from the same start: the average must equal that of steps taken one by one."""
    from kiln.functions.hashing import md5_prefix_int, seeded_text

    shards = 7
    shard = F.pmod(md5_prefix_int(seeded_text(5, F.lit("shard"), "image_id")), F.lit(shards))
    ex = clean_digits(spark, sf_tiny, split="train").withColumn("shard", shard)
    init = network.init_network([784, 8, 10], 5)
    cfg = network.AveragedConfig(epochs=1, shards=shards, batch_size=10**6, seed=5)
    net, _ = network.train_averaged(network.TrainingData(ex, "pixels", "label", divisor=255.0), "image_id", init, cfg)
    expected, total = np.zeros(init.n_weights), 0
    for own in range(shards):
        rows = ex.where(F.col("shard") == own).collect()
        if rows:
            x = np.stack([np.frombuffer(row.pixels, np.uint8) for row in rows]) / 255
            _, grad, _ = network.loss_and_grad(init, x, np.array([row.label for row in rows]))
            expected += len(rows) * network.AdamState.zeros(init.n_weights).step(init.flat(), grad / len(rows))
            total += len(rows)
    assert np.allclose(net.flat(), expected / total, atol=1e-9)


def test_stepped_epochs_use_each_row_once(spark):
    """Two epochs of three steps must equal the same steps taken one by one."""
    rows = spark.range(60).select("id", F.array((F.col("id") / 60)).alias("x"), (F.col("id") / 30).alias("y"))
    reads = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda values: reads.add(1) or values, "array<double>")
    data = network.TrainingData(rows.withColumn("x", counted("x")), "x", "y", width=1, loss="mse")
    init = network.init_network([1, 4, 1], 2)
    net, history = network.stepped_epochs(data, "id", init, 2, 3, network.AdamState.zeros(init.n_weights, lr=0.01))
    assert reads.value == 2 * 60  # once for each epoch
    adam, w, losses = network.AdamState.zeros(init.n_weights, lr=0.01), init.flat(), []
    for epoch in (1, 2):
        turns = rows.withColumn("turn", F.pmod(F.xxhash64(F.lit(epoch), "id"), F.lit(3))).collect()
        for step in range(3):
            own = [row for row in turns if row.turn == step]
            total, grad, _ = network.loss_and_grad(init.with_flat(w), np.array([row.x for row in own]), np.array([row.y for row in own]), "mse")
            w = adam.step(w, grad / len(own))
            losses.append(total / len(own))
    assert np.allclose(net.flat(), w, atol=1e-9) and np.allclose([loss for _, loss in history], np.reshape(losses, (2, 3)).mean(1))
