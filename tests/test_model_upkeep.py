"""Staged networks saved as one unit, resumed and repeated trainings, writers held out, and kept metrics."""

from __future__ import annotations

import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.functions.hashing import split_bucket
from kiln.operators import network
from kiln.operators.staged_network import load_staged, save_staged
from kiln.plans import digit_logistic, digit_network, model_upkeep, photo_jobs
from kiln.sources.digits import clean_digits
from kiln.sources.tables import read_table


def test_staged_network_comes_back_whole_or_not_at_all(spark, tmp_path):
    path = str(tmp_path / "unit")
    with pytest.raises(ValueError, match="no whole staged network"):
        load_staged(spark, path)
    old, new = network.init_network([3, 4, 2], 1), network.init_network([3, 4, 2], 2)
    save_staged(spark, path, ["a", "b", "c"], old)
    save_staged(spark, path, ["a", "b", "c"], new)
    inputs, net = load_staged(spark, path)
    assert inputs == ["a", "b", "c"] and np.array_equal(net.flat(), new.flat())
    # A save that broke off after the weights leaves the description of the former network.
    network.write_weights(network.weights_frame(spark, old, "staged_network"), f"{path}/weights")
    with pytest.raises(ValueError, match="no whole staged network"):
        load_staged(spark, path)


def test_resumed_training_equals_an_uninterrupted_one(spark, sf_small, tmp_path):
    rows = model_upkeep.mlp_checkpoint_resume(spark, sf_small, str(tmp_path / "state")).collect()
    straight, resumed = np.array([r.straight for r in rows]), np.array([r.resumed for r in rows])
    assert np.abs(straight - resumed).max() <= 1e-6 and np.allclose(resumed.sum(axis=1), 1, atol=1e-9)
    assert np.mean(resumed.argmax(axis=1) == [r.label for r in rows]) >= 0.85


def test_straight_and_stopped_runs_train_side_by_side(spark, sf_tiny, tmp_path, monkeypatch):
    stored, seen = threading.Event(), []
    train, write = network.train_averaged, network.write_state
    monkeypatch.setattr(network, "write_state", lambda *args: write(*args) or stored.set())
    monkeypatch.setattr(network, "train_averaged", lambda *args: seen.append(stored.wait(60)) or train(*args))
    model_upkeep.mlp_checkpoint_resume(spark, sf_tiny, str(tmp_path / "state"))
    assert seen == [True]


def test_better_network_is_kept(spark, sf_small, tmp_path):
    path = str(tmp_path / "weights")
    rows = {r.model: r for r in model_upkeep.digit_model_refresh(spark, sf_small, path).collect()}
    overall = digit_network.accuracy_by_label(spark, sf_small).where("label IS NULL").first()
    saved, candidate = rows["saved"], rows["candidate"]
    assert (saved.n, saved.n_correct) == (overall.n, overall.n_correct)
    assert candidate.accuracy >= 0.85
    assert candidate.in_use == (candidate.n_correct > saved.n_correct) and saved.in_use != candidate.in_use
    kept = network.read_network(network.read_weights(spark, path), "digit_mlp")
    stored = network.read_network(read_table(spark, sf_small, "net_weights"), "digit_mlp")
    assert np.array_equal(kept.flat(), stored.flat()) == saved.in_use


def test_writers_are_held_out_whole(spark, sf_small):
    rows = digit_logistic.writer_holdout_train(spark, sf_small)
    examples = clean_digits(spark, sf_small, columns=("image_id", "writer_id"))
    expected = examples.where(split_bucket(12345, F.col("writer_id")) >= 8000)
    assert sorted(r.image_id for r in rows.collect()) == sorted(r.image_id for r in expected.collect())
    right, n = rows.agg(F.count_if(F.col("label") == F.col("prediction")), F.count("*")).first()
    assert n >= 100 and right / n >= 0.85


def test_metrics_of_all_epochs_are_kept(spark, sf_small):
    rows = model_upkeep.training_history(spark, sf_small).collect()
    runs = {run: sorted((r for r in rows if r.run == run), key=lambda r: r.epoch) for run in ("photo_head", "line_mlp")}
    assert [r.epoch for r in runs["photo_head"]] == list(range(1, 11)) and [r.epoch for r in runs["line_mlp"]] == list(range(1, 6))
    assert all(run[-1].train_loss < run[0].train_loss for run in runs.values())
    assert all(math.isfinite(r.val_loss) and 0 <= r.val_accuracy <= 1 for r in runs["photo_head"])
    assert all(r.val_loss is None and r.val_accuracy is None for r in runs["line_mlp"])


def test_unseen_photos_get_a_known_species(spark, sf_small):
    rows = photo_jobs.photo_species_assign(spark, sf_small, epochs=2).collect()
    species = {r.species_id: r.name for r in read_table(spark, sf_small, "plant_species").collect()}
    photos = photo_jobs.backbone_features(spark, sf_small).collect()
    sorted_in = [r for r in photos if r.label in species]
    assert len({r.path for r in rows}) == len(rows) == len(photos) - math.floor(0.8 * len(sorted_in))
    assert all(species[r.species_id] == r.name and 0 < r.confidence <= 1 for r in rows)
