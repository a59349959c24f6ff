"""Trainings over months, over all digit sources, and of both layers of the photo network."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

from kiln.operators import network
from kiln.plans import digit_logistic, photo_jobs


def test_months_are_tested_on_models_of_what_was_known_before(spark, sf_small):
    scans = pd.read_parquet(f"{sf_small}/digit_images.parquet").drop_duplicates("image_id")
    sizes = scans["pixels"].map(lambda x: 0 if x is None else len(x))
    scans = scans[(sizes == 784) & (scans["height"] == 28) & (scans["width"] == 28) & scans["label"].between(0, 9)]
    months = scans["captured_at"].dt.strftime("%Y-%m-01")
    expected = {}
    for month in sorted(months.unique()):
        start = pd.Timestamp(month, tz="UTC")
        expected[month] = (int(((scans["captured_at"] < start) & (scans["loaded_at"] < start)).sum()), int((months == month).sum()))
    rows = digit_logistic.digit_monthly_backtest(spark, sf_small).collect()
    assert {str(row.month): (row.n_train, row.n_test) for row in rows} == expected
    for row in rows:
        assert (row.accuracy is None) == (row.n_correct is None) == (row.n_train == 0)
        assert row.n_train < 1000 or row.n_test < 100 or row.accuracy >= 0.8


def test_fine_tuning_changes_the_feature_layer(spark, sf_small, tmp_path):
    species = set(pd.read_parquet(f"{sf_small}/plant_species.parquet")["species_id"])
    path = str(tmp_path / "weights")
    rows = photo_jobs.photo_finetune_train(spark, sf_small, epochs=2, weights_path=path).collect()
    head_rows = photo_jobs.photo_head_train(spark, sf_small, epochs=1, weights_path=str(tmp_path / "head")).collect()
    assert {(row.path, row.label) for row in rows} == {(row.path, row.label) for row in head_rows}
    assert all(row.prediction in species for row in rows)
    tuned = network.read_network(network.read_weights(spark, path), "photo_finetune")
    start = network.read_network(spark.read.parquet(f"{sf_small}/net_weights.parquet"), "photo_backbone")
    assert tuned.sizes == [192, 32, len(species)] and not np.allclose(tuned.kernels[0], start.kernels[0])
