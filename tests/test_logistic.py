"""Logistic jobs: hold-out sizes, accuracy floors, save and reload, negative control."""

from __future__ import annotations

from tests.oracle import duck
from kiln.plans import digit_logistic as dl

HELD_OUT = """
SELECT count(DISTINCT image_id) FROM digit_images
WHERE pixels IS NOT NULL AND octet_length(pixels) = 784 AND height = 28 AND width = 28 AND label BETWEEN 0 AND 9
  AND (('0x' || substr(md5('12345:' || image_id::VARCHAR), 1, 8))::BIGINT % 10000) >= 8000 {extra}
"""


def test_flagship_counts_and_accuracy(spark, sf_small):
    rows = dl.digit_accuracy_per_label(spark, sf_small).collect()
    held = duck(sf_small, HELD_OUT.format(extra=""))[1][0][0]
    assert sum(r.n for r in rows) == held
    assert sum(r.n_correct for r in rows) / held >= 0.85


def test_reloaded_model_predicts_identically(spark, sf_small, tmp_path):
    from pyspark.ml import PipelineModel

    from kiln.operators.sampling import hash_split, head_percent
    from kiln.sources.digits import clean_digits

    path = str(tmp_path / "model")
    reloaded = {r.image_id: r.prediction for r in dl.digit_logistic_save_reload(spark, sf_small, path).collect()}
    ex = hash_split(head_percent(clean_digits(spark, sf_small, "train"), "image_id", 10.0), "image_id")
    again = PipelineModel.load(path).transform(ex.where("part = 'test'")).collect()
    assert {r.image_id: int(r.prediction) for r in again} == reloaded
    assert len(reloaded) > 0


def test_missing_model_path_fails_clearly(spark, sf_tiny, tmp_path):
    import pytest

    with pytest.raises(FileNotFoundError):
        dl.model_reload_score(spark, sf_tiny, str(tmp_path / "absent"))


def test_noise_control_stays_near_chance(spark, sf_small):
    rows = dl.noise_logistic_control(spark, sf_small).collect()
    assert len(rows) >= 100
    assert sum(r.label == r.prediction for r in rows) / len(rows) <= 0.25
