"""Photo jobs on many photos: small row groups, and no photo decoded more often than needed."""

from __future__ import annotations

import glob

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kiln.operators import network
from kiln.plans import photo_jobs
from tests.test_photos import encode_png


def _photo_rows(spark, n: int):
    """Made-up noise pictures in folders of two species, and one damaged file."""
    noise = np.random.default_rng(3).integers(0, 256, (n, 8, 8, 3), dtype=np.uint8)
    rows = [(f"plants/label={k % 2}/{k}.png", bytearray(encode_png(x, 2))) for k, x in enumerate(noise)]
    return spark.createDataFrame([*rows, ("plants/label=0/cut.png", bytearray(b"made up"))], "path string, content binary")


def test_tensors_are_stored_in_small_row_groups(spark, tmp_path, monkeypatch):
    _photo_rows(spark, 250).coalesce(1).write.parquet(str(tmp_path / "photo_files.parquet"))
    monkeypatch.setattr(photo_jobs, "_files", lambda session, folder: photo_jobs.read_photos(session, folder).coalesce(1))
    found = photo_jobs.photo_tensor_prep(spark, str(tmp_path), str(tmp_path / "tensors"))
    assert found.count() == 250
    groups = [pq.ParquetFile(name).metadata for name in glob.glob(f"{tmp_path}/tensors/*.parquet")]
    assert max(file.row_group(k).total_byte_size for file in groups for k in range(file.num_row_groups)) < 64 << 20


def test_photos_are_decoded_once_for_a_head(spark, tmp_path):
    decoded = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def features(number):
        decoded.add(1)
        return [number / 100.0, 1.0]

    rows = spark.range(100).select(F.col("id").cast("string").alias("path"), (F.col("id") % 2).cast("int").alias("label"), features("id").alias("features"))
    photo_jobs._train_photos(spark, rows, network.init_network([2, 2], 1), "made_up", 1, str(tmp_path / "weights"), str(tmp_path))
    assert decoded.value == 100
