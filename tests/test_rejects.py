"""Damaged input is reported in full and never ends a job; values are made up for the tests."""

from __future__ import annotations

import io

import numpy as np
import pytest
from kiln.plans.report import store_rejects


def test_every_rejected_row_is_stored(spark, tmp_path):
    rejects = spark.range(120).selectExpr("id AS image_id", "'bad' AS reason")
    path = store_rejects(rejects, "made_up_job", "rows are bad", str(tmp_path), "image_id")
    assert spark.read.parquet(path).count() == 120
