"""Physical plans: expression jobs stay in the JVM, filters reach the scan, no global windows."""

from __future__ import annotations

import math

import pytest

from kiln.plans import digit_network, digit_tables, line_network, score_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    digit_tables.digit_row_count, digit_tables.digit_quality_report, digit_tables.class_balance_by_split,
    digit_tables.one_hot_labels, digit_tables.hash_split, digit_tables.take_first,
    digit_tables.range_parity_preview, digit_tables.duplicate_pixels_report, digit_tables.writer_split_overlap,
    score_tables.softmax_scores, score_tables.argmax_scores, score_tables.cross_entropy_loss,
    line_network.regression_pairs_clean, line_network.linear_pairs,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_expression_jobs_have_no_python_stage(spark, sf_tiny, job):
    plan = plan_of(job(spark, sf_tiny))
    assert "MapInArrow" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf_tiny):
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        plan = plan_of(digit_network.accuracy_by_label(spark, sf_tiny))
    finally:
        spark.conf.set(key, before)
    assert "PushedFilters: [IsNotNull(height), IsNotNull(width), IsNotNull(label)" in plan
    assert "EqualTo(height,28)" in plan and "EqualTo(width,28)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "source" not in scan and "captured_at" not in scan


@pytest.mark.parametrize("job", [digit_tables.mini_batches, digit_tables.head_percent, digit_tables.epoch_shuffle])
def test_ranking_never_uses_a_single_partition_window(spark, sf_tiny, job):
    plan = plan_of(job(spark, sf_tiny))
    assert "SinglePartition" not in plan


def test_native_split_share_is_within_bounds(spark, sf_small):
    rows = digit_tables.native_random_split(spark, sf_small).collect()
    n = len(rows)
    ids = [r.image_id for r in rows]
    assert len(set(ids)) == n
    share = sum(r.part == "test" for r in rows) / n
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / n) + 1 / n
