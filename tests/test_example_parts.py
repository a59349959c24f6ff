"""Examples are dealt to tasks by their size as features."""

from __future__ import annotations

from kiln.sources import digits


def test_many_examples_are_dealt_to_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(digits, "TRAINING_ROWS", 10)
    rows = spark.range(1000).withColumnRenamed("id", "image_id")
    dealt = digits.in_small_parts(rows, 1000)
    assert dealt.rdd.getNumPartitions() == 100 and dealt.distinct().count() == 1000
    assert digits.in_small_parts(rows, 20) is rows
