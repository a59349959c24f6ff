"""The bounded sample of labelled rows: the lowest hashed ids of each label, however uneven the labels are."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiln.llm.grams import lowest_hashed


def test_lowest_hashed_ids_of_each_label(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 50 == 0, 1).otherwise(0).alias("label")).union(
        spark.createDataFrame([(20_001, 2), (20_001, 2), (20_002, 2)], "id long, label int"))
    hashed = rows.select("label", F.xxhash64("id").alias("hash"), "id").collect()
    for most in (1, 3, 700):
        want = [sorted(tuple(r) for r in hashed if r.label == label)[:most] for label in (0, 1, 2)]
        got = sorted((r.label, r.id) for r in lowest_hashed(rows, most).collect())
        assert got == sorted((label, id) for part in want for label, _, id in part)


def test_no_labels_give_no_sample(spark):
    assert lowest_hashed(spark.createDataFrame([], "id long, label int"), 5).count() == 0
