"""Labels kept apart from the pixels and attached by key."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiln.plans.digit_labels import attach_stored_labels, digit_labels_complete
from kiln.sources.digits import digit_examples, read_digits
from kiln.sources.keyed_tables import store_keyed


def test_every_scan_gets_a_label(spark, sf_small, tmp_path):
    rows = digit_labels_complete(spark, sf_small, str(tmp_path)).collect()
    stored = {row.image_id: row for row in digit_examples(read_digits(spark, sf_small), labels=None).collect()}
    assert len(rows) == len(stored)
    for row in rows:
        raw = stored[row.image_id]
        assert row.stored_label == (raw.label if raw.label is not None and 0 <= raw.label <= 9 else None)
        assert bytes(row.pixels) == bytes(raw.pixels)
        assert row.label == (row.prediction if row.stored_label is None else row.stored_label) and 0 <= row.prediction <= 9
    known = [row for row in rows if row.stored_label is not None]
    assert 0 < len(known) < len(rows)
    assert sum(row.prediction == row.stored_label for row in known) / len(known) >= 0.8
    assert "pixels" not in spark.read.parquet(str(tmp_path / "labels")).columns


def test_attaching_labels_moves_no_rows(spark, tmp_path):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    ids = spark.range(500).select(F.col("id").alias("image_id"))
    pixels = store_keyed(ids.withColumn("pixels", F.encode(F.col("image_id").cast("string"), "utf-8")), str(tmp_path / "pixels"), "image_id", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for shift in (0, 1):  # the second time, the labels are replaced
            label = ((F.col("image_id") + shift) % 10).cast("int")
            labels = ids.where("image_id % 7 > 0").select("image_id", label.alias("stored_label"), label.alias("prediction"), label.alias("label"))
            joined = attach_stored_labels(pixels, store_keyed(labels, str(tmp_path / "labels"), "image_id", 4))
            assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
            assert {(row.image_id, row.label) for row in joined.collect()} == {(i, (i + shift) % 10) for i in range(500) if i % 7}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
