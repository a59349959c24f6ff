"""Digit-table jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from kiln.plans import digit_tables as dt
from tests.oracle import assert_same, duck

CASES = [
    ("digit_row_count", dt.digit_row_count, dt.DIGIT_ROW_COUNT_SQL),
    ("digit_quality_report", dt.digit_quality_report, dt.DIGIT_QUALITY_REPORT_SQL),
    ("class_balance_by_split", dt.class_balance_by_split, dt.CLASS_BALANCE_BY_SPLIT_SQL),
    ("labeled_table", dt.labeled_table, dt.LABELED_TABLE_SQL),
    ("scale_pixels", dt.scale_pixels, dt.SCALE_PIXELS_SQL),
    ("feature_vectors", dt.feature_vectors, dt.FEATURE_VECTORS_SQL),
    ("flatten_image", dt.flatten_image, dt.FLATTEN_IMAGE_SQL),
    ("one_hot_labels", dt.one_hot_labels, dt.ONE_HOT_LABELS_SQL),
    ("fit_one_hot", dt.fit_one_hot, dt.FIT_ONE_HOT_SQL),
    ("hash_split", dt.hash_split, dt.HASH_SPLIT_SQL),
    ("head_percent", dt.head_percent, dt.HEAD_PERCENT_SQL),
    ("take_first", dt.take_first, dt.TAKE_FIRST_SQL),
    ("mini_batches", dt.mini_batches, dt.MINI_BATCHES_SQL),
    ("epoch_shuffle", dt.epoch_shuffle, dt.EPOCH_SHUFFLE_SQL),
    ("feed_records_from_images", dt.feed_records_from_images, dt.FEED_RECORDS_FROM_IMAGES_SQL),
    ("duplicate_pixels_report", dt.duplicate_pixels_report, dt.DUPLICATE_PIXELS_REPORT_SQL),
    ("mean_image_by_class", dt.mean_image_by_class, dt.MEAN_IMAGE_BY_CLASS_SQL),
    ("assemble_features", dt.assemble_features, dt.ASSEMBLE_FEATURES_SQL),
    ("range_row_count", dt.range_row_count, dt.RANGE_ROW_COUNT_SQL),
    ("writer_split_overlap", dt.writer_split_overlap, dt.WRITER_SPLIT_OVERLAP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_small, odd_dir, name, job, sql):
    for tables in (sf_small, odd_dir):
        assert_same(job(spark, tables), tables, sql, digits=9)


def test_scans_with_equal_pixels_are_grouped(spark, sf_tiny, tmp_path):
    # Made-up copies: ten scans again under new ids, half of them in the other split.
    scans = spark.read.parquet(f"{sf_tiny}/digit_images.parquet").where("pixels IS NOT NULL")
    again = scans.orderBy("image_id").limit(10).selectExpr(
        *[c for c in scans.columns if c not in ("image_id", "split")], "image_id + 1000000 AS image_id",
        "if(image_id % 2 = 0, 'test', 'train') AS split")
    scans.unionByName(again).write.parquet(str(tmp_path / "raw"))
    spark.read.parquet(str(tmp_path / "raw")).toPandas().to_parquet(tmp_path / "digit_images.parquet", coerce_timestamps="us")
    report = dt.duplicate_pixels_report(spark, str(tmp_path))
    assert report.count() >= 5
    assert_same(report, str(tmp_path), dt.DUPLICATE_PIXELS_REPORT_SQL)


def test_assemble_refuses_labels_and_names_null_rows(spark):
    df = spark.createDataFrame([(1, 1.0, 0.5, 0.25), (2, 0.0, None, 0.75)], "id long, y_0 double, x_0 double, x_1 double")
    with pytest.raises(ValueError, match="label columns"):
        dt.assemble(df, ["x_0", "y_0"])
    good = dt.assemble(df.where("id = 1"), ["x_1", "x_0"]).collect()
    assert good[0].features == [0.25, 0.5]
    with pytest.raises(Exception, match="id=2"):
        dt.assemble(df, ["x_0", "x_1"]).collect()


def test_jobs_report_what_they_leave_out(spark, odd_dir, capsys):
    from kiln.plans import feed_tables, line_network

    dt.one_hot_labels(spark, odd_dir)
    dt.flatten_image(spark, odd_dir)
    line_network.regression_pairs_clean(spark, odd_dir)
    feed_tables.reshape_tensor(spark, odd_dir)
    out = capsys.readouterr().out
    bad_labels = duck(odd_dir, "SELECT count(DISTINCT image_id) FROM digit_images WHERE label NOT BETWEEN 0 AND 9")[1][0][0]
    left_out = duck(odd_dir, """SELECT count(DISTINCT image_id) FROM digit_images
        WHERE NOT coalesce(octet_length(pixels) = 784 AND height = 28 AND width = 28, false)""")[1][0][0]
    assert f"one_hot_labels: {bad_labels} scans have labels outside 0-9" in out
    assert f"flatten_image: {left_out} scans left out for size" in out
    assert "regression_pairs_clean:" in out and "pairs dropped as malformed" in out
    assert "reshape_tensor:" in out and "do not fit shape" in out
