"""Digit ingest: clean and quarantine tables, reruns, and split pruning."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from kiln.plans import digit_ingest as di
from tests.oracle import assert_same, duck


def test_ingest_matches_duckdb_and_reruns(spark, sf_small, odd_dir):
    for tables in (sf_small, odd_dir):
        out = tempfile.mkdtemp(prefix="kiln-ingest-")
        first = di.digit_images_ingest(spark, tables, out)
        assert_same(first, tables, di.DIGIT_IMAGES_INGEST_SQL)
        assert_same(spark.read.parquet(f"{out}/quarantine"), tables, di.QUARANTINE_SQL)
        n_first = first.count()
        again = di.digit_images_ingest(spark, tables, out)
        assert again.count() == n_first
        _, ids = duck(tables, "SELECT count(DISTINCT image_id) FROM digit_images")
        quarantined = spark.read.parquet(f"{out}/quarantine").count()
        assert again.count() + quarantined == ids[0][0]


def test_read_split_prunes_partitions(spark, sf_small):
    out = tempfile.mkdtemp(prefix="kiln-split-")
    test_rows = di.read_split(spark, sf_small, " TEST ", out)
    assert_same(test_rows, sf_small, di.READ_SPLIT_SQL)
    plan = test_rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(split" in plan and "(split#" in plan
    assert di.read_split(spark, sf_small, "valid", out).count() == 0


def test_ingest_ignores_partitioning_and_row_order(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/digit_images.parquet")
    outs = []
    for shaped in (raw.repartition(1), raw.repartition(7).orderBy(F.rand(3))):
        out = tempfile.mkdtemp(prefix="kiln-ingest-")
        di.ingest_digits(shaped, f"{out}/clean", f"{out}/quarantine")
        clean = sorted((r.image_id, r.split, r.label) for r in di.read_clean(spark, f"{out}/clean").collect())
        bad = sorted(map(tuple, spark.read.parquet(f"{out}/quarantine").collect()))
        outs.append((clean, bad))
    assert outs[0] == outs[1]


def test_reading_a_split_leaves_the_clean_table_as_it_is(spark, sf_tiny, tmp_path):
    di.read_split(spark, sf_tiny, "train", str(tmp_path))
    files = sorted((str(p), p.stat().st_mtime_ns) for p in tmp_path.rglob("*.parquet") if p.is_file())
    di.read_split(spark, sf_tiny, "test", str(tmp_path))
    assert files and sorted((str(p), p.stat().st_mtime_ns) for p in tmp_path.rglob("*.parquet") if p.is_file()) == files
