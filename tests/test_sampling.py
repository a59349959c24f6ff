"""Splits, ranks, shuffles and batches do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiln.operators import sampling


def _ids(spark, n=1000):
    return spark.range(n).select((F.col("id") * 7919 % 100003).alias("k"), (F.col("id") % 10).alias("label"))


def test_global_rank_is_a_permutation_and_partition_free(spark):
    df = _ids(spark)
    ranks = []
    for parts in (1, 7):
        out = sampling.global_rank(df.repartition(parts), ["k"], "r", partitions=parts + 2)
        ranks.append(sorted((r.k, r.r) for r in out.collect()))
    assert ranks[0] == ranks[1]
    ordered = sorted(r.k for r in df.collect())
    assert [k for k, _ in ranks[0]] == ordered and [r for _, r in ranks[0]] == list(range(1000))


@pytest.fixture(params=[1, 7, 300])
def shuffle_partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_rank_by_number_in_any_ranges(spark, shuffle_partitions):
    # Half of the rows share one number; the second key orders them.
    df = _ids(spark, 400).withColumn("n", F.when(F.col("k") < 50_000, F.col("k")).otherwise(F.lit(50_000)))
    out = sampling.rank_by_number(df.repartition(5), "n", ["n", "k"], "r", ["label"], counted=df.drop("k")).collect()
    for label in range(10):
        own = sorted((row.n, row.k, row.r) for row in out if row.label == label)
        assert [r for *_, r in own] == list(range(40))


@pytest.mark.parametrize("parts", [4096, 3])
def test_key_at_any_place(spark, monkeypatch, parts):
    monkeypatch.setattr(sampling, "PARTS", parts)
    df = spark.createDataFrame([(k,) for k in [-(2**63), -5, -5, 0, 1, 2, 3, 4, 2**62, 2**63 - 1]], "k long").cache()
    keys = [row.k for row in df.orderBy("k").collect()]
    for place in (0, 1, 2, 6, 8, 9):
        assert sampling.key_at(df, F.col("k"), ["k"], place).k == keys[place]


def test_head_percent_rounds_halves_up(spark):
    df = spark.range(25).withColumnRenamed("id", "k")
    assert sampling.head_percent(df, "k", 10).count() == 3
    assert sampling.head_percent(df, "k", 100).count() == 25


def test_epoch_shuffle_positions(spark):
    df = _ids(spark, 200).select("k")
    a = sampling.epoch_shuffle(df.repartition(1), "k", 3).collect()
    b = sampling.epoch_shuffle(df.repartition(5), "k", 3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for e in (1, 2, 3):
        assert sorted(r.position for r in a if r.epoch == e) == list(range(1, 201))
    assert [r.k for r in sorted(a, key=lambda r: (r.epoch, r.position)) if r.epoch == 1] != \
        [r.k for r in sorted(a, key=lambda r: (r.epoch, r.position)) if r.epoch == 2]


def test_exact_split_size(spark):
    df = _ids(spark, 101).select(F.col("k").cast("string").alias("path"))
    for parts in (1, 4):
        out = sampling.exact_split(df.repartition(parts), "path").collect()
        assert sum(r.part == "train" for r in out) == 80


def test_batches_and_replay(spark):
    df = _ids(spark, 100).select("k")
    batched = sampling.mini_batches(df, "k", 32)
    sizes = sorted(r["count"] for r in batched.groupBy("batch_id").count().collect())
    assert sizes == [4, 32, 32, 32]
    replay = sampling.repeat_epochs(batched, 5, 2).groupBy("epoch").count().collect()
    assert sorted((r.epoch, r["count"]) for r in replay) == [(e, 64) for e in range(1, 6)]


def test_hash_split_is_row_order_free(spark):
    df = _ids(spark, 300)
    a = sampling.hash_split(df.repartition(1), "k").select("k", "part").collect()
    b = sampling.hash_split(df.repartition(6).orderBy(F.rand(1)), "k").select("k", "part").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_column_operators_invert_and_normalise(spark):
    from kiln.functions.pixels import flatten_rows, nest_rows, normalize_channels
    from kiln.functions.scores import one_hot, softmax
    from kiln.operators.metrics import row_cross_entropy_one_hot, row_cross_entropy_probs

    df = spark.createDataFrame(
        [(list(range(12)), [1000.0, -1000.0, 3.0], 0), (list(range(12, 24)), [0.5, 0.5, 0.5], 2)],
        "flat array<int>, z array<double>, label int")
    out = df.select(
        flatten_rows(nest_rows(F.col("flat"), 3, 4)).alias("back"), "flat",
        normalize_channels(F.col("flat").cast("array<double>"), F.lit(4), [0.0, 10.0, 20.0], [1.0, 2.0, 4.0])
        .alias("norm"),
        row_cross_entropy_one_hot(softmax(F.col("z")), one_hot(F.col("label"), 3)).alias("ce_hot"),
        row_cross_entropy_probs(softmax(F.col("z")), F.col("label")).alias("ce_index"),
    ).collect()
    for r in out:
        assert r.back == r.flat
        expect = [(v - [0.0, 10.0, 20.0][i // 4]) / [1.0, 2.0, 4.0][i // 4] for i, v in enumerate(r.flat)]
        assert r.norm == expect
        assert abs(r.ce_hot - r.ce_index) < 1e-12


def test_ranks_are_the_same_over_very_many_ranges(spark):
    df = _ids(spark)
    few, many = (sorted(map(tuple, sampling.global_rank(df, ["k"], "r", partitions=n).select("k", "r").collect())) for n in (8, 2000))
    assert few == many


def test_native_split_keeps_every_row(spark):
    df = _ids(spark)
    assert sorted(r.k for r in sampling.native_random_split(df).collect()) == sorted(r.k for r in df.collect())
