"""Splits, prefixes, shuffles and batches that do not depend on partitioning.

Anything that needs a global position (a prefix of the first k rows, an exact-size
split, consecutive batches) counts the rows in ranges of the sort key and sorts only
within a range.  No step puts all rows in one task, unlike a window without
``partitionBy``, and the results are a function of the data alone.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, NumericType, StructField, StructType

from kiln.functions.hashing import seeded_text, split_bucket
from kiln.session import shared_dir

DEFAULT_SEED = 12345


def hash_split(df: DataFrame, key: str | Column, seed: int = DEFAULT_SEED, train_weight: float = 0.8,
               modulus: int = 10000) -> DataFrame:
    """Append ``bucket`` and ``part``: 'train' when the seeded md5 bucket is below the cut."""
    key_col = F.col(key) if isinstance(key, str) else key
    cut = int(round(train_weight * modulus))
    bucket = split_bucket(seed, key_col, modulus=modulus)
    return df.withColumn("bucket", bucket).withColumn(
        "part", F.when(F.col("bucket") < cut, F.lit("train")).otherwise(F.lit("test")))


def native_random_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2),
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Append ``part`` from Spark's seeded ``rand``; membership depends on partitioning.

    One seeded random number per row, drawn in a single pass, decides its part.
    """
    share = weights[0] / sum(weights)
    return df.withColumn("part", F.when(F.rand(seed) < share, F.lit("train")).otherwise(F.lit("test")))


def global_rank(df: DataFrame, order: list[str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Append ``rank_col``: the 0-based position of each row in ``order``.

    ``order`` must name columns that together are unique and not NULL.  Only
    these columns are sorted, in key ranges that are checkpointed once; each
    range's size gives the next one's offset (one number per range).  The ranks
    are then joined to the rows.  The result is a function of the data alone, so
    partitioning, row order and task retries do not change it.
    """
    spark = df.sparkSession
    shared_dir(spark)
    buckets = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The running id holds the partition above bit 33 and the place in it below.
    keys = df.select(*order).repartitionByRange(buckets, *order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()).checkpoint()
    keys = keys.select(*order, F.shiftright("_at", 33).alias("_range"), F.col("_at").bitwiseAND((1 << 33) - 1).alias("_at"))
    offsets, running = [], 0
    for row in keys.groupBy("_range").count().orderBy("_range").collect():
        offsets.append((row["_range"], running))
        running += row["count"]
    starts = F.broadcast(spark.createDataFrame(offsets, "_range bigint, _start bigint"))
    ranks = keys.join(starts, "_range").select(*order, (F.col("_start") + F.col("_at")).alias(rank_col))
    return df.join(ranks, order).select(*df.columns, rank_col)


# Parts that a span of numbers is cut into when looking for one place in it.
PARTS = 4096


_RANGE_START = [StructField("_range", DoubleType()), StructField("_before", LongType())]


def rank_by_number(df: DataFrame, number: str, order: list[str], rank_col: str = "rank", groups: list[str] | None = None,
                   counted: DataFrame | None = None) -> DataFrame:
    """Append ``rank_col``: the 0-based place of each row in ``order``, within each of a few ``groups``.

    ``number`` is a numeric column that grows with ``order``.  Quantiles of it cut the
    rows into ranges; counting the ranges gives the place of each range's first row, and
    rows are sorted only within their range.  There are as many ranges as shuffle partitions.
    ``order`` must be unique within a group, so the result depends on the data alone.
    Where ``df`` is costly, ``counted`` is a cheaper table with the same numbers and groups.
    """
    groups = groups or []
    at = F.col(number).cast("double")
    counted = df if counted is None else counted
    ranges = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = counted.select(at.alias("_number")).approxQuantile("_number", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    bucketizer = Bucketizer(splits=[float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")], inputCol="_number", outputCol="_range")
    ranged, sizes = (bucketizer.transform(rows.withColumn("_number", at)).drop("_number") for rows in (df, counted))
    # One number for each range of each group goes through the Spark driver.
    sizes, before, starts = sizes.groupBy(*groups, "_range").count(), {}, []
    for *group, part, count in sorted(map(tuple, sizes.collect())):
        starts.append((*group, part, before.get(tuple(group), 0)))
        before[tuple(group)] = starts[-1][-1] + count
    starts = df.sparkSession.createDataFrame(starts, StructType([*(df.schema[name] for name in groups), *_RANGE_START]))
    place = F.row_number().over(Window.partitionBy(*groups, "_range").orderBy(*order)) - 1
    return ranged.join(F.broadcast(starts), [*groups, "_range"]).withColumn(rank_col, F.col("_before") + place).select(*df.columns, rank_col)


def key_at(df: DataFrame, number: Column, order: list[str], place: int) -> Row:
    """The columns ``order`` of the row at 0-based ``place`` in that order.

    ``number`` is a whole number that grows with ``order``.  Counting the rows in parts
    of its span tells which part holds the place; that part is cut again until few
    rows are left to sort.
    """
    rows = df.select(*order, number.cast("decimal(20,0)").alias("_at"))
    low, high = (int(value) for value in rows.agg(F.min("_at"), F.max("_at")).first())
    while True:
        width = -(-(high - low + 1) // PARTS)
        counts = rows.groupBy(F.expr(f"(_at - {low}BD) DIV {width}BD").alias("part")).count().collect()
        for number_of_part, count in sorted(map(tuple, counts)):
            if place < count:
                break
            place -= count
        low, high = low + number_of_part * width, min(high, low + (number_of_part + 1) * width - 1)
        rows = rows.where(f"_at BETWEEN {low}BD AND {high}BD")
        if count <= PARTS or width == 1:
            return rows.select(*order).orderBy(*order).offset(place).first()


def head_percent(df: DataFrame, key: str, pct: float) -> DataFrame:
    """The ``round(n * pct / 100)`` rows (halves up) with the smallest ``key``, a whole number."""
    n = df.count()
    k = min(int(n * pct / 100.0 + 0.5), n)
    if k <= 0:
        return df.limit(0)
    return df.where(F.col(key) <= F.lit(key_at(df, F.col(key), [key], k - 1)[key]))


def exact_split(df: DataFrame, key: str, seed: int = DEFAULT_SEED, fraction: float = 0.8,
                train_name: str = "train", rest_name: str = "val") -> DataFrame:
    """Append ``part``: the first ``floor(fraction * n)`` rows by md5 order are train.

    Rows are ordered by the lower-case hex md5 of ``'<seed>:<key>'``, then by key.
    """
    hashed = F.md5(seeded_text(seed, key))
    cut = int(fraction * df.count())
    if cut <= 0:
        return df.withColumn("part", F.lit(rest_name))
    last = key_at(df.select(key, hashed.alias("_h")), F.conv(F.substring("_h", 1, 15), 16, 10), ["_h", key], cut - 1)
    within = (hashed < last["_h"]) | ((hashed == last["_h"]) & (F.col(key) <= F.lit(last[key])))
    return df.withColumn("part", F.when(within, F.lit(train_name)).otherwise(F.lit(rest_name)))


def epoch_order_key(seed: int, epoch: Column | int, key: str) -> Column:
    """Per-epoch sort key: md5 hex of ``'<seed>:<epoch>:<key>'``."""
    epoch_col = epoch if isinstance(epoch, Column) else F.lit(epoch)
    return F.md5(seeded_text(seed, epoch_col, key))


def epoch_shuffle(df: DataFrame, key: str, epochs: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per epoch and row with ``position``: 1-based place in that epoch's order.

    The order is the md5 of ``'<seed>:<epoch>:<key>'``, ties broken by key.
    """
    per_epoch = df.select(F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"), key)
    keyed = per_epoch.withColumn("_h", epoch_order_key(seed, F.col("epoch"), key))
    keyed = keyed.withColumn("_at", F.conv(F.substring("_h", 1, 12), 16, 10).cast("long"))
    ranked = rank_by_number(keyed, "_at", ["_h", key], "_rank", ["epoch"])
    return ranked.select("epoch", key, (F.col("_rank") + 1).alias("position"))


def mini_batches(df: DataFrame, key: str, size: int = 32) -> DataFrame:
    """Append ``batch_id = rank div size`` for rows ranked by ``key``."""
    numeric = isinstance(df.schema[key].dataType, NumericType)
    ranked = rank_by_number(df, key, [key], "_rank") if numeric else global_rank(df, [key], "_rank")
    return ranked.withColumn("batch_id", F.floor(F.col("_rank") / size).cast("bigint")).drop("_rank")


def stack_batches(batched: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per batch with its rows' fields stacked in ``key`` order."""
    packed = F.array_sort(F.collect_list(F.struct(key, *fields)))
    out = batched.groupBy("batch_id").agg(packed.alias("_rows"))
    cols = [F.size("_rows").alias("n_rows")]
    cols += [F.col("_rows").getField(c).alias(f"{c}s") for c in [key, *fields]]
    return out.select("batch_id", *cols)


def repeat_epochs(batched: DataFrame, epochs: int, steps: int | None = None) -> DataFrame:
    """Replay batched rows for ``epochs`` passes, keeping batches below ``steps``."""
    kept = batched if steps is None else batched.where(F.col("batch_id") < steps)
    return kept.select(F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"), *batched.columns)
