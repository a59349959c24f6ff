"""Seeded stand-in tables built from the ids of a stored table.

Values come from hashes of ``(seed, id, position)``, so the same seed and ids
give the same rows on any partitioning, and no value is drawn on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform_from_hash(*parts: Column) -> Column:
    """A double in [0, 1) from the 64-bit xxhash of ``parts``."""
    return (F.xxhash64(*parts).bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(float(1 << 53))


def random_labeled(ids: DataFrame, id_col: str, dim: int = 784, classes: int = 10, seed: int = 7) -> DataFrame:
    """One row per distinct id: ``dim`` uniform features in [0, 1) and a uniform label.

    Features use positions 0..dim-1 and the label a separate hash stream, so
    labels are independent of features and of the id.
    """
    distinct = ids.select(F.col(id_col).alias("id")).distinct()
    s = F.lit(seed).cast("bigint")
    features = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                           lambda j: uniform_from_hash(s, F.col("id"), j, F.lit("feature")))
    label = F.floor(uniform_from_hash(s, F.col("id"), F.lit("label")) * classes).cast("int")
    return distinct.select("id", features.alias("features"), label.alias("label"))


def linear_pairs(ids: DataFrame, id_col: str, n: int = 100, slope: float = 2.0) -> DataFrame:
    """One row per distinct id: ``x = id mod n`` (0 to n-1, also for negative ids), ``y = slope * x``."""
    distinct = ids.select(F.col(id_col).alias("id")).distinct()
    x = F.pmod(F.col("id"), F.lit(n).cast("bigint")).cast("double")
    return distinct.select("id", x.alias("x"), (F.lit(float(slope)) * x).alias("y"))


def with_parity(df: DataFrame, col: str, modulus: int = 2, out: str = "parity") -> DataFrame:
    """Append ``col mod modulus`` taken in 0..modulus-1, also for negative values."""
    if modulus <= 0:
        raise ValueError("modulus must be positive")
    return df.withColumn(out, F.pmod(F.col(col), F.lit(modulus).cast("bigint")))
