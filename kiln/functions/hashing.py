"""Seeded hash buckets: reproducible on any partitioning and in any row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_text(seed: int | str, *parts: Column | str) -> Column:
    """The text ``'<seed>:<part1>:<part2>...'`` with parts in decimal."""
    pieces: list[Column] = [F.lit(str(seed))]
    for part in parts:
        col = F.col(part) if isinstance(part, str) else part
        pieces += [F.lit(":"), col.cast("string")]
    return F.concat(*pieces)


def md5_prefix_int(text: Column) -> Column:
    """The first 8 hex digits of ``md5(text)`` read as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_bucket(text: Column, modulus: int = 10000) -> Column:
    """``md5_prefix_int(text) mod modulus``: a bucket fixed by the text alone."""
    return F.pmod(md5_prefix_int(text), F.lit(modulus).cast("bigint"))


def split_bucket(seed: int, *parts: Column | str, modulus: int = 10000) -> Column:
    """Bucket of ``'<seed>:<parts>'``; the train/test rule compares it to a cut."""
    return md5_bucket(seeded_text(seed, *parts), modulus)
