"""Class-score expressions: softmax, argmax, log-sum-exp and one-hot codes.

All are built-in array functions, so they stay inside the JVM.  Softmax and
log-sum-exp subtract the row maximum first, which keeps scores of +-1000
finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_k(scores: Column, k: int) -> Column:
    """The first ``k`` elements as doubles, NULL when the array is NULL or shorter."""
    return F.when(F.size(scores) >= k, F.slice(scores, 1, k).cast("array<double>"))


def softmax(scores: Column) -> Column:
    """Probabilities ``exp(z - max z) / sum exp(z - max z)``; NULL stays NULL."""
    top = F.array_max(scores)
    shifted = F.transform(scores, lambda z: F.exp(z - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, e: acc + e)
    return F.transform(shifted, lambda e: e / total)


def log_sum_exp(scores: Column) -> Column:
    """``ln sum exp z`` computed as ``max z + ln sum exp(z - max z)``."""
    top = F.array_max(scores)
    total = F.aggregate(scores, F.lit(0.0), lambda acc, z: acc + F.exp(z - top))
    return top + F.log(total)


def argmax(scores: Column) -> Column:
    """Zero-based position of the largest score; the lowest position on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def one_hot(label: Column, depth: int | Column) -> Column:
    """``depth`` doubles, 1.0 at ``label`` and 0.0 elsewhere; NULL label gives NULL."""
    width = depth if isinstance(depth, Column) else F.lit(depth)
    codes = F.transform(F.sequence(F.lit(0), width - 1), lambda k: (k == label).cast("double"))
    return F.when(label.isNotNull(), codes)


def one_hot_index(code: Column, depth: int = 10) -> Column:
    """Index of the single 1.0 in a one-hot array of ``depth`` values, else NULL.

    The array must hold exactly ``depth`` values, one of them equal to 1 and
    the rest 0.
    """
    values = code.cast("array<double>")
    ones = F.size(F.filter(values, lambda v: v == 1.0))
    zeros = F.size(F.filter(values, lambda v: v == 0.0))
    valid = (F.size(values) == depth) & (ones == 1) & (zeros == depth - 1)
    return F.when(valid, (F.array_position(values, F.lit(1.0)) - 1).cast("int"))
