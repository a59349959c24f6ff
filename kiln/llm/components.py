"""Connected components of links that are too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import shared_dir


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each node to the smallest node it is connected with: same components, fewer links."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    rest = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[rest], nodes[root[rest]]


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node; ``links`` has integer columns ``a`` and ``b``.

    Returns ``node`` and ``component``, without the smallest nodes themselves.
    Links are rewired towards smaller nodes, first those to larger neighbours, then
    those to smaller ones, until every component is a star.  Each round is
    checkpointed, so a lost executor costs one round.
    """
    shared_dir(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        stars = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        moved = stars.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        # Every rewiring lowers a link's end or drops the link; equal sums mean that nothing moved.
        after = stars.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
