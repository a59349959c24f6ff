"""Nearest vectors by a forest of random-projection trees.

Every tree halves the vectors again and again by random directions.  A query's
leaves, of all trees together, are visited in the order of one priority queue: by
how far the query lies beyond the splits that lead away from it.  The vectors of
the leaves visited are then ranked by their exact inner products.

The trees are fitted on a bounded sample but hold every vector.  How many leaves
to visit follows from queries whose true neighbours are known from a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import ship_package
from kiln.sources.tables import read_table

NEIGHBOURS = 20
TREES = 3
SAMPLE = 20_000
LEAF = 1_000
PROBES = 200
RECALL = 0.97
# Rows of one side that a task compares at once.
BLOCK = 20_000


@dataclass
class Forest:
    """``directions[t, n]`` and ``cuts[t, n]``: split of node ``n`` of tree ``t``; node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    directions: np.ndarray
    cuts: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree, numbered through all trees."""
        found = []
        for tree in range(len(self.cuts)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.directions[tree, node]) > self.cuts[tree, node]
                node = 2 * node + 1 + side
            found.append(node - ((1 << self.depth) - 1) + (tree << self.depth))
        return np.stack(found, 1) if found else np.empty((len(vectors), 0), np.int64)

    def queue(self, queries: np.ndarray) -> np.ndarray:
        """All leaves in the order in which each query's priority queue gives them out."""
        costs = []
        for directions, cuts in zip(self.directions, self.cuts):
            beyond = queries @ directions.T - cuts
            cost = np.zeros((len(queries), 1))
            for level in range(self.depth):
                here = beyond[:, (1 << level) - 1 : (2 << level) - 1]
                cost = np.stack([cost + np.square(np.maximum(here, 0)), cost + np.square(np.minimum(here, 0))], 2).reshape(len(queries), -1)
            costs.append(cost)
        return np.argsort(np.concatenate(costs, 1), 1, kind="stable")


def grow_forest(sample: np.ndarray, rows: int, trees: int = TREES, leaf: int = LEAF, seed: int = 5) -> Forest:
    """Trees for ``rows`` vectors with about ``leaf`` in each leaf, split at the medians of a sample."""
    most = max(int(np.log2(max(len(sample) / 16, 1))), 0)
    depth = min(max(int(np.ceil(np.log2(max(rows / leaf, 1)))), 0), most)
    random = np.random.default_rng(seed)
    directions = random.normal(size=(trees, (1 << depth) - 1, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    cuts = np.zeros(directions.shape[:2])
    for tree in range(trees):
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            for split in range((1 << level) - 1, (2 << level) - 1):
                inside = np.flatnonzero(node == split)
                if len(inside):
                    along = sample[inside] @ directions[tree, split]
                    cuts[tree, split] = np.median(along)
                    node[inside] = 2 * split + 1 + (along > cuts[tree, split])
    return Forest(directions, cuts, depth)


def _best(query: np.ndarray, item: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Rows holding each query's ``most`` best items: higher scores first, then smaller items."""
    order = np.lexsort((item, -score, query))
    first = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - first < most]


def _block_best(queries: np.ndarray, vectors: np.ndarray, items: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, item and exact score of each query's best rows of a block, ties at the end included by item order."""
    found = []
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256] @ vectors.T
        if len(vectors) > most:
            # Rounding depends on the shape of a product: keep all that may be among the best.
            edge = np.partition(scores, -most, 1)[:, -most, None]
            row, column = np.nonzero(scores >= edge - 1e-9 * np.maximum(np.abs(edge), 1))
        else:
            row, column = (x.ravel() for x in np.indices(scores.shape))
        exact = np.einsum("ij,ij->i", queries[at + row], vectors[column])
        keep = _best(row, items[column], exact, most)
        found.append((row[keep] + at, items[column[keep]], exact[keep]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def _stack(column: pd.Series, size: int) -> np.ndarray:
    return np.concatenate(column.to_list()).astype(np.float64).reshape(-1, size) if len(column) else np.empty((0, size))


def usable(vector: Column) -> Column:
    """Whether a vector is present, not zero, and made of finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding", most: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``most`` nearest other rows of each row for which ``is_query`` holds, by inner product.

    Columns: ``query_id``, ``rank`` (from 1), the id and ``score``.  Ties go to the
    smaller id.  Vectors that are NULL, zero, or hold NULL or non-finite numbers
    take no part, nor do rows without an id and rows whose vectors are not as long
    as most; repeated rows count once.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where(usable(F.col(vector)) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id)
    size, total = lengths
    rows = rows.where(F.size("vector") == size).dropDuplicates(["id"])

    # Equal vectors are one item, known by its smallest id.  Only the best few ids
    # of an item can be among a query's neighbours (one more, as its own is left out).
    same = Window.partitionBy("vector").orderBy("id")
    members = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= most + 1)
    items = members.groupBy("vector").agg(F.min("id").alias("item"), F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    asking = rows.where("asks").select("id", "vector").join(items.select("vector", "item"), "vector").select(F.col("id").alias("query_id"), "item").checkpoint()

    count = items.count()
    picked = items.orderBy(F.xxhash64("item"), "item").limit(SAMPLE).select("item", "vector").toPandas()
    sample = _stack(picked["vector"], size)
    forest = grow_forest(sample, count)
    leaves = _leaves_needed(items, forest, sample[:PROBES], picked["item"].to_numpy()[:PROBES], most, recall)
    found = _search_leaves(items, asking.select("item").distinct().join(items, "item").select("item", "vector"), spark.sparkContext.broadcast((forest, sample, picked["item"].to_numpy())), leaves, count, size, most)

    near = found.join(items.select(F.col("item").alias("near"), "ids"), "near").select("item", "score", F.explode("ids").alias("id"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    best = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most + 1)
    lists = best.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("best"))
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, most)
    return asking.join(lists, "item").select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias(id), F.col("hit.score").alias("score"),
    )


def _leaves_needed(items: DataFrame, forest: Forest, probes: np.ndarray, own: np.ndarray, most: int, recall: float) -> int:
    """How many leaves of the queue hold ``recall`` of the true neighbours of the probes."""
    sent = items.sparkSession.sparkContext.broadcast((forest, probes))

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest, probes = sent.value
        for frame in frames:
            vectors, names = _stack(frame["vector"], probes.shape[1]), frame["item"].to_numpy()
            query, item, score = _block_best(probes, vectors, names, most + 1)
            order = np.argsort(names)
            leaf = forest.leaves(vectors)[order[np.searchsorted(names[order], item)]]
            yield pd.DataFrame({"query": query, "item": item, "score": score, "leaves": list(leaf)})

    near = items.select("item", "vector").mapInPandas(scan, "query long, item long, score double, leaves array<long>")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "item")
    true = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most + 1).toPandas()
    true = true[true["item"].to_numpy() != own[true["query"].to_numpy()]]
    if not len(true):
        return forest.cuts.shape[0] << forest.depth
    turn = np.argsort(forest.queue(probes), 1)
    waits = np.sort([turn[query, leaves].min() for query, leaves in zip(true["query"], true["leaves"])])
    return int(waits[min(int(np.ceil(recall * len(waits))), len(waits) - 1)]) + 1


def _search_leaves(items: DataFrame, queries: DataFrame, sent, leaves: int, count: int, size: int, most: int) -> DataFrame:
    """Best items (``near``, ``score``) of each query (``item``) among the leaves it visits.

    A leaf's vectors and its queries are dealt into blocks of bounded size, and
    every pair of blocks is one group.  A query's best scores in the sample bound
    from below what a leaf has to return, and are candidates themselves.
    """
    forest = sent.value[0]
    asked, all_leaves = queries.count(), forest.cuts.shape[0] << forest.depth
    vector_blocks = -(-count * forest.cuts.shape[0] // (all_leaves * BLOCK))
    query_blocks = -(-asked * leaves // (all_leaves * BLOCK))

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaf = sent.value[0].leaves(_stack(frame["vector"], size))
            at = np.repeat(np.arange(len(frame)), leaf.shape[1])
            yield pd.DataFrame({"leaf": leaf.ravel(), "item": frame["item"].to_numpy()[at], "vector": frame["vector"].to_numpy()[at]})

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest, sample, _ = sent.value
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                vectors = _stack(part["vector"], size)
                queue = forest.queue(vectors)[:, :leaves]
                row = np.repeat(np.arange(len(part)), queue.shape[1])
                least = np.partition(vectors @ sample.T, -most - 1, 1)[:, -most - 1] if len(sample) > most else np.full(len(part), -1e300)
                yield pd.DataFrame({"leaf": queue.ravel(), "item": part["item"].to_numpy()[row], "vector": part["vector"].to_numpy()[row], "least": (least - 1e-9 * np.maximum(np.abs(least), 1))[row]})

    def sampled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, sample, names = sent.value
        for frame in frames:
            query, near, score = _block_best(_stack(frame["vector"], size), sample, names, most + 1)
            yield pd.DataFrame({"item": frame["item"].to_numpy()[query], "near": near, "score": score})

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"item": pd.Series(dtype="int64"), "near": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        query, near, score = _block_best(_stack(asking["vector"], size), _stack(held["vector"], size), held["item"].to_numpy(), most + 1)
        near, query, score = (x[score >= asking["least"].to_numpy()[query]] for x in (near, query, score))
        return pd.DataFrame({"item": asking["item"].to_numpy()[query], "near": near, "score": score})

    kind, result = "leaf long, item long, vector array<double>", "item long, near long, score double"
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    part = lambda n: F.pmod(F.xxhash64("item"), F.lit(max(n, 1))).cast("int")
    held = items.select("item", "vector").mapInPandas(file, kind).withColumn("v", part(vector_blocks)).withColumn("q", every(query_blocks))
    asking = queries.mapInPandas(visit, f"{kind}, least double").withColumn("q", part(query_blocks)).withColumn("v", every(vector_blocks))
    keys = ("leaf", "v", "q")
    found = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(compare, result)
    found = found.unionByName(queries.select("item", "vector").mapInPandas(sampled, result)).groupBy("item", "near").agg(F.max("score").alias("score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "near")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most + 1).drop("place")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
