"""The best documents for each of many stored queries, in passes over the documents.

The search is reversed: an inverted index over the queries' terms is sent to every
task, and each document runs through it once.  A task keeps the best documents of
each query in a heap of fixed size; the heaps are merged at the end.  What is sent,
kept and merged depends on the queries, not on the number of documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.terms import split_terms, term_table, utf8
from kiln.llm.text_batches import pieces
from kiln.session import ship_package
from kiln.sources.tables import read_table

TOP = 10
TERMS = term_table(digits=True)
# Bytes of query terms in one index; more queries are searched in several passes.
INDEX_BYTES = 8 << 20
# Scores, and parts of scores, held at once.
CELLS = 1 << 21
# Heaps of tasks are first merged in so many groups for each query.
MERGE_GROUPS = 64
# Rows of the corpus statistics that are not about a term.
DOCUMENTS, ALL_TERMS = -1, -2
# Sorts after every id.
NO_ID = 1 << 63


@dataclass
class QueryIndex:
    """``places``: number of each term, from 1; the queries with term ``t`` are ``queries[starts[t]:starts[t + 1]]``."""

    ids: list
    places: dict[bytes, int]
    starts: np.ndarray
    queries: np.ndarray

    @classmethod
    def build(cls, rows: Iterable[tuple[object, bytes]]) -> QueryIndex:
        """From ids and terms with blanks between; rows that share an id are one query."""
        ids, places, pairs = {}, {}, set()
        for id, terms in rows:
            query = ids.setdefault(id, len(ids))
            pairs.update((places.setdefault(term, len(places) + 1), query) for term in terms.split())
        found = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        return cls(list(ids), places, np.searchsorted(found[:, 0], np.arange(len(places) + 2)), found[:, 1])

    def occurrences(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
        """Text, term and number of occurrences for each known term of each text, and all texts' numbers of terms."""
        sizes, found = [], []
        for text in texts:
            terms = split_terms(text, TERMS)
            sizes.append(len(terms))
            found.append(np.fromiter(filter(None, map(self.places.get, terms)), np.int64))
        width = len(self.places) + 1
        keys, counts = np.unique(np.concatenate([row * width + terms for row, terms in enumerate(found)]), return_counts=True)
        return keys // width, keys % width, counts, sizes


def _statistics(documents: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms of all documents, and for each term of the index the documents that hold it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, length = np.zeros(len(index.value.places) + 1, np.int64), 0, 0
        for batch in pieces(batches, "text"):
            _, terms, _, sizes = index.value.occurrences(utf8(batch.column("text")))
            holding += np.bincount(terms, minlength=len(holding))
            filled, length = filled + sum(size > 0 for size in sizes), length + sum(sizes)
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([DOCUMENTS, ALL_TERMS, *seen.tolist()], pa.int64()), pa.array([filled, length, *holding[seen].tolist()], pa.int64())], names=["term", "n"])

    sums = dict(map(tuple, documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    return sums.get(DOCUMENTS, 0), sums.get(ALL_TERMS, 0), np.array([sums.get(term, 0) for term in range(len(index.value.places) + 1)], np.int64)


def _search(documents: DataFrame, index, top: int, kind: T.DataType) -> DataFrame:
    """The ``top`` best documents of each query and task."""
    total, length, holding = _statistics(documents, index)
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, starts = index.value.queries, index.value.starts
        heaps: list[list[tuple[int, int]]] = [[] for _ in index.value.ids]
        bound = np.ones(len(heaps), np.int64)  # the least score that can enter a heap
        for batch in pieces(batches, "text"):
            rows, terms, counts, sizes = index.value.occurrences(utf8(batch.column("text")))
            norms = np.array([8 * (10 + 90 * size * total // length) if size else 0 for size in sizes], np.int64)
            values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + norms[rows]))
            ids = batch.column("id").to_pylist()
            found = starts[terms + 1] - starts[terms]
            # Rows are taken in runs that need about as much memory each.
            runs = np.cumsum(np.bincount(rows, found, len(ids)) + len(heaps)) // CELLS
            edges = [*np.flatnonzero(np.diff(runs, prepend=-1)).tolist(), len(ids)]
            for first, last in zip(edges, edges[1:]):
                part = slice(*np.searchsorted(rows, [first, last]))
                ends = np.cumsum(found[part])
                own = queries[np.repeat(starts[terms[part]] - ends + found[part], found[part]) + np.arange(found[part].sum())]
                scores = np.zeros((last - first, len(heaps)), np.int64)
                np.add.at(scores.reshape(-1), np.repeat((rows[part] - first) * len(heaps), found[part]) + own, np.repeat(values[part], found[part]))
                for row, query in zip(*(x.tolist() for x in np.nonzero(scores >= bound))):
                    id = ids[first + row]
                    entry = (int(scores[row, query]), -(NO_ID if id is None else id))
                    if len(heap := heaps[query]) < top:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == top:
                        bound[query] = heap[0][0]
        best = [(id, None if key == -NO_ID else -key, score) for id, heap in zip(index.value.ids, heaps) for score, key in heap]
        yield pa.RecordBatch.from_pylist([dict(zip(fields.names, row)) for row in best], schema=fields)

    schema = T.StructType([T.StructField("item_id", kind), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    fields = pa.schema([("item_id", _arrow_type(kind)), ("doc_id", pa.int64()), ("score", pa.int64())])
    return documents.mapInArrow(search, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    return pa.string() if isinstance(kind, T.StringType) else pa.int64()


def _query_terms(items: DataFrame) -> DataFrame:
    """Distinct terms of each item, with blanks between; items without terms are left out."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([b" ".join(sorted(set(split_terms(text, TERMS)))) for text in utf8(batch.column("text"))], pa.binary())], names=["id", "terms"])

    schema = T.StructType([T.StructField("id", items.schema["id"].dataType), T.StructField("terms", T.BinaryType())])
    return items.mapInArrow(cut, schema).where(F.length("terms") > 0)


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item, equal scores by ascending id.

    Columns: ``item_id``, ``rank int`` from 1, ``doc_id long``, ``score long``.  A
    document scores for every distinct term that it shares with the item: rare terms
    count more, repeats count less and less, and long documents are marked down.
    The id of documents is a whole number, that of items a whole number or a string.

    NULL and empty texts have no terms and appear nowhere.  Item rows that share an
    id (or have none) are one item with the terms of all of them.  Every document row
    is ranked by itself, repeated ones too; those without an id come last among equal
    scores.  Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    kind = items.schema[item_id].dataType
    kind = kind if isinstance(kind, T.StringType) else T.LongType()
    terms = _query_terms(items.select(F.col(item_id).cast(kind).alias("id"), F.col(item_text).alias("text")))
    blocks = math.ceil((terms.agg(F.sum(F.length("terms"))).first()[0] or 0) / INDEX_BYTES)
    found = []
    for block in range(blocks):
        index = QueryIndex.build(map(tuple, terms.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()))
        if index.ids:
            found.append(_search(rows, spark.sparkContext.broadcast(index), top, kind))
    if not found:
        return spark.createDataFrame([], T.StructType([T.StructField("item_id", kind), T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    best = reduce(DataFrame.unionAll, found).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
    for keys in (["item_id", "part"], ["item_id"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        best = best.withColumn("rank", place).where(F.col("rank") <= top)
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that read most like each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
