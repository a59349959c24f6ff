"""Bring the spans to cut out of each text back to the text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.places import pack_places, unpack_places
from kiln.session import shared_dir

# A row's identity: its id and a digest of its text.  Rows equal in both are one document.
DIGEST = "digest"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The bitmap of texts with spans takes 16 MB at most; fuller ones let more texts through to the join.
MAX_MARK_BITS = 27


def text_digest(text: str) -> Column:
    return F.xxhash64(F.col(text))


def pack(first: np.ndarray, stop: np.ndarray) -> bytes:
    """Spans as bytes: pairs of 32-bit numbers."""
    return np.stack([first, stop], 1).astype("<i4").tobytes()


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of queries run inside once they end; their results must be checkpointed or collected."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def cut_texts(rows: DataFrame, spans: DataFrame, cut: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType) -> DataFrame:
    """What ``cut`` makes of all ``rows``, given with a column ``spans``: the packed spans of the row, a list of byte strings.

    ``rows`` has ``id``, ``digest`` and others; ``spans`` has ``id``, ``digest`` and
    ``spans``.  Lists are no longer than the texts they belong to.  Only texts with
    spans, and a few more that a bitmap takes for them, are sent across the cluster.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    with dropping_shuffles(spark):
        found = spans.groupBy("id", DIGEST).agg(F.collect_list("spans").alias("spans")).select(F.col("id").alias("span_id"), F.col(DIGEST).alias("span_digest"), "spans").checkpoint()
    bits = min(max((16 * found.count()).bit_length(), 10), MAX_MARK_BITS)
    mark = lambda *key: F.shiftrightunsigned(F.xxhash64(*key), 64 - bits)

    def pack_marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [batch.column(0).to_numpy() for batch in batches]
        if marks:
            yield pa.RecordBatch.from_arrays([pa.array([pack_places(np.unique(np.concatenate(marks)))])], names=["marks"])

    marked = np.zeros(1 << bits, bool)
    for row in found.select(mark("span_id", "span_digest").alias("mark")).mapInArrow(pack_marks, "marks binary").collect():
        marked[unpack_places(bytes(row[0]))] = True
    sent = spark.sparkContext.broadcast(np.packbits(marked))

    def touched(batch: pa.RecordBatch) -> np.ndarray:
        at = batch.column(batch.num_columns - 1).to_numpy()
        return (sent.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (batch.filter(pa.array(~touched(batch))) for batch in batches)
        yield from cut(batch.append_column("spans", pa.nulls(batch.num_rows, pa.list_(pa.binary()))) for batch in rest)

    def with_marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns[:-1], names=batch.schema.names[:-1]).filter(pa.array(touched(batch)))

    keyed = rows.withColumn("mark", mark("id", DIGEST))
    joined = keyed.mapInArrow(with_marks, rows.schema).join(found, F.col("id").eqNullSafe(F.col("span_id")) & (F.col(DIGEST) == F.col("span_digest")), "left")
    return keyed.mapInArrow(whole, schema).unionByName(joined.drop("span_id", "span_digest").mapInArrow(cut, schema))


def covered(spans: pa.Array, starts: np.ndarray) -> np.ndarray:
    """Which positions lie in a span; ``starts`` gives each row's first position (one more than rows)."""
    change = np.zeros(int(starts[-1]) + 1, np.int64)
    for row, parts in enumerate(spans.to_pylist()):
        if parts:
            pairs = np.frombuffer(b"".join(parts), "<i4").reshape(-1, 2).astype(np.int64) + starts[row]
            np.add.at(change, pairs[:, 0], 1)
            np.add.at(change, pairs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def runs(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and one past the last of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]
