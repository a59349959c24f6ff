"""Count-min sketch of a corpus: which hashes occur more than once, with some false alarms but no misses.

Counters stop at two.  Each task sends its sketch as the sorted places of counters
that it raised, cut into segments; the segments are merged on the executors, and
one bit per counter (raised twice or more) is sent to all of them.

A sketch has at least three counters for each hash, so that under a tenth of the
hashes that occur once pass it.  Where that takes more memory than a sketch may
use, the hashes are split into ranges with a sketch each, and rows are read once
for each range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kiln.llm.places import pack_places, unpack_places
from kiln.llm.spans import dropping_shuffles

ROWS = 2
SEGMENT_BITS = 22
# Each row of counters of one sketch takes 2**30 bits at most, 256 MB for both rows.
MAX_BITS = 30
COUNTERS = 3
FLUSH = 1 << 22


def sketch_sizes(hashes: float) -> tuple[int, int]:
    """Size of a row of counters, as a power of two, and the number of sketches, for so many hashes."""
    ranges = max(math.ceil(COUNTERS * hashes / (1 << MAX_BITS)), 1)
    return min(max(math.ceil(math.log2(max(COUNTERS * hashes / ranges, 2))), min(16, MAX_BITS)), MAX_BITS), ranges


def _places(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (hashes if row == 0 else hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)


def _task_sketch(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    segment = min(bits, SEGMENT_BITS)
    for row in range(ROWS):
        places = np.sort(_places(hashes, row, bits)).astype(np.int64)
        new = np.concatenate([[True], places[1:] != places[:-1]])
        more = np.concatenate([places[1:] == places[:-1], [False]])[new]
        places = places[new]
        edges = np.searchsorted(places, np.arange(0, (1 << bits) + 1, 1 << segment))
        for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if b > a:
                own = places[a:b] - (part << segment)
                yield row, part, pack_places(own), pack_places(own[more[a:b]])


def _inside(hashes: np.ndarray, part: int, parts: int) -> np.ndarray:
    """Whether each hash belongs to a range; places follow from the upper bits, ranges from the lower ones."""
    return (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(parts) == part


class Repeated:
    """The merged sketch of one range of hashes."""

    def __init__(self, tables: np.ndarray, bits: int, part: int, parts: int):
        self.tables, self.bits, self.part, self.parts = tables, bits, part, parts

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash is in the range and may occur more than once."""
        result = _inside(hashes, self.part, self.parts)
        for row in range(ROWS):
            places = _places(hashes, row, self.bits)
            result &= (self.tables[row][places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return result


Batches = Iterable[pa.RecordBatch]


def send_repeated(rows: DataFrame, hashes_of: Callable[[Batches], Iterator[np.ndarray]], hashes: float, send: Callable[[Batches, Repeated], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``send`` makes of ``rows``, told by a sketch which hashes may occur more than once.

    ``hashes_of`` makes the hashes to count of column ``text``, about ``hashes`` in
    all.  ``send`` is called for each range of hashes; a hash passes in one of them.
    """
    bits, parts = sketch_sizes(hashes)

    def part_of(part: int) -> DataFrame:
        repeated = _count_repeats(rows.select("text"), hashes_of, bits, part, parts)
        return rows.mapInArrow(lambda batches: send(batches, repeated.value), schema)

    return reduce(DataFrame.unionAll, map(part_of, range(parts)))


def _count_repeats(rows: DataFrame, hashes_of: Callable[[Batches], Iterator[np.ndarray]], bits: int, part: int, parts: int):
    """Broadcast ``Repeated`` of the hashes of one range."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            found = list(_task_sketch(np.concatenate(held), bits))
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["row", "segment", "once", "more"])

        held: list[np.ndarray] = []
        for hashes in hashes_of(batches):
            held.append(hashes[_inside(hashes, part, parts)] if parts > 1 else hashes)
            if sum(map(len, held)) >= FLUSH:
                yield flush()
                held = []
        if sum(map(len, held)):
            yield flush()

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()), pa.array([np.packbits(more, bitorder="little").tobytes()])], names=["row", "segment", "bits"])

        key, once, more = None, None, None
        for batch in batches:
            for row, segment, first, again in zip(*(column.to_pylist() for column in batch.columns)):
                if (row, segment) != key:
                    if key is not None:
                        yield result()
                    key, once, more = (row, segment), np.zeros(1 << min(bits, SEGMENT_BITS), bool), np.zeros(1 << min(bits, SEGMENT_BITS), bool)
                places = unpack_places(first)
                more[places[once[places]]] = True
                more[unpack_places(again)] = True
                once[places] = True
        if key is not None:
            yield result()

    raised = rows.mapInArrow(sketch, "row int, segment int, once binary, more binary")
    merged = raised.repartition("row", "segment").sortWithinPartitions("row", "segment").mapInArrow(merge, "row int, segment int, bits binary")
    tables = np.zeros((ROWS, 1 << (bits - 3)), np.uint8)
    with dropping_shuffles(rows.sparkSession):
        found = merged.toArrow()
    for batch in found.to_batches():
        for row, segment, packed in zip(*batch.columns):
            own = np.frombuffer(packed.as_buffer(), np.uint8)
            tables[row.as_py(), segment.as_py() * len(own) : (segment.as_py() + 1) * len(own)] = own
    found = batch = packed = own = None  # as large as the tables
    return rows.sparkSession.sparkContext.broadcast(Repeated(tables, bits, part, parts))
