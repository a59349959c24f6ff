"""Remove byte strings that occur more than once in a corpus, found by suffix arrays.

Every string of ``width`` bytes has an anchor: the 40 bytes in it whose hash is
lowest.  Equal strings have equal anchors, so strings are compared only with those
of the same anchor.  Neighbouring strings with the same anchor make one stretch of
text; stretches whose anchor occurs once in the corpus, as counted by a sketch,
repeat nothing.  The others are dealt out by anchor.

Each task builds a suffix array over its stretches, cut into blocks that start at
fixed distances from the anchor.  Suffixes that agree far enough are neighbours in
it, and a string is repeated if its blocks agree with a neighbour's and so do the
bytes before its first block.

An anchor inside a passage that very many texts share has more stretches than one
task can hold, most of them with text of their own at one end.  Strings with such
an anchor are counted by the sketch too, and those that may repeat are dealt out
one by one, by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.count_sketch import Repeated, send_repeated
from kiln.llm.rolling import Stretches, byte_codes, mix, window_minima
from kiln.llm.spans import DIGEST, covered, cut_texts, pack, runs, text_digest
from kiln.llm.suffix_array import suffix_array
from kiln.llm.text_batches import pieces, row_sums, text_bytes
from kiln.session import ship_package
from kiln.sources.tables import read_table

WIDTH = 200
ANCHOR = 40
BLOCK = 32
CODES = byte_codes(2)
# Bytes of stretches in one suffix array, unless one anchor has more.
ARRAY_BYTES = 1 << 22
# Anchors with more stretches than this have their strings compared one by one.
MAX_STRETCHES = 1 << 14
# Columns of what is dealt out: stretches by anchor, and strings by the hashes of their halves (``anchor`` and ``right``).
SENT = ["anchor", "right", "at", "stretch", "id", DIGEST, "first", "spans"]
# Share of the texts on which stretches are counted.
SAMPLE = 1 / 32
# Bytes of text that are searched for anchors at once.
TEXT_BYTES = 1 << 21


def stretches(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, anchor position, first byte and one past the last byte of every stretch, and its hash.

    Positions count from the start of ``data``; no stretch crosses texts.
    """
    empty = np.empty(0, np.int64)
    if len(data) < width:
        return empty.astype(np.uint64), empty, empty, empty, empty.astype(np.uint64)
    sums = Stretches(CODES[data])
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = sums.hash(at, at + ANCHOR)
    # Low bits hold the position, so that of equal hashes the first one counts; as
    # many in every batch, so that equal strings get the same anchor.
    bits = np.uint64(max(len(data).bit_length(), 24))
    lowest = window_minima((hashes >> bits << bits) | at.astype(np.uint64), width - ANCHOR + 1)
    anchor = (lowest & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    whole = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= width
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - width + 1, -1)
    start = np.flatnonzero(np.cumsum(whole)[: len(anchor)] > 0)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[start[1:]] != anchor[start[:-1]]) | (np.diff(start) > 1)
    first = start[new]
    stop = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1] + width if len(start) else first
    return hashes[anchor[first]], anchor[first], first, stop, sums.hash(first, stop)


def repeated_strings(texts: list[bytes], anchors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretch and position in it of every string of ``width`` bytes that another stretch, or another place, also holds.

    ``anchors``: where each stretch's anchor starts; equal strings must have it at the same place.
    """
    sizes = np.array([len(x) for x in texts])
    lead = anchors % BLOCK  # bytes before the first block
    blocks = -(-(sizes - lead) // BLOCK)
    # Blocks end to end, the last of a stretch padded, with a separator after each stretch.
    starts = np.concatenate([[0], np.cumsum(blocks + 1)])
    raw = np.frombuffer(b"".join(texts), np.uint8)
    offset = np.cumsum(sizes) - sizes
    padded = np.zeros(starts[-1] * BLOCK, np.uint8)
    row = np.repeat(np.arange(len(texts)), sizes)
    within = np.arange(len(raw)) - offset[row] - lead[row]
    inside = within >= 0
    padded[starts[row[inside]] * BLOCK + within[inside]] = raw[inside]
    grid = padded.reshape(-1, BLOCK)
    words = np.ascontiguousarray(grid).view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    symbols = np.empty(len(grid), np.int64)
    symbols[order] = np.cumsum(np.concatenate([[1], (words[order[1:]] != words[order[:-1]]).any(1)]))
    symbols[starts[1:] - 1] = 0

    array = suffix_array(symbols)
    # Bytes that each suffix shares with the one before it in the array, as far as needed.
    most = -(-width // BLOCK)
    symbols = np.concatenate([symbols, np.full(most + 1, -1)])
    same = np.zeros(len(array), np.int64)
    going = np.arange(1, len(array))
    for step in range(most):
        going = going[symbols[array[going] + step] == symbols[array[going - 1] + step]]
        same[going] += 1
    a, b = np.minimum(array + same, len(grid) - 1), np.minimum(np.roll(array, 1) + same, len(grid) - 1)
    differ = grid[a] != grid[b]
    shared = same * BLOCK + np.where(differ.any(1), differ.argmax(1), BLOCK)
    shared[:1] = 0

    owner = np.searchsorted(starts, array, "right") - 1
    begin = (array - starts[owner]) * BLOCK + lead[owner]  # of the suffix, in its stretch
    sums = Stretches(CODES[raw])
    found_rows, found_at = [], []
    for tail in range(BLOCK):
        fits = (begin >= tail) & (begin - tail + width <= sizes[owner])
        agree = np.cumsum(shared < width - tail)
        pick = np.flatnonzero(fits)
        if not len(pick):
            continue
        group = agree[pick]
        near = np.zeros(len(pick), bool)
        near[1:] = group[1:] == group[:-1]
        near[:-1] |= near[1:]
        pick, group = pick[near], group[near]
        end = offset[owner[pick]] + begin[pick]
        before = sums.hash(end - tail, end)
        order = np.lexsort((before, group))
        equal = (group[order[1:]] == group[order[:-1]]) & (before[order[1:]] == before[order[:-1]])
        twice = np.zeros(len(pick), bool)
        twice[order[1:]] |= equal
        twice[order[:-1]] |= equal
        found_rows.append(owner[pick[twice]])
        found_at.append(begin[pick[twice]] - tail)
    return (np.concatenate(found_rows), np.concatenate(found_at)) if found_rows else (np.empty(0, np.int64), np.empty(0, np.int64))


def common_anchors(rows: DataFrame, width: int) -> tuple[np.ndarray, float]:
    """Hashes of anchors with about ``MAX_STRETCHES`` stretches or more, and how many strings have them, from a sample.

    The choice decides how strings are compared, not which ones are found.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", TEXT_BYTES):
            hash, _, first, stop, _ = stretches(*text_bytes(batch.column("text")), width)
            anchor, place, counts = np.unique(hash, return_inverse=True, return_counts=True)
            strings = np.bincount(place, stop - first - width + 1, len(anchor)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(counts), pa.array(strings)], names=["anchor", "n", "strings"])

    counts = rows.select("text").sample(SAMPLE, 1).mapInArrow(count, "anchor long, n long, strings long").groupBy("anchor").agg(F.sum("n").alias("n"), F.sum("strings").alias("strings"))
    found = counts.where(F.col("n") >= MAX_STRETCHES * SAMPLE).collect()
    return np.array([row.anchor for row in found], np.int64).view(np.uint64), sum(row.strings for row in found) / SAMPLE


def strings_of(data: np.ndarray, first: np.ndarray, stop: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of both halves, and the position, of every string in the stretches from ``first`` to ``stop``."""
    sizes = stop - first - width + 1
    at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    if not len(at):
        return at.astype(np.uint64), at.astype(np.uint64), at
    sums, half = Stretches(CODES[data]), at + width // 2
    return sums.hash(at, half), sums.hash(half, at + width), at


def _whole(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left ^ mix(right))


def _send_strings(batch: pa.RecordBatch, offsets: np.ndarray, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    """Rows for strings that are compared one by one: spans of those repeated in the batch, and one row for each distinct string."""
    order = np.lexsort((right, left))
    left, right, at = left[order], right[order], at[order]
    head = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
    copies = np.diff(np.append(head, len(at)))
    # Equal strings in one batch repeat each other; one of them is sent on, for others to match.
    solved = np.sort(at[np.repeat(copies > 1, copies)])
    row = np.searchsorted(offsets, solved, "right") - 1
    start = np.flatnonzero((np.diff(solved, prepend=-2) > 1) | (np.diff(row, prepend=-1) != 0))
    last = np.append(start[1:], len(solved))[: len(start)] - 1
    begin = offsets[row[start]]
    spans = _solved_spans(batch, row[start], solved[start] - begin, solved[last] + width - begin)
    yield _span_batch(spans)
    where = np.searchsorted(offsets, at[head], "right") - 1
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(left[head].view(np.int64)), pa.array(right[head].view(np.int64)), pa.nulls(len(head), pa.int32()), pa.nulls(len(head), pa.binary()),
            batch.column("id").take(pa.array(where)), batch.column(DIGEST).take(pa.array(where)), pa.array(at[head] - offsets[where], pa.int32(), mask=copies > 1), pa.nulls(len(head), pa.binary()),
        ],
        names=SENT,
    )


def _span_batch(spans: list[pa.Array]) -> pa.RecordBatch:
    """Spans found within a batch, as rows to send."""
    blank = [pa.nulls(len(spans[0]), kind) for kind in (pa.int64(), pa.int64(), pa.int32(), pa.binary())]
    return pa.RecordBatch.from_arrays([*blank, *spans[:2], pa.nulls(len(spans[0]), pa.int32()), spans[2]], names=SENT)


class _Strings:
    """Finds equal strings in sorted batches; the last one of a batch may occur again in the next."""

    def __init__(self, width: int):
        self.width, self.held, self.known = width, None, False

    def add(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not batch.num_rows:
            return
        table = pa.Table.from_batches([batch] if self.held is None else [self.held, batch]).combine_chunks()
        left, right = table["anchor"].to_numpy(), table["right"].to_numpy()
        equal = (left[1:] == left[:-1]) & (right[1:] == right[:-1])
        twice = np.append(equal, False) | np.append(self.known, equal)
        yield self._found(table.slice(0, len(left) - 1).filter(pa.array(twice[:-1])))
        self.held, self.known = table.slice(len(left) - 1).to_batches()[0], bool(twice[-1])

    def end(self) -> Iterator[pa.RecordBatch]:
        if self.known:
            yield self._found(pa.Table.from_batches([self.held]))

    def _found(self, table: pa.Table) -> pa.RecordBatch:
        table = table.filter(table["first"].is_valid())
        first = table["first"].to_numpy()
        raw = pack(first, first + self.width)
        spans = pa.array([raw[a : a + 8] for a in range(0, len(raw), 8)], pa.binary())
        return pa.RecordBatch.from_arrays([*(pa.array(table[name].to_pylist(), table.schema.field(name).type) for name in ("id", DIGEST)), spans], names=["id", DIGEST, "spans"])


def repeated_bytes(rows: DataFrame, width: int) -> DataFrame:
    """Spans of bytes, per ``id`` and ``digest``, covered by strings that also start elsewhere."""
    common, strings = common_anchors(rows, width)

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in pieces(batches, "text", TEXT_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            hash, _, first, stop, _ = stretches(data, offsets, width)
            yield hash
            if (own := np.isin(hash, common)).any():
                yield _whole(*strings_of(data, first[own], stop[own], width)[:2])

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def send(batches: Iterable[pa.RecordBatch], repeated: Repeated) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", TEXT_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            hash, anchor, first, stop, content = stretches(data, offsets, width)
            own = np.isin(hash, common)
            if own.any():
                strings = strings_of(data, first[own], stop[own], width)
                twice = repeated(_whole(*strings[:2]))
                if twice.any():
                    yield from _send_strings(batch, offsets, *(x[twice] for x in strings), width)
            maybe = np.flatnonzero(repeated(hash) & ~own)
            if not len(maybe):
                continue
            hash, anchor, first, stop, content = (x[maybe] for x in (hash, anchor, first, stop, content))
            # Equal stretches in one batch repeat each other; one of them is sent on, for others to match.
            _, one, copies = np.unique(content, return_index=True, return_counts=True)
            solved = np.ones(len(hash), bool)
            solved[one[copies == 1]] = False
            row = np.searchsorted(offsets, first, "right") - 1
            spans = _solved_spans(batch, row[solved], first[solved] - offsets[row[solved]], stop[solved] - offsets[row[solved]])
            yield _span_batch(spans)
            raw = data.tobytes()
            where = row[one]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hash[one].view(np.int64)), pa.nulls(len(one), pa.int64()), pa.array((anchor - first)[one], pa.int32()), pa.array([raw[a:b] for a, b in zip(first[one].tolist(), stop[one].tolist())], pa.binary()),
                    batch.column("id").take(pa.array(where)), batch.column(DIGEST).take(pa.array(where)),
                    pa.array((first[one] - offsets[where]), pa.int32(), mask=copies > 1), pa.nulls(len(one), pa.binary()),
                ],
                names=SENT,
            )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        strings = _Strings(width)
        for batch in batches:
            yield from strings.add(batch.filter(batch.column("right").is_valid()))
            own = batch.filter(batch.column("spans").is_valid())
            yield own.select(["id", DIGEST, "spans"])
            held.append(batch.filter(batch.column("stretch").is_valid()))
            if sum(x.column("stretch").nbytes for x in held) > ARRAY_BYTES:
                table = pa.Table.from_batches(held).combine_chunks()
                last = table["anchor"].to_numpy()
                # The last anchor may go on in the next batch.
                cut = int(np.argmax(last == last[-1]))
                if cut:
                    yield _array_spans(table.slice(0, cut), width)
                    held = table.slice(cut).combine_chunks().to_batches()
        yield from strings.end()
        if sum(x.num_rows for x in held):
            yield _array_spans(pa.Table.from_batches(held), width)

    key = rows.schema["id"].dataType.simpleString()
    schema = f"anchor long, right long, at int, stretch binary, id {key}, {DIGEST} long, first int, spans binary"
    sent = send_repeated(rows, anchors, 2 * size / (width - ANCHOR) + strings, send, schema)
    return sent.repartition(F.coalesce("anchor", DIGEST)).sortWithinPartitions("anchor", "right").mapInArrow(compare, f"id {key}, {DIGEST} long, spans binary")


def _solved_spans(batch: pa.RecordBatch, row: np.ndarray, first: np.ndarray, stop: np.ndarray) -> list[pa.Array]:
    """Ids, digests and packed spans of a batch's rows that have any."""
    edges = np.append(np.flatnonzero(np.diff(row, prepend=-1)), len(row))
    spans = [pack(first[a:b], stop[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    where = pa.array(row[edges[:-1]])
    return [batch.column("id").take(where), batch.column(DIGEST).take(where), pa.array(spans, pa.binary())]


def _array_spans(table: pa.Table, width: int) -> pa.RecordBatch:
    """Spans of the stretches of one suffix array."""
    row, at = repeated_strings(table["stretch"].to_pylist(), table["at"].to_numpy(), width)
    open = table["first"].is_valid().to_numpy()
    row, at = row[open[row]], at[open[row]]
    order = np.lexsort((at, row))
    row, at = row[order], at[order]
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(at) > 1)
    head = np.flatnonzero(new)
    last = np.append(head[1:], len(row)) - 1
    begin = table["first"].fill_null(0).to_numpy().astype(np.int64)[row[head]]
    spans = [pack(np.array([a]), np.array([b])) for a, b in zip((begin + at[head]).tolist(), (begin + at[last] + width).tolist())] if len(row) else []
    where = pa.array(row[head] if len(row) else [], pa.int64())
    return pa.RecordBatch.from_arrays([*(table[name].combine_chunks().take(where) for name in ("id", DIGEST)), pa.array(spans, pa.binary())], names=["id", DIGEST, "spans"])


def cut_repeated_bytes(documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """Every document's UTF-8 bytes without those in a string of ``width`` bytes that also starts elsewhere.

    Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken runs removed)
    and ``kept binary``.  All occurrences go, the first one too; overlapping ones
    count, and strings are judged on the input.  What is kept need not be valid
    UTF-8: a cut may fall within a character.

    NULL and empty texts have no bytes; shorter texts stay whole.  A row that
    repeats another one repeats its strings.  Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id).alias("id"), text_digest(text).alias(DIGEST), F.col(text).alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            gone = covered(batch.column("spans"), offsets)
            first, _ = runs(gone)
            # A run that reaches into the next text counts there again.
            begins = np.zeros(len(data), bool)
            begins[first] = True
            heads = offsets[:-1][np.diff(offsets) > 0]
            begins[heads] = gone[heads]
            raw, edges = data[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[offsets].tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), pa.array(row_sums(gone, offsets)), pa.array(row_sums(begins, offsets)), pa.array([raw[a:b] for a, b in zip(edges[:-1], edges[1:])], pa.binary())],
                names=[id, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    counts = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    schema = T.StructType([T.StructField(id, rows.schema["id"].dataType), *counts, T.StructField("kept", T.BinaryType())])
    return cut_texts(rows, repeated_bytes(rows, width), cut, schema)


def document_byte_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts of bytes, removed bytes and removed runs, and a digest of the bytes kept."""
    cut = cut_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
