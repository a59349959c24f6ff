"""Remove word passages that also occur in a document with a smaller id.

Most word windows of a corpus occur once.  A count-min sketch finds those that may
occur more often; only these are sent across the cluster and grouped exactly.  The
sketch counts a window by its anchor, the seven words in it whose hash is lowest:
neighbouring windows mostly share one, so it takes a quarter of the counters, and
no window occurs more often than its anchor.  Within a task, a window is sent for
its first document only: its other documents there are known to repeat it.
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
from kiln.llm.spans import DIGEST, covered, cut_texts, pack, text_digest
from kiln.llm.text_batches import WordText, blank_table, pieces, row_sums, text_bytes
from kiln.session import ship_package
from kiln.sources.tables import read_table

WIDTH = 13
# Words whose hash stands for a window in the sketch.
ANCHOR = 7
WORD_TABLE = blank_table(lower=False)
NO_ID = np.iinfo(np.int64).max
# Bytes of text for which one bucket of windows is made.
BUCKET_BYTES = 1 << 20
# Bytes of text whose windows are hashed at once.
TEXT_BYTES = 1 << 21
COLUMNS = ("hash", "check", "id", DIGEST, "at")
KINDS = (np.uint64, np.uint32, np.int64, np.int64, np.int32)


class Windows:
    """All windows of ``width`` words in a batch of texts.

    ``row`` and ``at``: the text of each window, and its first word, counted in its text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int):
        text = WordText(data, offsets, WORD_TABLE)
        self.width = width
        self.words = Stretches(byte_codes(1)[text.text]).hash(text.starts, text.ends())
        counts = np.maximum(np.diff(text.rows) - width + 1, 0)
        self.row = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(self.row)) - (np.cumsum(counts) - counts)[self.row]
        self.first = text.rows[self.row] + at
        self.at = at.astype(np.int32)

    def anchors(self) -> np.ndarray:
        """The lowest hash of a few consecutive words in each window; equal windows have equal anchors."""
        if not len(self.row):
            return np.empty(0, np.uint64)
        size = min(ANCHOR, self.width)
        start = np.arange(len(self.words) - size + 1)
        return window_minima(Stretches(self.words).hash(start, start + size), self.width - size + 1)[self.first]

    def hashes(self, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of each window picked."""
        first, stop = self.first[pick], self.first[pick] + self.width
        return Stretches(self.words).hash(first, stop), (Stretches(mix(self.words + np.uint64(1))).hash(first, stop) >> np.uint64(32)).astype(np.uint32)


def later(hash: np.ndarray, check: np.ndarray, id: np.ndarray) -> np.ndarray:
    """Whether the same window occurs with a smaller id."""
    order = np.lexsort((id, check, hash))
    new = np.ones(len(order), bool)
    new[1:] = (hash[order[1:]] != hash[order[:-1]]) | (check[order[1:]] != check[order[:-1]])
    result = np.empty(len(order), bool)
    result[order] = id[order] > id[order[new]][np.cumsum(new) - 1]
    return result


def parts_of(id: np.ndarray, digest: np.ndarray, parts: int) -> np.ndarray:
    """The part that each document belongs to; copies with ids of their own go to different parts."""
    return (mix(mix(id.view(np.uint64)) ^ digest.view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _span_rows(id: np.ndarray, digest: np.ndarray, at: np.ndarray, width: int) -> list[pa.Array]:
    """Ids, digests and packed spans of the windows at ``at``, one row per document."""
    order = np.lexsort((at, digest, id))
    id, digest, at = id[order], digest[order], at[order]
    # Windows that follow each other make one span.
    same = (np.diff(id) == 0) & (np.diff(digest) == 0)
    start = np.concatenate([[True], ~(same & (np.diff(at) <= 1))])
    first, last = np.flatnonzero(start), np.append(np.flatnonzero(start)[1:], len(at)) - 1
    document = np.flatnonzero(np.concatenate([[True], ~same])[first])
    spans = [pack(at[first[a:b]], at[last[a:b]] + width) for a, b in zip(document, np.append(document[1:], len(first)))]
    heads = first[document]
    return [pa.array(id[heads], mask=id[heads] == NO_ID), pa.array(digest[heads]), pa.array(spans, pa.binary())]


def repeated_windows(rows: DataFrame, width: int) -> DataFrame:
    """Spans of words, per ``id`` and ``digest``, whose window also occurs with a smaller id."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(size // BUCKET_BYTES, 1)

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in pieces(batches, "text", TEXT_BYTES):
            windows = Windows(*text_bytes(batch.column("text")), width)
            found = windows.anchors()
            # Neighbours with one anchor hold the same words; repeats within a text don't count.
            yield found[np.diff(found, prepend=~found[:1]).astype(bool) | (np.diff(windows.row, prepend=-1) != 0)]

    names = ["bucket", *COLUMNS, "own_id", "own_digest", "spans"]
    parts, hit_names = -(-buckets // 16), ["part", *COLUMNS[2:], "own_id", "own_digest", "spans"]

    def send(batches: Iterable[pa.RecordBatch], repeated: Repeated) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", TEXT_BYTES):
            windows = Windows(*text_bytes(batch.column("text")), width)
            maybe = np.flatnonzero(repeated(windows.anchors()))
            if not len(maybe):
                continue
            ids, digests = batch.column("id").fill_null(NO_ID).to_numpy(), batch.column(DIGEST).fill_null(0).to_numpy()
            row = windows.row[maybe]
            values = [*windows.hashes(maybe), ids[row], digests[row], windows.at[maybe]]
            known = later(*values[:3])
            if known.any():
                own = _span_rows(*(x[known] for x in values[2:]), width)
                blank = [pa.nulls(len(own[0]), pa.binary())] * 5
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own[0])) % buckets, pa.int32()), *blank, *own], names=names)
            bucket = ((values[0] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            rest = np.flatnonzero(~known)
            rest = rest[np.argsort(bucket[rest], kind="stable")]
            edges = np.append(np.flatnonzero(np.diff(bucket[rest].astype(np.int64), prepend=-1)), len(rest))
            packed = [pa.array([x[rest[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()) for x in values]
            blank = [pa.nulls(len(edges) - 1, kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[rest[edges[:-1]]].astype(np.int32)), *packed, *blank], names=names)

    def group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held, hits = None, [], []

        def judge() -> None:
            values = [np.concatenate([np.frombuffer(row[i], kind) for row in held]) for i, kind in enumerate(KINDS)]
            hit = np.flatnonzero(later(*values[:3]))
            id, digest, at = (x[hit] for x in values[2:])
            # Rows equal in id and text are one document; each of its windows is needed once.
            order = np.lexsort((at, digest, id))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(id[order]) != 0) | (np.diff(digest[order]) != 0) | (np.diff(at[order]) != 0)
            hits.append([x[order[new]] for x in (id, digest, at)])

        def found() -> pa.RecordBatch:
            """Windows to remove, packed by part of the documents: fewer rows than one for each document."""
            values = [np.concatenate(x) for x in zip(*hits)]
            hits.clear()
            part = parts_of(*values[:2], parts)
            order = np.argsort(part, kind="stable")
            edges = np.append(np.flatnonzero(np.diff(part[order], prepend=-1)), len(order))
            packed = [pa.array([x[order[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()) for x in values]
            blank = [pa.nulls(len(edges) - 1, kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array(part[order[edges[:-1]]]), *packed, *blank], names=hit_names)

        for batch in batches:
            own = batch.filter(batch.column("spans").is_valid())
            part = pa.array(parts_of(own.column("own_id").fill_null(NO_ID).to_numpy(), own.column("own_digest").to_numpy(), parts))
            yield pa.RecordBatch.from_arrays([part, *[pa.nulls(own.num_rows, pa.binary())] * 3, *own.columns[-3:]], names=hit_names)
            batch = batch.filter(batch.column("hash").is_valid())
            for number, *row in zip(*(column.to_pylist() for column in batch.columns[:6])):
                if number != bucket and held:
                    judge()
                    held = []
                    if sum(len(x[0]) for x in hits) > 1 << 22:
                        yield found()
                bucket = number
                held.append(row)
        if held:
            judge()
        if hits:
            yield found()

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []

        def found() -> pa.RecordBatch:
            values = [np.concatenate([np.frombuffer(row[i], kind) for row in held]) for i, kind in enumerate(KINDS[2:])]
            return pa.RecordBatch.from_arrays(_span_rows(*values, width), names=["id", DIGEST, "spans"])

        for batch in batches:
            own = batch.filter(batch.column("spans").is_valid())
            yield pa.RecordBatch.from_arrays(own.columns[-3:], names=["id", DIGEST, "spans"])
            batch = batch.filter(batch.column("at").is_valid())
            for number, *row in zip(*(column.to_pylist() for column in batch.columns[:4])):
                if number != part and held:
                    yield found()
                    held = []
                part = number
                held.append(row)
        if held:
            yield found()

    own = "own_id long, own_digest long, spans binary"
    # A text has about six bytes a word, and a new anchor every four words or so.
    sent = send_repeated(rows, anchors, size / 24, send, f"bucket int, hash binary, check binary, id binary, digest binary, at binary, {own}")
    hits = sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(group, f"part int, id binary, digest binary, at binary, {own}")
    return hits.repartition("part").sortWithinPartitions("part").mapInArrow(unpack, f"id long, {DIGEST} long, spans binary")


def cut_repeated_windows(documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """Every document without the words of windows that also occur in a document with a smaller id.

    Columns: the id, ``n_words``, ``n_removed`` and ``text``: the words kept, with
    one space between.  Words are runs without white space; a window is ``width``
    consecutive words.  Windows are judged on the input, not on what is left.

    NULL and empty texts have no words; texts with fewer than ``width`` words keep
    them all.  Ids are integers; rows without an id come after all others.  Rows
    that share an id don't remove each other's words.  Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id).cast("long").alias("id"), text_digest(text).alias(DIGEST), F.col(text).alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = WordText(*text_bytes(batch.column("text")), WORD_TABLE)
            gone = covered(batch.column("spans"), words.rows)
            keep = np.repeat(~gone, np.diff(np.append(words.starts, len(words.text))))
            sizes = np.concatenate([[0], np.cumsum(keep)])[np.append(words.starts, len(words.text))[words.rows] - 1]
            # A word brings the space or edge after it; the last one of a text is left out.
            raw = words.text[1:][keep].tobytes()
            kept = [raw[a : max(b - 1, a)] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(words.rows), pa.int64()), pa.array(row_sums(gone, words.rows), pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=[id, "n_words", "n_removed", "text"],
            )

    schema = T.StructType([T.StructField(id, T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])
    return cut_texts(rows, repeated_windows(rows, width), cut, schema)


def document_window_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts of words and removed words, and a digest of the words kept."""
    cut = cut_repeated_windows(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
