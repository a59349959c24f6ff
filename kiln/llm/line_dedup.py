"""Remove passages of lines that occurred before, anywhere in the corpus.

Windows of consecutive lines overlap, so a repeated passage of any length from
one window up is covered whole, while single lines that recur on their own
(headings, short phrases) stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.spans import DIGEST, covered, cut_texts, pack, text_digest
from kiln.llm.text_batches import pieces
from kiln.session import ship_package
from kiln.sources.tables import read_table

WINDOW_LINES = 3


def line_windows(text: str, size: int) -> tuple[list[bytes], list[int], list[int]]:
    """Digest, first line and one past the last line of each window of ``size`` non-blank lines."""
    lines = [(at, line.strip()) for at, line in enumerate(text.split("\n"))]
    lines = [(at, xxhash.xxh3_128_digest(line)) for at, line in lines if line]
    windows = [lines[i : i + size] for i in range(len(lines) - size + 1)]
    return [xxhash.xxh3_128_digest(b"".join(x for _, x in w)) for w in windows], [w[0][0] for w in windows], [w[-1][0] + 1 for w in windows]


def repeated_lines(rows: DataFrame, size: int) -> DataFrame:
    """Spans of lines, per ``id`` and ``digest``, whose window occurred in an earlier row or further up."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = [line_windows(text or "", size) for text in batch.column("text").to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(x) for x, _, _ in found])
            flat = [[value for one in found for value in one[i]] for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column(DIGEST).take(pa.array(row)), pa.array(flat[0], pa.binary()), pa.array(flat[1], pa.int32()), pa.array(flat[2], pa.int32())],
                names=["id", DIGEST, "window", "first", "stop"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(windows, f"id {kind}, {DIGEST} long, window binary, first int, stop int")
    # Rows without an id come last.  The aggregate combines within tasks, so a
    # window that fills the corpus sends one row per task; Spark splits its join.
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", DIGEST, "first")
    origin = found.groupBy("window").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin <> latest").select("window", "origin")
    later = found.join(origin, "window").where(place > F.col("origin"))

    def join_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [pack(np.array([a]), np.array([b])) for a, b in zip(batch.column("first").to_pylist(), batch.column("stop").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column(DIGEST), pa.array(spans, pa.binary())], names=["id", DIGEST, "spans"])

    return later.select("id", DIGEST, "first", "stop").mapInArrow(join_up, f"id {kind}, {DIGEST} long, spans binary")


def _cut(texts: list[str | None], spans: pa.Array) -> tuple[list[str | None], list[int], list[int]]:
    """Texts without the lines in their spans, the number of lines, and of those removed."""
    lines = [text.split("\n") if text else [] for text in texts]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in lines])]).astype(np.int64)
    gone = covered(spans, starts)
    kept, removed = [], []
    for row, (text, own) in enumerate(zip(texts, lines)):
        hit = gone[starts[row] : starts[row + 1]]
        removed.append(int(hit.sum()))
        kept.append("\n".join(line for line, out in zip(own, hit.tolist()) if not out) if removed[-1] else text)
    return kept, [len(x) for x in lines], removed


def _keyed(documents: DataFrame, id: str, text: str) -> DataFrame:
    ship_package(documents.sparkSession)
    return documents.select(F.col(id).alias("id"), text_digest(text).alias(DIGEST), F.col(text).alias("text"))


def cut_repeated_lines(documents: DataFrame, id: str = "doc_id", text: str = "text", size: int = WINDOW_LINES) -> DataFrame:
    """Every document's text without lines of passages that occurred before.

    Columns: the id, ``n_lines``, ``n_removed`` and ``text``.  A passage is
    ``size`` consecutive non-blank lines, compared without white space at their
    ends; blank lines between them go with them.  The occurrence in the document
    with the smallest id, and in it the first one, stays.

    Texts with fewer lines, empty texts and NULL stay as they are.  Rows equal in
    id and text are one document and get the same result; rows without an id come
    after all others.  Other columns are ignored.
    """
    rows = _keyed(documents, id, text)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            kept, total, removed = _cut(batch.column("text").to_pylist(), batch.column("spans"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=[id, "n_lines", "n_removed", "text"])

    schema = T.StructType([T.StructField(id, rows.schema["id"].dataType), T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])
    return cut_texts(rows, repeated_lines(rows, size), cut, schema)


def rewrite_without_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", size: int = WINDOW_LINES) -> DataFrame:
    """The documents with all their columns, and their text cut as by ``cut_repeated_lines``."""
    rows = _keyed(documents, id, text)
    whole = documents.select(F.col(id).alias("id"), text_digest(text).alias(DIGEST), F.struct(*[documents[name] for name in documents.columns]).alias("row"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            names = [field.name for field in row.type]
            kept, _, _ = _cut(row.field(text).to_pylist(), batch.column("spans"))
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()) if name == text else row.field(name) for name in names], names=names)

    return cut_texts(whole, repeated_lines(rows, size), cut, documents.schema)


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated three-line passages."""
    return cut_repeated_lines(read_table(spark, tables_dir, "documents"))
