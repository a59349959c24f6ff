"""Near-copies by SimHash fingerprints, found through an index over fingerprint segments.

Two fingerprints that differ in ``d`` bits at most differ in one bit at most
within one of ``d // 2 + 1`` segments.  Each fingerprint is filed under its
segments and looked up under all segments within one bit; fingerprints that meet
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.components import components, spanning_stars
from kiln.llm.text_batches import WordText, blank_table, pieces, text_bytes
from kiln.session import ship_package
from kiln.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BITS = 64
WORD_TABLE = blank_table(lower=True)


def fingerprints(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit fingerprint of each text.

    A bit is set if it is set in over half the XXH64 hashes of the text's
    shingles: ``width`` consecutive words, or all words of a shorter text.
    """
    words = WordText(data, offsets, WORD_TABLE)
    counts = np.diff(words.rows)
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    ends = np.cumsum(sizes)
    first = np.repeat(words.rows[:-1] - ends + sizes, sizes) + np.arange(sizes.sum())
    last = np.minimum(first + width, np.repeat(words.rows[1:], sizes)) - 1
    raw, digest = words.text.tobytes(), xxhash.xxh64_intdigest
    spans = zip(words.starts[first].tolist(), words.ends()[last].tolist())
    hashes = np.fromiter((digest(raw[a:b], HASH_SEED) for a, b in spans), np.uint64, len(first))
    result = np.zeros(len(counts), np.uint64)
    if len(full := np.flatnonzero(sizes)):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, (ends - sizes)[full], axis=0, dtype=np.int64)
        result[full] = np.packbits(2 * votes > sizes[full, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return result


def text_fingerprints(documents: DataFrame, id: str, text: str, width: int) -> DataFrame:
    """Columns ``id`` and ``print``: the fingerprint as a signed number."""
    ship_package(documents.sparkSession)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            prints = fingerprints(*text_bytes(batch.column("text")), width)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], names=["id", "print"])

    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, "id long, print long")


def _index_rows(prints: np.ndarray, first: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Segment, key, print, owner and kind of every index entry (kind 0) and look-up (kind 1).

    Of two segments that differ in one bit, one has the bit set: clearing each set
    bit in turn finds the other.
    """
    parts = max_bits // 2 + 1
    edges = np.linspace(0, BITS, parts + 1).astype(int)
    for part, (low, high) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        mask = np.uint64((1 << (high - low)) - 1)
        key = (prints >> np.uint64(low)) & mask
        yield np.full(len(key), part), key, prints, first, np.zeros(len(key), int)
        for bit in range(high - low if max_bits else 0):
            has = np.flatnonzero(key >> np.uint64(bit) & np.uint64(1))
            yield np.full(len(has), part), key[has] ^ np.uint64(1 << bit), prints[has], first[has], np.ones(len(has), int)


def _close_pairs(group: np.ndarray, prints: np.ndarray, kind: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of a group within ``max_bits``, at least one an index entry; rows are in order of group and kind."""
    left, right = [], []
    at, gap = np.flatnonzero(kind == 0), 1
    while len(at := at[at + gap < len(group)]) and len(at := at[group[at] == group[at + gap]]):
        near = np.bitwise_count(prints[at] ^ prints[at + gap]) <= max_bits
        left.append(at[near])
        right.append(at[near] + gap)
        if sum(map(len, left)) > 1 << 22:  # a long run of near-copies: keep what connects them
            a, b = spanning_stars(np.concatenate(left), np.concatenate(right))
            left, right = [a], [b]
        gap += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, np.int64), np.empty(0, np.int64))


def link_prints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the owners of all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one row per fingerprint: ``print`` and its owner ``first``.
    Each task returns the links that connect what it found, not all pairs.
    """
    names = ["part", "key", "print", "first", "kind"]

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, first = (batch.column(i).to_numpy() for i in (0, 1))
            for part, key, fingerprint, owner, kind in _index_rows(prints.view(np.uint64), first, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int8()), pa.array(key.view(np.int64)), pa.array(fingerprint.view(np.int64)), pa.array(owner), pa.array(kind, pa.int8())], names=names)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty(0, np.int64)] * 5

        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            part, key, prints, first, kind = rows
            group = np.cumsum(np.concatenate([[0], (np.diff(part) != 0) | (np.diff(key) != 0)])) if len(part) else part
            a, b = _close_pairs(group, prints.view(np.uint64), kind, max_bits)
            a, b = spanning_stars(first[a], first[b])
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            rows = [np.concatenate([old, column.to_numpy().astype(np.int64)]) for old, column in zip(held, batch.columns)]
            # The last group may go on in the next batch.
            final = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
            cut = int(np.argmax(final))
            yield links([x[:cut] for x in rows])
            held = [x[cut:] for x in rows]
        yield links(held)

    index = distinct.select("print", "first").mapInArrow(file, "part byte, key long, print long, first long, kind byte")
    return index.repartition("part", "key").sortWithinPartitions("part", "key", "kind").mapInArrow(compare, "a long, b long")


def near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint of every document and the group of near-copies it belongs to.

    Columns: the id, ``print long`` and ``component_id``: the smallest id that can
    be reached over links between fingerprints at most ``max_bits`` apart.

    NULL texts and texts without words have fingerprint zero and are linked like
    any other.  Ids are integers; rows without an id get the component of
    documents with the same fingerprint, or NULL.  Repeated rows are returned each.
    """
    prints = text_fingerprints(documents, id, text, width).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("first"))
    found = components(link_prints(distinct.where("first IS NOT NULL"), max_bits))
    groups = distinct.join(found, distinct["first"] == found["node"], "left").select("print", F.coalesce("component", "first").alias("component_id"))
    return prints.join(groups, "print").select(F.col("id").alias(id), "print", "component_id")


def drop_near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Of each group of near-copies the document with the smallest id, with all its columns.

    Rows without an id come after all others, those with the same text as one document.
    Of repeated rows (equal id and text) one stays, the smallest in the order of its
    columns; different texts under one id stay or go together.
    """
    key = "near_copy_key"
    while key in map(str.lower, documents.columns):
        key += "_"
    # Ids are far below these stand-ins.
    keyed = documents.withColumn(key, F.coalesce(F.col(id).cast("long"), F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62)))
    copies = near_copies(keyed, key, text, width, max_bits).select(key, "print", "component_id").checkpoint()
    kept = keyed.join(copies.where(F.col("component_id") != F.col(key)).select(key).distinct(), key, "left_anti")
    repeated = copies.groupBy(key).count().where("count > 1").select(key)
    if repeated.isEmpty():
        return kept.select(*documents.columns)
    one = kept.join(repeated, key, "left_semi").groupBy(key, F.sha2(F.col(text).cast("binary"), 256)).agg(F.min(F.struct(*documents.columns)).alias("row"))
    return kept.join(repeated, key, "left_anti").select(*documents.columns).unionByName(one.select("row.*"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = near_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
