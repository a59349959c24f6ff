"""Find passages of test items in documents with Wu-Manber multi-pattern search.

Every run of ``width`` consecutive words of a test item is a pattern.  A table of
shifts, indexed by the last bytes of the search window, says how far the window
may move without missing a pattern; where it may not move, the patterns whose
window ends in the same bytes are compared in full.  Windows move over many
stretches of text at once, as NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.spans import covered, pack, runs
from kiln.llm.text_batches import SPACE, WordText, byte_blocks, pieces, row_sums, text_bytes
from kiln.session import ship_package
from kiln.sources.tables import read_table

# Bytes of test texts whose search tables are held at once; larger tests are searched for block by block.
MAX_TEST_BYTES = 1 << 21
# Words of a test text that stay in one block.
BLOCK_WORDS = 1 << 13
TEXT_KEY = "overlap_text_sha256"
SHIFT_BITS = 20
# Windows that start this many bytes apart move in step.
STRIDE = 1024


def _word_table() -> np.ndarray:
    """Byte to byte: A-Z lower-cased, digits, letters and non-ASCII bytes kept, the rest a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    kept = np.zeros(256, bool)
    kept[48:58] = kept[97:123] = kept[128:] = True
    return np.where(kept[table], table, SPACE).astype(np.uint8)


WORD_TABLE = _word_table()


def _slot(blocks: np.ndarray) -> np.ndarray:
    return (blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SHIFT_BITS)


class Searcher:
    """Wu-Manber tables for byte patterns that are at least ``span`` bytes long."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.span = min(map(len, patterns))
        self.block = min(8, self.span)
        heads = np.frombuffer(b"".join(p[: self.span] for p in patterns), np.uint8)
        grams = byte_blocks(heads, self.block).reshape(-1, self.span)[:, : self.span - self.block + 1]
        self.shift = np.full(1 << SHIFT_BITS, grams.shape[1], np.uint8 if grams.shape[1] < 256 else np.int32)
        for at in range(grams.shape[1]):
            self.shift[_slot(grams[:, at])] = grams.shape[1] - 1 - at
        # Buckets: patterns in order of the block that ends their window.
        self.order = np.argsort(grams[:, -1], kind="stable")
        self.suffix = grams[self.order, -1]
        self.prefix = grams[self.order, 0]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a pattern occurs, and its number, for every occurrence."""
        last = len(text) - self.span
        if last < 0:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        blocks, tail = byte_blocks(text, self.block), self.span - self.block
        at = np.arange(0, last + 1, STRIDE)
        stop = np.minimum(at + STRIDE, last + 1)
        found = []
        while len(at):
            step = self.shift[_slot(blocks[at + tail])].astype(np.int64)
            if len(hit := at[step == 0]):
                found.append(hit)
            at = at + np.maximum(step, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        at = np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)
        low, high = (np.searchsorted(self.suffix, blocks[at + tail], side) for side in ("left", "right"))
        sizes = high - low
        at, ends = np.repeat(at, sizes), np.cumsum(sizes)
        bucket = np.repeat(low - ends + sizes, sizes) + np.arange(len(at))
        same = self.prefix[bucket] == blocks[at]
        at, number = at[same], self.order[bucket[same]]
        raw = text.tobytes()
        exact = np.fromiter((raw.startswith(self.patterns[n], p) for p, n in zip(at.tolist(), number.tolist())), bool, len(at))
        return at[exact], number[exact]


class TestPassages:
    """Search tables for the word windows of test items."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        items = [(name, text) for name, text in items if text]
        data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
        words = WordText(data, offsets, WORD_TABLE)
        raw, ends = words.text.tobytes(), words.ends()
        owners: dict[bytes, set[int]] = {}
        lengths: dict[bytes, int] = {}
        self.names = sorted({name for name, _ in items if name is not None})
        place = {name: i for i, name in enumerate(self.names)}
        for (name, _), first, stop in zip(items, words.rows[:-1].tolist(), words.rows[1:].tolist()):
            for word in range(first, max(first + 1, stop - width + 1) if stop > first else first):
                final = min(word + width, stop)
                window = raw[words.starts[word] : ends[final - 1]]
                lengths[window] = final - word
                owners.setdefault(window, set()).update([place[name]] if name is not None else [])
        # Short patterns allow only short shifts, so they are searched for apart.
        groups = [[w for w in owners if (len(w) < 16) == short] for short in (False, True)]
        self.searchers = [(Searcher(g), np.array([lengths[w] for w in g]), [sorted(owners[w]) for w in g]) for g in groups if g]

    def search(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """First word of each text (one more than texts), whether each word is inside a test passage, and per text the items whose passages occur."""
        words = WordText(data, offsets, WORD_TABLE)
        cover = np.zeros(len(words.starts) + 1, np.int64)
        items: list[set[int]] = [set() for _ in offsets[1:]]
        for searcher, lengths, owners in self.searchers:
            at, number = searcher.find(words.text)
            if not len(at):
                continue
            after = at + np.array([len(p) for p in searcher.patterns])[number]
            whole = (words.text[at - 1] <= SPACE) & (words.text[after] <= SPACE)
            at, number = at[whole], number[whole]
            word = np.searchsorted(words.starts, at)
            np.add.at(cover, word, 1)
            np.add.at(cover, word + lengths[number], -1)
            row = np.searchsorted(words.rows, word, "right") - 1
            for pair in np.unique(row * len(searcher.patterns) + number).tolist():
                items[pair // len(searcher.patterns)].update(owners[pair % len(searcher.patterns)])
        hit = np.cumsum(cover[:-1]) > 0
        return words.rows, hit, [[self.names[i] for i in sorted(found)] for found in items]

    def measure(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """Per text: its words, the words inside a test passage, and the items whose passages occur."""
        rows, hit, items = self.search(data, offsets)
        return np.diff(rows), row_sums(hit, rows), items


def _passages(tests: DataFrame, width: int, item: str, text: str):
    """The search tables of a test table, broadcast; None if they are too large to be held at once."""
    ship_package(tests.sparkSession)
    size = tests.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    if size > MAX_TEST_BYTES:
        return None
    rows = tests.select(F.col(item).cast("string"), F.col(text)).distinct().collect()
    return tests.sparkSession.sparkContext.broadcast(TestPassages([tuple(row) for row in rows], width))


def _test_blocks(tests: DataFrame, width: int, item: str, text: str) -> Iterator[list[tuple[str | None, str]]]:
    """All passages of a test table, in blocks of about ``MAX_TEST_BYTES``; long texts are cut, with overlaps of ``width`` - 1 words."""
    step = BLOCK_WORDS

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = WordText(*text_bytes(batch.column("text")), WORD_TABLE)
            raw, ends, owners, parts = words.text.tobytes(), words.ends(), [], []
            for row, (first, stop) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist())):
                for word in range(first, max(first + 1, stop - width + 1) if stop > first else first, step):
                    owners.append(row)
                    parts.append(raw[words.starts[word] : ends[min(word + step + width - 1, stop) - 1]])
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(owners, pa.int64())), pa.array(parts, pa.binary()).cast(pa.string())], names=["item", "text"])

    parts = tests.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).mapInArrow(cut, "item string, text string").distinct()
    blocks = -(-(parts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // MAX_TEST_BYTES)
    for block in range(blocks):
        yield [tuple(row) for row in parts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]


def _text_key(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def _overlap_by_text(documents: DataFrame, tests: DataFrame, text: str, item: str, item_text: str, width: int) -> DataFrame:
    """``n_words``, ``n_hit`` and ``items`` of every distinct text that holds a test passage, by the digest of the text.

    The texts are searched once for each block of tests; each task builds the
    tables of its block.  Words hit in several blocks count once.
    """
    spark = documents.sparkSession
    rows = documents.select(_text_key(text).alias(TEXT_KEY), F.col(text).alias("text"))

    def search_for(block) -> DataFrame:
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = None
            for batch in pieces(batches, "text"):
                tables = tables or TestPassages(block.value, width)
                first, hit, items = tables.search(*text_bytes(batch.column("text")))
                where = np.flatnonzero(row_sums(hit, first))
                spans = [pack(*runs(hit[first[row] : first[row + 1]])) for row in where]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(TEXT_KEY).take(pa.array(where)), pa.array(np.diff(first)[where], pa.int64()), pa.array(spans, pa.binary()), pa.array([items[row] for row in where], pa.list_(pa.string()))],
                    names=[TEXT_KEY, "n_words", "spans", "items"],
                )

        return rows.mapInArrow(search, f"{TEXT_KEY} string, n_words long, spans binary, items array<string>")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.concatenate([[0], np.cumsum(batch.column("n_words").to_numpy())]).astype(np.int64)
            n_hit = row_sums(covered(batch.column("spans"), first), first)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n_hit, pa.int64()), batch.column("items")], names=[TEXT_KEY, "n_words", "n_hit", "items"])

    schema = f"{TEXT_KEY} string, n_words long, n_hit long, items array<string>"
    blocks = [search_for(spark.sparkContext.broadcast(block)) for block in _test_blocks(tests, width, item, item_text) if block]
    if not blocks:
        return spark.createDataFrame([], schema)
    # Sets, since repeated texts find the same.
    found = reduce(DataFrame.union, blocks).groupBy(TEXT_KEY, "n_words").agg(F.collect_set("spans").alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return found.mapInArrow(count, schema)


def _word_counts(documents: DataFrame, id: str, text: str) -> DataFrame:
    """Id, digest of the text and number of words of every document."""
    rows = documents.select(F.col(id).alias("id"), _text_key(text).alias(TEXT_KEY), F.col(text).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = WordText(*text_bytes(batch.column("text")), WORD_TABLE)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.diff(words.rows), pa.int64())], names=["id", TEXT_KEY, "n_words"])

    return rows.mapInArrow(count, T.StructType([*rows.schema.fields[:2], T.StructField("n_words", T.LongType())]))


def is_contaminated(n_words: np.ndarray, n_hit: np.ndarray, share: int) -> np.ndarray:
    """Whether at least one in ``share`` words, and one at all, lies in a test passage."""
    return (n_hit > 0) & (share * n_hit >= n_words)


def test_overlap(
    documents: DataFrame, tests: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", width: int = 13, share: int = 20,
) -> DataFrame:
    """Per document: how many of its words lie in passages of test items, and which items those are.

    Words are lower-cased runs of letters, digits and non-ASCII characters.  A
    passage is ``width`` consecutive words of an item, or the whole item if it is
    shorter.  Columns: the id, ``n_words``, ``n_hit``, ``items array<string>``
    (sorted) and ``contaminated``: at least one in ``share`` words is hit.

    NULL and empty texts have no words and are clean; items without words match
    nothing; passages of an item without an id count as hits but name no item.
    Repeated rows are judged each; other columns are ignored.
    """
    tables = _passages(tests, width, item, item_text)
    if tables is None:
        found = _overlap_by_text(documents, tests, text, item, item_text, width).drop("n_words").withColumnRenamed(TEXT_KEY, "found_key")
        hit = F.coalesce("n_hit", F.lit(0))
        return _word_counts(documents, id, text).join(found, F.col(TEXT_KEY) == F.col("found_key"), "left").select(
            F.col("id").alias(id), "n_words", hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((hit > 0) & (share * hit >= F.col("n_words"))).alias("contaminated"),
        )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            n_words, n_hit, items = tables.value.measure(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(is_contaminated(n_words, n_hit, share))],
                names=[id, "n_words", "n_hit", "items", "contaminated"],
            )

    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField(id, rows.schema["id"].dataType), T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())), T.StructField("contaminated", T.BooleanType()),
    ])
    return rows.mapInArrow(search, schema)


test_overlap.__test__ = False


def drop_contaminated(documents: DataFrame, tests: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", width: int = 13, share: int = 20) -> DataFrame:
    """The documents that ``test_overlap`` finds clean, with all their columns."""
    tables = _passages(tests, width, item, item_text)
    if tables is None:
        found = _overlap_by_text(documents, tests, text, item, item_text, width).where(share * F.col("n_hit") >= F.col("n_words"))
        key = TEXT_KEY
        while key in map(str.lower, documents.columns):
            key += "_"
        return documents.join(found.select(F.col(TEXT_KEY).alias(key)), _text_key(text) == F.col(key), "left_anti")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            n_words, n_hit, _ = tables.value.measure(*text_bytes(batch.column(text)))
            yield batch.filter(pa.array(~is_contaminated(n_words, n_hit, share)))

    return documents.mapInArrow(keep, documents.schema)


def document_test_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark, with the item list as a digest."""
    found = test_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
