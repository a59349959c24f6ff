"""De-duplication operators against brute force, over odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from kiln.llm import byte_dedup, count_sketch, line_dedup, simhash, window_dedup
from kiln.llm.components import components
from kiln.llm.rolling import mix
from kiln.llm.suffix_array import suffix_array
from tests.llm.rows import SCHEMA, odd_documents, passage, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = 1 << 62


def ordered(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)


def test_suffix_array_sorts_suffixes():
    source = np.random.default_rng(3)
    for trial in range(500):
        symbols = source.integers(0, source.integers(1, 5), source.integers(0, 40))
        symbols = np.tile(symbols[:5], 6) if trial % 4 == 0 else symbols
        text = symbols.tolist()
        assert suffix_array(symbols).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_sketches_of_any_number_pass_few_single_hashes(spark, monkeypatch):
    monkeypatch.setattr(count_sketch, "MAX_BITS", 14)
    singles, twice = 20_000, 500
    texts = spark.range(singles + 2 * twice).select((F.col("id") - F.when(F.col("id") >= singles + twice, twice).otherwise(0)).cast("string").alias("text")).repartition(5)

    def hashes(batches):
        for batch in batches:
            yield mix(np.array(batch.column("text").to_pylist(), np.uint64))

    def send(batches, repeated):
        for batch in batches:
            numbers = np.array(batch.column("text").to_pylist(), np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(numbers[repeated(mix(numbers))].astype(np.int64))], names=["n"])

    assert count_sketch.sketch_sizes(singles + 2 * twice) == (14, 4)
    found = Counter(row.n for row in count_sketch.send_repeated(texts, hashes, singles + 2 * twice, send, "n long").collect())
    assert all(found[n] == 2 for n in range(singles, singles + twice))
    assert sum(n < singles for n in found) < singles / 10 and max(found.values()) == 2


@pytest.mark.parametrize("bits", [30, 12])
def test_words_of_windows_seen_with_a_smaller_id_go(spark, monkeypatch, bits):
    monkeypatch.setattr(count_sketch, "MAX_BITS", bits)
    rows = odd_documents()
    first: dict[tuple, int] = {}
    words = [WORD.findall(row[1] or "") for row in rows]
    for row, own in zip(rows, words):
        for k in range(len(own) - 12):
            key = tuple(own[k : k + 13])
            first[key] = min(first.get(key, LAST), LAST if row[0] is None else row[0])
    expected = []
    for row, own in zip(rows, words):
        gone = [False] * len(own)
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < (LAST if row[0] is None else row[0]):
                gone[k : k + 13] = [True] * 13
        expected.append((row[0], len(own), sum(gone), " ".join(w for w, out in zip(own, gone) if not out)))
    assert any(row[2] for row in expected)
    assert ordered(window_dedup.cut_repeated_windows(table(spark, rows)).collect()) == ordered(expected)


def test_windows_of_copied_documents_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(window_dedup, "BUCKET_BYTES", 1 << 8)
    monkeypatch.setattr(window_dedup, "TEXT_BYTES", 1)
    body = passage(1, 60)
    copies = spark.createDataFrame([(i, 7, body) for i in range(200)], "id long, digest long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = window_dedup.repeated_windows(copies, 13).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(row[1] for row in found) == 199
    assert max(row[1] for row in found) < 100


def test_strings_of_a_passage_in_many_texts_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(byte_dedup, "MAX_STRETCHES", 50, raising=False)
    monkeypatch.setattr(byte_dedup, "SAMPLE", 1.0, raising=False)
    monkeypatch.setattr(byte_dedup, "TEXT_BYTES", 1)
    shared = passage(1, 60)[:230]
    texts = spark.createDataFrame([(i, i, f"{passage(i + 10, 40)} {shared} {passage(i + 500, 40)}") for i in range(200)], "id long, digest long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = byte_dedup.repeated_bytes(texts, 200).select("id", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {row.id for row in found} == set(range(200))
    assert max(Counter(row.part for row in found).values()) < len(found) / 2


@pytest.mark.parametrize("most,bits", [(1 << 14, 30), (3, 30), (0, 30), (3, 12)])
def test_bytes_of_strings_that_start_twice_go(spark, monkeypatch, most, bits):
    monkeypatch.setattr(count_sketch, "MAX_BITS", bits)
    monkeypatch.setattr(byte_dedup, "MAX_STRETCHES", most, raising=False)
    monkeypatch.setattr(byte_dedup, "SAMPLE", 1.0, raising=False)
    rows = odd_documents()
    texts = [(row[1] or "").encode() for row in rows]
    starts = Counter(text[k : k + 200] for text in texts for k in range(len(text) - 199))
    expected = []
    for row, text in zip(rows, texts):
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if starts[text[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        spans = sum(1 for run in bytes(gone).split(b"\0") if run)
        expected.append((row[0], len(text), sum(gone), spans, bytes(b for b, out in zip(text, gone) if not out)))
    found = [(*row[:4], bytes(row[4])) for row in byte_dedup.cut_repeated_bytes(table(spark, rows)).collect()]
    assert ordered(found) == ordered(expected)


def test_lines_of_passages_seen_before_go(spark):
    rows = [row for row in odd_documents() if row[0] not in (None, 3000)]
    seen: dict[tuple, tuple] = {}
    expected = []
    for row in sorted(rows, key=lambda row: row[0]):
        lines = row[1].split("\n") if row[1] else []
        full = [(at, line.strip()) for at, line in enumerate(lines) if line.strip()]
        gone = set()
        for k in range(len(full) - 2):
            place = (row[0], full[k][0])
            if seen.setdefault(tuple(line for _, line in full[k : k + 3]), place) != place:
                gone |= set(range(full[k][0], full[k + 2][0] + 1))
        text = "\n".join(line for at, line in enumerate(lines) if at not in gone) if gone else row[1]
        expected.append((row[0], len(lines), len(gone), text))
    assert any(row[2] for row in expected)
    documents = table(spark, rows)
    assert ordered(line_dedup.cut_repeated_lines(documents).collect()) == ordered(expected)
    rewritten = line_dedup.rewrite_without_repeats(documents)
    assert rewritten.schema == documents.schema
    assert ordered(rewritten.select("doc_id", "text").collect()) == ordered((row[0], row[3]) for row in expected)


def test_near_copies_match_all_pairs(spark):
    rows = odd_documents()
    prints = []
    for row in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = [LAST if row[0] is None else row[0] for row in rows]
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    expected = [(row[0], p - (1 << 64) if p >> 63 else p, g) for row, p, g in zip(rows, prints, group)]
    documents = table(spark, rows)
    assert ordered(simhash.near_copies(documents).collect()) == ordered(expected)
    kept = simhash.drop_near_copies(documents)
    assert kept.columns == documents.columns
    # The row without an id is a copy of the first document, and goes; so does the repeated row.
    wanted = {row[0] for row, g in zip(rows, group) if row[0] == g} - {i for i in (3000,) if any(r[0] == i != g for r, g in zip(rows, group))}
    left = [(row[0], row[1]) for row in kept.collect()]
    assert {id for id, _ in left} == wanted and len(set(left)) == len(left)


@pytest.mark.parametrize("links,expected", [
    ([(i, i + 1) for i in range(40)], {i: 0 for i in range(1, 41)}),
    ([(5, 9), (9, 7), (1, 2), (30, 1), (4, 4)], {9: 5, 7: 5, 2: 1, 30: 1}),
    ([], {}),
])
def test_components(spark, links, expected):
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {row.node: row.component for row in found.collect()} == expected


@pytest.mark.parametrize("operator", [window_dedup.cut_repeated_windows, byte_dedup.cut_repeated_bytes, line_dedup.cut_repeated_lines, line_dedup.rewrite_without_repeats, simhash.near_copies, simhash.drop_near_copies])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
