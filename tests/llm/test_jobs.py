"""The jobs on stored tables: their columns and digests, and the whole pipeline."""

from __future__ import annotations

import hashlib
import re

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from kiln.llm import byte_dedup, decontamination, language, line_dedup, piece_tokens, quality, simhash, url_rules, vector_search, window_dedup
from kiln.sources.tables import read_table

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts(spark, sf_tiny) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in read_table(spark, sf_tiny, "documents").collect()}


def test_window_job(spark, sf_tiny, texts):
    words = {id: BLANKS.findall(text) for id, text in texts.items()}
    first: dict[tuple, int] = {}
    for id in sorted(words):
        for k in range(len(words[id]) - 12):
            first.setdefault(tuple(words[id][k : k + 13]), id)
    wanted = []
    for id, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < id for j in range(13)}
        kept = " ".join(word for k, word in enumerate(own) if k not in gone)
        wanted.append((id, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = window_dedup.document_window_dedup(spark, sf_tiny).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_byte_job(spark, sf_tiny, texts):
    data = {id: text.encode() for id, text in texts.items()}
    seen: dict[bytes, int] = {}
    for own in data.values():
        for k in range(len(own) - 199):
            piece = hashlib.md5(own[k : k + 200]).digest()
            seen[piece] = seen.get(piece, 0) + 1
    wanted = []
    for id, own in data.items():
        gone = bytearray(len(own))
        for k in range(len(own) - 199):
            if seen[hashlib.md5(own[k : k + 200]).digest()] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(byte for byte, cut in zip(own, gone) if not cut)
        wanted.append((id, len(own), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    found = byte_dedup.document_byte_dedup(spark, sf_tiny).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_fingerprint_job(spark, sf_tiny, texts):
    prints = {}
    for id, text in texts.items():
        words = BLANKS.findall(_lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2) if words else 0)]
        prints[id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {id: id for id in prints}
    for _ in prints:
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
        if new == group:
            break
        group = new
    found = simhash.document_near_copies(spark, sf_tiny).select("doc_id", "fingerprint", "component_id")
    assert sorted(map(tuple, found.collect())) == sorted((id, f"{prints[id]:016x}", group[id]) for id in prints)


def test_overlap_job(spark, sf_tiny):
    found = decontamination.document_test_overlap(spark, sf_tiny)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    items = {row.doc_id: row["items"] for row in decontamination.test_overlap(read_table(spark, sf_tiny, "documents"), read_table(spark, sf_tiny, "benchmark")).collect()}
    for row in found.collect():
        own = items[row.doc_id]
        assert own == sorted(own) and row.n_items == len(own) and row.items_sha256 == hashlib.sha256(",".join(own).encode()).hexdigest()


@pytest.mark.parametrize("job,table,columns", [
    (quality.document_quality, "documents", {"doc_id", "held_out", "score", "predicted"}),
    (language.document_languages, "documents", {"doc_id", "held_out", "lang_pred", "score"}),
    (line_dedup.document_line_dedup, "documents", {"doc_id"}),
    (piece_tokens.document_tokens, "documents", {"doc_id", "token_ids", "n_tokens"}),
    (url_rules.page_verdicts, "pages", {"page_id", "host", "path", "rule", "verdict"}),
])
@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_one_row_for_each_stored_row(spark, request, folder, job, table, columns):
    tables_dir = request.getfixturevalue(folder)
    found, key = job(spark, tables_dir), "page_id" if table == "pages" else "doc_id"
    assert columns <= set(found.columns)
    assert sorted(row[0] for row in found.select(key).collect()) == sorted(row[0] for row in read_table(spark, tables_dir, table).select(key).collect())


def test_vector_job(spark, sf_tiny):
    rows = vector_search.nearest_vectors(spark, sf_tiny).collect()
    assert rows and all(row.query_id % 20 == 0 and row.query_id != row.vec_id and 1 <= row["rank"] <= 20 for row in rows)


def test_language_without_anything_to_learn(spark, sf_tiny):
    documents = read_table(spark, sf_tiny, "documents")
    model = language.learn_language(documents.withColumn("lang", F.lit(None).cast("string")))
    assert {(row.lang_pred, row.score, row.reliable) for row in language.identify_language(documents, model).collect()} == {("und", 0.0, False)}
    none = documents.limit(0)
    assert language.identify_language(none, language.learn_language(none)).collect() == []


def test_contaminated_documents_with_a_clashing_column(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_TEST_BYTES", 10)
    test = " ".join(f"word{chr(97 + k)}x" for k in range(20))
    rows = spark.createDataFrame([(1, test, "x"), (2, "clean text", "x")], f"doc_id long, text string, {decontamination.TEXT_KEY} string")
    tests = spark.createDataFrame([(1, test), (2, test[::-1])], "item_id long, text string")
    assert [tuple(row) for row in decontamination.drop_contaminated(rows, tests).collect()] == [(2, "clean text", "x")]


def test_pipeline(spark, sf_tiny, texts):
    """Every stage keeps whole rows of its input, and the last one encodes what is left."""
    docs = read_table(spark, sf_tiny, "documents")
    columns, left = docs.columns, set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_tiny).persist()
        ids = [row.doc_id for row in docs.select("doc_id").collect()]
        assert docs.columns == columns and len(set(ids)) == len(ids) and set(ids) <= left, name
        left = set(ids)
    assert 0 < len(left) < len(texts)
    copies = simhash.document_near_copies(spark, sf_tiny)
    assert copies.where(F.col("doc_id").isin(list(left))).count() == len(left)
    tokens = {row.doc_id: row for row in corpus_pipeline.run(spark, sf_tiny).collect()}
    assert set(tokens) == left and all(row.n_tokens == len(row.token_ids) for row in tokens.values())


def test_one_row_of_each_group_of_copies_stays(spark):
    """Repeated rows and rows without an id are copies like any other; the texts are made up."""
    text, other, lonely = (" ".join(f"{word}{k}" for k in range(60)) for word in ("alpha", "beta", "gamma"))
    rows = [(5, text, "b"), (5, text, "a"), (None, text, "c"), (7, text, "d"), (9, other, "e"), (None, lonely, "g"), (None, lonely, "f"), (9, lonely[:9], "h")]
    table = spark.createDataFrame(rows, "doc_id long, text string, near_copy_key string").repartition(3)
    found = simhash.drop_near_copies(table)
    assert found.columns == table.columns
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([(5, text, "a"), (9, other, "e"), (9, lonely[:9], "h"), (None, lonely, "f")], key=repr)
