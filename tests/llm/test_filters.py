"""Classifiers, test passages, URL rules, tokens and vector search."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import decontamination, language, piece_tokens, quality, url_rules, vector_search
from kiln.sources.tables import read_table
from tests.llm.rows import SCHEMA, odd_documents, passage, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("held", [1 << 21, 300])
def test_overlap_matches_a_search_for_every_window(spark, monkeypatch, held):
    monkeypatch.setattr(decontamination, "MAX_TEST_BYTES", held)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 9, raising=False)
    tests = [(7, passage(1, 40)), (12, passage(2, 25).upper()), (7, passage(1, 40)), (3, "One"), (4, None), (5, ""), (None, "own line"), (8, "never there")]
    rows = odd_documents()
    windows: dict[tuple, set] = {}
    for item, text in tests:
        own = words(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[k : k + 13]), set()).add(item)
    expected = []
    for row in rows:
        own = words(row[1])
        hit, items = [False] * len(own), set()
        for size in {len(window) for window in windows}:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k : k + size])):
                    hit[k : k + size] = [True] * size
                    items |= found
        expected.append((row[0], len(own), sum(hit), sorted(str(i) for i in items if i is not None), any(hit) and 20 * sum(hit) >= len(own)))
    benchmark, documents = spark.createDataFrame(tests, "item_id long, text string"), table(spark, rows)
    found = [tuple(row) for row in decontamination.test_overlap(documents, benchmark).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert clean.schema == documents.schema
    assert clean.count() == sum(not row[-1] for row in expected)
    assert decontamination.drop_contaminated(documents, benchmark.limit(0)).count() == len(rows)


def test_quality_on_held_out_documents(spark, sf_small):
    labels = {row.doc_id: row.quality for row in read_table(spark, sf_small, "labels").collect()}
    scored = [row for row in quality.document_quality(spark, sf_small).collect() if row.held_out and labels.get(row.doc_id) is not None]
    assert all(0 <= row.score <= 1 for row in scored)
    right = {label: [row.predicted == label for row in scored if labels[row.doc_id] == label] for label in (0, 1)}
    assert np.mean(right[0]) > 0.5 and np.mean(right[1]) > 0.95


def test_language_on_held_out_documents(spark, sf_small):
    truth = {row.doc_id: row.lang for row in read_table(spark, sf_small, "documents").select("doc_id", "lang").collect()}
    found = [row for row in language.document_languages(spark, sf_small).collect() if row.held_out and truth[row.doc_id]]
    assert np.mean([row.lang_pred == truth[row.doc_id] for row in found]) > 0.95


def test_classifiers_take_odd_rows(spark):
    documents = table(spark, odd_documents())
    names = table(spark, [(i, passage(i, 40) if i % 2 else "1 2 %% " * 20, None, None, None) for i in range(40)]).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    found = language.identify_language(documents, language.learn_language(names)).collect()
    assert len(found) == documents.count() and {row.lang_pred for row in found if row.doc_id in (18, 21, 24)} == {"und"}
    labels = names.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality.learn_quality(names, labels)
    assert quality.score_quality(documents, model).where("score between 0 and 1").count() == documents.count()
    assert quality.keep_good(documents, model).columns == documents.columns
    one_label = quality.learn_quality(names, labels.where("quality = 1"))
    assert quality.keep_good(documents, one_label).count() == documents.count()


RULES = [
    url_rules.Rule("allow", "org", "/"), url_rules.Rule("block", "Example.org", "/es/"), url_rules.Rule("block", "example.org", "/en/1"), url_rules.Rule("allow", "b.example.org", "/e"),
]


@pytest.mark.parametrize("url,expected", [
    ("https://a.EXAMPLE.org/en/12?x#y", ("a.example.org", "/en/12", "example.org/en/1", "block")),
    ("http://example.org/es/", ("example.org", "/es/", "example.org/es/", "block")),
    ("http://b.example.org/en/2", ("b.example.org", "/en/2", "b.example.org/e", "allow")),
    ("http://myexample.org/es/", ("myexample.org", "/es/", "org/", "allow")),
    ("http://example.org", ("example.org", "", None, "keep")), ("x://a://b/c", ("a:", "//b/c", None, "keep")),
    ("ftp://", ("", "", None, "keep")), ("example.org/es/", ("", "", None, "keep")), (None, ("", "", None, "keep")),
])
def test_url_rules(spark, url, expected):
    urls = spark.createDataFrame([(1, url, "clash")], "page_id long, url string, host string")
    assert tuple(url_rules.judge_urls(urls, RULES, default="keep").first())[1:] == expected


def test_no_url_rules(spark):
    urls = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert url_rules.judge_urls(urls, []).first().verdict == "allow"


def test_tokens_equal_those_of_the_models_own_library(spark):
    import sentencepiece

    path = piece_tokens.tokenizer_file()
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = odd_documents()
    found = piece_tokens.encode_texts(table(spark, rows), path).collect()
    assert sorted(((row.doc_id, row.token_ids) for row in found), key=repr) == sorted(((row[0], own.encode(row[1] or "")) for row in rows), key=repr)
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in found)
    with open(path, "rb") as file:
        data = file.read()
    assert piece_tokens.parse_model(data).byte_fallback and os.path.getsize(path) == len(data)


def test_nearest_vectors(spark):
    source = np.random.default_rng(4)
    centres = source.normal(size=(40, 12))
    vectors = [(i, (centres[i % 40] + source.normal(size=12) / 3).tolist()) for i in range(6000)]
    vectors += [(10_000 + i, [1.0] * 12) for i in range(60)] + [vectors[20]]  # equal vectors and a repeated row
    odd = [(20_000, None), (20_020, [0.0] * 12), (20_040, [float("nan")] + [1.0] * 11), (20_060, [None] + [1.0] * 11), (None, [1.0] * 12), (20_080, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    found: dict[int, list] = {}
    for row in vector_search.search(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    unique = dict(vectors)
    ids, matrix = np.array(list(unique)), np.array(list(unique.values()))
    assert set(found) == {i for i in unique if i % 100 == 0}
    hits = 0
    for query, near in found.items():
        scores = matrix @ np.array(unique[query])
        assert np.allclose([score for _, score in near], [scores[ids == i][0] for i, _ in near], rtol=1e-12)
        best = [i for i in ids[np.lexsort((ids, -scores.round(9)))] if i != query][:20]
        assert len(near) == 20
        hits += len(set(best) & {i for i, _ in near})
    assert hits / (20 * len(found)) > 0.9
    assert [i for i, _ in found[10_000] if i >= 10_000] == sorted(i for i, _ in found[10_000] if i >= 10_000)
    assert vector_search.search(table.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("operator", [
    lambda d: quality.score_quality(d, quality.fit_quality([])), lambda d: piece_tokens.encode_texts(d, piece_tokens.tokenizer_file()),
    lambda d: decontamination.test_overlap(d, d.selectExpr("doc_id AS item_id", "text")),
])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
