"""Ranked search against a score of every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from kiln.llm import ranked_search
from kiln.sources.tables import read_table
from tests.llm.rows import odd_documents, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents: list[tuple], items: list[tuple], top: int = 10) -> list[tuple]:
    counted = [(id, Counter(terms_of(text))) for id, text in documents]
    counted = [(id, counts, counts.total()) for id, counts in counted if counts]
    total, length = len(counted), sum(n for *_, n in counted)
    holding = Counter(term for _, counts, _ in counted for term in counts)
    wanted: dict = {}
    for id, text in items:
        wanted.setdefault(id, set()).update(terms_of(text))
    found = []
    for item, terms in wanted.items():
        scores = []
        for id, counts, n in counted:
            m = 10 + 90 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms if counts[t])
            if score > 0:
                scores.append((-score, id is None, id))
        found += [(item, rank, id, -score) for rank, (score, _, id) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:top], 1)]
    return sorted(found, key=repr)


def test_sources_of_the_benchmark(spark, sf_small):
    documents = [tuple(row) for row in read_table(spark, sf_small, "documents").select("doc_id", "text").collect()]
    items = [tuple(row) for row in read_table(spark, sf_small, "benchmark").select("item_id", "text").collect()]
    found = ranked_search.benchmark_sources(spark, sf_small)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(documents, items)


@pytest.mark.parametrize("index_bytes,cells", [(8 << 20, 1 << 21), (50_000, 3)])
def test_odd_rows(spark, monkeypatch, index_bytes, cells):
    monkeypatch.setattr(ranked_search, "INDEX_BYTES", index_bytes)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    rows = odd_documents()
    items = [(1, rows[0][1][:200]), (2, "ONE two"), (2, "two nul"), (3, None), (4, ""), (5, "nowhere-to-be-found"), (None, rows[3][1]), (6, rows[16][1]), (7, "one"), (7, "one")]
    benchmark = spark.createDataFrame([(*item, "clash", 1) for item in items], "item_id long, text string, doc_id string, score int")
    for top in (1, 10):
        found = ranked_search.rank_documents(table(spark, rows), benchmark, top)
        assert sorted(map(tuple, found.collect()), key=repr) == expected([row[:2] for row in rows], items, top)


def test_empty_tables(spark):
    rows, none = table(spark, odd_documents()), spark.createDataFrame([], "doc_id long, item_id string, text string")
    assert ranked_search.rank_documents(none, rows, item_id="id").collect() == []
    assert ranked_search.rank_documents(rows, none).collect() == []
