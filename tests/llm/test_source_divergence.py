"""Source comparison against the same sums in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from kiln.llm import source_divergence
from kiln.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """``rows``: text, language and source."""
    groups, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in found.items() if n >= least] for lang, found in holding.items()}
    found = []
    for (lang, source), counts in groups.items():
        terms = kept[lang]
        everyone = sum((c for (l, _), c in groups.items() if l == lang), Counter())

        def share(c: Counter) -> dict[str, int]:
            total = sum(c[t] for t in terms)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(terms)) for t in terms}

        p, q = share(counts), share(everyone)
        pairs = [(-sum(abs(p[t] - r[t]) for t in terms), s.encode()) for (l, s), c in groups.items() if l == lang and s != source for r in [share(c)]]
        over = [(q[t] - p[t], t.encode()) for t in terms if counts[t] and p[t] > q[t]]
        found += [(lang, source, "pair", item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(pairs), 1)]
        found += [(lang, source, "term", item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(over)[:top], 1)]
    return sorted(found)


def test_sources_of_all_documents(spark, sf_small):
    rows = [tuple(row) for row in read_table(spark, sf_small, "documents").select("text", "lang", "source").collect()]
    found = source_divergence.document_source_divergence(spark, sf_small)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 30, 50)


@pytest.mark.parametrize("segment,block,held", [(1 << 16, 16, 400_000), (7, 2, 5)])
def test_odd_rows(spark, monkeypatch, segment, block, held):
    monkeypatch.setattr(source_divergence, "SEGMENT_TERMS", segment)
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", block)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    words = ["É", "é", "ab", "AB", "x1y", "the", "The", "Zß", "_", "z"]
    rows = [(" ".join(words[(i * k) % 10] for k in range(i % 13)), "aa" if i % 3 else "bb", f"s{i % 7}") for i in range(90)]
    rows += [(None, "aa", "blank"), ("", "aa", None), ("only here", "cc", "s1"), ("only here", "cc", "s2"), ("a b", None, None), ("ab " * 50_000, "aa", "s1"), rows[5], rows[5]]
    table = spark.createDataFrame([(*row, i, "clash", 1) for i, row in enumerate(rows)], "text string, lang string, source string, count long, term string, value int").repartition(5)
    found = source_divergence.compare_sources(table, least_documents=4, top_terms=3)
    assert sorted(map(tuple, found.collect())) == expected(rows, 4, 3)
    assert source_divergence.compare_sources(table.limit(0)).collect() == []


@pytest.mark.parametrize("count,total,terms", [(0, 0, 3), (10**13, 10**13 + 7, 10**6), (3, 10**15, 10**9)])
def test_exact_shares(count, total, terms):
    assert source_divergence.shares(count, total, terms) == 1 + 10**9 * (count + 5) // (total + 5 * terms)
