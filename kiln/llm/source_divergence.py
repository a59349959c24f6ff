"""How differently the sources of a language use its words.

Word counts are summed by language and source.  Every two sources of a language are
then compared over all words that the language uses often enough, by merging their
sorted word counts; and each source is compared with its whole language to find the
words that it overuses.  Words are dealt out in segments of bounded size, so that no
task holds a whole vocabulary, and sources in blocks, so that their counts are not
copied once for every other source.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.spans import dropping_shuffles
from kiln.llm.terms import split_terms, term_table, utf8
from kiln.llm.text_batches import pieces
from kiln.session import shared_dir, ship_package
from kiln.sources.tables import read_table

TERMS = term_table(digits=False)
# Documents of a language that must hold a term.
LEAST_DOCUMENTS = 30
# Each term's count is raised by this much; shares are in billionths.
SMOOTHING, UNIT = 5, 1_000_000_000
# Overused terms listed for each source.
TOP_TERMS = 50
# Terms that a task counts before it passes the counts on.
HELD_TERMS = 400_000
# A comparing task holds the counts of at most this many terms, for two blocks of sources.
SEGMENT_TERMS, BLOCK_SOURCES = 1 << 12, 16
GROUP = ["lang", "source"]


def _term_counts(documents: DataFrame) -> DataFrame:
    """``count`` and ``documents`` by language, source and term, in parts; each group also has a row without a term."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, holding) in held.items():
                terms, n = [None, *counts], len(counts) + 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * n), pa.array([source] * n), pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array([0, *counts.values()], pa.int64()), pa.array([0, *map(holding.__getitem__, counts)], pa.int64()),
                ], names=[*GROUP, "term", "count", "documents"])
            held.clear()

        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in pieces(batches, "text"):
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), utf8(batch.column("text"))):
                counts, holding = held.setdefault((lang, source), (Counter(), Counter()))
                terms = split_terms(text, TERMS)
                counts.update(terms)
                holding.update(set(terms))
            if sum(len(counts) for counts, _ in held.values()) > HELD_TERMS:
                yield from flush()
        yield from flush()

    return documents.mapInArrow(count, "lang string, source string, term string, count long, documents long")


def shares(counts: np.ndarray | int, total: int, terms: int) -> np.ndarray:
    """Smoothed shares in billionths, rounded down, plus one; exact, in 64-bit steps of three digits."""
    left, whole, result = np.asarray(counts, np.int64) + SMOOTHING, max(total + SMOOTHING * terms, 1), 0
    for _ in range(3):
        digits, left = np.divmod(left * 1000, whole)
        result = result * 1000 + digits
    return result + 1


def _compare(left: pa.Table, right: pa.Table) -> pa.Table:
    """Each unordered pair of sources: the sum of differences over terms that either has, and how many those are."""

    def groups(table: pa.Table) -> dict[str, tuple]:
        return {
            row["source"]: (np.frombuffer(row["ids"], "<i4"), np.frombuffer(row["counts"], "<i8"), row["total"], row["terms"])
            for row in table.select(["source", "ids", "counts", "total", "terms"]).to_pylist()
        }

    ours, theirs = groups(left), groups(right)
    same = left.column("first")[0] == left.column("second")[0] if len(left) else True
    found = []
    for one, other in combinations(sorted(ours), 2) if same else product(ours, theirs):
        (ids, counts, total, terms), (other_ids, other_counts, other_total, _) = sorted((ours[one], theirs[other]), key=lambda x: len(x[0]))
        # Jump through the longer list to the places of the shorter list's terms.
        at = np.searchsorted(other_ids, ids)
        both = np.append(other_ids, -1)[at] == ids
        mine, yours = shares(counts, total, terms), shares(other_counts, other_total, terms)
        my_least, your_least = int(shares(0, total, terms)), int(shares(0, other_total, terms))
        alone = np.ones(len(other_ids), bool)
        alone[at[both]] = False
        value = np.abs(mine[both] - yours[at[both]]).sum() + np.abs(mine[~both] - your_least).sum() + np.abs(yours[alone] - my_least).sum()
        found.append((one, other, int(value), len(ids) + int(alone.sum()), abs(my_least - your_least)))
    lang = left.column("lang")[0].as_py() if found else None
    columns = [list(column) for column in zip(*found)] if found else [[]] * 5
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
    return pa.table([pa.array([lang] * len(found), pa.string()), *map(pa.array, columns, kinds)], names=["lang", "one", "other", "value", "seen", "absent"])


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of (term id, count) as sorted arrays of numbers."""
    for batch in batches:
        ids, counts = [], []
        for row in batch.column("found"):
            pairs = row.values
            number, count = (pairs.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(number)
            ids.append(number[order].astype("<i4").tobytes())
            counts.append(count[order].astype("<i8").tobytes())
        rest = [batch.column(name) for name in ("lang", "source", "segment")]
        yield pa.RecordBatch.from_arrays([*rest, pa.array(ids, pa.binary()), pa.array(counts, pa.binary())], names=["lang", "source", "segment", "ids", "counts"])


def _pairs(kept: DataFrame, totals: DataFrame, segments: int, blocks: int) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for every ordered pair of a language's sources."""
    # A group takes part in every segment, if need be with no terms.
    places = F.when(F.col("term").isNull(), F.sequence(F.lit(0), F.lit(segments - 1))).otherwise(F.array(F.pmod(F.xxhash64("term"), F.lit(segments)).cast("int")))
    number = F.dense_rank().over(Window.partitionBy("lang", "segment").orderBy("term"))
    pair = F.when(F.col("term").isNotNull(), F.struct(F.col("number"), F.col("count")))
    lists = kept.select(*GROUP, "term", "count", F.explode(places).alias("segment")).withColumn("number", number).groupBy("lang", "segment", "source").agg(F.collect_list(pair).alias("found"))
    packed = lists.mapInArrow(_pack, "lang string, source string, segment int, ids binary, counts binary")
    rows = packed.join(totals, GROUP).withColumn("block", F.pmod(F.xxhash64("source"), F.lit(blocks)).cast("int"))
    keys = ["lang", "segment", "first", "second"]
    left = rows.withColumn("first", F.col("block")).withColumn("second", F.explode(F.sequence("block", F.lit(blocks - 1))))
    right = rows.toDF(*rows.columns).withColumn("second", F.col("block")).withColumn("first", F.explode(F.sequence(F.lit(0), "block")))
    parts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare, "lang string, one string, other string, value long, seen long, absent long")
    sums = parts.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.first("absent").alias("absent"))
    value = F.when(F.col("terms") > 0, F.col("value") + (F.col("terms") - F.col("seen")) * F.col("absent")).otherwise(F.lit(0))
    priced = sums.join(totals.groupBy("lang").agg(F.first("terms").alias("terms")), "lang").withColumn("value", value)
    ways = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    return priced.select("lang", "value", ways.alias("way")).select("lang", "way.source", "way.item", "value")


def compare_sources(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Columns: ``lang``, ``source``, ``part``, ``item``, ``value long`` and ``rank int``, from 1 for each source and part.

    Part ``pair`` lists all other sources of the language with the summed difference
    of their word shares, the most different first.  Part ``term`` lists the words
    that the source uses more than its language does, at most ``top_terms``.  Words
    are those in at least ``least_documents`` documents of the language; shares are
    smoothed, in billionths.  Equal values come in the order of their items.

    NULL texts, languages and sources read as empty strings.  Repeated rows count
    each; other columns are ignored.  A language without words has pairs of value 0.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared_dir(spark)
    rows = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(new) for name, new in ((lang, "lang"), (source, "source"), (text, "text"))))
    # Dealt out by language and term: the sums by source, and those over all sources, need no further shuffle.
    counts = _term_counts(rows).repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    own = Window.partitionBy("lang", "term")
    frequent = counts.withColumn("documents", F.sum("documents").over(own)).withColumn("all_count", F.sum("count").over(own)).where(F.col("term").isNull() | (F.col("documents") >= least_documents))
    with dropping_shuffles(spark):
        kept = frequent.select(*GROUP, "term", "count", "all_count").checkpoint()
        groups = kept.groupBy(*GROUP).agg(F.sum("count").alias("total")).checkpoint()
    languages = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("count").alias("all_total"), F.countDistinct("source").alias("sources"))
    terms, sources = languages.agg(F.max("terms"), F.max("sources")).first()
    totals = groups.join(languages.select("lang", "terms", "all_total"), "lang")

    pairs = _pairs(kept, totals.select(*GROUP, "total", "terms"), max(1, math.ceil((terms or 0) / SEGMENT_TERMS)), max(1, math.ceil((sources or 0) / BLOCK_SOURCES)))
    share = lambda count, total: F.expr(f"1 + (CAST({count} + {SMOOTHING} AS DECIMAL(20, 0)) * {UNIT}) DIV ({total} + {SMOOTHING} * terms)")
    overused = kept.where("count > 0").join(totals, GROUP).select(*GROUP, F.col("term").alias("item"), (share("count", "total") - share("all_count", "all_total")).alias("value")).where("value > 0")
    ranked = [
        part.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))).withColumn("part", F.lit(name))
        for name, part in (("pair", pairs), ("term", overused))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)).select(*GROUP, "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word use of every source against the other sources of its language, and against the whole language."""
    return compare_sources(read_table(spark, tables_dir, "documents"))
