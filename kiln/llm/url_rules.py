"""Judge URLs by host and path rules kept as a sorted array of digests.

The array of 64-bit XXH64 digests is a file that Python workers map into memory,
so workers on one machine share it.  A URL's host suffixes, with path prefixes as
long as some rule's, are looked up by binary search; the stored rule text then
rules out digests that are equal by chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.shared_files import ship_bytes
from kiln.session import ship_package
from kiln.sources.tables import read_table


class Rule(NamedTuple):
    """``verdict`` for URLs on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


# An example policy: French pages of .com hosts and .org hosts are wanted, three areas are not.
EXAMPLE_RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]


def rule_files(rules: Iterable[Rule]) -> tuple[bytes, bytes]:
    """The digest array and the table of rule texts, both in digest order.

    Of rules for the same host and path the last one counts.
    """
    last = {(rule.host.lower(), rule.path): rule for rule in rules}
    keys = sorted((xxhash.xxh64_intdigest(f"{host}\n{path}"), host, path, rule.verdict) for (host, path), rule in last.items())
    texts = pa.table({name: pa.array([row[i + 1] for row in keys], pa.string()) for i, name in enumerate(("host", "path", "verdict"))})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, texts.schema) as writer:
        writer.write_table(texts)
    return np.array([row[0] for row in keys], "<u8").tobytes(), sink.getvalue().to_pybytes()


class RuleIndex:
    """Rules in memory-mapped files."""

    def __init__(self, digests: str, texts: str):
        self.texts = pa.ipc.open_file(pa.memory_map(texts)).read_all().combine_chunks()
        self.digests = np.memmap(digests, "<u8", "r") if self.texts.num_rows else np.empty(0, np.uint64)
        self.sizes = sorted({len(path) for path in self.texts["path"].unique().to_pylist()}, reverse=True)

    def fitting(self, hosts: list[str], paths: list[str]) -> list[int]:
        """Number of the longest rule that fits each URL, or -1; of equally long ones the longer host's."""
        keys, rows = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            labels = host.split(".") if host else []
            for size in self.sizes:
                if size <= len(path):
                    keys += [(".".join(labels[i:]), path[:size]) for i in range(len(labels))]
            rows += [row] * (len(keys) - len(rows))
        found = [-1] * len(hosts)
        if not keys or not len(self.digests):
            return found
        wanted = np.fromiter((xxhash.xxh64_intdigest(f"{host}\n{path}") for host, path in keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, wanted)
        best = [(-1, -1)] * len(hosts)
        for k in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted).tolist():
            (host, path), row, place = keys[k], rows[k], int(at[k])
            while place < len(self.digests) and self.digests[place] == wanted[k]:
                same = (self.texts["host"][place].as_py(), self.texts["path"][place].as_py()) == (host, path)
                if same and (len(host) + len(path), len(host)) > best[row]:
                    best[row], found[row] = (len(host) + len(path), len(host)), place
                place += 1
        return found


URL_PATTERN = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def judge_urls(urls: DataFrame, rules: Iterable[Rule], id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """Host, path, rule and verdict of every URL.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path is the rest up to ``?`` or ``#``.  Both
    are empty for NULL and for texts without ``://``.  The longest rule that fits
    decides (host and path together); ``rule`` is then its host and path, else
    NULL, and the verdict is ``default``: what no rule lists is not filtered.
    Repeated rows are judged each; other columns are ignored.
    """
    spark = urls.sparkSession
    ship_package(spark)
    digests, texts = (ship_bytes(spark, data, name) for data, name in zip(rule_files(rules), ("rules.u64", "rules.arrow")))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(digests), SparkFiles.get(texts))
        for batch in batches:
            found = index.fitting(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            at = pa.array([None if n < 0 else n for n in found], pa.int64())
            hosts, paths, verdicts = (index.texts[name].combine_chunks().take(at).to_pylist() if index.texts.num_rows else [None] * len(found) for name in ("host", "path", "verdict"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([None if h is None else h + p for h, p in zip(hosts, paths)], pa.string()), pa.array([v or default for v in verdicts], pa.string())],
                names=[id, "host", "path", "rule", "verdict"],
            )

    text = F.coalesce(F.col(url), F.lit(""))
    rows = urls.select(
        F.col(id).alias("id"), F.translate(F.regexp_extract(text, URL_PATTERN, 1), UPPER, UPPER.lower()).alias("host"),
        F.regexp_extract(text, URL_PATTERN, 2).alias("path"),
    )
    names = [T.StructField(name, T.StringType()) for name in ("host", "path", "rule", "verdict")]
    return rows.mapInArrow(judge, T.StructType([T.StructField(id, rows.schema["id"].dataType), *names]))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example rules applied to every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"), EXAMPLE_RULES)
