"""Turn raw documents into token ids fit for training a language model.

Low-quality documents go first, then passages of lines seen before, near-copies,
and documents that contain benchmark passages; what is left is tokenized.  Each
stage's result is written as Parquet and read again, so a failed run loses one
stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kiln.llm.decontamination import drop_contaminated
from kiln.llm.line_dedup import rewrite_without_repeats
from kiln.llm.piece_tokens import encode_texts, tokenizer_file
from kiln.llm.quality import keep_good, learn_quality
from kiln.llm.simhash import drop_near_copies
from kiln.session import job_path
from kiln.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality model does not reject."""
    return keep_good(docs, learn_quality(docs, read_table(spark, sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three lines or more that occurred before; documents stay, if need be with an empty text."""
    return rewrite_without_repeats(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document left."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("quality", quality), ("line_dedup", line_dedup), ("near_dedup", near_dedup), ("decontamination", decontamination), ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; stage tables go to a new folder below the shared one."""
    folder = job_path(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
