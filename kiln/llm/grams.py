"""Hashed byte n-grams of texts, and bounded samples of labelled texts to learn from."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.text_batches import byte_blocks, pieces, text_bytes
from kiln.session import ship_package

SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
# Hashed ids are counted in 2 ** RANGE_BITS ranges for each label.
RANGE_BITS = 12


def gram_slots(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all n-grams of ``order`` bytes, text by text, and where each text's slots start."""
    blocks = byte_blocks(data, order) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(order)
    slots = ((blocks ^ (blocks >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS)
    whole = np.ones(len(data), bool)
    for back in range(1, order):
        whole[np.maximum(offsets[1:] - back, 0)[offsets[1:] > 0]] = False
    return slots[whole].astype(np.int64), np.concatenate([[0], np.cumsum(whole)])[offsets]


def id_remainder(id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a row belongs to: CRC-32 of its id as text; NULL counts as empty text."""
    return F.crc32(F.coalesce(id.cast("string"), F.lit("")).cast("binary")) % parts


def lowest_hashed(labels: DataFrame, per_label: int) -> DataFrame:
    """``id`` and ``label`` of the ``per_label`` rows of each label whose hashed id is lowest.

    The rows are first counted by label and range of hashes; only ranges that can hold
    such rows are ranked, so a label that most rows have does not end up in one task.
    """
    rows = labels.select("id", "label", F.xxhash64("id").alias("hash")).withColumn("range", F.shiftright("hash", 64 - RANGE_BITS))
    before = F.sum("count").over(Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = rows.groupBy("label", "range").count().withColumn("before", before).where(F.coalesce("before", F.lit(0)) < per_label)
    near = rows.join(F.broadcast(ranges.select("label", "range")), ["label", "range"], "left_semi")
    place = F.row_number().over(Window.partitionBy("label").orderBy("hash", "id"))
    return near.withColumn("place", place).where(F.col("place") <= per_label).select("id", "label")


def labelled_grams(documents: DataFrame, labels: DataFrame, orders: tuple[int, ...], per_label: int) -> list[tuple[object, np.ndarray, np.ndarray]]:
    """Label, distinct slots and their counts, for at most ``per_label`` texts of each label.

    ``documents`` has columns ``id`` and ``text``, ``labels`` has ``id`` and
    ``label``.  Of more texts, those whose hashed id is lowest are taken, so the
    sample does not depend on partitioning.  Rows with a NULL id or label are left out.
    """
    ship_package(documents.sparkSession)
    chosen = lowest_hashed(labels.where("id IS NOT NULL AND label IS NOT NULL"), per_label)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = []
            for text in range(batch.num_rows):
                data, offsets = text_bytes(batch.column("text").slice(text, 1))
                counts = np.bincount(np.concatenate([gram_slots(data, offsets, n)[0] for n in orders]), minlength=SLOTS)
                slots = np.flatnonzero(counts)
                found.append((slots.astype("<i4").tobytes(), counts[slots].astype("<i4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), *(pa.array([x[i] for x in found], pa.binary()) for i in (0, 1))], names=["label", "slots", "counts"])

    kind = labels.schema["label"].dataType.simpleString()
    # At most per_label ids of each label: small enough to send to every executor.
    texts = documents.join(F.broadcast(chosen), "id").select("label", "text")
    rows = texts.mapInArrow(count, f"label {kind}, slots binary, counts binary").toArrow().to_pylist()
    rows.sort(key=lambda row: (row["label"], row["slots"], row["counts"]))
    return [(row["label"], np.frombuffer(row["slots"], "<i4"), np.frombuffer(row["counts"], "<i4")) for row in rows]
