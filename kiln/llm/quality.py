"""Text quality by support vectors on Naive Bayes features.

Each byte n-gram is an indicator, scaled by the log of how much likelier it is in
good texts than in bad ones.  A linear hinge-loss model is fitted to the scaled
indicators by dual coordinate descent, and a logistic curve, fitted to margins of
texts left out of the descent, turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.grams import SLOTS, gram_slots, id_remainder, labelled_grams
from kiln.llm.text_batches import pieces, text_bytes
from kiln.session import ship_package
from kiln.sources.tables import read_table

ORDER = 3
FOLDS, HELD_OUT = 5, 0
# Texts of each label that the model is fitted on at most.
SAMPLE_PER_LABEL = 2500
# Documents scoring less are taken for low quality.
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """``ratios``: log-count ratio per slot; ``weights``: ratio times weight; ``slope`` and ``shift``: margin to log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, slots: np.ndarray) -> float:
        """Signed distance of a text, given its distinct slots."""
        size = np.sqrt(np.square(self.ratios[slots]).sum())
        return float(self.weights[slots].sum() / max(size, 1e-9) + self.bias)

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))


def dual_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, costs: np.ndarray, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear model with the least hinge loss plus squared length.

    One dual variable per row, bounded by the row's cost, is set to its best value
    in turn, in a new random order each round.
    """
    weights, bias = np.zeros(SLOTS), 0.0
    dual = np.zeros(len(rows))
    lengths = np.array([np.square(v).sum() + 1 for v in values])
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in random.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / lengths[i], 0.0), costs[i])
            if step := (new - dual[i]) * signs[i]:
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step))
            dual[i] = new
        if moved < 1e-3:
            break
    return weights, bias


def fit_curve(margins: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities, by Newton's method."""
    inputs = np.stack([margins, np.ones(len(margins))], 1)
    # Smoothed targets keep the curve finite where the margins separate the labels.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (weights * (chance - target)) + 1e-6 * curve
        bend = (inputs.T * (weights * chance * (1 - chance))) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(curve[1])


def fit_quality(sample: list[tuple[int, np.ndarray, np.ndarray]], good_share: float = 0.5, cost: float = 1.0) -> QualityModel:
    """Fit the model to (label, distinct slots, counts) rows; labels are 0 and 1.

    ``good_share`` is the share of good texts where the model will be used; the
    sample may have another.  With one label only, or none, every text gets that
    share as its score.
    """
    good = np.array([label == 1 for label, *_ in sample], bool)
    if good.all() or not good.any():
        share = min(max(good_share, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(SLOTS), np.zeros(SLOTS), 0.0, 0.0, float(np.log(share / (1 - share))))
    rows = [slots for _, slots, _ in sample]
    fitted = np.arange(len(rows)) % 4 > 0  # every fourth text is kept for the curve
    sums = [np.ones(SLOTS), np.ones(SLOTS)]
    for i in np.flatnonzero(fitted):
        sums[int(good[i])][rows[i]] += 1
    ratios = np.log(sums[1] / sums[1].sum()) - np.log(sums[0] / sums[0].sum())
    values = [ratios[row] / max(np.sqrt(np.square(ratios[row]).sum()), 1e-9) for row in rows]
    share = np.where(good, good_share / good.mean(), (1 - good_share) / (1 - good.mean()))
    picked = np.flatnonzero(fitted)
    weights, bias = dual_descent([rows[i] for i in picked], [values[i] for i in picked], np.where(good, 1, -1)[picked], np.full(len(picked), cost))
    model = QualityModel(ratios, ratios * weights, bias)
    rest = np.flatnonzero(~fitted)
    if good[rest].all() or not good[rest].any():
        rest = np.arange(len(rows))
    model.slope, model.shift = fit_curve(np.array([model.margin(rows[i]) for i in rest]), good[rest], share[rest])
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit the model to documents whose id is not in the held-out fold.

    At most ``per_label`` texts of each label are read; labels other than 0 and 1
    are ignored.
    """
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & (id_remainder(F.col("id"), FOLDS) != HELD_OUT))
    share = known.agg(F.avg("label")).first()[0]
    sample = labelled_grams(documents.select(F.col(id).alias("id"), F.col(text).alias("text")), known.dropDuplicates(["id"]), (ORDER,), per_label)
    return fit_quality(sample, 0.5 if share is None else share)


def _scores(model: QualityModel, column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    slots, starts = gram_slots(data, offsets, ORDER)
    margins = np.empty(len(column))
    for row in range(len(column)):
        seen = np.zeros(SLOTS, bool)
        seen[slots[starts[row] : starts[row + 1]]] = True
        margins[row] = model.margin(np.flatnonzero(seen))
    return model.score(margins)


def score_quality(documents: DataFrame, model: QualityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns: the id and ``score``, the chance that the whole text is good.

    NULL, empty and very short texts have no n-grams and get the score of the
    model's bias.  Repeated rows are scored each; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_scores(sent.value, batch.column("text")))], names=[id, "score"])

    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, T.StructType([T.StructField(id, rows.schema["id"].dataType), T.StructField("score", T.DoubleType())]))


def keep_good(documents: DataFrame, model: QualityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            yield batch.filter(pa.array(_scores(sent.value, batch.column(text)) >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with the fold that the model never saw marked."""
    documents = read_table(spark, tables_dir, "documents")
    scored = score_quality(documents, learn_quality(documents, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (id_remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
