"""Language of a text from averaged embeddings of its hashed subwords.

Each byte n-gram has an embedding; a text is the average of its n-grams'
embeddings, and a linear softmax layer names the language.  Both are trained by
stochastic gradient descent.  Probabilities are then tempered on texts left out of
the training, and a bound below which a prediction should be rejected is read off
the same texts.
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
from kiln.llm.text_batches import pieces, row_sums, text_bytes
from kiln.session import ship_package
from kiln.sources.tables import read_table

ORDERS = (3, 4)
FOLDS, HELD_OUT = 3, 1
SAMPLE_PER_LANGUAGE = 600
# Language of texts without any letter.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``logits``: per slot, its embedding times the softmax layer; predictions surer than ``bound`` are reliable."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    bound: float = 0.0

    def chances(self, means: np.ndarray) -> np.ndarray:
        """Probability of each language, from each text's mean slot logits."""
        return softmax(self.sharpness * (means + self.bias))


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(-1, keepdims=True))
    return weights / weights.sum(-1, keepdims=True)


def fit_language(sample: list[tuple[str, np.ndarray, np.ndarray]], size: int = 16, epochs: int = 8, rate: float = 2.0, precision: float = 0.98, seed: int = 11) -> LanguageModel:
    """Train on (language, distinct slots, counts) rows.

    Every fifth text is left out to temper the probabilities and to find the
    lowest ``bound`` at which accepted predictions are right with ``precision``;
    with fewer than 50 texts, all of them serve for both.  Without any text, the model
    finds no language.
    """
    languages = sorted({language for language, *_ in sample})
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((SLOTS, 1), np.float32), np.zeros(1))
    truth = np.array([languages.index(language) for language, *_ in sample])
    shares = [counts / max(counts.sum(), 1) for *_, counts in sample]
    random = np.random.default_rng(seed)
    embeddings = random.uniform(-1 / size, 1 / size, (SLOTS, size))
    layer, bias = np.zeros((size, len(languages))), np.zeros(len(languages))
    fitted = np.flatnonzero(np.arange(len(sample)) % 5 > 0) if len(sample) >= 50 else np.arange(len(sample))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(fitted):
            slots = sample[i][1]
            mean = shares[i] @ embeddings[slots]
            error = softmax(mean @ layer + bias)
            error[truth[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= 0.01 * step * error
            # The mean spreads a step over all of a text's n-grams; the factor makes up for it.
            embeddings[slots] -= step * 20 * np.outer(shares[i], back)
    model = LanguageModel(languages, (embeddings @ layer).astype(np.float32), bias)
    rest = np.setdiff1d(np.arange(len(sample)), fitted) if len(sample) >= 50 else fitted
    means = np.stack([shares[i] @ model.logits[sample[i][1]] for i in rest])
    losses = {s: -np.log(softmax(s * (means + bias))[np.arange(len(rest)), truth[rest]] + 1e-12).mean() for s in np.geomspace(0.1, 10, 41)}
    model.sharpness = float(min(losses, key=losses.get))
    chances = model.chances(means)
    order = np.argsort(-chances.max(1), kind="stable")
    right = np.cumsum(chances.argmax(1)[order] == truth[rest][order]) / np.arange(1, len(rest) + 1)
    good = np.flatnonzero(right >= precision)
    model.bound = float(chances.max(1)[order][good[-1]]) if len(good) else 1.0
    return model


def learn_language(documents: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on documents with a language whose id is not in the held-out fold, at most ``per_language`` of each."""
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("label"))
    known = rows.select("id", "label").where(id_remainder(F.col("id"), FOLDS) != HELD_OUT).dropDuplicates(["id"])
    return fit_language(labelled_grams(rows.select("id", "text"), known, ORDERS, per_language))


def identify_language(documents: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns: the id, ``lang_pred``, ``score`` (its probability) and ``reliable``.

    ``reliable`` is false where the probability is below the model's bound.  NULL
    texts and texts without a letter are ``und`` with score 0, and so are all texts if
    the model learned from none.  Repeated rows are
    judged each; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in pieces(batches, "text", 1 << 20):
            data, offsets = text_bytes(batch.column("text"))
            sums, counts = np.zeros((batch.num_rows, len(model.languages))), np.zeros(batch.num_rows)
            for order in ORDERS:
                slots, starts = gram_slots(data, offsets, order)
                sums += row_sums(model.logits[slots], starts)
                counts += np.diff(starts)
            chances = model.chances(sums / np.maximum(counts, 1)[:, None])
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool) & (model.languages != [UNDETERMINED])
            best, score = np.where(letters, chances.argmax(1), len(model.languages)), np.where(letters, chances.max(1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(letters & (score >= model.bound))], names=[id, "lang_pred", "score", "reliable"])

    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = T.StructType([T.StructField(id, rows.schema["id"].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("reliable", T.BooleanType())])
    return rows.mapInArrow(identify, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, with the fold that the model never saw marked."""
    documents = read_table(spark, tables_dir, "documents")
    found = identify_language(documents, learn_language(documents))
    return found.select("doc_id", (id_remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score", "reliable")
