"""Number of tokens of each text, without keeping the tokens.

Texts are cut where no token can reach across, and every distinct piece is encoded
once, in batches; only the lengths are kept and added up.  Where to cut follows
from the tokenizer: one that drops white space before it looks for tokens allows a
cut at every blank.  Texts of other tokenizers are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import add

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.shared_files import ship_bytes
from kiln.llm.terms import utf8
from kiln.llm.text_batches import pieces
from kiln.session import ship_package
from kiln.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Texts with more tokens than this do not fit the context that they are meant for.
TOKEN_LIMIT = 2048
# Bytes of text encoded at once, and of one stretch of a long text.
BATCH_BYTES, STRETCH_BYTES = 1 << 22, 1 << 20
# Pieces whose lengths a task keeps; about 100 bytes each.
MOST_PIECES = 1_500_000
BLANKS = (b" ", b"\n", b"\t")
MARKS = b".,;:!?"


def stretches(text: bytes, limit: int = STRETCH_BYTES) -> Iterator[bytes]:
    """Cut a text at blanks into stretches of about ``limit`` bytes; without a blank near, a stretch is longer."""
    first = 0
    while len(text) - first > limit:
        cut = max(text.rfind(blank, first + 1, first + limit) for blank in BLANKS)
        if cut < 0:
            cut = min((at for blank in BLANKS if (at := text.find(blank, first + limit)) >= 0), default=len(text))
        yield text[first:cut]
        first = cut
    yield text[first:]


class TokenLengths:
    """Counts tokens as ``tokenizer`` makes them, without the special tokens that it can add around a text."""

    def __init__(self, tokenizer, most: int = MOST_PIECES):
        self.tokenizer, self.most = tokenizer, most
        self.known: dict[bytes, int] = {}
        self.words: dict[str, int] = {}
        spans = lambda text: [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]
        self.cut_at_blanks = spans("ab c\td  e\n") == ["ab", "c", "d", "e"]
        # Special tokens are looked for before anything else; one made of letters could lie inside a word.
        added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.cut_at_marks = self.cut_at_blanks and not any(text.isalpha() for text in added) and all(spans(f"ab{mark}{mark}") == ["ab", mark * 2] for mark in MARKS.decode())
        self.any_case = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("ABCXYZ") == "abcxyz"

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(tokens) for tokens in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def word(self, piece: bytes) -> str:
        """A piece without the marks after it, and in lower case if case makes no difference; or all of it."""
        word = piece.rstrip(MARKS).decode()
        if not self.cut_at_marks or not word.isalpha():
            return piece.decode()
        return word.lower() if self.any_case and word.isascii() else word

    def learn(self, new: list[bytes]) -> None:
        """Encode pieces not seen before; those that differ in case, or in the marks after them, only once."""
        if len(self.known) > self.most:
            self.known.clear()
            self.words.clear()
        words = [self.word(piece) for piece in new]
        marks = [piece[len(word.encode()):].decode() for piece, word in zip(new, words)]
        if unknown := list({*words, *marks}.difference(self.words)):
            self.words.update(zip(unknown, self.encoded(unknown)))
        length = self.words.__getitem__
        self.known.update(zip(new, map(add, map(length, words), map(length, marks))))

    def __call__(self, texts: list[bytes]) -> list[int]:
        """Number of tokens of each text."""
        if not self.cut_at_blanks:
            return self.encoded([text.decode() for text in texts])
        counts = [0] * len(texts)
        for batch in self.batches(texts):
            missing = []
            for row, stretch in batch:
                words = stretch.split()
                lengths = list(map(self.known.get, words))
                if None in lengths:
                    missing.append((row, [word for word, length in zip(words, lengths) if length is None]))
                counts[row] += sum(filter(None, lengths))
            if missing:
                self.learn(list({word for _, words in missing for word in words}))
                for row, words in missing:
                    counts[row] += sum(map(self.known.__getitem__, words))
        return counts

    @staticmethod
    def batches(texts: list[bytes], limit: int = STRETCH_BYTES) -> Iterator[list[tuple[int, bytes]]]:
        """Stretches of all texts with the number of their text, in batches of about ``limit`` bytes."""
        batch, size = [], 0
        for row, text in enumerate(texts):
            for stretch in stretches(text, limit):
                if batch and size + len(stretch) > limit:
                    yield batch
                    batch, size = [], 0
                batch.append((row, stretch))
                size += len(stretch)
        yield batch


@lru_cache(maxsize=1)
def _lengths(path: str) -> TokenLengths:
    """The counter of a tokenizer file, kept by the Python worker from task to task."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return TokenLengths(tokenizer)


def count_tokens(documents: DataFrame, tokenizer_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns: the id, ``n_bytes long`` (UTF-8) and ``n_tokens long`` of every whole text.

    ``tokenizer_path`` is a file of the ``tokenizers`` library, read on the Spark
    driver and sent to the executors.  Begin and end tokens are not counted; special
    tokens written in a text are what the file says.  NULL and empty texts have no
    tokens.  Repeated rows are counted each; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_path, "rb") as file:
        name = ship_bytes(spark, file.read(), "tokenizer.json")
    threads = spark.sparkContext.getConf().get("spark.task.cpus", "1")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["RAYON_NUM_THREADS"], os.environ["TOKENIZERS_PARALLELISM"] = threads, str(threads != "1").lower()
        lengths = _lengths(SparkFiles.get(name))
        for batch in pieces(batches, "text", BATCH_BYTES):
            texts = utf8(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(len, texts), pa.int64()), pa.array(lengths(texts), pa.int64())], names=[id, "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, T.StructType([T.StructField(id, rows.schema["id"].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, marking those that are too long for the context."""
    counted = count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
