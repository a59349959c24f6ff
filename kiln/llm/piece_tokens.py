"""Encode and decode texts with a SentencePiece model, run by the ``tokenizers`` library.

The model file is a protocol buffer.  Its pieces, scores and normaliser settings
are read directly and rebuilt as a ``tokenizers`` pipeline: normaliser, white
space marker, BPE or unigram model with byte fallback, and decoder.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.shared_files import ship_bytes
from kiln.llm.text_batches import pieces, row_sums
from kiln.session import ship_package
from kiln.sources.tables import read_table

MARKER = "▁"
UNIGRAM, BPE = 1, 2
# Piece types of the model file.
UNKNOWN, CONTROL, USER_DEFINED = 2, 3, 4
MODEL_FILE = "piece_bpe_32k.model"


@dataclass
class PieceModel:
    """What a SentencePiece model file says about its pieces and its normaliser."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    char_map: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        wire = key & 7
        if wire == 0:
            yield key >> 3, varint()
            continue
        size = varint() if wire == 2 else {1: 8, 5: 4}[wire]
        yield key >> 3, data[at : at + size]
        at += size


def parse_model(data: bytes) -> PieceModel:
    """Read a SentencePiece model file."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, 1)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            normalizer = dict(_fields(value))
            model.char_map = normalizer.get(2, b"")
            model.dummy_prefix = bool(normalizer.get(3, 1))
            model.squeeze_spaces = bool(normalizer.get(4, 1))
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, best score first."""
    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    found = []
    for piece, score, kind in model.pieces:
        if kind == 1:
            halves = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
            found += [(-score, ids[a], ids[b], a, b) for a, b in halves if a in ids and b in ids]
    return [(a, b) for _, _, _, a, b in sorted(found)]


def build_tokenizer(data: bytes):
    """A ``tokenizers.Tokenizer`` that encodes and decodes like the given SentencePiece model."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    model = parse_model(data)
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == BPE:
        core = models.BPE(
            vocab={piece: i for i, (piece, _, _) in enumerate(model.pieces)}, merges=_merges(model),
            unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback,
        )
    elif model.kind == UNIGRAM:
        core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)

    steps = [normalizers.Precompiled(model.char_map)] if model.char_map else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    # Where no piece holds a marker after another character, no merge crosses the
    # start of a run of markers: words can be encoded, and cached, one by one.
    if not any(MARKER in piece.lstrip(MARKER) for piece, _, _ in model.pieces):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+"), "isolated")

    undo = [decoders.Replace(MARKER, " "), *([decoders.ByteFallback()] if model.byte_fallback else []), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence([*undo, *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    return tokenizer


def check_parity(data: bytes, texts: list[str]) -> None:
    """Raise ``ValueError`` if the rebuilt tokenizer and the SentencePiece library encode a text differently."""
    import sentencepiece

    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    rebuilt = build_tokenizer(data)
    for text, ours, theirs in zip(texts, rebuilt.encode_batch(texts, add_special_tokens=False), original.encode(texts, num_threads=1)):
        if ours.ids != theirs:
            raise ValueError(f"the rebuilt tokenizer encodes {text[:80]!r} differently from the model's own library")


# Made-up probes for the parity check: white space, accents, emoji, control characters, digits and mixed scripts.
PARITY_PROBES = [
    "", " ", "a", "  two  spaces ", "tab\tand\nnew line\n\n", "déjà vu, straße, ñandú", "x" * 300, "你好 привет",
    "\U0001f642\U0001f680 ok", "3.14159 and 1,000,000", "á combining", "WORDS!! ### $$$", "zero​width", " no-break space",
    "mixed_Case-and/paths.html?x=1&y=2", f"{MARKER}marker {MARKER}{MARKER} kept",
]


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Only for models without pieces that cross the start of a run of markers: for
    them a text's ids are those of its words, one after the other.  Distinct
    words are encoded and decoded in batches, on as many threads as allowed, and
    kept until there are ``most`` of them.
    """

    def __init__(self, tokenizer, plain: bool, most: int = 250_000):
        from tokenizers import Tokenizer

        self.normalize = (lambda text: MARKER + text.replace(" ", MARKER) if text else "") if plain else tokenizer.normalizer.normalize_str
        self.core, self.most = Tokenizer(tokenizer.model), most
        self.core.decoder = tokenizer.decoder
        self.split = re.compile(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+").findall
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.starts, self.exact = np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0, bool)

    def learn(self, words: list[str]) -> None:
        """Encode new distinct words, and decode them again."""
        groups = [words[i : i + 2000] for i in range(0, len(words), 2000)]
        sizes, ids = [], []
        for group, coded in zip(groups, self.core.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)):
            sizes.append(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(group)))
            ids.append(np.array(coded.ids, np.int32))
        ends = np.cumsum(np.concatenate(sizes))
        ids = np.concatenate(ids)
        back = self.core.decode_batch([x.tolist() for x in np.split(ids, ends[:-1])], skip_special_tokens=False)
        exact = [a == b.replace(MARKER, " ").removeprefix(" ") for a, b in zip(back, words)]
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.ids, self.exact = np.concatenate([self.ids, ids]), np.concatenate([self.exact, exact])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, the start of each text's ids, and whether each decodes to its normal form."""
        words = [self.split(self.normalize(text)) for text in texts]
        if len(self.place) > self.most:
            self.clear()
        if new := list(dict.fromkeys(word for row in words for word in row if word not in self.place)):
            self.learn(new)
        counts = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(sizes.sum())]
        rows = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.concatenate([[0], ends])[rows], row_sums(~self.exact[at], rows) == 0


def encode_texts(documents: DataFrame, model_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, and whether decoding them gives the text back.

    Columns: the id, ``token_ids array<int>``, ``n_tokens int``, ``round_trip boolean``.
    NULL and empty texts have no tokens and round-trip.  A text holding a
    character that the model normalises away, or its white space marker, does not
    round-trip.  Repeated rows are encoded each; other columns are ignored.
    ``model_path`` is read on the Spark driver and sent to the executors as a file.

    Batches run on as many threads as a task has cores.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as file:
        data = file.read()
    check_parity(data, PARITY_PROBES)
    name = ship_bytes(spark, data, "pieces.model")
    threads = spark.sparkContext.getConf().get("spark.task.cpus", "1")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["RAYON_NUM_THREADS"], os.environ["TOKENIZERS_PARALLELISM"] = threads, "true"
        coder = _coder(SparkFiles.get(name))
        for batch in pieces(batches, "text"):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            ids, starts, exact = coder(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())), pa.array(np.diff(starts), pa.int32()), pa.array(exact)],
                names=[id, "token_ids", "n_tokens", "round_trip"],
            )

    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField(id, rows.schema["id"].dataType), T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("n_tokens", T.IntegerType()), T.StructField("round_trip", T.BooleanType()),
    ])
    return rows.mapInArrow(encode, schema)


@lru_cache(maxsize=1)
def _coder(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The encoder of a model file, kept by the Python worker from task to task."""
    with open(path, "rb") as file:
        data = file.read()
    model, tokenizer = parse_model(data), build_tokenizer(data)
    plain = model.dummy_prefix and not model.squeeze_spaces and not model.char_map
    if tokenizer.pre_tokenizer is not None:
        words = WordEncoder(tokenizer, plain)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if tokenizer.pre_tokenizer is not None:
            ids, starts, exact = words.encode(texts)
            if plain:
                return ids, starts, exact & np.array([MARKER not in text for text in texts], bool)
            coded = np.split(ids, starts[1:-1])
        else:
            coded = [np.array(x.ids, np.int32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        back = tokenizer.decode_batch([x.tolist() for x in coded], skip_special_tokens=False)
        return np.concatenate(coded), np.cumsum([0, *map(len, coded)]), np.array([a == b for a, b in zip(texts, back)], bool)

    return encode


def tokenizer_file(name: str = MODEL_FILE) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the round-trip check."""
    return encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file())
