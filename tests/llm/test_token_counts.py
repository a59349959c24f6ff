"""Token counts against the number of tokens that the tokenizer returns for whole texts."""

from __future__ import annotations

import os

import pytest

from kiln.llm import token_counts
from kiln.sources.tables import read_table
from tests.llm.rows import SCHEMA, odd_documents, table


def own_tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


# Made-up texts where a wrong cut would change the count.
TRAPS = [
    "<|startoftext|> foo<|ENDOFTEXT|>, <|endoftext|>", "it's I'LL. ''s don't.. 'Re", "a\x1cb c  d  e\x00", "İstanbul ΟΔΟΣ. ǅ ﬁ ß!", "12ab.34,.5 ...x",
    "e ́a .́ foo.́ bar", " , . ;", "你好。世界, привет!", "x" * 3000 + " " + "y" * 70,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("stretch,most", [(1 << 20, 1_000_000), (40, 20)])
def test_lengths_equal_whole_encodings(name, stretch, most, monkeypatch):
    tokenizer = own_tokenizer(name)
    lengths = token_counts.TokenLengths(tokenizer, most)
    monkeypatch.setattr(token_counts.TokenLengths.batches, "__defaults__", (stretch,))
    texts = [row[1] or "" for row in odd_documents()] + TRAPS
    wanted = [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert lengths([text.encode() for text in texts]) == wanted
    assert lengths([text.encode() for text in texts]) == wanted


def test_stretches_lose_nothing():
    for text in (b"", b"a b\nc  dd" * 9, b"x" * 50, b"x" * 50 + b" y"):
        cut = list(token_counts.stretches(text, 8))
        assert b"".join(cut) == text and all(part[:1] in (b" ", b"\n", b"") for part in cut[1:])


def test_odd_rows(spark):
    rows, tokenizer = odd_documents(), own_tokenizer("word_bpe_49k.json")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = token_counts.count_tokens(table(spark, rows), path).collect()
    wanted = [(id, len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for id, text, *_ in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), path).collect() == []


def test_every_document(spark, sf_tiny):
    tokenizer = own_tokenizer("word_bpe_49k.json")
    documents = read_table(spark, sf_tiny, "documents").select("doc_id", "text").collect()
    lengths = [len(x.ids) for x in tokenizer.encode_batch([row.text or "" for row in documents], add_special_tokens=False)]
    found = token_counts.document_token_counts(spark, sf_tiny)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted(map(tuple, found.collect())) == sorted((row.doc_id, len((row.text or "").encode()), n, n > 2048) for row, n in zip(documents, lengths))
