"""Terms of a text: runs of letters (and digits), A-Z in lower case; every character beyond ASCII is part of a term."""

from __future__ import annotations

import string

import pyarrow as pa


def term_table(digits: bool) -> bytes:
    """What each byte becomes: itself (A-Z: its lower case) inside a term, a blank outside.

    With ``digits``, 0-9 are part of terms.
    """
    inside = (string.ascii_lowercase + string.digits * digits).encode() + bytes(range(128, 256))
    return bytes(byte if byte in inside else 32 for byte in bytes(range(256)).lower())


def split_terms(text: bytes, table: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order, with repeats."""
    return text.translate(table).split()


def utf8(column: pa.Array) -> list[bytes]:
    """Texts of an Arrow column as UTF-8; NULL reads as the empty text."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
