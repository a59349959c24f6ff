"""Text columns of Arrow batches as NumPy byte arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one piece holds at most, unless a single row is longer.
PIECE_BYTES = 1 << 20
SPACE, EDGE = 32, 0


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column laid end to end, and where each row starts (one more than rows).

    NULL reads as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return text[starts[0] : starts[-1]], starts - starts[0]


def pieces(batches: Iterable[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows holding at most ``limit`` bytes of column ``text`` (one row at least)."""
    for batch in batches:
        _, starts = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per row, rows given by their starts; rows without values sum to zero."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64), np.cumsum(values, axis=0)])
    return total[starts[1:]] - total[starts[:-1]]


def byte_blocks(text: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` (at most 8) bytes from each position on, as one number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * size) - 1)


def blank_table(lower: bool) -> np.ndarray:
    """Byte to byte: white space (9-13 and 32) becomes a space; with ``lower``, A-Z become a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[9:14] = SPACE
    if lower:
        table[65:91] += 32
    return table


class WordText:
    """Texts as words with one space between, and an edge byte before each text.

    ``table`` maps each byte to a byte of a word, or to a space.

    ``text``: the bytes; ``starts``: where each word starts; ``rows``: the first
    word of each text (one more than texts).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
        mapped = table[data]
        inside = mapped != SPACE
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[begins] = inside[begins]
        counts = np.concatenate([[0], np.cumsum(first)])
        self.rows = counts[offsets]
        at = np.flatnonzero(inside)
        word = counts[at + 1]
        self.text = np.full(len(at) + counts[-1] + 1, SPACE, np.uint8)
        place = np.arange(len(at)) + word
        self.text[place] = mapped[at]
        self.starts = place[first[at]]
        self.text[self.starts[self.rows[:-1][self.rows[:-1] < self.rows[1:]]] - 1] = EDGE
        self.text[-1] = EDGE

    def ends(self) -> np.ndarray:
        """One past the last byte of each word."""
        return np.append(self.starts[1:] - 1, len(self.text) - 1)[: len(self.starts)]
