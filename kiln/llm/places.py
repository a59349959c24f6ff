"""Sorted distinct numbers in about a byte each."""

from __future__ import annotations

import numpy as np


def pack_places(places: np.ndarray) -> bytes:
    """Sorted distinct numbers as gaps in base 255; the byte 255 carries on."""
    gaps = np.diff(places, prepend=-1)
    ends = np.cumsum(gaps // 255 + 1)
    packed = np.full(ends[-1] if len(ends) else 0, 255, np.uint8)
    packed[ends - 1] = gaps % 255
    return packed.tobytes()


def unpack_places(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps < 255] - 1
