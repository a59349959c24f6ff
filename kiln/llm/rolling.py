"""64-bit hashes of any stretch of a sequence, from running sums."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """At least ``size`` powers of the base and of its inverse; the longest so far are kept."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(-(-size // (1 << 16)) << 16, base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class Stretches:
    """Hashes of stretches of ``values`` (64-bit, well mixed)."""

    def __init__(self, values: np.ndarray):
        powers, self.inverse = _powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def hash(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of each stretch from ``first`` up to before ``stop``."""
        return mix((self.sums[stop] - self.sums[first]) * self.inverse[first])


def byte_codes(seed: int) -> np.ndarray:
    """A random 64-bit number for each byte value."""
    return np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64)


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - size + 1
    return np.minimum(backward[:count], forward[size - 1 : size - 1 + count])
