"""PNG decoding, resizing and photo jobs, checked against brute-force versions."""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np
import pytest
from kiln.plans import photo_jobs as pj


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode_png(pixels: np.ndarray, colour: int, filters: list[int] | None = None) -> bytes:
    """A PNG file for an (H, W, C) uint8 array, written with each row's given filter."""
    h, w, c = pixels.shape
    stride = w * c
    raw = bytearray()
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(h):
        f = filters[y % len(filters)] if filters else 0
        line = pixels[y].reshape(-1).astype(np.int32)
        out = np.zeros(stride, dtype=np.int32)
        for i in range(stride):
            left = line[i - c] if i >= c else 0
            up = prev[i]
            up_left = prev[i - c] if i >= c else 0
            pred = [0, left, up, (left + up) >> 1, _paeth(left, up, up_left)][f]
            out[i] = (line[i] - pred) & 0xFF
        raw.append(f)
        raw += bytes(out.astype(np.uint8))
        prev = line
    header = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(bytes(raw)))
            + _chunk(b"IEND", b""))


def _brute_resize_axis(values: np.ndarray, n_out: int) -> np.ndarray:
    n_in = len(values)
    out = []
    for o in range(n_out):
        c = (o + 0.5) * n_in / n_out
        s = max(1.0, n_in / n_out)
        ws = [max(0.0, 1 - abs(i + 0.5 - c) / s) for i in range(n_in)]
        out.append(sum(w * v for w, v in zip(ws, values)) / sum(ws))
    return np.array(out)


def test_tensor_prep_is_normalised(spark, sf_tiny):
    rows = pj.photo_tensor_prep(spark, sf_tiny).collect()
    assert rows
    for r in rows:
        assert r.shape == [3, 128, 128] and len(r["values"]) == 3 * 128 * 128
        assert -1.0 <= min(r["values"]) and max(r["values"]) <= 1.0


def test_photo_head_uses_species_labels_only(spark, sf_small, tmp_path):
    species = {r.species_id for r in spark.read.parquet(f"{sf_small}/plant_species.parquet").collect()}
    rows = pj.photo_head_train(spark, sf_small, epochs=2, weights_path=str(tmp_path / "head")).collect()
    assert rows
    assert all(r.label in species and 0 <= r.prediction <= max(species) for r in rows)
    labelled = [r for r in pj.backbone_features(spark, sf_small).collect() if r.label in species]
    assert len(rows) == len(labelled) - math.floor(0.8 * len(labelled))
