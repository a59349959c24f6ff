"""Arrow-batch helpers for the few steps that need NumPy on executors.

Pixel bytes, archive arrays and PNG files are unpacked in ``mapInArrow``
tasks: each Arrow batch becomes one NumPy matrix, so the work is vectorised
per batch rather than per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from kiln.session import ship_package


def _flat(arr: pa.Array | pa.ChunkedArray) -> pa.Array:
    return arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr


def in_slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is made of a batch stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def fixed_width_bytes(arr: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a binary column that hold exactly ``width`` bytes, as uint8.

    Returns ``(matrix, ok)``: ``matrix`` has one row per entry of ``ok`` that is
    true, in order; NULL and other lengths are false in ``ok``.
    """
    arr = _flat(arr)
    n = len(arr)
    if n == 0:
        return np.zeros((0, width), np.uint8), np.zeros(0, bool)
    large = pa.types.is_large_binary(arr.type)
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int64 if large else np.int32)
    offsets = offsets[arr.offset: arr.offset + n + 1].astype(np.int64)
    valid = np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), bool)
    ok = valid & (np.diff(offsets) == width)
    data = arr.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    starts = offsets[:-1][ok]
    if len(starts) == 0:
        return np.zeros((0, width), np.uint8), ok
    if ok.all():  # the rows lie one after the other
        return raw[starts[0] : starts[0] + n * width].reshape(n, width), ok
    index = starts[:, None] + np.arange(width)[None, :]
    return raw[index], ok


def fixed_width_lists(arr: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that hold exactly ``width`` values, as float64.

    Returns ``(matrix, ok)`` like :func:`fixed_width_bytes`.  NULL elements
    inside a list make the row not ok.
    """
    arr = _flat(arr)
    n = len(arr)
    if n == 0:
        return np.zeros((0, width)), np.zeros(0, bool)
    valid = np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), bool)
    offsets = np.asarray(arr.offsets.to_numpy(), np.int64)
    ok = valid & (np.diff(offsets) == width)
    values = arr.values
    if ok.all() and n and values.null_count == 0:  # the rows lie one after the other
        flat = values.slice(offsets[0], n * width).to_numpy(zero_copy_only=False)
        return np.array(flat, np.float64).reshape(n, width), ok
    inner_valid = np.asarray(values.is_valid().to_numpy(zero_copy_only=False), bool)
    flat = np.asarray(values.to_numpy(zero_copy_only=False), dtype=np.float64)
    starts = offsets[:-1][ok]
    if len(starts) == 0:
        return np.zeros((0, width)), ok
    index = starts[:, None] + np.arange(width)[None, :]
    good_inner = inner_valid[index].all(axis=1)
    if not good_inner.all():
        rows = np.flatnonzero(ok)
        ok[rows[~good_inner]] = False
        index = index[good_inner]
    return flat[index], ok


def list_array(matrix: np.ndarray, ok: np.ndarray, value_type: pa.DataType) -> pa.Array:
    """A list column with row ``i`` = next row of ``matrix`` where ``ok[i]``, else NULL."""
    width = matrix.shape[1] if matrix.ndim == 2 else 0
    lengths = np.where(ok, width, 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    values = pa.array(matrix.reshape(-1), type=value_type)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=pa.array(~ok))


def bytes_array(matrix: np.ndarray, ok: np.ndarray) -> pa.Array:
    """A binary column with row ``i`` = next row of ``matrix`` (uint8) where ``ok[i]``, else NULL."""
    offsets = np.concatenate([[0], np.cumsum(np.where(ok, matrix.shape[1], 0))]).astype(np.int32)
    rows = pa.Array.from_buffers(pa.binary(), len(ok), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix, np.uint8))])
    return pc.if_else(pa.array(ok), rows, pa.scalar(None, pa.binary()))


def spread(values: np.ndarray, ok: np.ndarray, fill=None) -> list:
    """Python list with ``values`` at the true positions of ``ok`` and ``fill`` elsewhere."""
    out = [fill] * len(ok)
    for pos, v in zip(np.flatnonzero(ok), values.tolist()):
        out[pos] = v
    return out


# Rows that a function of :func:`map_batches` gets at once.
BATCH_ROWS = 2048


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    new_fields: list[StructField],
    keep: list[str] | None = None,
) -> DataFrame:
    """Append columns computed by ``func`` from each Arrow batch of ``df``.

    ``keep`` names the input columns passed through (all by default).  The
    function returns one array per new field, aligned with the batch rows.
    """
    ship_package(df.sparkSession)
    keep = list(df.columns) if keep is None else keep
    schema = StructType([df.schema[c] for c in keep] + new_fields)
    names = keep + [f.name for f in new_fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, BATCH_ROWS):
            added = func(batch)
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            cols += [added[f.name] for f in new_fields]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return df.mapInArrow(run, schema)
