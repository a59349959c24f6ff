"""Pixel and tensor operations.

Byte unpacking runs as one Arrow-batched NumPy step; everything after it
(scaling, nesting, reshaping, channel reordering, normalising) is made of
built-in array functions and stays in the JVM.

A tensor is ``struct<shape: array<int>, values: array<double>>``, row-major.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.arrow import _flat, bytes_array, fixed_width_bytes, fixed_width_lists, map_batches


def _bytes_as_list(arr: pa.Array, divisor: float | None) -> pa.Array:
    arr = _flat(arr)
    n = len(arr)
    large = pa.types.is_large_binary(arr.type)
    if n == 0:
        value_type = pa.int32() if divisor is None else pa.float64()
        return pa.array([], pa.list_(value_type))
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int64 if large else np.int32)
    offsets = offsets[arr.offset: arr.offset + n + 1].astype(np.int64)
    data = arr.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    raw = raw[offsets[0]: offsets[-1]]
    values = raw.astype(np.int32) if divisor is None else raw / float(divisor)
    return pa.ListArray.from_arrays(
        pa.array((offsets - offsets[0]).astype(np.int32), pa.int32()),
        pa.array(values),
        mask=arr.is_null(),
    )


def unpack_bytes(df: DataFrame, src: str, dst: str, divisor: float | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Append ``dst``: the bytes of binary column ``src`` as unsigned values.

    With ``divisor`` the values are doubles ``byte / divisor``, otherwise ints
    0-255.  Order and length are kept; NULL gives NULL.
    """
    value_type = T.IntegerType() if divisor is None else T.DoubleType()

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {dst: _bytes_as_list(batch.column(batch.schema.get_field_index(src)), divisor)}

    return map_batches(df, run, [T.StructField(dst, T.ArrayType(value_type))], keep)


def bytes_to_vectors(df: DataFrame, src: str, dst: str, divisor: float, size: int = 784) -> DataFrame:
    """Replace the binary column ``src`` by ``dst``: its bytes divided by ``divisor`` as a sparse ML vector.

    The vectors are made in one step, without an array of doubles for each row in between.
    Rows of another length than ``size`` get NULL.
    """

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        matrix, ok = fixed_width_bytes(batch.column(batch.schema.get_field_index(src)), size)
        rows, places = np.nonzero(matrix)
        counts = np.zeros(len(ok), np.int64)
        counts[ok] = np.bincount(rows, minlength=len(matrix))
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        # The fields of a stored vector; type 0 is a sparse one.
        fields = {
            "type": pa.array(np.zeros(len(ok), np.int8)),
            "size": pa.array(np.full(len(ok), size, np.int32)),
            "indices": pa.ListArray.from_arrays(offsets, pa.array(places, pa.int32())),
            "values": pa.ListArray.from_arrays(offsets, pa.array(matrix[rows, places] / float(divisor))),
        }
        return {dst: pa.StructArray.from_arrays(list(fields.values()), names=list(fields), mask=pa.array(~ok))}

    return map_batches(df, run, [T.StructField(dst, VectorUDT())], keep=[name for name in df.columns if name != src])


def as_picture_bytes(rows: DataFrame, values: str, factor: int = 1, size: int = 784) -> DataFrame:
    """Replace the array ``values`` by ``pixels``: a byte for each value times ``factor``, halves rounded up.

    Arrays of another length than ``size`` become NULL.
    """

    def pack(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        matrix, ok = fixed_width_lists(batch.column(batch.schema.get_field_index(values)), size)
        return {"pixels": bytes_array(np.floor(matrix * factor + 0.5).astype(np.uint8), ok)}

    return map_batches(rows, pack, [T.StructField("pixels", T.BinaryType())], keep=[name for name in rows.columns if name != values])


def scale(values: Column, divisor: float = 255.0) -> Column:
    """``v / divisor`` for every element, as doubles."""
    return F.transform(values, lambda v: v.cast("double") / F.lit(float(divisor)))


def nest_rows(flat: Column, rows: int, cols: int) -> Column:
    """A row-major flat array as ``rows`` arrays of ``cols`` values."""
    return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda r: F.slice(flat, r * cols + 1, cols))


def flatten_rows(nested: Column) -> Column:
    """Nested rows back to one row-major array."""
    return F.flatten(nested)


def infer_shape(length: Column, shape: list[int]) -> Column:
    """``shape`` with its single ``-1`` replaced so the product equals ``length``.

    NULL when the length is not a positive multiple of the known dimensions.
    """
    known = 1
    for d in shape:
        if d != -1:
            known *= d
    if shape.count(-1) > 1:
        raise ValueError("at most one dimension may be -1")
    if -1 not in shape:
        dims = [F.lit(d) for d in shape]
        return F.when(length == known, F.array(*dims))
    lead = (length / F.lit(known)).cast("int")
    dims = [lead if d == -1 else F.lit(d) for d in shape]
    fits = (length > 0) & (F.pmod(length, F.lit(known)) == 0)
    return F.when(fits, F.array(*dims))


def tensor(values: Column, shape: list[int]) -> Column:
    """A tensor struct of ``values`` (as doubles) reshaped to ``shape``.

    NULL values give NULL; a size that does not fit the shape gives NULL.
    """
    dims = infer_shape(F.size(values), shape)
    return F.when(values.isNotNull() & dims.isNotNull(),
                  F.struct(dims.alias("shape"), values.cast("array<double>").alias("values")))


def channels_first(hwc: Column, height: Column, width: Column, divisor: float = 255.0) -> Column:
    """HWC interleaved values to CHW (channel-major) doubles divided by ``divisor``.

    ``out[c*H*W + y*W + x] = in[(y*W + x)*3 + c] / divisor`` for three channels.
    """
    plane = height * width
    return F.transform(
        F.sequence(F.lit(0), plane * 3 - 1),
        lambda i: F.element_at(hwc, F.pmod(i, plane) * 3 + F.floor(i / plane).cast("int") + 1).cast("double")
        / F.lit(float(divisor)),
    )


def normalize(values: Column, mean: float = 0.5, std: float = 0.5) -> Column:
    """``(v - mean) / std`` for every element."""
    return F.transform(values, lambda v: (v - F.lit(float(mean))) / F.lit(float(std)))


def normalize_channels(values: Column, plane: Column, means: list[float], stds: list[float]) -> Column:
    """Per-channel ``(v - mean[c]) / std[c]`` for a channel-major array."""
    mean_arr = F.array(*[F.lit(float(m)) for m in means])
    std_arr = F.array(*[F.lit(float(s)) for s in stds])

    def one(v: Column, i: Column) -> Column:
        c = F.floor(i / plane).cast("int") + 1
        return (v - F.element_at(mean_arr, c)) / F.element_at(std_arr, c)

    return F.transform(values, one)


def to_vector(values: Column) -> Column:
    """Array of numbers to the dense ML vector type trainers take."""
    return array_to_vector(values.cast("array<double>"))


def from_vector(vector: Column) -> Column:
    """ML vector back to an array of doubles."""
    return vector_to_array(vector)
