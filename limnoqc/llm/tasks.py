"""Run vectorised Python functions over text columns in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from limnoqc.shipping import ship_package

SLICE_BYTES = 2**20
_MAX_SLICE_ROWS = 4096


def iter_slices(
    texts: pa.Array, *other_cols: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield row-aligned slices of all columns, each with at most `max_bytes` of text.

    Texts are never split, so one over the limit gets its own slice. Null texts become empty.
    """
    texts = texts.fill_null("")
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        stop = int(np.clip(max_stop, start + 1, start + _MAX_SLICE_ROWS))
        yield tuple(column[start:stop] for column in (texts, *other_cols))
        start = stop
    # Workers are reused by later stages, and would otherwise retain earlier stages' peak memory.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    func: Callable[..., pa.Array],
    result_type: str,
    text_col: Column | str,
    *other_cols: Column | str,
) -> Column:
    """Apply `func` to each slice from `iter_slices` in an Arrow UDF, giving one value per text."""
    ship_package(SparkSession.active())

    @F.arrow_udf(result_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*batch_slice) for batch_slice in iter_slices(*columns)]
        )

    return process_batch(text_col, *other_cols)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine arrays of equal length into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to a fixed-size binary value."""
    value_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffer = pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))
    return pa.FixedSizeBinaryArray.from_buffers(value_type, len(matrix), [None, buffer])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )
