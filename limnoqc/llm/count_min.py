"""A count-min sketch for identifying 128-bit digests that occur exactly once.

Each digest increments one cell in each row of the sketch, and its estimated count is the minimum of
those cells. The sketch never underestimates, so an estimate of one guarantees uniqueness. Since
that is the only query, counters saturate at two and the final sketch stores one bit per cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from limnoqc.llm.tasks import ship_package
from limnoqc.llm.words import flatten_bytes, splitmix64

MAX_SKETCH_BYTES = 64 * 2**20

# With two rows and four cells per digest, about 5% of unique digests are flagged as duplicates.
_SKETCH_DEPTH = 2
_CELLS_PER_DIGEST = 4
# Above this many digests per cell, fewer than 4% could be confirmed unique.
_SATURATED_LOAD = 4

_CELLS_PER_SLICE = 2**20
_MAX_BUFFERED_DIGESTS = 2**20


def _cell_indices(high: np.ndarray, low: np.ndarray, width: int) -> np.ndarray:
    """Return each digest's cell in every sketch row, as an index into the flattened sketch."""
    row = np.arange(_SKETCH_DEPTH, dtype=np.uint64)[:, None]
    offsets = splitmix64(high.view(np.uint64) + row * low.view(np.uint64)) % np.uint64(
        width
    )
    return (offsets + row * np.uint64(width)).astype(np.int64)


@dataclass(frozen=True)
class CountMinSketch:
    """Bitmap of the cells that were hit more than once, with `width` cells per row."""

    width: int
    repeated: np.ndarray

    def is_single(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Check which digests have an estimated count of one. Assumes they are in the sketch."""
        cells = _cell_indices(high, low, self.width)
        return ~((self.repeated[cells >> 3] >> (cells & 7)) & 1).all(axis=0)


def build_sketch(
    digests: DataFrame, max_bytes: int = MAX_SKETCH_BYTES
) -> CountMinSketch:
    """Build a sketch of materialized (`high`, `low`) digests, at one byte each up to `max_bytes`.

    Each task shuffles the cells it hit, at most twice each, to the task that counts their slice of
    the sketch. Only the slice bitmaps are collected to the driver. Once `max_bytes` is reached, the
    false positive rate grows with the input. If the sketch would be saturated, computation is
    skipped and the result reports no digest as unique.
    """
    count = digests.count()
    width = 8 * max(
        1, min(-(-count * _CELLS_PER_DIGEST // 8), max_bytes // _SKETCH_DEPTH)
    )
    if count > _SATURATED_LOAD * width:
        return CountMinSketch(1, np.array([255], np.uint8))

    def group_hits_by_slice(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            cells = np.sort(
                _cell_indices(table["high"].to_numpy(), table["low"].to_numpy(), width),
                None,
            )
            cells = np.concatenate([cells[:2], cells[2:][cells[2:] != cells[:-2]]])
            slice_ids, starts = np.unique(cells // _CELLS_PER_SLICE, return_index=True)
            hits = np.split((cells % _CELLS_PER_SLICE).astype(np.uint32), starts[1:])
            yield pa.record_batch(
                {"slice": slice_ids, "content": [arr.tobytes() for arr in hits]}
            )

    def build_slice_bitmap(table: pa.Table) -> pa.Table:
        hits = flatten_bytes(table["content"].combine_chunks())[0].view(np.uint32)
        bitmap = np.packbits(np.bincount(hits) > 1, bitorder="little")
        return pa.table({"slice": table["slice"][:1], "content": [bitmap.tobytes()]})

    ship_package(digests.sparkSession)
    schema = "slice bigint, content binary"
    hits = digests.select("high", "low").mapInArrow(group_hits_by_slice, schema)
    repeated = np.zeros(_SKETCH_DEPTH * width // 8, np.uint8)
    for slice_id, bitmap in (
        hits.groupBy("slice").applyInArrow(build_slice_bitmap, schema).collect()
    ):
        start = slice_id * _CELLS_PER_SLICE // 8
        repeated[start : start + len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    return CountMinSketch(width, repeated)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into large tables, so each task emits fewer shuffle records per slice."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _MAX_BUFFERED_DIGESTS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
