"""Order conversation turns and compute a digest for every conversation prefix.

Turns are partitioned into segments by turn number, then sorted and aggregated within each segment.
Only the segment totals are combined, so a conversation of any length is distributed across tasks
and is never collected into a list.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGEST_COLUMNS = ("high", "low")

_SEGMENT_BITS = 12
_SEGMENT_KEYS = ["conv_id", "_stretch"]


class _RunningAggregate(NamedTuple):
    """A per-turn value, its aggregate function, and a function that merges two partial totals."""

    amount: Column
    total: Callable[[Column], Column] = F.sum
    combine: Callable[[Column, Column], Column] = operator.add


def _add_running_aggregates(
    turns: DataFrame, order_cols: Sequence[str], aggs: Mapping[str, _RunningAggregate]
) -> DataFrame:
    """Add `is_last` and each running aggregate per conversation, including the current turn."""
    turns = turns.withColumn(
        "_stretch", F.shiftright(F.greatest("turn", F.lit(0)), _SEGMENT_BITS)
    )
    turn_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy(*order_cols)
    segment_window = Window.partitionBy("conv_id").orderBy("_stretch")
    running_frame = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_frame = segment_window.rowsBetween(Window.unboundedPreceding, -1)

    totals = [agg.total(agg.amount).alias(name) for name, agg in aggs.items()]
    preceding_totals = [
        agg.total(F.col(name)).over(preceding_frame).alias(name)
        for name, agg in aggs.items()
    ]
    prev_segment, next_segment = (
        func("_stretch").over(segment_window) for func in (F.lag, F.lead)
    )
    segment_context = F.struct(
        *preceding_totals,
        prev_segment.alias("previous"),
        next_segment.alias("following"),
    )
    segments_df = (
        turns.groupBy(*_SEGMENT_KEYS)
        .agg(*totals)
        .select(*_SEGMENT_KEYS, segment_context.alias("_around"))
    )
    segments_df = segments_df.filter(
        F.isnotnull("_around.previous") | F.isnotnull("_around.following")
    )

    segment_cols = {
        name: agg.total(agg.amount).over(running_frame) for name, agg in aggs.items()
    }
    segment_cols["is_last"] = F.isnull(F.lead("_stretch").over(turn_window))
    conversation_cols = {
        name: agg.combine(F.col(name), F.coalesce(f"_around.{name}", F.lit(0)))
        for name, agg in aggs.items()
    }
    conversation_cols["is_last"] = F.col("is_last") & F.isnull("_around.following")
    joined_df = turns.withColumns(segment_cols).join(segments_df, _SEGMENT_KEYS, "left")
    return joined_df.withColumns(conversation_cols).drop("_around")


def clean_turns(turns: DataFrame) -> DataFrame:
    """Drop turns with a null `conv_id`, and fill a null `role` or `text` with an empty string."""
    filled_cols = {name: F.coalesce(name, F.lit("")) for name in ("role", "text")}
    return turns.filter(F.isnotnull("conv_id")).withColumns(filled_cols)


def add_turn_depth(turns: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add each turn's 1-based `depth`, ordered by `turn` with nulls first, then `tie_breakers`."""
    return _add_running_aggregates(
        turns, ["turn", *tie_breakers], {"depth": _RunningAggregate(F.lit(1))}
    )


def compute_prefix_digests(turns: DataFrame) -> DataFrame:
    """Return one row per conversation prefix, from materialized turns with `content` and `size`.

    Each row has `conv_id`, `depth`, the digest (`high`, `low`), the parent prefix's digest, the size
    without and with the last turn (`size_before`, `size_through`), and `is_last`. The digest is the
    XOR of the hashes of each turn's content and depth. Distinct prefixes collide with probability
    2^-128, but this does not hold for adversarial input.
    """
    hashes = {
        name: F.xxhash64(F.lit(name), "depth", "content") for name in DIGEST_COLUMNS
    }
    aggs = {
        name: _RunningAggregate(turn_hash, F.bit_xor, _bitwise_xor)
        for name, turn_hash in hashes.items()
    }
    aggs["size_through"] = _RunningAggregate(F.col("size"))
    return _add_running_aggregates(
        add_turn_depth(turns, "content"), ["depth"], aggs
    ).select(
        "conv_id",
        "depth",
        *DIGEST_COLUMNS,
        *(
            _bitwise_xor(F.col(name), turn_hash).alias(f"parent_{name}")
            for name, turn_hash in hashes.items()
        ),
        (F.col("size_through") - F.col("size")).alias("size_before"),
        "size_through",
        "is_last",
    )


def _bitwise_xor(some: Column, other: Column) -> Column:
    return some.bitwiseXOR(other)
