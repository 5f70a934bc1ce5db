"""Exact medians of groups of any size.

Spark's `median` holds a group's distinct values in one task. Clamping values to a range around
the median preserves it, and leaves only the few distinct values inside the range.
Quantile sketches find such a range for each hot group without shuffling its rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.operators.joins import null_safe_join
from limnoqc.operators.skew import HotGroups, find_hot_groups, get_min_hot_threshold

# Each pass splits the current range into this many quantile bins and keeps at most four: those of
# the middle values plus one on each side, a margin of ten times the sketch's maximum rank error.
_QUANTILE_BINS = 500
_RETAINED_BINS = 4
_SKETCH_ACCURACY = 10 * _QUANTILE_BINS


def with_median_proxy(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    proxy_col: str,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Add a column with the same per-group median as `value_col` that is safe to pass to `median`.

    `df` is read once more for every 125-fold narrowing of the largest hot group, so
    materialize it first if it is expensive to compute.

    Args:
        hot: The hot groups of `df`, if already known.
    """
    hot = find_hot_groups(df, keys) if hot is None else hot
    if not hot:
        return df.withColumn(proxy_col, F.col(value_col))
    hot_df = hot.split(df.select(*keys, value_col), keys)[1]
    skew_ratio = max(hot.sizes.values()) / get_min_hot_threshold(df.sparkSession)
    num_passes = math.ceil(math.log(skew_ratio, _QUANTILE_BINS / _RETAINED_BINS))
    unbounded_df = hot_df.withColumns(
        {"_low": F.lit(-math.inf), "_high": F.lit(math.inf)}
    )
    ranges_df = _narrow_median_bounds(unbounded_df, keys, value_col)
    for _ in range(num_passes - 1):
        bounded_df = null_safe_join(
            hot_df, hot.broadcast_if_few(ranges_df), keys, "inner"
        )
        ranges_df = _narrow_median_bounds(bounded_df, keys, value_col)
    clamped = F.when(
        F.isnotnull(value_col), F.least(F.greatest(value_col, "_low"), "_high")
    )
    bounded_df = null_safe_join(df, hot.broadcast_if_few(ranges_df), keys, "left")
    return bounded_df.withColumn(proxy_col, clamped).drop("_low", "_high")


def _narrow_median_bounds(
    bounded_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return narrowed `_low` and `_high` bounds per group that still contain both middle values."""
    in_range_value = F.when(
        (F.col(value_col) > F.col("_low")) & (F.col(value_col) < F.col("_high")),
        F.col(value_col),
    )
    percentiles = F.expr(
        f"array({', '.join(f'{i / _QUANTILE_BINS}D' for i in range(_QUANTILE_BINS + 1))})"
    )
    groups_df = bounded_df.groupBy(*keys, "_low", "_high").agg(
        F.count(value_col).alias("_all"),
        F.count_if(F.col(value_col) <= F.col("_low")).alias("_below"),
        F.count(in_range_value).alias("_inside"),
        F.percentile_approx(in_range_value, percentiles, _SKETCH_ACCURACY).alias(
            "_cuts"
        ),
    )

    def rank_to_bin(rank: Column) -> Column:
        return F.try_divide((rank - F.col("_below")) * _QUANTILE_BINS, F.col("_inside"))

    def get_bin_edge(index: Column) -> Column:
        return F.get(
            "_cuts",
            F.greatest(F.lit(0), F.least(index, F.lit(_QUANTILE_BINS))).cast("int"),
        )

    median_rank = (F.col("_all") + 1) / 2
    low_index = F.floor(rank_to_bin(F.floor(median_rank))) - 1
    high_index = F.ceil(rank_to_bin(F.ceil(median_rank))) + 1
    return groups_df.select(
        *keys,
        F.when(low_index >= 0, get_bin_edge(low_index))
        .otherwise(F.col("_low"))
        .alias("_low"),
        F.when(high_index <= _QUANTILE_BINS, get_bin_edge(high_index))
        .otherwise(F.col("_high"))
        .alias("_high"),
    )
