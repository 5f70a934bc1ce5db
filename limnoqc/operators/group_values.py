"""Add group-level aggregates to every row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window

from limnoqc.operators.joins import null_safe_join
from limnoqc.operators.skew import HotGroups, find_hot_groups


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot: HotGroups | None = None,
) -> DataFrame:
    """Add one new column per aggregate, computed over the rows that share `keys`.

    Regular groups use a window. Hot groups are aggregated without shuffling their rows, and the
    results are joined back.

    Args:
        hot: The hot groups of `df`, if already known.
    """

    def aggregate_over_window(regular_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return regular_df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def aggregate_and_join(hot_df: DataFrame) -> DataFrame:
        groups_df = hot_df.groupBy(*keys).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return null_safe_join(hot_df, hot.broadcast_if_few(groups_df), keys, "inner")

    hot = find_hot_groups(df, keys) if hot is None else hot
    return hot.route(df, keys, ordinary=aggregate_over_window, hot=aggregate_and_join)
