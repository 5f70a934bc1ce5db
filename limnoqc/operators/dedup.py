"""Deduplicate rows by key, keeping every row of groups with conflicting values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnoqc.operators.joins import null_safe_join, split_by_bloom_filter
from limnoqc.operators.skew import HotGroups, find_hot_groups
from limnoqc.session import estimate_num_tasks
from limnoqc.workspace import materialize

# Size the Bloom filter for one duplicate key per this many rows. More only add false positives.
_ROWS_PER_REPEATED_KEY = 16


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a probably duplicated key and those with a definitely unique one.

    Only a hash of each key is shuffled. `df` is read three times, and must have no hot groups.

    Args:
        row_count: The approximate row count of `df`.
    """
    hash_col = "_hash_of_key"
    hashed_df = df.withColumn(hash_col, F.xxhash64(*keys))
    key_hashes_df = hashed_df.select(hash_col).repartition(
        estimate_num_tasks(df.sparkSession, row_count), hash_col
    )
    duplicates_df = key_hashes_df.groupBy(hash_col).count().filter(F.col("count") > 1)
    capacity = row_count / _ROWS_PER_REPEATED_KEY
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, duplicates_df, [hash_col], capacity
    )
    return candidates_df.drop(hash_col), unique_df.drop(hash_col)


def deduplicate_consistent_groups(
    df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    order_by: Sequence[str],
    hot: HotGroups | None = None,
) -> DataFrame:
    """Keep the first row of each consistent group, and all rows of each conflicting group.

    Args:
        keys: The grouping columns; null equals null.
        compare_cols: A group is consistent if these are constant in it, treating null as a value.
        order_by: The sort columns that pick the first row, ascending with nulls last. The
            remaining columns break ties, so the result doesn't depend on input order.
        hot: The hot groups of `df`, if already known.
    """
    hot = find_hot_groups(df, keys) if hot is None else hot
    return hot.route(
        df,
        keys,
        ordinary=lambda regular_df: deduplicate_regular_groups(
            regular_df, keys, compare_cols, order_by
        ),
        hot=lambda hot_df: deduplicate_hot_groups(
            hot_df, keys, compare_cols, order_by, hot
        ),
    )


def _tie_break_columns(
    df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    order_by: Sequence[str],
) -> list[str]:
    excluded_cols = {*keys, *compare_cols}
    return [
        name
        for name in dict.fromkeys([*order_by, *df.columns])
        if name not in excluded_cols
    ]


def deduplicate_regular_groups(
    df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate consistent groups with a single window, for input with no hot groups.

    Sorted by `compare_cols`, a group is consistent exactly when its first and last values match.
    """
    order_by = _tie_break_columns(df, keys, compare_cols, order_by)
    window = Window.partitionBy(*keys).orderBy(
        *map(F.asc_nulls_last, [*compare_cols, *order_by])
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    should_keep = F.row_number().over(window) == 1
    for name in compare_cols:
        should_keep |= (
            ~F.first(name).over(full_window).eqNullSafe(F.last(name).over(full_window))
        )
    return df.withColumn("_stays", should_keep).filter("_stays").drop("_stays")


def deduplicate_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    order_by: Sequence[str],
    hot: HotGroups,
) -> DataFrame:
    """Deduplicate consistent groups by aggregation, for input with only the `hot` groups.

    One partial aggregate per task and group is shuffled. The rows themselves are shuffled only if
    there are too many groups to broadcast.
    """
    order_by = _tie_break_columns(df, keys, compare_cols, order_by)
    values = F.struct(*compare_cols)
    sort_key = F.struct(
        values, *(field for name in order_by for field in (F.isnull(name), name))
    )
    groups_df = materialize(
        df.groupBy(*keys).agg(
            (F.min(values) == F.max(values)).alias("_agrees"),
            F.min_by(F.struct(*compare_cols, *order_by), sort_key).alias("_first"),
        )
    )
    conflicting_keys_df = hot.broadcast_if_few(
        groups_df.filter(~F.col("_agrees")).select(*keys)
    )
    first_rows_df = groups_df.filter("_agrees").select(*keys, "_first.*")
    return null_safe_join(df, conflicting_keys_df, keys, "left_semi").unionByName(
        first_rows_df
    )
