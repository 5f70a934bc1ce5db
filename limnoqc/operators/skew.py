"""Detect hot groups, which are too large for one task, so that operators can mitigate skew.

A window is the cheapest way to compare the rows of a group: one shuffle, one pass. But it puts
each group into a single task, and adaptive query execution can't split it. The operators therefore
inspect a small sample of the keys first. Ordinary groups go through the window; hot groups are
pre-aggregated or salted instead. Both paths return the same rows, so the sample affects only how
the work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.session import get_shuffle_partitions
from limnoqc.workspace import materialize

# A group is hot if it exceeds a quarter of the average rows per shuffle partition, with the
# threshold clamped to these bounds. The config key overrides this with a fixed row count.
HOT_GROUP_ROWS_CONF = "spark.limnoqc.hotGroupRows"
_MIN_HOT_THRESHOLD_ROWS = 10_000
_MAX_HOT_THRESHOLD_ROWS = 1_000_000
_HOT_PARTITION_FRACTION = 0.25

# Up to this many hot keys are collected and broadcast. Larger sets stay in a table and are joined.
MAX_LISTED_GROUPS = 10_000

# Expected number of sampled rows from the smallest hot group. The sampling rate can't be lowered
# on large data: a key with a thousand rows per side joins to a million, and it has to be sampled
# a few times on each side to become a candidate.
_SAMPLE_HITS_PER_HOT_GROUP = 100
_SAMPLE_HITS_PER_CANDIDATE = 5
_SAMPLE_SEED = 17

# Splits are hash-partitioned across tasks, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 8

# A longer IN list would cost more in query planning than it saves.
_MAX_FILTER_VALUES = 1000

Transform = Callable[[DataFrame], DataFrame]


def get_min_hot_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which no group is hot in this session."""
    return int(spark.conf.get(HOT_GROUP_ROWS_CONF, str(_MIN_HOT_THRESHOLD_ROWS)))


def get_max_hot_threshold(spark: SparkSession) -> int:
    """Return the row count above which every group is hot in this session."""
    return int(spark.conf.get(HOT_GROUP_ROWS_CONF, str(_MAX_HOT_THRESHOLD_ROWS)))


def get_hot_group_settings(spark: SparkSession) -> tuple[int, int, int]:
    """Return the session settings that determine which groups are hot."""
    return (
        get_min_hot_threshold(spark),
        get_max_hot_threshold(spark),
        get_shuffle_partitions(spark),
    )


def _compute_hot_threshold(spark: SparkSession, all_rows: float) -> float:
    threshold = _HOT_PARTITION_FRACTION * all_rows / get_shuffle_partitions(spark)
    return max(
        get_min_hot_threshold(spark), min(get_max_hot_threshold(spark), threshold)
    )


def _sampling_rate(spark: SparkSession) -> float:
    return min(1.0, _SAMPLE_HITS_PER_HOT_GROUP / get_min_hot_threshold(spark))


def key_array(keys: Sequence[str]) -> Column:
    """Combine the key columns into one string array for null-safe comparison."""
    return F.array(*(F.col(key).cast("string") for key in keys)).cast("array<string>")


@dataclass(frozen=True)
class HotGroups:
    """The keys and estimated sizes of a DataFrame's hot groups. Falsy if there are none.

    Attributes:
        sizes: The size by key of all groups, or of only the largest ones if `table` is set.
        table: The `key` and `size` of every group, when there are too many to collect.
    """

    sizes: Mapping[tuple[str | None, ...], float]
    table: DataFrame | None = None

    @classmethod
    def of(cls, table: DataFrame) -> HotGroups:
        """Create an instance from a materialized table of `key` and `size`."""
        largest = (
            table.orderBy(F.desc("size"), "key").limit(MAX_LISTED_GROUPS).collect()
        )
        is_complete = len(largest) < MAX_LISTED_GROUPS
        return cls(
            {tuple(key): size for key, size in largest}, None if is_complete else table
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def __or__(self, other: HotGroups) -> HotGroups:
        sizes = {**self.sizes, **other.sizes}
        tables = [groups.table for groups in (self, other) if groups.table is not None]
        if not tables:
            return HotGroups(sizes)
        combined = self.as_table(tables[0].sparkSession).union(
            other.as_table(tables[0].sparkSession)
        )
        return HotGroups(
            sizes, combined.groupBy("key").agg(F.max("size").alias("size"))
        )

    def broadcast_if_few(self, per_group_df: DataFrame) -> DataFrame:
        """Mark a DataFrame with one row per hot group for broadcast, unless there are too many."""
        return F.broadcast(per_group_df) if self.table is None else per_group_df

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of ordinary groups and the rows of hot groups, without a shuffle."""
        hot_rows = self._look_up(self._candidates(rows, keys), keys, "left_semi")
        return self._look_up(rows, keys, "left_anti"), hot_rows

    def route(
        self, rows: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
    ) -> DataFrame:
        """Apply separate transforms to ordinary and hot groups, and union the results."""
        if not self:
            return ordinary(rows)
        ordinary_rows, hot_rows = self.split(rows, keys)
        return ordinary(ordinary_rows).unionByName(hot(hot_rows))

    def with_pieces(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add column `name` with the number of splits for each row's group; 1 if it is not hot."""
        if not self:
            return rows.withColumn(name, F.lit(1).cast("bigint"))
        return (
            self._look_up(rows, keys, "left")
            .withColumn(name, F.coalesce("_hot_pieces", F.lit(1)))
            .drop("_hot_key", "_hot_pieces")
        )

    def _candidates(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter each key column separately to allow pushdown through joins into the scan."""
        for key, values in zip(keys, map(set, zip(*self.sizes))):
            if self.table is None and len(values) <= _MAX_FILTER_VALUES:
                is_listed = F.col(key).cast("string").isin(*sorted(values - {None}))
                rows = rows.filter(
                    is_listed | F.isnull(key) if None in values else is_listed
                )
        return rows

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the `key` and `size` of every group."""
        if self.table is not None:
            return self.table
        keys = pa.array(list(self.sizes), pa.list_(pa.string()))
        sizes = pa.array(self.sizes.values(), pa.float64())
        return spark.createDataFrame(pa.table({"key": keys, "size": sizes}))

    def _look_up(self, rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        spark = rows.sparkSession
        max_splits = F.lit(_SPLITS_PER_TASK * get_shuffle_partitions(spark))
        num_splits = F.ceil(
            F.least(F.col("size") / get_min_hot_threshold(spark), max_splits)
        )
        hot = (
            self.as_table(spark)
            .select("key", num_splits)
            .toDF("_hot_key", "_hot_pieces")
        )
        return rows.join(
            self.broadcast_if_few(hot), key_array(keys) == F.col("_hot_key"), how
        )


NO_HOT_GROUPS = HotGroups({})


class GroupingSpec(NamedTuple):
    """A `thin_sample` and the keys to group it by.

    For a join, `can_match` marks the rows that can match. Set `count` for pre-aggregated rows, and
    set `is_sampled` to False when passing a full table.
    """

    sample: DataFrame
    keys: Sequence[str]
    can_match: Column | bool = True
    count: Column | int = 1
    is_sampled: bool = True


class GroupSizes(NamedTuple):
    """Size estimates for one grouping.

    Attributes:
        hot: The groups larger than `limit`.
        suspects: The hot groups, plus those that join fan-out could push above `limit`.
        limit: The hot group threshold, in rows.
        rows: The estimated total row count.
    """

    hot: HotGroups
    suspects: HotGroups
    limit: float
    rows: float = 0.0


def thin_sample(rows: DataFrame) -> DataFrame:
    """Sample rows at the rate that `estimate_group_sizes` expects."""
    return rows.sample(_sampling_rate(rows.sparkSession), _SAMPLE_SEED)


def estimate_group_sizes(*groupings: GroupingSpec) -> list[GroupSizes]:
    """Estimate each grouping's large groups, in one job unless there are too many to collect."""
    spark = groupings[0].sample.sparkSession
    sample_weight = 1 / _sampling_rate(spark)
    sampled_keys = [
        spec.sample.select(
            F.lit(index),
            key_array(spec.keys),
            F.lit(spec.can_match),
            F.lit(spec.count) * (sample_weight if spec.is_sampled else 1.0),
        )
        for index, spec in enumerate(groupings)
    ]
    matching_rows = F.sum(F.when(F.col("can_match"), F.col("rows")).otherwise(0))
    large_groups = (
        reduce(DataFrame.union, sampled_keys)
        .toDF("grouping", "key", "can_match", "rows")
        .groupingSets([["grouping", "key"], ["grouping"]], "grouping", "key")
        .agg(
            F.sum("rows").alias("size"),
            (matching_rows >= _SAMPLE_HITS_PER_CANDIDATE * sample_weight).alias(
                "is_suspect"
            ),
        )
        .filter(
            F.col("is_suspect")
            | (F.col("size") > get_min_hot_threshold(spark))
            | F.isnull("key")
        )
    )
    return classify_groups(large_groups, len(groupings))


def classify_groups(large_groups: DataFrame, groupings: int) -> list[GroupSizes]:
    """Classify each grouping's large groups as hot groups or join skew candidates.

    `large_groups` has the columns `grouping` (zero-based), `key`, `size` and `is_suspect`. A row
    with a null key holds the total for its grouping.
    """
    spark = large_groups.sparkSession
    size = F.col("size")
    is_suspect = F.col("is_suspect")
    collect_limit = MAX_LISTED_GROUPS + groupings
    collected = large_groups.orderBy(F.isnotnull("key")).limit(collect_limit).collect()
    totals = {row.grouping: row.size for row in collected if row.key is None}
    materialized = (
        materialize(large_groups.filter(F.isnotnull("key")))
        if len(collected) == collect_limit
        else None
    )

    def select_groups(
        index: int, threshold: float, include_suspects: bool
    ) -> HotGroups:
        if materialized is not None:
            selected = (F.col("grouping") == index) & (
                (size > threshold) | (is_suspect & include_suspects)
            )
            return HotGroups.of(materialized.filter(selected).select("key", "size"))
        groups = (
            row for row in collected if row.grouping == index and row.key is not None
        )
        selected = (
            row
            for row in groups
            if row.size > threshold or (row.is_suspect and include_suspects)
        )
        return HotGroups({tuple(row.key): row.size for row in selected})

    thresholds = [
        _compute_hot_threshold(spark, totals.get(i, 0)) for i in range(groupings)
    ]
    return [
        GroupSizes(
            select_groups(i, threshold, False),
            select_groups(i, threshold, True),
            threshold,
            totals.get(i, 0),
        )
        for i, threshold in enumerate(thresholds)
    ]


def find_hot_groups(rows: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Find the hot groups. This scans the key columns, so materialize an expensive input first."""
    return estimate_group_sizes(GroupingSpec(thin_sample(rows), keys, can_match=False))[
        0
    ].hot


def find_hot_join_candidates(
    spark: SparkSession, ours: GroupSizes, theirs: GroupSizes
) -> HotGroups:
    """Return the join keys that may be hot.

    A key qualifies if it is a suspect on both sides, or is so large on one side that a few
    unsampled matches on the other would make it hot. With high key cardinality, some keys are
    oversampled by chance. They are filtered out here to avoid an unnecessary scan.
    """
    threshold = (
        max(ours.limit, theirs.limit)
        * _sampling_rate(spark)
        / _SAMPLE_HITS_PER_CANDIDATE
    )
    if ours.suspects.table is None and theirs.suspects.table is None:
        our_sizes = ours.suspects.sizes
        their_sizes = theirs.suspects.sizes
        sizes = {
            key: max(our_sizes.get(key, 0), their_sizes.get(key, 0))
            for key in (*our_sizes, *their_sizes)
        }
        common_keys = our_sizes.keys() & their_sizes.keys()
        return HotGroups(
            {key: n for key, n in sizes.items() if n > threshold or key in common_keys}
        )
    is_large = F.col("size") > threshold
    combined = ours.suspects.as_table(spark).union(theirs.suspects.as_table(spark))
    sizes = combined.groupBy("key").agg(
        F.max("size").alias("size"), F.count("*").alias("sides")
    )
    return HotGroups.of(sizes.filter(is_large | (F.col("sides") == 2)).drop("sides"))


def find_hot_join_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    estimates: Sequence[GroupSizes] | None = None,
) -> tuple[HotGroups, HotGroups]:
    """Return the keys to salt on each side of a join, with their workload in rows.

    A key is hot if its row count on either side, or in the join output, exceeds the threshold.
    Candidate keys are counted exactly on both sides, and the output size is attributed to the
    side with more rows.

    Args:
        estimates: The group sizes of the two sides, if already known.
    """
    ours, theirs = estimates or estimate_group_sizes(
        GroupingSpec(thin_sample(left), keys), GroupingSpec(thin_sample(right), keys)
    )
    candidates = find_hot_join_candidates(left.sparkSession, ours, theirs)
    if not candidates:
        return NO_HOT_GROUPS, NO_HOT_GROUPS
    sides = [
        candidates.split(rows.select(*keys), keys)[1].select(
            key_array(keys), F.lit(side)
        )
        for side, rows in enumerate((left, right))
    ]
    by_key = sides[0].union(sides[1]).toDF("key", "side").groupBy("key")
    counts = by_key.agg(
        *(F.count_if(F.col("side") == side).cast("double") for side in (0, 1))
    )
    counts = materialize(counts.toDF("key", "on_left", "on_right"))
    left_count = F.col("on_left")
    right_count = F.col("on_right")
    output_size = F.greatest(left_count * right_count, left_count, right_count)

    def get_keys_to_salt(side_count: Column, is_larger: Column) -> HotGroups:
        workload = counts.select(
            "key", F.when(is_larger, output_size).otherwise(side_count).alias("size")
        )
        return HotGroups.of(
            workload.filter(F.col("size") > max(ours.limit, theirs.limit))
        )

    return get_keys_to_salt(left_count, left_count >= right_count), get_keys_to_salt(
        right_count, right_count > left_count
    )
