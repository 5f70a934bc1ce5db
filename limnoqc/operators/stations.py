"""Shuffle rows once, by station, for a chain of transforms that never combine two stations.

Each row gets its partition id in `SHARD_COL`. A join, window or aggregation that includes this
column in its keys then needs no further shuffle. The initial shuffle is also small, since it
carries source rows, and the rows of a sample stay adjacent and compress well.

Stations that are too large for one task go through the same transforms separately, shuffled by
each transform's own key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.operators.skew import (
    NO_HOT_GROUPS,
    GroupingSpec,
    GroupSizes,
    HotGroups,
    estimate_group_sizes,
    thin_sample,
)
from limnoqc.session import estimate_num_tasks

SHARD_COL = "_share"

_MAX_LARGE_STATIONS = 1000


def keys_with_shard(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the keys, plus `SHARD_COL` if `rows` has it. The keys must determine the shard."""
    return [*keys, SHARD_COL] if SHARD_COL in rows.columns else list(keys)


def repartition_into_shards(
    rows: DataFrame, keys: Sequence[str], num_shards: int
) -> DataFrame:
    """Hash-partition rows by `keys` into `num_shards` partitions and add `SHARD_COL`."""
    shard_id = F.pmod(F.hash(*keys), F.lit(num_shards))
    return rows.withColumn(SHARD_COL, shard_id).repartitionById(num_shards, SHARD_COL)


def station_grouping(rows: DataFrame) -> GroupingSpec:
    """Build the spec that `estimate_group_sizes` needs to find the large stations in `rows`."""
    return GroupingSpec(thin_sample(rows), ["loc_id"], can_match=False)


class StationSubset(NamedTuple):
    """The stations matching the predicate `holds`, split into `shares` shards (0 for unsharded)."""

    holds: Column
    shares: int = 0

    def of(self, rows: DataFrame) -> DataFrame:
        """Filter rows to these stations, and repartition them if sharding is enabled."""
        rows = rows.filter(self.holds)
        return (
            repartition_into_shards(rows, ["loc_id"], self.shares)
            if self.shares
            else rows
        )


@dataclass(frozen=True)
class StationSharding:
    """A plan to split all but the `large` stations into `shares` shards. Unsharded by default."""

    shares: int = 0
    large: frozenset[str | None] = frozenset()

    @classmethod
    def of_sizes(
        cls,
        spark: SparkSession,
        estimates: Sequence[GroupSizes],
        hot_keys: HotGroups = NO_HOT_GROUPS,
    ) -> StationSharding:
        """Build a plan from the size estimates for each input's `station_grouping`.

        A station that is the first component of a hot key is treated as large.
        """
        hot_groups = [hot_keys, *(estimate.hot for estimate in estimates)]
        large_stations = frozenset(
            key[0] for groups in hot_groups for key in groups.sizes
        )
        if hot_keys.table is not None or len(large_stations) > _MAX_LARGE_STATIONS:
            return cls()
        return cls(
            estimate_num_tasks(spark, sum(estimate.rows for estimate in estimates)),
            large_stations,
        )

    @classmethod
    def among(
        cls, *dfs: DataFrame, hot_keys: HotGroups = NO_HOT_GROUPS
    ) -> StationSharding:
        """Sample the stations of materialized DataFrames in one job, then call `of_sizes`."""
        estimates = estimate_group_sizes(*map(station_grouping, dfs))
        return cls.of_sizes(dfs[0].sparkSession, estimates, hot_keys)

    @property
    def parts(self) -> list[StationSubset]:
        """Disjoint station subsets that together cover every row."""
        if not self.large:
            return [StationSubset(F.lit(True), self.shares)]
        is_listed = F.col("loc_id").isin(*sorted(self.large - {None}))
        is_large = F.when(F.isnull("loc_id"), None in self.large).otherwise(is_listed)
        return [StationSubset(~is_large, self.shares), StationSubset(is_large)]

    def route(self, transform: Callable[..., DataFrame], *dfs: DataFrame) -> DataFrame:
        """Apply a transform that uses `keys_with_shard` to each subset, and union the results."""
        results = (
            transform(*map(subset.of, dfs)).drop(SHARD_COL) for subset in self.parts
        )
        return reduce(lambda rows, df: rows.unionByName(df), results)
