"""Detect all hot keys relevant to screening up front, and cache them for later jobs.

Plain tables are sampled once per application and file version. A store computes its key counts at
load time, so none of its data rows are scanned here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoqc.operators.joins import null_safe_join
from limnoqc.operators.skew import (
    NO_HOT_GROUPS,
    GroupingSpec,
    GroupSizes,
    HotGroups,
    classify_groups,
    estimate_group_sizes,
    get_hot_group_settings,
    find_hot_join_keys,
    find_hot_join_candidates,
    thin_sample,
)
from limnoqc.operators.stations import StationSharding, station_grouping
from limnoqc.period import Period
from limnoqc.sources.keys import (
    LARGE_KEY_ROWS,
    MATCH,
    MATCH_KEYS,
    QC_SAMPLE_KEY,
    SAMPLE,
    MatchSpec,
)
from limnoqc.sources.origins import origin_of, get_or_compute_statistic


@dataclass(frozen=True)
class HotKeys:
    """The join keys of a `MatchSpec` that have too many rows for one task.

    Attributes:
        has_even_links: True if no QC sample is hot by row count, link count, or their product.
        matches: Keys that are hot in the linked QC rows, the originals, or their join output.
            Only known when `has_even_links` is true.
        originals: Keys that are hot based on the originals table alone.
        link_rows: Upper bound on the number of link rows in the period.
        is_stored: Whether all three tables come from the same store.
        crowded: Samples that are too large for a bucketed join in the store.
        stations: Station sharding for plain tables whose links are not skewed.
    """

    has_even_links: bool
    matches: HotGroups
    originals: HotGroups
    link_rows: float
    is_stored: bool = False
    crowded: HotGroups = NO_HOT_GROUPS
    stations: StationSharding = StationSharding()

    def arranged(self, table: DataFrame) -> DataFrame:
        """Return one of the three tables, with its bucketing slot if they come from a store."""
        return origin_of(table).arranged if self.is_stored else table


def hot_keys(
    tables: Mapping[str, DataFrame], matching: MatchSpec, period: Period
) -> HotKeys:
    """Return the hot keys for screening a period, from store statistics or by sampling."""
    dfs = [tables[name] for name in matching]
    origins = list(map(origin_of, dfs))
    skew_settings = get_hot_group_settings(dfs[0].sparkSession)
    if None not in origins and len({origin.version for origin in origins}) == 1:
        compute_from_stats = partial(
            _hot_keys_from_statistics, origins[0].large_keys, matching
        )
        return get_or_compute_statistic(
            dfs, (matching, skew_settings), compute_from_stats
        )
    return get_or_compute_statistic(
        dfs,
        (period, skew_settings),
        partial(_hot_keys_from_samples, dfs, matching, period),
    )


def estimate_period_group_sizes(
    table: DataFrame, keys: Sequence[str], period: Period, sample_id_col: str
) -> GroupSizes:
    """Estimate a period's row count and hot groups, cached for later jobs on the same files."""
    statistic_key = (
        tuple(keys),
        period,
        sample_id_col,
        get_hot_group_settings(table.sparkSession),
    )
    grouping = GroupingSpec(
        thin_sample(table.filter(period.spans(sample_id_col))), keys, can_match=False
    )
    return get_or_compute_statistic(
        [table], statistic_key, partial(estimate_group_sizes, grouping)
    )[0]


def find_period_hot_groups(
    table: DataFrame, keys: Sequence[str], period: Period, sample_id_col: str
) -> HotGroups:
    """Find the hot groups within a period, cached for later jobs on the same files."""
    return estimate_period_group_sizes(table, keys, period, sample_id_col).hot


def _hot_keys_from_samples(
    tables: Sequence[DataFrame], matching: MatchSpec, period: Period
) -> HotKeys:
    qc, links = (df.filter(period.spans("qc_sample")) for df in tables[:2])
    can_match = matching.can_match(period)
    originals = (
        tables[2].withColumnRenamed("sample_num", "assoc_samp").filter(can_match)
    )
    sampled_qc = thin_sample(qc)
    link_counts = matching.link_copies(links)
    join_key = matching.linked_key
    sizes = estimate_group_sizes(
        GroupingSpec(sampled_qc, QC_SAMPLE_KEY),
        GroupingSpec(
            link_counts, QC_SAMPLE_KEY, count=F.col("copies"), is_sampled=False
        ),
        GroupingSpec(
            matching.linked_counts(sampled_qc, link_counts),
            join_key,
            can_match,
            F.col("count"),
        ),
        GroupingSpec(thin_sample(originals), join_key),
        *map(station_grouping, (qc, links, originals)),
    )
    if any(find_hot_join_keys(qc, links, QC_SAMPLE_KEY, sizes[:2])):
        return HotKeys(False, NO_HOT_GROUPS, sizes[3].hot, sizes[1].rows)
    linked_qc = null_safe_join(qc, links, MATCH_KEYS[matching.qc], "left")
    hot_in_linked, hot_in_originals = find_hot_join_keys(
        linked_qc, originals, join_key, sizes[2:4]
    )
    hot_join_keys = hot_in_linked | hot_in_originals
    sharding = StationSharding.of_sizes(qc.sparkSession, sizes[4:], hot_join_keys)
    return HotKeys(True, hot_join_keys, sizes[3].hot, sizes[1].rows, stations=sharding)


def _hot_keys_from_statistics(large_keys: DataFrame, matching: MatchSpec) -> HotKeys:
    """Derive hot keys from stored counts, which span the whole archive and so cover any period."""
    qc, links, originals, linked = *matching, matching.linked
    groupings = [(qc, SAMPLE), (links, SAMPLE), (linked, MATCH), (originals, MATCH)]
    groupings += [(linked, SAMPLE), (originals, SAMPLE)]
    grouping_names = F.lit([" ".join(grouping) for grouping in groupings])
    grouping_index = (
        F.array_position(grouping_names, F.concat_ws(" ", "table_name", "key_level"))
        - 1
    )
    is_candidate = (F.col("size") > LARGE_KEY_ROWS) & F.isnotnull(F.get("key", 1))
    key_stats = large_keys.withColumns(
        {"grouping": grouping_index, "is_suspect": is_candidate}
    )
    sizes = classify_groups(key_stats.filter(F.col("grouping") >= 0), len(groupings))
    spark = large_keys.sparkSession
    return HotKeys(
        has_even_links=not find_hot_join_candidates(spark, *sizes[:2]),
        matches=find_hot_join_candidates(spark, *sizes[2:4]),
        originals=sizes[3].hot,
        link_rows=sizes[1].rows,
        is_stored=True,
        crowded=sizes[0].suspects
        | sizes[1].suspects
        | sizes[4].suspects
        | sizes[5].suspects,
    )
