"""Deduplicate field results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.operators.dedup import (
    deduplicate_consistent_groups,
    split_duplicate_candidates,
)
from limnoqc.operators.skew import NO_HOT_GROUPS, HotGroups
from limnoqc.operators.stations import SHARD_COL, keys_with_shard
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.session import estimate_num_tasks
from limnoqc.sources.hot_keys import estimate_period_group_sizes, find_period_hot_groups
from limnoqc.sources.tables import read_table

# Keys that identify a sample, a result, and a station's series of comparable results.
SAMPLE_KEY = ("loc_id", "sample_num")
RESULT_KEY = (*SAMPLE_KEY, "storet_num")
SERIES_KEY = ("loc_id", "storet_num", "units")

# Deduplication keeps the earliest loaded entry; the other columns are only tie-breakers.
ENTRY_ORDER = ("loaded_at", "lab_snum", "lab_id", "units", "value", "pquant")


def hot_results(field_results: DataFrame, period: Period) -> HotGroups:
    """Find the period's hot result keys, i.e. those with a very large number of entries."""
    return find_period_hot_groups(field_results, RESULT_KEY, period, "sample_num")


def has_hot_samples(field_results: DataFrame, period: Period) -> bool:
    """Return whether any sample key in the period is hot.

    If none is, prefer repartitioning by sample: co-located rows compress much better.
    """
    return bool(find_period_hot_groups(field_results, SAMPLE_KEY, period, "sample_num"))


def deduplicate(
    field_results: DataFrame,
    period: Period,
    together: Sequence[str] = (),
    hot: HotGroups | None = None,
    leave_singles: bool = False,
) -> DataFrame:
    """Return the period's results, keeping one row per key whose entries all share a `text_value`.

    Conflicting text values need manual review, so all entries for such a key are kept.
    Input that is already sharded is not shuffled again.

    Args:
        together: Subset of `RESULT_KEY` that the caller groups by next. Unless it has hot keys,
            the rows are repartitioned by it so that the grouping needs no second shuffle.
        hot: Precomputed hot result keys, if available.
        leave_singles: Let nearly all results without duplicates skip the repartition by
            `together`, for callers that don't need them co-located.
    """
    entries = field_results.filter(period.holds("sample_num"))
    unique_rows = None
    if SHARD_COL in entries.columns:
        hot = NO_HOT_GROUPS
    elif together:
        sizes = estimate_period_group_sizes(
            field_results, together, period, "sample_num"
        )
        if not sizes.hot:
            if leave_singles:
                entries, unique_rows = split_duplicate_candidates(
                    entries, RESULT_KEY, sizes.rows
                )
            num_partitions = estimate_num_tasks(entries.sparkSession, sizes.rows)
            entries = entries.repartition(num_partitions, *together)
            hot = NO_HOT_GROUPS
    if hot is None:
        hot = hot_results(field_results, period)
    key = keys_with_shard(entries, RESULT_KEY)
    deduped = deduplicate_consistent_groups(
        entries, key, ["text_value"], ENTRY_ORDER, hot
    )
    return (deduped if unique_rows is None else deduped.unionByName(unique_rows)).drop(
        "loaded_at"
    )


def count_entries_per_result(field_results: DataFrame, period: Period) -> DataFrame:
    """Count the period's rows per result before (`entries`) and after (`kept`) deduplication."""
    text_hash = F.xxhash64("text_value", F.isnull("text_value"))
    entry_count = F.count("*")
    deduped_count = F.when(F.min(text_hash) == F.max(text_hash), 1).otherwise(
        entry_count
    )
    df = field_results.filter(period.holds("sample_num"))
    if not has_hot_samples(field_results, period):
        df = df.repartition(*SAMPLE_KEY)
    return df.groupBy(*RESULT_KEY).agg(
        entry_count.alias("entries"), deduped_count.alias("kept")
    )


def results_dedup(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return the period's field results with duplicates removed and conflicting entries kept."""
    entries = read_table(spark, data_dir, "field_results")
    return deduplicate(entries, period, together=SAMPLE_KEY, leave_singles=True)
