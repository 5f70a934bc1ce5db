"""Null-safe joins, with skew handling for hot keys.

Lookup tables get no broadcast hint anywhere in the library: Spark broadcasts a side while it is
below `spark.sql.autoBroadcastJoinThreshold` and shuffles it beyond that.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.operators.skew import (
    GroupingSpec,
    GroupSizes,
    estimate_group_sizes,
    find_hot_join_keys,
    key_array,
    thin_sample,
)
from limnoqc.operators.stations import SHARD_COL, repartition_into_shards
from limnoqc.session import get_shuffle_partitions, estimate_num_tasks
from limnoqc.workspace import materialize

# Maximum number of 8-byte key hashes, or Bloom filter blocks, to broadcast when prefiltering a
# table before a shuffle.
MAX_BROADCAST_HASHES = 2_000_000
_BLOOM_BLOCK_WORDS = 8
_BLOOM_KEYS_PER_BLOCK = 48
_BLOOM_BITS_PER_KEY = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys, where null matches null.

    Adaptive execution splits keys that are hot on the left, or on either side of an inner join.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys if key != SHARD_COL
    ]
    if SHARD_COL in keys:
        # Spark only recognizes that both sides are co-partitioned from a plain equality.
        conditions.append(F.col(SHARD_COL) == F.col(aliases[SHARD_COL]))
        right = right.hint("merge")
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    estimates: Sequence[GroupSizes] | None = None,
) -> DataFrame:
    """Perform a null-safe left join, salting keys that are hot on the right or have high fan-out.

    Adaptive execution can split neither. Each side salts the rows of its own hot keys, and the
    other side is replicated for every salt. The partition count is fixed, because the replicas
    compress so well that their partitions would otherwise be coalesced again.

    Args:
        estimates: The group sizes of `left` and `right`, if already known.
    """
    hot_left, hot_right = find_hot_join_keys(left, right, keys, estimates)
    if not hot_right and not hot_left:
        return null_safe_join(left, right, keys, "left")
    hot_by_salt = {"_left_salt": hot_left, "_right_salt": hot_right}

    def number_rows(df: DataFrame) -> DataFrame:
        # Numbering separates exact duplicates; sorting first keeps it deterministic on task retry.
        row_number = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
        return df.sortWithinPartitions(*keys, *df.columns).withColumn(
            "_ticket", row_number
        )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        hot = hot_by_salt[salt_col]
        df = hot.route(
            df,
            keys,
            lambda regular_df: regular_df.withColumn("_ticket", F.lit(0)),
            number_rows,
        )
        df = hot.with_pieces(df, keys, "_pieces")
        df = hot_by_salt[other_salt_col].with_pieces(df, keys, "_visits")
        return (
            df.withColumn(salt_col, F.pmod("_ticket", "_pieces"))
            .withColumn(
                other_salt_col, F.explode(F.sequence(F.lit(0), F.col("_visits") - 1))
            )
            .withColumn("_piece", key_array([*keys, *hot_by_salt]))
            .repartition(get_shuffle_partitions(df.sparkSession), "_piece")
            .drop("_ticket", "_pieces", *hot_by_salt)
        )

    salted_right = salt_and_replicate(right, "_right_salt", "_left_salt").drop(
        *keys, "_visits"
    )
    salted_right = salted_right.withColumn("_matched", F.lit(True)).hint("merge")
    joined_df = salt_and_replicate(left, "_left_salt", "_right_salt").join(
        salted_right, "_piece", "left"
    )
    # A hot key has matches under some salt, so drop replicas that found none under theirs.
    should_keep = F.col("_matched") | (F.col("_visits") == 1)
    return joined_df.filter(should_keep).drop("_piece", "_visits", "_matched")


def left_join_by_sample(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join with partitions sized by row count, ready to write as is.

    Spark sizes tasks and broadcasts by compressed bytes, and results take many times as much
    memory. Rows that share the first two keys, usually a sample, are co-located so they compress
    well. Hot samples are partitioned by the full key, and hot keys use `salted_left_join`.
    The keys must have the same types on both sides.
    """
    sampled_dfs = [materialize(thin_sample(df.select(*keys))) for df in (left, right)]
    sizes = estimate_group_sizes(
        *(GroupingSpec(df, keys) for df in sampled_dfs),
        *(GroupingSpec(df, keys[:2], can_match=False) for df in sampled_dfs),
    )
    key_sizes, sample_sizes = sizes[:2], sizes[2:]
    if any(find_hot_join_keys(left, right, keys, key_sizes)):
        return salted_left_join(left, right, keys, key_sizes)
    partition_keys = keys if any(side.hot for side in sample_sizes) else keys[:2]
    num_shards = estimate_num_tasks(
        left.sparkSession, sum(side.rows for side in key_sizes)
    )
    sides = (
        repartition_into_shards(df, partition_keys, num_shards) for df in (left, right)
    )
    return null_safe_join(*sides, [*keys, SHARD_COL], "left").drop(SHARD_COL)


def split_by_bloom_filter(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    other_count: float | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into probable matches in `other_df` and definite non-matches, shuffling neither.

    Uses a blocked Bloom filter, in which a key's bits lie in one word of one block. The keys must
    have the same types on both sides.

    Args:
        other_count: The approximate row count of `other_df`, if already known.
    """
    other_count = other_df.count() if other_count is None else other_count
    num_blocks = (
        math.ceil(min(other_count / _BLOOM_KEYS_PER_BLOCK, MAX_BROADCAST_HASHES)) or 1
    )
    key_hash = F.xxhash64(*keys)
    block = F.pmod(key_hash, F.lit(num_blocks))
    word = F.pmod(F.hash(key_hash), F.lit(_BLOOM_BLOCK_WORDS))
    positions = (F.hash(key_hash, F.lit(seed)) for seed in range(_BLOOM_BITS_PER_KEY))
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    masks_df = other_df.select(
        block.alias("_block"), word.alias("_word"), mask.alias("_bits")
    )
    words = [
        F.bit_or(F.when(F.col("_word") == index, F.col("_bits")).otherwise(0))
        for index in range(_BLOOM_BLOCK_WORDS)
    ]
    bloom_df = F.broadcast(
        masks_df.groupBy("_block").agg(F.array(*words).alias("_words"))
    )
    may_match = (block == F.col("_block")) & (
        F.get("_words", word).bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, may_match, "left_semi"), rows.join(
        bloom_df, may_match, "left_anti"
    )


def apply_bloom_filter(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    other_count: float | None = None,
) -> DataFrame:
    """Return the probable matches from `split_by_bloom_filter` (false positive rate: 1 in 60)."""
    return split_by_bloom_filter(rows, other_df, keys, other_count)[0]


def prefilter_unmatched(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    other_count: float | None = None,
) -> DataFrame:
    """Drop rows that won't match in a later join with `other_df`, where possible without a shuffle.

    Every matching row is kept. The key hashes of `other_df` are broadcast directly if there are
    few, and otherwise as a Bloom filter of about 11 bits per row, with a false positive rate of
    1 in 60. The filter is capped at 128 MB, or 96 million rows, and becomes less selective beyond
    that; bucketed tables have no such limit.

    Args:
        other_count: An upper bound on the row count of `other_df`, if already known.
    """
    key_hash = F.xxhash64(*keys)
    other_count = other_df.count() if other_count is None else other_count
    if other_count <= MAX_BROADCAST_HASHES:
        key_hashes_df = F.broadcast(other_df.select(key_hash.alias("_partner")))
        return rows.join(key_hashes_df, key_hash == F.col("_partner"), "left_semi")
    return apply_bloom_filter(rows, other_df, keys, other_count)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, by name."""
    return reduce(lambda acc, df: acc.unionByName(df), frames)
