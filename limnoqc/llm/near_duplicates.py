"""Cluster near-duplicate documents with min-max hash LSH and exact shingle-set verification.

1. Documents with identical shingle sets are deduplicated into one candidate up front.
2. The lowest id in each shared LSH bucket is its pivot. Buckets with the same pivot form one
   neighbourhood (candidate group), so a pair that collides in many bands is usually compared once.
3. A neighbourhood is compared in tiles of bounded size. A tile emits one edge per member, to the
   first member of its component, rather than all pairs. Nearly every neighbourhood fits one tile.
4. The tiles of an oversized neighbourhood share a few anchors, including its most representative
   member. The anchors connect a large cluster of duplicates in linear time.
5. The remaining pairs are compared block by block, skipping pairs within that cluster and pairs
   with too many unique shingles to match: individual texts that share a passage or template, or
   members of different large clusters, such as the copies of two versions of one text.
   Neighbourhoods that are still oversized, as is typical of templated pages, are merged where
   they overlap and repartitioned by the shingles that distinguish their members.

Every pair that shares a bucket is therefore compared exactly, already known to be connected, or
proven to be below the similarity threshold.

Every join specifies its strategy. Near duplicates compress so well, and a text explodes into so
many rows, that Spark would otherwise underestimate large tables and collect them on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.llm.crowds import split_candidate_groups
from limnoqc.llm.minmax import SKETCH_SCHEMA, SimilarityConfig
from limnoqc.llm.tables import read_corpus_table
from limnoqc.llm.tasks import to_list_array, map_text_batches
from limnoqc.operators.components import connected_components
from limnoqc.operators.joins import apply_bloom_filter, split_by_bloom_filter
from limnoqc.operators.lookups import (
    SALT_MASK_COLUMN,
    broadcast_if_small,
    lookup_with_row_count,
    is_broadcastable,
    salted_join,
    collect_salt_mask,
)
from limnoqc.session import get_shuffle_partitions, set_default_arrow_batch_size
from limnoqc.workspace import materialize, materialize_as_table, materialize_coalesced

DOCUMENTS_PER_BLOCK = 500

# Longer texts occupy several slots in a block.
_WORDS_PER_SLOT = 1000

# Tiles that only need to match against the anchors are smaller, since a tile's cost is quadratic.
_ANCHORED_TILES_PER_BLOCK = 5
_SLOTS_PER_ANCHOR = 8


def _filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on `doc_id`, avoiding a shuffle for nearly all non-matching rows."""
    keyed = documents.withColumn("_id", F.col("doc_id").cast("bigint"))
    ids, id_count = ids.select(F.col("doc_id").alias("_id")), ids.count()
    if is_broadcastable(ids, id_count):
        return keyed.join(F.broadcast(ids), "_id", how).drop("_id")
    candidates, unmatched = split_by_bloom_filter(keyed, ids, ["_id"], id_count)
    joined = candidates.join(ids.hint("merge"), "_id", how)
    return (joined.unionByName(unmatched) if how == "left_anti" else joined).drop("_id")


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _num_blocks(slots: Column, members: Column, block_capacity: float) -> Column:
    """Return the number of blocks needed, capped at the member count as long texts can't split."""
    return F.least(F.ceil(slots / block_capacity), members)


def _build_neighbourhoods(distinct_sets: DataFrame, block_documents: int) -> DataFrame:
    """Return each `pivot` with its members (itself included), `tiles` count and `centre`.

    The centre is the member with the largest buckets, typically the original among edited copies.
    """
    bucket_entries = distinct_sets.select(
        "doc_id", "places", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("pivot"),
            F.count("*").alias("size"),
            collect_salt_mask("doc_id"),
        )
        .filter(F.col("size") > 1)
    )
    members = materialize_coalesced(
        salted_join(
            bucket_entries, shared_buckets.hint("merge"), ["bucket"], "doc_id", "inner"
        )
        .groupBy("doc_id", "places")
        .agg(
            F.sum("size").alias("company"),
            F.explode(F.collect_set("pivot")).alias("pivot"),
        )
    )
    tile_capacity = block_documents / _ANCHORED_TILES_PER_BLOCK
    pivot_stats = members.groupBy("pivot").agg(
        _num_blocks(
            F.sum("places"), F.greatest(F.count("*") - 1, F.lit(1)), tile_capacity
        ).alias("tiles"),
        F.max(F.struct("company", "doc_id")).doc_id.alias("centre"),
        collect_salt_mask("doc_id"),
    )
    return lookup_with_row_count(
        members, materialize_coalesced(pivot_stats), ["pivot"], "doc_id", "inner"
    )


def _compare(
    members: DataFrame, tiles: Column, is_anchor: Column, rule: SimilarityConfig
) -> DataFrame:
    """Replicate each member to its `tiles` and return the `root` of its component in each tile."""

    def find_roots(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_anchor", "descending"), ("doc_id", "ascending")])
        root_indices = rule.first_linked(tile["text"].combine_chunks())
        return tile.select(["pivot", "doc_id"]).append_column(
            "root", tile["doc_id"].take(root_indices)
        )

    tile_rows = members.select(
        "pivot",
        "doc_id",
        "text",
        is_anchor.alias("is_anchor"),
        F.explode(tiles).alias("tile"),
    )
    # Duplicates compress so well that adaptive execution would coalesce their tiles into few tasks.
    tile_rows = tile_rows.repartition(
        get_shuffle_partitions(members.sparkSession), "pivot", "tile"
    )
    schema = "pivot bigint, doc_id bigint, root bigint"
    return materialize_coalesced(
        tile_rows.groupBy("pivot", "tile").applyInArrow(find_roots, schema)
    )


def _compare_with_anchors(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    tiles = F.col("tiles")
    is_anchor = (F.col("doc_id") == F.col("centre")) | (
        _assign_block(tiles * _SLOTS_PER_ANCHOR) == 0
    )
    all_tiles = F.sequence(F.lit(0), tiles - 1)
    assigned_tile = F.array(_assign_block(tiles))
    return _compare(
        members, F.when(is_anchor, all_tiles).otherwise(assigned_tile), is_anchor, rule
    )


def _explode_shingles(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Explode each `text` into one row per distinct `shingle`, with the `size` of its set."""

    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets, _ = rule.hashed_sets(batch)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            np.array([len(s) for s in shingle_sets]),
        )

    with_sets = texts.withColumn(
        "set", map_text_batches(hash_shingles, "array<bigint>", "text")
    )
    with_sizes = with_sets.withColumn("size", F.size("set")).drop("text")
    return with_sizes.withColumn("shingle", F.explode_outer("set")).drop("set")


def _find_unlinkable_ids(
    unique_shingles: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the ids of texts that can't match each other or, if `is_loner`, any text at all.

    The threshold gives a pair a budget of unshared shingles per shared one. A text is returned if
    its unique shingles (one input row each) use more than half of that budget, and is flagged
    `is_loner` if they exceed it.
    """
    cost = rule.percent * F.col("own")
    budget = (100 - rule.percent) * (F.col("size") - F.col("own"))
    counts = unique_shingles.groupBy("doc_id", "size").agg(F.count("*").alias("own"))
    return counts.filter(2 * cost > budget).select(
        "doc_id", (cost > budget).alias("is_loner")
    )


def _find_unlinkable_across_texts(
    texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    doc_aggs = [F.min(name).alias(name) for name in ("doc_id", "size")]
    doc_freqs = (
        _explode_shingles(texts, rule)
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), *doc_aggs)
    )
    return _find_unlinkable_ids(doc_freqs.filter(F.col("holders") == 1), rule)


def _find_unlinkable_across_groups(
    texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    shingles = _explode_shingles(texts, rule)
    is_exclusive = (F.min("group") == F.max("group")).alias("is_own")
    exclusive = (
        shingles.groupBy("shingle")
        .agg(is_exclusive, collect_salt_mask("doc_id"))
        .filter("is_own")
    )
    # Spark's size estimate ignores the explode, so it would broadcast this side without the hint.
    return _find_unlinkable_ids(
        salted_join(shingles, exclusive.hint("merge"), ["shingle"], "doc_id", "inner"),
        rule,
    )


def _flag_unlinkable_members(
    members: DataFrame, rule: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Flag as `is_apart` the members that can't match each other across groups.

    Only large groups that share a neighbourhood are checked. `is_loner` texts are removed before
    the second pass, since a group whose text they contain would have no unique shingles.
    """
    group_sizes = members.groupBy("pivot", "group").agg(F.sum("places").alias("size"))
    large_groups = group_sizes.filter(
        F.col("size") * _ANCHORED_TILES_PER_BLOCK > block_documents
    )
    multi_group_pivots = (
        large_groups.groupBy("pivot").count().filter(F.col("count") > 1)
    )
    groups_to_check = large_groups.join(
        multi_group_pivots.hint("merge"), "pivot", "left_semi"
    )
    groups_to_check = materialize_coalesced(groups_to_check.select("group").distinct())
    if groups_to_check.isEmpty():
        return members.withColumn("is_apart", F.lit(False))
    texts = members.select("doc_id", "group", "text").distinct()
    texts = materialize_coalesced(
        lookup_with_row_count(texts, groups_to_check, ["group"], "doc_id", "inner")
    )
    isolated = materialize_coalesced(
        _find_unlinkable_across_groups(texts, rule).filter("is_loner")
    )
    unlinkable = isolated.union(
        _find_unlinkable_across_groups(
            _filter_by_ids(texts, isolated, "left_anti"), rule
        )
    )
    flags = materialize_coalesced(
        unlinkable.select("doc_id", F.lit(True).alias("is_apart"))
    )
    return members.join(broadcast_if_small(flags), "doc_id", "left")


def _exclusion_sets() -> Column:
    """Return a member's sets with no new internal edge: its group and the two unlinkable sets."""
    return F.array(
        "group", F.when(F.isnotnull("is_loner"), 0), F.when(F.col("is_apart"), 0)
    )


def _plan_blocks(members: DataFrame, block_documents: int) -> DataFrame:
    """Count blocks inside and outside each pivot's largest exclusion set, if any are outside."""
    largest_set = F.max(F.struct("places", "kind", "circle", "members"))
    outer_slots, outer_members = (
        F.sum(F.when(F.col("kind") == 0, F.col(name))) - largest_set[name]
        for name in ("places", "members")
    )
    return (
        members.select("*", F.posexplode(_exclusion_sets()).alias("kind", "circle"))
        .filter(F.isnotnull("circle"))
        .groupBy("pivot", "kind", "circle")
        .agg(
            F.sum("places").alias("places"),
            F.count("*").alias("members"),
            collect_salt_mask("doc_id"),
        )
        .groupBy("pivot")
        .agg(
            largest_set.alias("widest"),
            outer_members.alias("outer_members"),
            _num_blocks(largest_set.places, largest_set.members, block_documents).alias(
                "inner_blocks"
            ),
            _num_blocks(outer_slots, outer_members, block_documents).alias(
                "outer_blocks"
            ),
            F.bit_or(SALT_MASK_COLUMN).alias(SALT_MASK_COLUMN),
        )
        .filter(F.col("outer_blocks") > 0)
    )


def _repartition_neighbourhoods(
    members: DataFrame, rule: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Merge overlapping neighbourhoods and split them into new ones that cover every match."""
    # Hash the pivots: they are document ids too, and may no longer be among their own members.
    edges = materialize_as_table(
        members.select("doc_id", F.xxhash64("pivot")).toDF("a", "b")
    )
    components = materialize_as_table(connected_components(edges)).toDF(
        "doc_id", "crowd"
    )
    texts = members.drop("pivot").dropDuplicates(["doc_id"])
    texts = materialize_as_table(texts.join(broadcast_if_small(components), "doc_id"))
    shingles = _explode_shingles(texts.select("crowd", "doc_id", "text"), rule)
    subgroups = split_candidate_groups(shingles, rule.percent, block_documents).toDF(
        "pivot", "doc_id"
    )
    texts = texts.drop("crowd").hint("merge")
    layout = materialize_coalesced(
        _plan_blocks(subgroups.join(texts, "doc_id"), block_documents)
    )
    return lookup_with_row_count(subgroups, layout, ["pivot"], "doc_id", "inner").join(
        texts, "doc_id"
    )


def _compare_remaining_pairs(
    crowded: DataFrame, labels: DataFrame, rule: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Compare each neighbourhood's members, skipping pairs within its largest exclusion set.

    Args:
        labels: The connected components found so far.
    """
    unlinkable = _find_unlinkable_across_texts(
        crowded.select("doc_id", "text").distinct(), rule
    )
    crowded = crowded.select("pivot", "doc_id", "places", "text").hint("merge")
    linkable = crowded.join(unlinkable, "doc_id", "left").filter(
        ~F.col("is_loner").eqNullSafe(True)
    )
    labelled = linkable.join(
        broadcast_if_small(labels.toDF("doc_id", "group")), "doc_id", "left"
    )
    members = materialize_coalesced(
        labelled.withColumn("group", F.coalesce("group", "doc_id"))
    )
    members = _flag_unlinkable_members(members, rule, block_documents)
    layout = materialize_coalesced(_plan_blocks(members, block_documents))
    is_oversized = F.col("outer_members") * _ANCHORED_TILES_PER_BLOCK > block_documents
    planned = lookup_with_row_count(
        members, layout.filter(~is_oversized), ["pivot"], "doc_id", "inner"
    )
    oversized = layout.filter(is_oversized).select("pivot", SALT_MASK_COLUMN)
    if not oversized.isEmpty():
        members = lookup_with_row_count(
            members, oversized, ["pivot"], "doc_id", "inner"
        )
        planned = planned.unionByName(
            _repartition_neighbourhoods(members, rule, block_documents)
        )

    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    is_inner = F.get(_exclusion_sets(), F.col("widest.kind")).eqNullSafe(
        F.col("widest.circle")
    )
    block = F.when(is_inner, n_outer + _assign_block(n_inner)).otherwise(
        _assign_block(n_outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    # Every tile compares all its members, so a block does not need to be paired with itself.
    other_blocks = F.array_remove(other_blocks, block)
    tiles = F.transform(
        other_blocks,
        lambda other: F.greatest(block, other) * n_outer + F.least(block, other),
    )
    return _compare(planned, tiles, is_inner, rule)


def _linked(
    texts: DataFrame,
    distinct_sets: DataFrame,
    rule: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Return the `component` label of each shingle set (`node`) that has a verified match."""
    members = materialize(_build_neighbourhoods(distinct_sets, block_documents))
    candidates = apply_bloom_filter(texts, members, ["doc_id"]).groupBy("doc_id")
    candidates = candidates.agg(F.max("text").alias("text")).hint("merge")
    members = materialize_coalesced(members.join(candidates, "doc_id"))
    roots = _compare_with_anchors(members, rule)
    labels = connected_components(roots.select("doc_id", "root").toDF("a", "b"))
    crowded = members.filter(F.col("tiles") > 1)
    if crowded.isEmpty():
        return labels
    roots = _compare_remaining_pairs(crowded, labels, rule, block_documents)
    edges = labels.union(roots.select("doc_id", "root")).toDF("a", "b")
    return connected_components(materialize_as_table(edges))


def cluster_near_duplicates(
    documents: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the lowest id in the connected component, and that document is the one kept.
    The similarity threshold is inclusive. A row with no words or a null id matches nothing and is
    kept. Duplicate rows get the same result. An id should identify one text: if it has several,
    each is matched with its exact duplicates, and only `max(text)` is checked for near duplicates.
    Long texts are split in chunks, and a shingle set takes eight bytes of memory per word.

    Args:
        block_documents: Approximate number of texts of up to 1,000 words per block; a tile holds
            at most two blocks. Bounds task memory without affecting the result.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    sketch = map_text_batches(rule.sketch, SKETCH_SCHEMA, "text").alias("sketch")
    sketches = materialize(texts.select("doc_id", sketch).select("doc_id", "sketch.*"))
    distinct_sets = materialize_coalesced(
        sketches.filter((F.col("n_shingles") > 0) & F.isnotnull("doc_id"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.ceil(F.max("n_words") / _WORDS_PER_SLOT).alias("places"),
            F.any_value("buckets").alias("buckets"),
            collect_salt_mask("doc_id"),
        )
    )
    labels = _linked(texts, distinct_sets, rule, block_documents)
    min_ids = labels.groupBy("component").agg(
        F.min("node").alias("lowest"), collect_salt_mask("node")
    )
    labels = lookup_with_row_count(
        labels, materialize_coalesced(min_ids), ["component"], "node", "inner"
    )
    digest_labels = distinct_sets.join(
        labels.hint("merge"), F.col("doc_id") == F.col("node"), "left"
    ).select("digest", F.coalesce("lowest", "doc_id").alias("lowest"), SALT_MASK_COLUMN)
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("lowest", "doc_id"))
    return salted_join(
        sketches, digest_labels.hint("merge"), ["digest"], "doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `cluster_near_duplicates`, unchanged and deduplicated by id."""
    id_stats = (
        cluster_near_duplicates(documents, rule)
        .filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    )
    duplicate_ids = materialize(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    deduplicated = _filter_by_ids(rows, duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        canonical_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias(
            "row"
        )
        repeated_rows = _filter_by_ids(rows, repeated_ids, "left_semi")
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id").agg(canonical_row)
        )
    return deduplicated.select("row.*")


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the corpus documents using three-word shingles and an 85% similarity threshold."""
    set_default_arrow_batch_size(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, SimilarityConfig(width=3, percent=85))
