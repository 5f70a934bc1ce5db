"""Split candidate groups of similar sets into small cells, so every matching pair shares a cell.

Pages built from the same template collide in most MinHash bands, whether or not they are
near-duplicates. Their rare shingles distinguish them. Only a limited number of a set's shingles,
its *slack*, can be missing from a matching set, so the rarest shared shingle must be among its
first few (prefix filtering). Each set is therefore assigned to one cell per prefix shingle. Cells
that are still oversized are split recursively on the next shared shingle, using the remaining
slack, for as long as that reduces the cost.

Shingles that occur in exactly the same sets, such as those around a filled-in template word, are
collapsed into one token weighted by the number of shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnoqc.operators.joins import union_all
from limnoqc.operators.lookups import (
    SALT_MASK_COLUMN,
    lookup_with_row_count,
    salted_join,
    collect_salt_mask,
)
from limnoqc.workspace import materialize_as_table, materialize_coalesced

# Approximate cost of replicating a set to another cell, relative to comparing it with a full cell.
_REPLICATION_COST = 0.1

# A split must bring the cost below this ratio, which also keeps the iteration count logarithmic.
_MAX_SPLIT_COST_RATIO = 0.75


def _build_token_lists(shingles: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute each set's `slack` and its `tokens`, ordered from rarest to most common.

    Each token's `before` field is the cumulative weight of the preceding tokens. The list ends with
    a zero-weight sentinel token, which groups sets that share no further tokens.
    """
    shingle_stats = shingles.groupBy("crowd", "shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("doc_id")).alias("held_by"),
        F.min("size").alias("smallest"),
        collect_salt_mask("doc_id"),
    )
    tokens = shingle_stats.groupBy(
        "crowd", "holders", "held_by", "smallest", SALT_MASK_COLUMN
    ).agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    # Force a sort-merge join: Spark underestimates this side, as each text explodes into many rows.
    doc_tokens = salted_join(
        shingles, tokens.hint("merge"), ["crowd", "shingle"], "doc_id", "inner"
    )
    size = F.col("size").cast("bigint")
    weight = F.col("weight")
    prefix_weight = (
        F.sum(weight).over(Window.partitionBy("doc_id").orderBy("holders", "shingle"))
        - weight
    )
    sentinel = F.struct(
        size.alias("before"), F.lit(0).alias("weight"), F.lit(0).alias("shingle")
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("before", "weight", "shingle"))
    )
    # A matching set shares a token, so it is at least as large as the smallest set containing one.
    min_overlap = threshold_pct * (size + F.min("smallest")) / (100 + threshold_pct)
    slack = size - F.ceil(F.greatest(threshold_pct * size / 100, min_overlap))
    by_doc = doc_tokens.withColumn("before", prefix_weight).groupBy(
        "crowd", "doc_id", "size"
    )
    return by_doc.agg(
        F.concat(sorted_tokens, F.array(sentinel)).alias("tokens"), slack.alias("slack")
    )


def _expand_cell_assignments(
    assignments: DataFrame, token_lists: DataFrame
) -> DataFrame:
    """Expand each `parent` cell assignment into a child cell per token within the set's slack."""
    remaining = F.slice("tokens", F.col("used") + 1, F.size("tokens"))
    used_weight = F.get("tokens", F.col("used")).before
    prefix = F.filter(
        remaining, lambda token: token.before - used_weight <= F.col("slack")
    )
    exploded = assignments.join(
        token_lists.select("doc_id", "tokens").hint("merge"), "doc_id"
    ).select(
        *assignments.columns,
        used_weight.alias("passed"),
        F.posexplode(prefix).alias("skipped", "token"),
    )
    # The sentinel token is never consumed, so sets grouped under it stay in the same cell.
    num_used = (
        F.col("used") + F.col("skipped") + (F.col("token.weight") > 0).cast("int")
    )
    return exploded.select(
        F.col("cell").alias("parent"),
        F.xxhash64("cell", "token.shingle").alias("cell"),
        "doc_id",
        num_used.alias("used"),
        (F.col("slack") - (F.col("token.before") - F.col("passed"))).alias("slack"),
    )


def split_candidate_groups(
    shingles: DataFrame, threshold_pct: int, cell_size: int
) -> DataFrame:
    """Split candidate groups into cells, returning (`cell`, `doc_id`) assignments.

    Any two sets in a group that are at least `threshold_pct` percent similar share a cell.

    Args:
        shingles: One row per `doc_id` and `shingle`, with the set's `size` and its single
            candidate group (`crowd`).
        cell_size: Cells with at most this many sets are not split.
    """
    token_lists = materialize_as_table(_build_token_lists(shingles, threshold_pct))
    assignments = token_lists.select(
        F.xxhash64("crowd", F.lit(1)), "doc_id", F.lit(0), "slack"
    )
    assignments, finalized = assignments.toDF("cell", "doc_id", "used", "slack"), []
    size = F.count("*").cast("double")
    # An oversized cell is compared block by block, so each set is replicated once per block.
    copies = size * F.ceil(size / cell_size)
    comparisons_per_copy = F.least(size, F.lit(2 * cell_size))
    cost = copies * (comparisons_per_copy + _REPLICATION_COST * cell_size)
    while True:
        cost_if_oversized = F.when(size > cell_size, cost).alias("cost")
        cell_costs = assignments.groupBy("cell").agg(
            cost_if_oversized, collect_salt_mask("doc_id")
        )
        oversized_cells = materialize_coalesced(cell_costs.dropna())
        if oversized_cells.isEmpty():
            break
        oversized_assignments = lookup_with_row_count(
            assignments,
            oversized_cells.select("cell", SALT_MASK_COLUMN),
            ["cell"],
            "doc_id",
            "inner",
        )
        proposed = materialize_coalesced(
            _expand_cell_assignments(oversized_assignments, token_lists)
        )
        split_costs = proposed.groupBy("parent", "cell").agg(
            F.when(size > 1, cost).alias("cost")
        )
        split_costs = (
            split_costs.groupBy("parent")
            .agg(F.zeroifnull(F.sum("cost")))
            .toDF("cell", "cost_if_cut")
        )
        should_split = F.col("cost_if_cut") < _MAX_SPLIT_COST_RATIO * F.col("cost")
        cells_to_split = oversized_cells.join(split_costs.hint("merge"), "cell").filter(
            should_split
        )
        cells_to_split = materialize_as_table(
            cells_to_split.select("cell", SALT_MASK_COLUMN, F.lit(True).alias("is_cut"))
        )
        if cells_to_split.isEmpty():
            break
        finalized.append(
            lookup_with_row_count(
                assignments, cells_to_split, ["cell"], "doc_id"
            ).filter(F.isnull("is_cut"))
        )
        parents = cells_to_split.select(F.col("cell").alias("parent"), SALT_MASK_COLUMN)
        accepted = lookup_with_row_count(
            proposed, parents, ["parent"], "doc_id", "inner"
        )
        assignments = materialize_as_table(accepted.drop("parent"))
    all_assignments = union_all(
        df.select("cell", "doc_id") for df in (*finalized, assignments)
    )
    return materialize_as_table(all_assignments)
