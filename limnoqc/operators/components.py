"""Connected components of an undirected graph.

The graph is contracted iteratively: every node merges into its lowest-ranked neighbour. The first
two steps rank by node id, which collapses stars and cliques. Each later step uses a new
pseudo-random order (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020),
which shrinks the graph by a constant factor, so even a long chain converges in few steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.operators.lookups import (
    SALT_MASK_COLUMN,
    lookup_with_row_count,
    collect_salt_mask,
)
from limnoqc.session import estimate_num_tasks
from limnoqc.workspace import materialize_coalesced, materialize_step

_STEPS_IN_NODE_ORDER = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each `node` that has a neighbour with its `component` label.

    The label is one of the component's nodes and doesn't depend on the input row order.
    """
    contractions = []
    edges = materialize_coalesced(_normalize_edges(edges))
    while num_endpoints := 2 * edges.count():
        step = len(contractions) + 1
        num_tasks = estimate_num_tasks(edges.sparkSession, num_endpoints)
        node_mapping = materialize_step(
            _find_min_neighbours(edges, step).coalesce(num_tasks), step
        )
        contractions.append(node_mapping.drop(SALT_MASK_COLUMN))
        edges = lookup_with_row_count(
            edges,
            node_mapping.toDF("a", "new_a", SALT_MASK_COLUMN),
            ["a"],
            "b",
            "inner",
            num_endpoints,
        )
        edges = lookup_with_row_count(
            edges,
            node_mapping.toDF("b", "new_b", SALT_MASK_COLUMN),
            ["b"],
            "a",
            "inner",
            num_endpoints,
        )
        edges = _normalize_edges(edges.select("new_a", "new_b").toDF("a", "b"))
        edges = materialize_step(edges.coalesce(num_tasks), step)

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for step, node_mapping in enumerate(reversed(contractions), 1):
        joined = lookup_with_row_count(
            node_mapping, labels.toDF("target", "component"), ["target"], "node"
        )
        labels = joined.select(
            "node", F.coalesce("component", "target").alias("component")
        )
        labels = materialize_step(labels, step)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each `node` to the lowest-ranked `target` among itself and its neighbours."""

    def build_sort_key(node: str) -> Column:
        rank = (
            F.xxhash64(node, F.lit(step)) if step > _STEPS_IN_NODE_ORDER else F.lit(0)
        )
        return F.struct(rank.alias("rank"), F.col(node).alias("target"))

    def build_edge(node: str, neighbour: str) -> Column:
        return F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))

    directed_edges = edges.select(
        F.inline(F.array(build_edge("a", "b"), build_edge("b", "a")))
    )
    min_node = F.min(
        F.least(build_sort_key("node"), build_sort_key("neighbour"))
    ).target
    return directed_edges.groupBy("node").agg(
        min_node.alias("target"), collect_salt_mask("neighbour")
    )
