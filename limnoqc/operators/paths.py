"""Shortest paths to the nearest root in a directed graph."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.operators.joins import null_safe_join, union_all
from limnoqc.operators.lookups import salted_join, collect_salt_mask
from limnoqc.operators.skew import get_max_hot_threshold
from limnoqc.workspace import materialize, materialize_step


def find_nearest_roots(
    edges: DataFrame, roots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the nearest `root` and its distance in `hops` for each `source` that reaches one.

    Ties go to the smallest root. Direct edges to a root are resolved with a join. The rest of each
    key's graph is searched breadth-first in a single pass, regardless of depth and branching,
    unless it is too large for one task.

    Args:
        edges: Has the columns `keys`, `source` and `target`. Edges never cross key groups.
        roots: Has the columns `keys` and `root`. A path has at least one edge and ends at the
            first root it reaches.
    """
    source_key = [*keys, "source"]
    target_key = [*keys, "target"]
    root_targets = roots.select(*keys, F.col("root").alias("target"), "root").distinct()
    edges = materialize(
        null_safe_join(edges.distinct(), root_targets, target_key, "left").select(
            *source_key,
            F.when(F.isnull("root"), F.col("target")).alias("target"),
            F.lit(1).cast("bigint").alias("length"),
            _path(F.lit(1).cast("bigint"), F.col("root")).alias("best"),
        )
    )

    # A direct edge to a root is already a shortest path, so exclude the many nodes that have one
    # from the search, unless another node's path may pass through them.
    direct = edges.filter(F.isnotnull("best"))
    indirect = null_safe_join(
        edges, direct.select(*source_key).distinct(), source_key, "left_anti"
    )
    intermediates = indirect.select(*target_key).toDF(*source_key).distinct()
    active = materialize(
        indirect.union(null_safe_join(direct, intermediates, source_key, "left_semi"))
    )
    is_large = (F.count("*") > get_max_hot_threshold(edges.sparkSession)).alias(
        "is_large"
    )
    graph_sizes = active.groupBy(*keys).agg(is_large, collect_salt_mask("source"))
    active = materialize(salted_join(active, graph_sizes, keys, "source", "inner"))

    paths = [direct, _breadth_first_search(active.filter(~F.col("is_large")), keys)]
    if not active.filter("is_large").isEmpty():
        paths += _by_doubling(active.filter("is_large").drop("is_large"), keys)
    candidates = union_all(
        df.select(*source_key, "best").filter(F.isnotnull("best")) for df in paths
    )
    nearest = candidates.groupBy(*source_key).agg(F.min("best").alias("best"))
    return nearest.select(*source_key, "best.root", "best.hops")


def _breadth_first_search(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each source's `best` path by reverse BFS from the roots, with one UDF call per key."""

    def search(graph: pa.Table) -> pa.Table:
        predecessors, frontier = defaultdict(list), []
        for edge in graph.select(["source", "target", "root"]).to_pylist():
            predecessors[edge["target"]].append(edge["source"])
            if edge["root"] is not None:
                frontier.append((edge["root"], edge["source"]))
        key = graph.select(keys).slice(0, 1).to_pylist()[0]
        visited = {}
        hops = 0
        while frontier:
            hops = hops + 1
            current_level = sorted(frontier)
            frontier = []
            for root, node in current_level:
                if node not in visited:
                    visited[node] = {**key, "source": node, "hops": hops, "root": root}
                    frontier += [
                        (root, predecessor) for predecessor in predecessors[node]
                    ]
        return pa.Table.from_pylist(
            list(visited.values()), graph.drop_columns("target").schema
        )

    graphs = edges.select(*keys, "source", "target", "best.*")
    paths = graphs.groupBy(*keys).applyInArrow(search, graphs.drop("target").schema)
    return paths.withColumn("best", _path(F.col("hops"), F.col("root")))


def _by_doubling(active: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Find the `best` path through each edge by pointer doubling, for graphs of any size.

    Each iteration propagates the best known path backwards along every open edge. An edge into a
    node with a single successor also skips that node, so a chain of n edges takes about log n
    iterations, even if it has branches that reconverge. An edge into a node with no successor is
    closed by setting its target to null. A key leaves the loop as soon as none of its paths
    improves, even if its graph has cycles.
    """
    source_key = [*keys, "source"]
    target_key = [*keys, "target"]
    out_edge = F.when(F.isnotnull("target"), F.struct("target", "length"))
    node_aggs = F.min("best"), F.count_distinct("target"), F.min(out_edge)
    converged = []
    for step in itertools.count(1):
        nodes = (
            active.groupBy(*source_key)
            .agg(*node_aggs)
            .toDF(*target_key, "onward", "ways_on", "way_on")
        )
        active = materialize_step(
            _advance_one_hop(null_safe_join(active, nodes, target_key, "left")), step
        )
        active_keys = materialize(
            active.groupBy(*keys).agg(F.bool_or("improved").alias("is_moving"))
        )
        improved_flags = {
            flag for (flag,) in active_keys.select("is_moving").distinct().collect()
        }
        if True not in improved_flags:
            return [*converged, active]
        if False in improved_flags:
            active_keys = active_keys.filter("is_moving").select(*keys)
            converged.append(null_safe_join(active, active_keys, keys, "left_anti"))
            active = null_safe_join(active, active_keys, keys, "left_semi")


def _path(hops: Column, root: Column) -> Column:
    return F.when(root.isNotNull(), F.struct(hops.alias("hops"), root.alias("root")))


def _advance_one_hop(edges: DataFrame) -> DataFrame:
    """Run one pointer-doubling iteration on edges joined with their target's aggregates."""
    length = F.col("length")
    best = F.least("best", _path(length + F.col("onward.hops"), F.col("onward.root")))
    # Lengths double indefinitely in a cycle, so stop advancing an edge before its length overflows.
    can_skip = (F.col("ways_on") == 1) & (F.col("way_on.length") < 2**61 - length)
    target = F.when(can_skip, F.col("way_on.target")).when(
        F.col("ways_on") > 0, F.col("target")
    )
    return edges.withColumns(
        {
            "improved": ~best.eqNullSafe(F.col("best")),
            "best": best,
            "target": target,
            "length": F.when(can_skip, length + F.col("way_on.length")).otherwise(
                length
            ),
        }
    ).drop("onward", "ways_on", "way_on")
