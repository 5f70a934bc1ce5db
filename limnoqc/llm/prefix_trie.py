"""Build a prefix trie of conversations to measure the tokens saved by training on shared prefixes.

Most conversations diverge early. A count-min sketch of all prefix digests shows where: a prefix
with an estimated count of one is unique to its conversation, as is every longer prefix. The nodes
of such a tail don't depend on any other conversation, so they are built without a shuffle. The
possibly shared prefixes are aggregated exactly, so sketch error never affects the result.

Subtree totals take two aggregations, regardless of trie depth. The conversation with the lowest id
in a node *owns* it, along with every deeper node on its path; the first node it owns is its *fork*.
This determines what a conversation contributes to each subtree it passes through: the turns before
its fork are saved, its fork adds a child, and it may end in a leaf. Contributions are combined
map-side, so a prefix shared by a third of all conversations costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.llm.count_min import MAX_SKETCH_BYTES, CountMinSketch, build_sketch
from limnoqc.llm.list_digests import compute_group_digests
from limnoqc.llm.tasks import ship_package
from limnoqc.llm.turns import DIGEST_COLUMNS, clean_turns, compute_prefix_digests
from limnoqc.operators.joins import union_all
from limnoqc.operators.lookups import salted_join
from limnoqc.workspace import materialize

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

# Prefix kinds: possibly shared, the first one proven unique, or an extension of that one.
MAYBE_SHARED, HEAD, TAIL = range(3)

_PARENT_DIGEST_COLUMNS = tuple(f"parent_{name}" for name in DIGEST_COLUMNS)


def _classify_prefixes(prefixes: pa.RecordBatch, sketch: CountMinSketch) -> np.ndarray:
    """Return each prefix's kind, propagating uniqueness to subsequent turns in adjacent rows."""
    conv_ids, depths, digest_high, digest_low = (
        prefixes[name].to_numpy() for name in ("conv_id", "depth", *DIGEST_COLUMNS)
    )
    row_indices = np.arange(len(prefixes))
    is_continuation = np.r_[
        False, (conv_ids[1:] == conv_ids[:-1]) & (np.diff(depths) == 1)
    ]
    last_unique_index = np.maximum.accumulate(
        np.where(sketch.is_single(digest_high, digest_low), row_indices, -1)
    )
    is_unique = last_unique_index >= np.maximum.accumulate(
        np.where(is_continuation, 0, row_indices)
    )
    has_unique_parent = is_continuation & np.roll(is_unique, 1)
    return np.select([has_unique_parent, is_unique], [TAIL, HEAD], MAYBE_SHARED).astype(
        np.int8
    )


class PrefixTrie:
    """A trie of distinct conversation prefixes, where each turn is a role and a text.

    Turns are ordered by `turn`, nulls first. Ties are broken by digest, so identical conversations
    get the same order, and a duplicate row counts as an extra turn. A null role or text is treated
    as empty. Rows with a null `conv_id` and extra columns are ignored. With no conversations there
    are no nodes. Texts of any length are hashed map-side and never shuffled.

    Args:
        turns: `conv_id` and `turn`, both integers, `role` and `text`.
        conversations: The `conv_id` of each conversation to include even if it has no turns.
        tokens: Turn size as an expression over `turns`. Defaults to the text length in code points.
        max_sketch_bytes: Maximum size of the broadcast sketch, which uses one byte per turn.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        tokens: Column | None = None,
        max_sketch_bytes: int = MAX_SKETCH_BYTES,
    ) -> None:
        conv_id = F.col("conv_id").cast("bigint")
        content_hash = F.unhex(
            F.sha2(F.concat(F.sha2("role", 256), "text"), 256)
        ).alias("content")
        size = F.coalesce(
            F.length("text") if tokens is None else tokens, F.lit(0)
        ).alias("size")
        self._turns = clean_turns(turns).select(conv_id, "turn", content_hash, size)
        listed_convs = turns.limit(0) if conversations is None else conversations
        self._listed = listed_convs.select(conv_id).dropna()
        self._max_sketch_bytes = max_sketch_bytes

    @cached_property
    def prefixes(self) -> DataFrame:
        """The materialized output of `compute_prefix_digests`, with each prefix's `kind`."""
        spark = self._turns.sparkSession
        prefixes = materialize(compute_prefix_digests(materialize(self._turns)))
        ship_package(spark)
        sketch = spark.sparkContext.broadcast(
            build_sketch(prefixes, self._max_sketch_bytes)
        )

        def classify_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "kind", pa.array(_classify_prefixes(batch, sketch.value))
                )

        schema = prefixes.withColumn("kind", F.lit(None).cast("tinyint")).schema
        return materialize(prefixes.mapInArrow(classify_batches, schema))

    def nodes(self) -> DataFrame:
        """Return one row per node, keyed by `conv_id` and `depth`, with the root at depth 0.

        `n_convs` counts the conversations that share the node's prefix, and `conv_id` is their
        lowest id. `parent_conv_id` identifies the parent one level up, and is null for the root.
        `n_leaves` counts the leaves in the subtree, and `saved_tokens` the tokens deduplicated
        there: the last turn of each node, for all but one of its conversations.
        """
        return self._branching.select(*NODE_COLUMNS).union(
            self._tails.select(*NODE_COLUMNS)
        )

    def endings(self) -> DataFrame:
        """Return each `conv_id` with its terminal node, identified by `node_conv_id` and `depth`."""
        owners = self._owners.select(
            *DIGEST_COLUMNS, F.col("conv_id").alias("node_conv_id")
        )
        shared_endings = salted_join(
            self._shared.filter("is_last"), owners, DIGEST_COLUMNS, "conv_id"
        )
        unique_endings = self.prefixes.filter(
            F.col("is_last") & (F.col("kind") != MAYBE_SHARED)
        )
        ending_dfs = shared_endings, unique_endings.withColumn(
            "node_conv_id", F.col("conv_id")
        )
        return union_all(
            df.select("conv_id", "node_conv_id", "depth") for df in ending_dfs
        )

    def nodes_with_endings(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`: `compute_group_digests` of the ids ending at each."""
        digests = compute_group_digests(
            self._shared.filter("is_last"), DIGEST_COLUMNS, "conv_id"
        )
        branching = self._branching.join(digests, list(DIGEST_COLUMNS), "left")
        leaf_conv_id = F.when(
            F.col("n_children") == 0, F.col("conv_id").cast("string")
        ).otherwise("")
        endings_digest = F.coalesce("sha256", F.sha2(leaf_conv_id, 256)).alias(
            "ends_sha256"
        )
        nodes = branching.unionByName(self._tails, allowMissingColumns=True)
        return nodes.select(*NODE_COLUMNS, endings_digest)

    def _of_kind(self, kind: int) -> DataFrame:
        return self.prefixes.filter(F.col("kind") == kind).drop("kind")

    @cached_property
    def _shared(self) -> DataFrame:
        """The possibly shared prefixes, including the empty prefix of every conversation."""
        nonempty_convs = self.prefixes.filter(F.col("depth") == 1).select(
            "conv_id", F.lit(False)
        )
        all_convs = nonempty_convs.union(self._listed.select("*", F.lit(True))).toDF(
            "conv_id", "is_last"
        )
        root_values = dict.fromkeys(
            ("depth", *DIGEST_COLUMNS, "size_before", "size_through"), F.lit(0)
        )
        roots = all_convs.groupBy("conv_id").agg(F.bool_and("is_last").alias("is_last"))
        shared = self._of_kind(MAYBE_SHARED)
        return materialize(
            shared.unionByName(roots.withColumns(root_values), allowMissingColumns=True)
        )

    @cached_property
    def _owners(self) -> DataFrame:
        """One node per possibly shared prefix, with its owner (the lowest `conv_id`)."""
        nodes = self._shared.groupBy(*DIGEST_COLUMNS, "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.min("size_before").alias("size_before"),
            F.bool_and("is_last").alias("is_leaf"),
        )
        return materialize(nodes)

    def _forks(self) -> DataFrame:
        """Return each conversation's fork depth, or one past its last turn if it owns no node."""
        endings = self._shared.filter("is_last")
        candidates = (
            self._owners.select("conv_id", "depth", "size_before", "is_leaf")
            .union(
                self._of_kind(HEAD).select(
                    "conv_id", "depth", "size_before", F.lit(True)
                )
            )
            .union(
                endings.select(
                    "conv_id", F.col("depth") + 1, "size_through", F.lit(False)
                )
            )
        )
        return candidates.groupBy("conv_id").agg(
            F.min("depth").alias("fork"),
            F.min("size_before").alias("size_before_fork"),
            F.bool_or("is_leaf").alias("owns_leaf"),
        )

    @cached_property
    def _branching(self) -> DataFrame:
        """The nodes whose parent may belong to another conversation: all except `TAIL` nodes."""
        adds_child = ~F.col("is_last") & (F.col("fork") <= F.col("depth") + 1)
        saved_tokens = F.greatest(
            F.col("size_before_fork") - F.col("size_before"), F.lit(0)
        )
        shared_nodes = (
            self._shared.join(self._forks(), "conv_id")
            .groupBy(*DIGEST_COLUMNS, *_PARENT_DIGEST_COLUMNS, "depth")
            .agg(
                F.min("conv_id").alias("conv_id"),
                F.count("*").alias("n_convs"),
                F.count_if(adds_child).alias("n_children"),
                F.count_if("owns_leaf").alias("n_leaves"),
                F.sum(saved_tokens).alias("saved_tokens"),
            )
        )
        head_nodes = _build_singleton_nodes(self._of_kind(HEAD)).select(
            *shared_nodes.columns
        )
        nodes = materialize(shared_nodes).union(head_nodes)
        parents = self._owners.select(*DIGEST_COLUMNS, "conv_id").toDF(
            *_PARENT_DIGEST_COLUMNS, "parent_conv_id"
        )
        parent_conv_id = F.when(
            F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")
        )
        with_parents = salted_join(nodes, parents, _PARENT_DIGEST_COLUMNS, "conv_id")
        return with_parents.withColumn("parent_conv_id", parent_conv_id)

    @cached_property
    def _tails(self) -> DataFrame:
        return _build_singleton_nodes(self._of_kind(TAIL)).withColumn(
            "parent_conv_id", F.col("conv_id")
        )


def _build_singleton_nodes(prefixes: DataFrame) -> DataFrame:
    """Build nodes for prefixes that are unique to one conversation."""
    counts = {
        "n_convs": 1,
        "n_children": ~F.col("is_last"),
        "n_leaves": 1,
        "saved_tokens": 0,
    }
    return prefixes.withColumns(
        {name: F.lit(value).cast("bigint") for name, value in counts.items()}
    )
