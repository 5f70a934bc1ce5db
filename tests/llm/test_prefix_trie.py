"""Test the sketch-prefiltered trie against a reference trie. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from limnoqc.llm.count_min import build_sketch
from limnoqc.llm.list_digests import compute_group_digests
from limnoqc.llm.prefix_trie import MAYBE_SHARED, PrefixTrie
from tests.building import make_df
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def build_reference_trie(conversations):
    """Yield the expected trie nodes for a mapping of conversation ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        yield (
            min(ids),
            len(node),
            min(ids_by_prefix[node[:-1]]) if node else None,
            len(ids),
            child_counts[node],
            sum(not child_counts[prefix] for prefix in subtree),
            sum(
                (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
                for prefix in subtree
                if prefix
            ),
            hash_ids(
                member_id
                for member_id in ids
                if len(conversations[member_id]) == len(node)
            ),
        )


def edge_case_conversations():
    rng = random.Random(8)
    messages = [
        ("user", "hi"),
        ("user", "é😀"),
        ("userhi", None),
        (None, None),
        ("", ""),
        ("bot", "hi"),
    ]
    conversations = {
        conv_id: rng.choices(messages, [8, 3, 1, 1, 1, 1], k=rng.randrange(8))
        for conv_id in rng.sample(range(-50, 1000), 150)
    }
    large_conversation = [("user", "long " * 250_000), ("bot", "yes")]
    return conversations | {
        2**62: large_conversation,
        -(2**62): large_conversation[:1],
        1001: messages[:2] * 20,
    }


@pytest.mark.parametrize(
    "sketch_bytes", [2**20, 64, 2], ids=["roomy", "crowded", "saturated"]
)
def test_nodes_match_reference_trie_regardless_of_sketch_size(
    uncoalesced_spark, sketch_bytes
):
    conversations = edge_case_conversations()
    # Large gaps between turn numbers split a conversation across several segments.
    rows = [
        (
            conv_id,
            (position - 2) * (conv_id % 4) ** 7 + position if position else None,
            *turn,
        )
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    random.Random(9).shuffle(rows)
    turns = make_df(uncoalesced_spark, TURNS_SCHEMA, [*rows, (None, 0, "user", "hi")])
    turns = with_conflicting_columns(turns).withColumns(
        dict.fromkeys(["depth", "high"], F.lit("x"))
    )
    conv_ids_df = make_df(
        uncoalesced_spark, "conv_id bigint", zip([*conversations, *conversations, None])
    )
    trie = PrefixTrie(turns, conv_ids_df, max_sketch_bytes=sketch_bytes)

    expected = list(build_reference_trie(conversations))
    assert_same_rows(rows_of(trie.nodes_with_endings()), expected)
    assert_same_rows(rows_of(trie.nodes()), [node[:-1] for node in expected])
    ids_by_terminal_node = defaultdict(list)
    for conv_id, *node in rows_of(trie.endings()):
        ids_by_terminal_node[tuple(node)].append(conv_id)
    assert all(
        hash_ids(ids_by_terminal_node[node[:2]]) == node[-1] for node in expected
    )


def test_tied_and_duplicate_turns_are_ordered_deterministically(spark):
    turns = [
        (0, "user", "b b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (None, "system", "c"),
    ]
    rows = [(1, *turn) for turn in turns] + [(2, *turn) for turn in reversed(turns)]
    trie = PrefixTrie(
        make_df(spark, TURNS_SCHEMA, rows), tokens=F.size(F.split("text", " "))
    )
    nodes = sorted(rows_of(trie.nodes(), "depth", "n_convs", "saved_tokens"))
    assert [node[:2] for node in nodes] == [(depth, 2) for depth in range(5)]
    assert [node[2] for node in nodes[:3]] == [5, 5, 4]


def test_empty_input_has_no_root_and_empty_conversations_end_at_root(spark):
    empty_df = make_df(spark, TURNS_SCHEMA, [])
    assert rows_of(PrefixTrie(empty_df).nodes_with_endings()) == []
    trie = PrefixTrie(empty_df, spark.range(9, 11).toDF("conv_id"))
    assert rows_of(trie.nodes_with_endings()) == [
        (9, 0, None, 2, 0, 1, 0, hash_ids([9, 10]))
    ]


def test_most_unique_prefixes_skip_aggregation_despite_conversation_skew(spark):
    row_id = F.col("id")
    conv_id = F.when(row_id < 20_000, (row_id / 10).cast("bigint")).otherwise(-1)
    text = F.when(row_id % 10 == 0, "hello").otherwise(row_id.cast("string"))
    turns = spark.range(30_000).select(conv_id, row_id, F.lit("user"), text)
    trie = PrefixTrie(turns.toDF("conv_id", "turn", "role", "text"))
    assert 2001 <= trie.prefixes.filter(F.col("kind") == MAYBE_SHARED).count() < 2250
    nodes = rows_of(trie.nodes())
    assert len(nodes) == 2 + 2000 * 9 + 9_999
    assert {(-1, 1, -1, 2001, 2001, 2001, 10_000), (-1, 10_000, -1, 1, 0, 1, 0)} <= set(
        nodes
    )


def test_sketch_never_reports_duplicate_digest_as_unique(spark):
    key = F.col("id") % 300_000
    digests_df = spark.range(350_000).select(
        F.xxhash64(key), F.xxhash64(-key), key < 50_000
    )
    digests_df = digests_df.toDF("high", "low", "is_repeated")
    high, low, is_repeated = map(np.array, zip(*rows_of(digests_df)))
    sketch = build_sketch(digests_df)
    is_unique = sketch.is_single(high, low)
    assert sketch.repeated.nbytes == 350_000
    assert not is_unique[is_repeated].any() and is_unique[~is_repeated].mean() > 0.95


def test_group_digest_is_correct_across_batches_and_partitions(uncoalesced_spark):
    group_key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(-1).alias("group")
    members_df = uncoalesced_spark.range(-20_000, 40_000).select(group_key, "id")
    expected = [(n, hash_ids([n])) for n in range(-19_998, 40_000, 3)]
    expected.append((-1, hash_ids(n for n in range(-20_000, 40_000) if n % 3)))
    assert_same_rows(
        rows_of(compute_group_digests(members_df, ["group"], "id")), expected
    )
