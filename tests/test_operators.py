"""Test the generic operators against brute-force references, with and without data skew."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from limnoqc.operators import joins, skew
from limnoqc.operators.as_of import with_nearest_dates
from limnoqc.operators.components import connected_components
from limnoqc.operators.dedup import deduplicate_consistent_groups
from limnoqc.operators.group_values import with_group_aggregates
from limnoqc.operators.joins import salted_left_join, prefilter_unmatched
from limnoqc.operators.lookups import adaptive_lookup
from limnoqc.operators.medians import with_median_proxy
from limnoqc.operators.paths import find_nearest_roots
from limnoqc.operators.proximity import find_edges_within_distance
from limnoqc.operators.running import with_exclusive_running_sum
from limnoqc.operators.skew import find_hot_groups
from tests.building import make_df
from tests.comparing import assert_same_rows, group_rows, rows_of

KEYS = ["hot"] * 12 + [None] * 4 + ["", "a", "A"]


def nulls_last_key(values):
    return [(value is None, value) for value in values]


def reference_connected_components(nodes, edges):
    """Return the graph's connected components as sets of nodes."""
    component = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component[a]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return set(component.values())


def test_sampling_detects_hot_key_with_a_third_of_the_rows(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    hot_groups = find_hot_groups(spark.range(300_000).select(key), ["key"])
    assert list(hot_groups.sizes) == [(None,)]
    assert 70_000 < hot_groups.sizes[None,] < 130_000


def test_all_hot_groups_are_split_off_when_listing_limit_is_exceeded(
    crowded_spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 2)
    rows = [(key,) for key in range(3, 10) for _ in range(key)]
    df = make_df(crowded_spark, "key int", rows)
    hot_groups = find_hot_groups(df, ["key"])
    assert (
        set(hot_groups.sizes) == {("8",), ("9",)}
        and hot_groups.broadcast_if_few(df) is df
    )
    assert rows_of(hot_groups.split(df, ["key"])[0]) == [(3,)] * 3
    assert salted_left_join(df, df, ["key"]).count() == sum(
        key**2 for key in range(3, 10)
    )
    sized_df = with_group_aggregates(df, ["key"], {"size": F.count("*")})
    assert_same_rows(rows_of(sized_df), [(key, key) for (key,) in rows])


def test_dedup_keeps_first_row_of_consistent_groups_and_all_conflicting_rows(
    either_spark,
):
    rng = random.Random(1)
    texts = [["1"], [None], ["1", None], ["1", "1 "], ["", None]]
    rows = [
        (
            rng.choice(KEYS),
            group,
            rng.choice(texts[group % 5]),
            rng.choice([1, 2, None]),
            value,
        )
        for group in range(20)
        for value in rng.choices([0.5, -1.0, None], k=15)
    ]
    expected = []
    for members in group_rows(rows, lambda row: row[:2]).values():
        is_consistent = len({row[2] for row in members}) == 1
        expected += (
            [min(members, key=lambda row: nulls_last_key(row[3:]))]
            if is_consistent
            else members
        )

    def deduplicate(data):
        data = make_df(
            either_spark, "key string, part int, text string, rank int, v double", data
        )
        return rows_of(
            deduplicate_consistent_groups(data, ["key", "part"], ["text"], ["rank"])
        )

    assert_same_rows(deduplicate(rows), expected)
    assert_same_rows(deduplicate(reversed(expected)), expected)


def test_salted_join_is_a_null_safe_left_join(either_spark):
    rng = random.Random(2)
    left = [(rng.choice([*KEYS, "lonely"]), row_id) for row_id in range(40)]
    right = [(rng.choice(KEYS), rng.choice([1, 2, None])) for _ in range(60)]
    expected = [
        (key, row_id, match)
        for key, row_id in left
        for match in [value for right_key, value in right if right_key == key] or [None]
    ]
    joined_df = salted_left_join(
        make_df(either_spark, "key string, a int", left),
        make_df(either_spark, "key string, b int", right),
        ["key"],
    )
    assert_same_rows(rows_of(joined_df), expected)


def test_salted_join_distributes_exact_duplicates_on_either_side_across_partitions(
    spark,
):
    def make_skewed_df(key, other_keys):
        hot_df = spark.range(400_000, numPartitions=16).select(
            (F.col("id") * 0 + key).alias("key")
        )
        return hot_df.union(make_df(spark, "key bigint", zip(other_keys)))

    joined_df = salted_left_join(
        make_skewed_df(1, [2, 3]), make_skewed_df(2, [1]), ["key"]
    )
    partition_counts = rows_of(
        joined_df.groupBy("key", F.spark_partition_id()).count(), "count"
    )
    assert sum(count for (count,) in partition_counts) == 800_001
    assert max(partition_counts) <= (200_000,)


@pytest.mark.parametrize("analytes", [2, 30])
def test_join_by_sample_is_a_null_safe_left_join(either_spark, analytes):
    rng = random.Random(2)
    key_schema = "station string, sample string, analyte int"
    keys = list(itertools.product(["L1", None], ["", None], [None, *range(analytes)]))
    repeats = 30 // analytes
    left = list(zip(keys * repeats, itertools.count()))
    right = list(zip(rng.sample(keys, len(keys) // 2), itertools.count()))
    expected = [
        (*key, row_id, match)
        for key, row_id in left
        for match in [value for right_key, value in right if right_key == key] or [None]
    ]
    joined_df = joins.left_join_by_sample(
        make_df(
            either_spark,
            f"{key_schema}, a int",
            [(*key, row_id) for key, row_id in left],
        ),
        make_df(
            either_spark,
            f"{key_schema}, b int",
            [(*key, row_id) for key, row_id in right],
        ),
        ["station", "sample", "analyte"],
    )
    assert_same_rows(rows_of(joined_df), expected)


def test_join_by_sample_distributes_hot_sample_across_partitions(spark):
    df = spark.range(50_000).selectExpr(
        "'L1' AS station", "'A' AS sample", "id AS analyte"
    )
    joined_df = joins.left_join_by_sample(df, df.withColumn("b", F.lit(1)), df.columns)
    partition_counts = rows_of(
        joined_df.groupBy("b", F.spark_partition_id()).count(), "count"
    )
    assert (
        len(partition_counts) > 1
        and sum(count for (count,) in partition_counts) == 50_000
    )


def test_hot_join_key_detection_skips_scan_for_one_sided_candidates_on_large_data(
    spark,
):
    def make_group_sizes(row_counts):
        return skew.GroupSizes(
            skew.NO_HOT_GROUPS, skew.HotGroups(row_counts), limit=1e6
        )

    unreadable_df = spark.range(1).select(
        F.raise_error("scanned").cast("string").alias("key")
    )
    estimates = make_group_sizes({("a",): 800.0}), make_group_sizes({("b",): 500.0})
    assert not any(
        skew.find_hot_join_keys(unreadable_df, unreadable_df, ["key"], estimates)
    )
    left, right = (
        make_df(spark, "key string", [("a",)] * count) for count in (1100, 1200)
    )
    actual = skew.find_hot_join_keys(left, right, ["key"], [estimates[0]] * 2)
    assert [hot_groups.sizes for hot_groups in actual] == [{}, {("a",): 1100 * 1200}]


@pytest.mark.parametrize(("limit", "most_kept"), [(1000, 101), (40, 200)])
def test_prefilter_keeps_all_matching_rows_with_hashes_or_bloom_filter(
    spark, monkeypatch, limit, most_kept
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", limit)
    keys = [(None,), *zip(range(5000))]
    left = make_df(spark, "key int", keys)
    right = make_df(spark, "key int", keys[:101] * 2)
    filtered_rows = rows_of(prefilter_unmatched(left, right, ["key"]))
    assert set(keys[:101]) <= set(filtered_rows) and len(filtered_rows) <= most_kept


@pytest.mark.parametrize("partners", [10_000, 100_000, 240_000])
def test_bloom_filter_false_positive_rate_stays_low_with_more_keys(
    spark, monkeypatch, partners
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 5000)
    filtered_df = prefilter_unmatched(
        spark.range(partners + 100_000), spark.range(partners), ["id"]
    )
    matched, total = filtered_df.agg(
        F.count_if(F.col("id") < partners), F.count("*")
    ).first()
    assert matched == partners and total - matched < 2000


def test_lookup_is_a_null_safe_left_join_whether_broadcast_or_salted(either_spark):
    rows = list(zip(KEYS * 10, range(1000)))
    values = {"hot": 1, None: 2, "a": 3, "unused": 4}
    lookup_df = make_df(either_spark, "key string, value int", values.items())
    actual_df = adaptive_lookup(
        make_df(either_spark, "key string, id int", rows), lookup_df, ["key"], "id"
    )
    assert_same_rows(
        rows_of(actual_df), [(key, row_id, values.get(key)) for key, row_id in rows]
    )


def test_running_sum_carries_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = list(zip(KEYS * 10, range(1000)))
    actual_df = with_exclusive_running_sum(
        make_df(session, "key string, n int", rows), ["key"], "n", F.col("n")
    )
    expected = [
        (key, n, sum(m for other, m in rows[:n] if other == key)) for key, n in rows
    ]
    assert_same_rows(rows_of(actual_df), expected)


def test_median_proxy_preserves_exact_median_with_few_distinct_values(crowded_spark):
    rng = random.Random(3)
    groups = {
        "even": [rng.lognormvariate(0, 3) for _ in range(30_000)],
        "odd": [1000 + rng.random() * 1e-6 for _ in range(5001)],
        "two peaks": [-5.0] * 500 + [7.0] * 500,
        "mostly zero": [0.0] * 900 + [rng.random() for _ in range(700)],
        None: [None, None, 1.0, 2.0, 4.0, 10.0],
        "no values": [None] * 9,
        "ordinary": [3.0, 1.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = with_median_proxy(
        make_df(crowded_spark, "key string, v double", rows), ["key"], "v", "m"
    )
    actual = rows_of(df.groupBy("key").agg(F.median("m"), F.count_distinct("m")))
    for key, median, distinct_count in actual:
        values = [value for value in groups[key] if value is not None]
        assert median == (statistics.median(values) if values else None)
        assert distinct_count <= 4
    assert len(actual) == len(groups)


def test_nearest_dates_count_the_same_day_as_previous(spark):
    rng = random.Random(4)
    calendar = [date(2024, 1, 1) + timedelta(offset) for offset in range(30)]
    days = list(itertools.product(["a", "b", None, "no events"], calendar))
    events = [
        (rng.choice(["a", "b", None]), rng.choice([*calendar, None])) for _ in range(25)
    ]
    expected = []
    for key, day in days:
        dates = [
            event_day
            for event_key, event_day in events
            if event_key == key and event_day
        ]
        before = [d for d in dates if d <= day]
        after = [d for d in dates if d > day]
        expected.append((key, day, max(before, default=None), min(after, default=None)))
    actual_df = with_nearest_dates(
        make_df(spark, "key string, day date", days),
        make_df(spark, "key string, at date", events * 2),
        ["key"],
        day="day",
        event_day="at",
        previous="before",
        following="after",
    )
    assert_same_rows(rows_of(actual_df), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(201, 260)]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    labels = rows_of(connected_components(make_df(spark, "a int, b int", edges)))
    by_label = group_rows(labels, lambda row: row[1])
    actual = {frozenset(node for node, _ in rows) for rows in by_label.values()}
    assert actual == reference_connected_components(
        set(itertools.chain(*edges)), edges
    ) - {frozenset([400])}


def test_proximity_edges_yield_same_components_as_all_pairs_search(spark):
    rng = random.Random(5)
    points = []
    # Pairs of dense clusters whose closest points are just inside or outside the distance limit.
    for i, gap in enumerate([1.05, 1.15, 1.2, 1.25, 1.3, 1.4]):
        for centre_x in (-0.1, gap - 0.1):
            centre = (centre_x, 10.0 * i, 0.1)
            points += [
                tuple(coord + rng.uniform(-0.1, 0.1) for coord in centre)
                for _ in range(40)
            ]
    points += [(rng.uniform(-9, 9), rng.uniform(-30, -12), 0.0) for _ in range(200)]
    points += points[:1] * 30
    close_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(points)), 2)
        if math.dist(points[a], points[b]) <= 1
    ]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    df = make_df(spark, "id int, x double, y double, z double", rows)
    edges = rows_of(find_edges_within_distance(df, 1.0))
    assert reference_connected_components(
        range(len(points)), edges
    ) == reference_connected_components(range(len(points)), close_pairs)
    assert len(edges) < len(close_pairs) / 5


def test_nearest_roots_match_breadth_first_search(either_spark):
    rng = random.Random(6)
    graphs = [f"tangle {i}" for i in range(30)]
    edges = [
        (name, rng.randrange(60), rng.randrange(60))
        for name in graphs
        for _ in range(80)
    ]
    edges += [("chain", n + 1, target) for n in range(300) for target in (n, -1)]
    edges += [("circle", n, (n + 1) % 7) for n in range(7)] + [("circle", 9, 9)]
    roots = {("chain", 0), ("circle", 9), *itertools.product(graphs, (3, 4, 50))}
    adjacency = defaultdict(set)
    for key, source, target in edges:
        adjacency[key, source].add(target)

    expected = []
    for key, source in list(adjacency):
        frontier, visited, hops = adjacency[key, source], set(), 1
        while frontier and not any((key, node) in roots for node in frontier):
            visited |= frontier
            frontier = {
                target for node in frontier for target in adjacency[key, node]
            } - visited
            hops += 1
        if frontier:
            expected.append(
                (key, source, min(n for n in frontier if (key, n) in roots), hops)
            )

    actual_df = find_nearest_roots(
        make_df(either_spark, "key string, source int, target int", edges),
        make_df(either_spark, "key string, root int", [*roots, *roots]),
        ["key"],
    )
    assert_same_rows(rows_of(actual_df), expected)
    assert Counter(row[0] for row in expected)["circle"] == 1


def test_long_chain_branching_at_every_node_is_traversed_in_one_pass(
    spark, monkeypatch
):
    monkeypatch.delattr("limnoqc.operators.paths._by_doubling")
    edges = [("s", n, n - offset) for n in range(1, 20_001) for offset in (1, 2)]
    edges = make_df(spark, "key string, source int, target int", edges)
    actual_df = find_nearest_roots(
        edges, make_df(spark, "key string, root int", [("s", 0)]), ["key"]
    )
    assert dict(rows_of(actual_df, "source", "hops")) == {
        n: (n + 1) // 2 for n in range(1, 20_001)
    }
