"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from limnoqc.llm import near_duplicates
from limnoqc.llm.crowds import split_candidate_groups
from limnoqc.llm.minmax import SimilarityConfig, min_max_signatures
from limnoqc.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from limnoqc.llm.words import splitmix64
from limnoqc.operators.components import connected_components
from tests.building import make_df
from tests.comparing import (
    assert_same_rows,
    group_rows,
    get_shuffled_columns,
    get_physical_plan,
    rows_of,
)
from tests.llm.corpus import (
    corpus,
    make_edge_case_corpus,
    edge_case_rows,
    prose,
    split_words,
)

SIMILARITY_RULE = SimilarityConfig(width=3, percent=85)


def _brute_force_clusters(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    shingles = {}
    for doc_id, text, *_ in rows:
        words = split_words(text, lower=True)
        starts = range(max(1, len(words) - config.width + 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + config.width]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= config.percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n])) for n, *_ in rows
    ]


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    estimates = []
    for trial in range(2000):
        elements = splitmix64(np.arange(4) + 4 * trial)
        first, second = min_max_signatures([elements[:3], elements[1:]], 16)
        estimates.append((first == second).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * (0.5 * 0.5 / 32)


def test_sets_at_similarity_threshold_share_a_bucket():
    for trial in range(300):
        words = [f"{trial}-{n}" for n in range(22)]
        sketches = SIMILARITY_RULE.sketch(
            pa.array([" ".join(words), " ".join(words[:19])])
        ).to_pylist()
        assert [sketch["n_shingles"] for sketch in sketches] == [20, 17]
        assert set(sketches[0]["buckets"]) & set(sketches[1]["buckets"])


@pytest.mark.parametrize("block_documents", [500, 4])
def test_clusters_match_brute_force_regardless_of_block_size(
    crowded_spark, block_documents
):
    rng = random.Random(13)

    def replace_random_words(words: list[str], num_edits: int) -> str:
        replacements = dict.fromkeys(
            rng.sample(range(len(words)), num_edits), f"x{rng.random()}"
        )
        return " ".join(replacements.get(i, word) for i, word in enumerate(words))

    template, chain, passage = (
        split_words(prose(rng, size)) for size in (100, 200, 60)
    )
    number_words = [str(n) for n in range(22)]
    texts = [
        *(replace_random_words(template, rng.randint(0, 4)) for _ in range(150)),
        *(" ".join(chain[start : start + 60]) for start in range(0, 100, 4)),
        *(
            " ".join(passage) + " " + prose(rng, rng.randint(4, 16), "bb")
            for _ in range(60)
        ),
        *(" ".join(number_words[:size]) for size in (22, 19, 16)),
        *["An exact copy", "an  EXACT\ncopy"] * 40,
    ]
    rng.shuffle(texts)
    rows = [(-(2**62), texts[0]), *edge_case_rows(), *enumerate(texts, 2**60)]
    clusters_df = cluster_near_duplicates(
        corpus(crowded_spark, rows), SIMILARITY_RULE, block_documents
    )
    assert_same_rows(rows_of(clusters_df), _brute_force_clusters(rows, SIMILARITY_RULE))


@pytest.fixture
def compared(monkeypatch):
    """Capture every DataFrame returned by ``_compare``, with one row per document per tile."""
    original_compare = near_duplicates._compare
    results = []

    def compare_spy(*args):
        results.append(original_compare(*args))
        return results[-1]

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return results


def _make_number_text(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize("has_original", [True, False])
def test_work_is_linear_for_many_variants_just_below_threshold(
    spark, compared, has_original
):
    # Each variant has a Jaccard similarity of 90% to the original and 82% to any other variant.
    original = _make_number_text(0, 92)
    variants = [
        original + "".join(f" {n}-{word}" for word in range(10)) for n in range(2000)
    ]
    docs_df = corpus(spark, enumerate(variants + [original] * has_original))
    clusters_df = cluster_near_duplicates(docs_df, SIMILARITY_RULE, block_documents=100)
    assert clusters_df.filter("kept").count() == (1 if has_original else 2000)
    assert sum(df.count() for df in compared) < 8 * 2000


@pytest.mark.parametrize(
    "second",
    [_make_number_text(10, 110), _make_number_text(0, 80)],
    ids=["shifted", "cut"],
)
def test_work_is_linear_for_two_large_clusters_just_below_threshold(
    spark, compared, second
):
    versions = _make_number_text(0, 100), second
    docs_df = corpus(spark, [(n, f"{versions[n % 2]} copy-{n}") for n in range(2000)])
    clusters_df = cluster_near_duplicates(docs_df, SIMILARITY_RULE, block_documents=50)
    assert dict(rows_of(clusters_df, "doc_id", "component_id")) == {
        n: n % 2 for n in range(2000)
    }
    assert sum(df.count() for df in compared) < 8 * 2000


def _make_templated_pages(count: int) -> tuple[np.ndarray, list[tuple]]:
    """Fill 12 one-word slots in a 200-word template and return the slot values and page rows."""
    values = np.random.default_rng(count).integers(10, size=(count, 12))
    words = _make_number_text(0, 200)
    template = " ".join(
        "{}" if n % 16 == 15 else word for n, word in enumerate(words.split())
    )
    return values, [
        (n, template.format(*(f"v{v}" for v in row))) for n, row in enumerate(values)
    ]


def test_templated_page_comparisons_beat_brute_force_and_scale_near_linearly(
    spark, compared
):
    pair_counts = {}
    for count in (1000, 4000):
        values, rows = _make_templated_pages(count)
        clusters_df = cluster_near_duplicates(
            corpus(spark, rows), SIMILARITY_RULE, block_documents=250
        )
        # Two pages reach 85% similarity if and only if at least seven slots match.
        adjacency = (
            sum((slot[:, None] == slot).astype(np.int8) for slot in values.T) >= 7
        )
        (src, dst), component_ids = np.nonzero(adjacency), np.arange(count)
        while (component_ids[src] != component_ids[dst]).any():
            np.minimum.at(component_ids, src, component_ids[dst])
        assert dict(rows_of(clusters_df, "doc_id", "component_id")) == dict(
            enumerate(component_ids)
        )
        assert len(set(component_ids)) < count
        pair_counts[count] = sum(
            n * n // 2 for _, n in compared[-1].groupBy("pivot").count().collect()
        )
        assert pair_counts[count] < count * count // 2
    assert pair_counts[4000] < 6 * pair_counts[1000]


def test_splitting_candidate_groups_preserves_similar_pairs_of_any_set_size(spark):
    rng, sets = random.Random(14), []
    for _ in range(600):
        slots = [(slot, rng.randrange(6)) for slot in range(5) if rng.random() < 0.9]
        sets.append(
            {
                *range(-25, 0),
                *(100 * s + 10 * v + n for s, v in slots for n in range(s)),
            }
        )
    rows = [
        (0, n, len(shingles), shingle)
        for n, shingles in enumerate(sets)
        for shingle in shingles
    ]
    shingles_df = make_df(
        spark, "crowd bigint, doc_id bigint, size int, shingle bigint", rows
    )
    assignments = group_rows(
        rows_of(split_candidate_groups(shingles_df, 90, 10)), lambda row: row[1]
    )
    subgroups = [
        {subgroup for subgroup, _ in assignments.get(n, [])} for n in range(len(sets))
    ]
    num_candidate_pairs = 0
    for a, b in itertools.combinations(range(len(sets)), 2):
        num_candidate_pairs += bool(subgroups[a] & subgroups[b])
        assert subgroups[a] & subgroups[b] or 10 * len(sets[a] & sets[b]) < 9 * len(
            sets[a] | sets[b]
        )
    assert num_candidate_pairs < 0.3 * len(sets) ** 2 / 2


def test_single_edge_merges_two_large_clusters(spark):
    versions = _make_number_text(0, 100), _make_number_text(16, 116)
    rows = [(n, f"{versions[n % 2]} copy-{n}") for n in range(400)]
    rows += [(400, _make_number_text(5, 105)), (401, _make_number_text(11, 111))]
    clusters_df = cluster_near_duplicates(
        corpus(spark, rows), SIMILARITY_RULE, block_documents=20
    )
    assert_same_rows(rows_of(clusters_df), _brute_force_clusters(rows, SIMILARITY_RULE))
    assert clusters_df.filter("kept").count() == 1


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs_df = make_edge_case_corpus(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [row for row in dict.fromkeys(edge_case_rows()) if row[1] != "two words"]
    assert_same_rows(
        rows_of(deduplicated_df, "doc_id", "text", "lang", "source"), expected
    )


def test_only_bloom_filters_are_broadcast_above_row_limit(
    spark, stored_plans, monkeypatch
):
    monkeypatch.setattr("limnoqc.operators.lookups.MAX_BROADCAST_ROWS", 0)
    rows = [
        (n, f"{_make_number_text(n // 3 * 100, n // 3 * 100 + 60)} copy-{n}")
        for n in range(600)
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id int, text string", rows)
    )
    assert_same_rows(rows_of(deduplicated_df), rows[::3])
    broadcasts = get_shuffled_columns(
        [*stored_plans, get_physical_plan(deduplicated_df)], "BroadcastExchange"
    )
    assert broadcasts and all(columns == {"_block", "_words"} for columns in broadcasts)


def test_small_graph_uses_few_partitions_regardless_of_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    components_df = connected_components(
        make_df(session, "a int, b int", [(1, 2), (2, 3), (7, 8)])
    )
    assert dict(rows_of(components_df)) == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7}
    assert components_df.rdd.getNumPartitions() == 2
