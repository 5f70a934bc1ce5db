"""Test plankton comparisons on worked examples, and both searches against brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from limnoqc.period import ASSESSMENT_CYCLE
from limnoqc.plans.biology import matching
from limnoqc.plans.biology.matching import find_best_matches
from limnoqc.plans.biology.merging import Biology
from limnoqc.plans.biology.screening import compare_whole_samples, screen_pairs
from limnoqc.plans.biology.similarity import (
    compute_band_count,
    choose_band_width,
    find_similar_samples,
)
from limnoqc.plans.biology.taxonomy import compare_taxon_lists
from tests.building import table, tables
from tests.comparing import (
    assert_same_rows,
    get_shuffled_columns,
    get_physical_plan,
    rows_of,
)


def counts(profile, **sample_fields):
    return [
        {"taxacode": taxon, "density": density, **sample_fields}
        for taxon, density in profile.items()
    ]


def reference_bray_curtis(a, b):
    shared = sum(min(density, b.get(taxon, 0)) for taxon, density in a.items())
    return 1 - 2 * shared / (sum(a.values()) + sum(b.values()))


def random_profile(rng):
    taxa = rng.sample(range(30), rng.randrange(1, 12))
    return {f"T{taxon}": float(int(rng.lognormvariate(3, 1.5)) + 1) for taxon in taxa}


def simulate_recount(rng, profile, noise):
    return {
        taxon: float(int(d * rng.lognormvariate(0, noise)) + 1)
        for taxon, d in profile.items()
    }


@pytest.fixture(scope="module")
def one_pair(spark):
    return tables(
        spark,
        qc_biosamples=[{}],
        qc_bioresults=counts(
            {"shared": 3.0, "only in QC": 2.0, "uncounted": None}, count=4
        ),
        bioresults=counts({"shared": 3.0, "only in original": 8.0}, count=3),
    )


def test_screening_ignores_original_only_taxa_and_passes_at_threshold(one_pair):
    pairs = screen_pairs(Biology(one_pair, ASSESSMENT_CYCLE).densities)
    assert rows_of(pairs, *pairs.columns[4:]) == [(3.0, 5.0, 3.0, 0.25, "Pass", False)]


def test_duplicates_in_all_inputs_are_weighted_without_join_explosion(one_pair):
    num_copies = 60_000
    skewed_sources = dict(one_pair)
    for name in ("qc_biosamples", "qc_bioresults", "bioresults"):
        repeat_col = F.explode(F.array_repeat(F.lit(0), num_copies))
        skewed_sources[name] = (
            one_pair[name].withColumn("repeat", repeat_col).drop("repeat")
        )
    pairs = screen_pairs(Biology(skewed_sources, ASSESSMENT_CYCLE).densities)
    shared = 3.0 * num_copies**3
    only_in_qc = 2.0 * num_copies**2
    assert rows_of(pairs, "sum_a", "sum_b", "sum_c") == [
        (shared, shared + only_in_qc, shared)
    ]


def test_whole_sample_comparison_includes_original_only_taxa(one_pair):
    table_names = ("qc_biosamples", "qc_bioresults", "bioresults")
    pairs = compare_whole_samples(*(one_pair[name] for name in table_names))
    assert rows_of(pairs, *pairs.columns[5:]) == [(11.0, 5.0, 3.0, 0.625, "Fail", 1, 1)]


def test_taxon_list_comparison_ignores_densities(one_pair):
    table_names = ("qc_biosamples", "qc_bioresults", "bioresults")
    pairs = compare_taxon_lists(*(one_pair[name] for name in table_names))
    assert rows_of(pairs, *pairs.columns[5:]) == [(2, 3, 1, 0.4, 100 * 6 / 18, 75.0)]


@pytest.mark.parametrize("tile_samples", [20, 1000])
def test_best_match_is_exact_with_many_samples_on_one_date(
    spark, monkeypatch, tile_samples
):
    monkeypatch.setattr("limnoqc.plans.biology.matching.TILE_SAMPLES", tile_samples)
    rng = random.Random(8)
    originals = {f"20230615-{i:03d}": random_profile(rng) for i in range(150)}
    originals |= {
        "20230615-twin": originals["20230615-007"],
        "20230615-solo": {"T0": 4.0},
    }
    source_ids = {f"20230615Q{i}": rng.choice(list(originals)) for i in range(80)}
    replicates = {
        sample_id: simulate_recount(
            rng, originals[source_id], rng.choice([0.1, 0.5, 2.0])
        )
        for sample_id, source_id in source_ids.items()
    }
    replicates |= {
        "20230615Qalien": {"unseen": 1.0},
        "20230615Qtwin": originals["20230615-twin"],
    }
    links = {
        sample_id: rng.choice(
            [source_id, source_id, rng.choice(list(originals)), None, "20230616-000"]
        )
        for sample_id, source_id in source_ids.items()
    } | {"20230615Qalien": "20230615-100", "20230615Qtwin": "20230615-twin"}

    expected = []
    for sample_id, profile in replicates.items():
        distance, best_id = min(
            (reference_bray_curtis(profile, other), key)
            for key, other in originals.items()
        )
        expected.append(
            (
                "L1",
                sample_id,
                "PQN",
                len(originals),
                best_id,
                distance,
                links[sample_id] == best_id,
            )
        )

    other_group_rows = counts({"unseen": 1.0}, loc_id="L2") + counts(
        {"unseen": 1.0}, sample_type="ZQN"
    )
    invalid_rows = counts({None: 5.0, "unseen": 0.0}, sample_num="20230615-empty")
    qc_rows = [
        row
        for sample_id, taxa in replicates.items()
        for row in counts(taxa, qc_sample=sample_id)
    ]
    original_rows = [
        row
        for sample_id, taxa in originals.items()
        for row in counts(taxa, sample_num=sample_id)
    ]
    link_rows = [
        {"qc_sample": sample_id, "assoc_samp": source_id}
        for sample_id, source_id in links.items()
    ]
    matches_df = find_best_matches(
        table(spark, "qc_bioresults", qc_rows),
        table(spark, "bioresults", original_rows + other_group_rows + invalid_rows),
        table(spark, "qc_biosamples", link_rows),
    )
    assert_same_rows(rows_of(matches_df), expected)


def test_best_match_prunes_candidates_by_dominant_taxon_when_totals_are_equal(
    spark, monkeypatch
):
    def compare_spy(replicates, bands, originals):
        band_counts.append(replicates.agg(F.sum(F.size(bands))).first()[0])
        return real_compare(replicates, bands, originals)

    def make_profile(index):
        common_density = rng.uniform(5, 20)
        return {f"T{index % 20}": 100 - common_density, "common": common_density}

    rng = random.Random(9)
    real_compare = matching._compare_in_tiles
    band_counts = []
    monkeypatch.setattr(matching, "_compare_in_tiles", compare_spy)
    monkeypatch.setattr(matching, "TILE_SAMPLES", 20)
    originals, replicates = (
        {f"20230615-{n}": make_profile(n) for n in range(k)} for k in (200, 40)
    )
    qc_rows, original_rows = (
        [
            row
            for sample_id, taxa in samples.items()
            for row in counts(taxa, **{column: sample_id})
        ]
        for samples, column in ((replicates, "qc_sample"), (originals, "sample_num"))
    )
    sources = tables(spark, qc_bioresults=qc_rows, bioresults=original_rows)
    matches_df = find_best_matches(
        sources["qc_bioresults"], sources["bioresults"], sources["qc_biosamples"]
    )
    assert dict(rows_of(matches_df, "qc_sample", "best_sample")) == {
        sample_id: min(
            originals,
            key=lambda other_id: reference_bray_curtis(taxa, originals[other_id]),
        )
        for sample_id, taxa in replicates.items()
    }
    assert band_counts == [len(replicates), 0]


def test_random_band_collisions_grow_subquadratically():
    def expected_collisions(num_samples):
        width = choose_band_width(num_samples)
        return num_samples**2 * compute_band_count(width, 0.25, 0.99) / 4**width

    assert choose_band_width(0) == choose_band_width(20_000) == 5
    assert expected_collisions(20_000 * 1000) < 1000**1.4 * expected_collisions(20_000)


def test_similarity_search_reaches_90_percent_recall_with_no_false_positives(spark):
    rng = random.Random(9)
    profiles = [random_profile(rng) for _ in range(200)]
    profiles += [
        simulate_recount(rng, profile, 0.55) for profile in profiles
    ] + profiles[:1] * 8
    samples = {
        (f"L{rng.randrange(6)}", f"S{n}"): profile for n, profile in enumerate(profiles)
    }
    expected = {
        ("PQN", *a, *b): reference_bray_curtis(samples[a], samples[b])
        for a, b in itertools.combinations(sorted(samples), 2)
        if a[0] != b[0] and reference_bray_curtis(samples[a], samples[b]) <= 0.25
    }
    rows = counts(profiles[0], loc_id=None) + counts(profiles[0], sample_type="ZQN")
    for (station, sample_id), profile in samples.items():
        half_densities = {taxon: density / 2 for taxon, density in profile.items()} | {
            None: 9.0,
            "Z": -1.0,
        }
        rows += counts(half_densities, loc_id=station, sample_num=sample_id) * 2

    actual = rows_of(find_similar_samples(table(spark, "bioresults", rows)))
    assert len(expected) > 100 and len(set(actual)) == len(actual) >= 0.9 * len(
        expected
    )
    assert all(row[5] == pytest.approx(expected[row[:5]]) for row in actual)


def test_tiled_search_of_large_archive_does_not_shuffle_taxa_with_pairs(
    crowded_spark, stored_plans, monkeypatch
):
    monkeypatch.setattr("limnoqc.plans.biology.similarity._FEW_PROFILES", 0)
    rng = random.Random(10)
    profiles = [random_profile(rng) for _ in range(150)]
    profiles += [
        simulate_recount(rng, profile, 0.55)
        for profile in profiles + profiles[:1] * 250
    ]
    samples = {f"L{n:03d}": profile for n, profile in enumerate(profiles)}
    pairs = itertools.combinations(samples, 2)
    scored_pairs = (
        (a, b, reference_bray_curtis(samples[a], samples[b])) for a, b in pairs
    )
    expected = {pair for pair in scored_pairs if pair[2] <= 0.25}
    rows = [
        row
        for station, profile in samples.items()
        for row in counts(profile, loc_id=station)
    ]

    archive_df = table(crowded_spark, "bioresults", rows)
    result_df = find_similar_samples(archive_df, band_width=8, block_profiles=100)
    actual = rows_of(result_df, "loc_id_a", "loc_id_b", "bray_curtis_index")
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= 0.97 * len(
        expected
    )
    shuffles = get_shuffled_columns([*stored_plans, get_physical_plan(result_df)])
    pair_shuffles = [
        columns for columns in shuffles if {"profile_a", "profile_b"} <= columns
    ]
    assert pair_shuffles and not any(
        {"taxa_a", "taxa_b", "densities"} & columns for columns in pair_shuffles
    )


def test_identical_samples_pair_only_across_stations_under_skew(spark):
    sample_df = table(spark, "bioresults", counts({"A": 5.0, "B": 1.0}))
    sample_ids = F.explode(F.sequence(F.lit(1), F.lit(50_000)).cast("array<string>"))
    duplicates_df = sample_df.withColumn("sample_num", sample_ids)
    result_df = find_similar_samples(
        duplicates_df.union(sample_df.withColumn("loc_id", F.lit("L2")))
    )
    assert rows_of(result_df.groupBy("loc_id_a", "loc_id_b").count()) == [
        ("L1", "L2", 50_000)
    ]


@pytest.mark.parametrize("width", [1, 5, 14])
def test_band_count_meets_target_recall_at_any_width(width):
    assert (
        1 - (1 - 0.6**width) ** compute_band_count(width, limit=0.25, recall=0.99)
        >= 0.99
    )


def test_many_to_many_duplicates_are_counted_for_index_and_repartitioned_for_merge(
    spark,
):
    duplicate_rows = {
        "qc_bioresults": counts({"T": 1.0}) * 3000,
        "bioresults": counts({"T": 3.0}) * 3000,
    }
    biology = Biology(
        tables(spark, qc_biosamples=[{}], **duplicate_rows), ASSESSMENT_CYCLE
    )
    assert rows_of(biology.densities, "copies") == [(9e6,)]
    assert rows_of(screen_pairs(biology.densities), "sum_a", "bray_curtis_index") == [
        (27e6, 0.5)
    ]
    partition_sizes = rows_of(
        biology.merged.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(count for (count,) in partition_sizes) == 9e6 and max(
        partition_sizes
    ) < (3e6,)
