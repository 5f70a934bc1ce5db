"""Test sketches, random sampling and bootstrap intervals against reference results."""

from __future__ import annotations

import bisect
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from limnoqc.plans.audits.paperwork import draw_review_sample
from limnoqc.plans.chemistry.sheets import SEDIMENT_SHEET
from limnoqc.plans.models.intervals import bootstrap_fail_ratios
from limnoqc.plans.trends.estimates import (
    estimate_sampling_activity,
    estimate_rpd_quantiles,
    estimate_monthly_ranges,
)
from tests.building import make_df, table
from tests.comparing import rows_of


def assert_quantiles(values, count, estimates, probabilities, rank_error):
    values = sorted(values)
    assert count == len(values)
    for estimate, p in zip(estimates, probabilities, strict=True):
        below = bisect.bisect_left(values, estimate)
        at_or_below = bisect.bisect(values, estimate)
        assert below < at_or_below
        assert (
            at_or_below >= (p - rank_error) * count - 1
            and below <= (p + rank_error) * count + 1
        )


def test_rpd_quantiles_are_within_rank_error_per_parameter_and_sheet(spark):
    rng = random.Random(1)
    rpds = {
        "Zinc": [rng.expovariate(0.1) for _ in range(20_000)],
        "Lead": [0.0] * 99 + [200.0],
    }
    rows = [
        (SEDIMENT_SHEET, parameter, rpd)
        for parameter, values in rpds.items()
        for rpd in values
    ]
    rows += [
        (SEDIMENT_SHEET, None, 1.0),
        (SEDIMENT_SHEET, "Iron", None),
        ("other", "Zinc", 1.0),
    ]
    actual = rows_of(
        estimate_rpd_quantiles(
            make_df(spark, "sheet string, parameter string, rpd double", rows)
        )
    )
    rpds[None] = rpds["Zinc"] + rpds["Lead"]
    assert Counter(row[1] for row in actual) == Counter(list(rpds))
    for _, parameter, count, *estimates in actual:
        assert_quantiles(rpds[parameter], count, estimates, (0.5, 0.9, 0.99), 0.005)


def test_monthly_ranges_are_within_rank_error(spark):
    rng = random.Random(2)
    values_by_month = {
        6: [rng.lognormvariate(0, 2) for _ in range(30_000)],
        1: [-999.0],
    }
    rows = [
        {"sample_num": f"{rng.choice([1900, 2024])}0{month}01", "value": value}
        for month in values_by_month
        for value in values_by_month[month]
    ]
    rows += [
        {"value": None},
        {"units": None, "value": 1.0},
        {"sample_num": "x", "value": 1.0},
    ]
    actual = rows_of(estimate_monthly_ranges(table(spark, "field_results", rows)))
    assert sorted(row[2] for row in actual) == [1, 6]
    for _, _, month, count, *estimates in actual:
        assert_quantiles(
            values_by_month[month], count, estimates, (0.01, 0.5, 0.99), 0.002
        )


def test_activity_estimates_are_within_five_percent_at_every_grouping_level(spark):
    rng = random.Random(3)
    results = [
        (
            rng.choice("AAAAB"),
            rng.choice([2022, 2023]),
            f"L{rng.randrange(6000)}",
            rng.randrange(9),
        )
        for _ in range(40_000)
    ] + [("C", 1900, "L1", 0)] * 3
    rows = [
        {"storet_num": code, "loc_id": station, "sample_num": f"{year}0601{suffix}"}
        for code, year, station, suffix in results
    ] + [{"loc_id": None}, {"storet_num": None}, {"sample_num": "20230229"}]
    groups = defaultdict(list)
    for result in results:
        for key in itertools.product([result[0], None], [result[1], None]):
            groups[key].append(result)
    actual = rows_of(estimate_sampling_activity(table(spark, "field_results", rows)))
    assert Counter(row[:2] for row in actual) == Counter(list(groups))
    for code, year, count, sample_count, station_count in actual:
        group_rows = groups[code, year]
        assert count == len(group_rows)
        assert sample_count == pytest.approx(
            len({row[1:] for row in group_rows}), rel=0.05
        )
        assert station_count == pytest.approx(
            len({row[2] for row in group_rows}), rel=0.05
        )


def test_review_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    lab_sizes = {"big": 9000, "twenty": 20, "twenty-one": 21, "one": 1}
    rows = [
        {"lab_id": lab, "qc_sample": f"{i:05d}"}
        for lab, size in lab_sizes.items()
        for i in range(size)
        for _ in range(1 if i >= size / 2 else 3)
    ] + [{"lab_id": None}, {"lab_id": "one", "loc_id": None}]

    def draw_sample(rows, seed):
        return sorted(
            rows_of(draw_review_sample(table(spark, "qc_results", rows), seed=seed))
        )

    sampled_rows = draw_sample(rows, 1)
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter(row[0] for row in sampled_rows) == {
        lab: math.ceil(n / 20) for lab, n in lab_sizes.items()
    }
    for lab, _, _, sample_id, size, result_count in sampled_rows:
        assert (size, result_count) == (
            lab_sizes[lab],
            1 if int(sample_id) >= lab_sizes[lab] / 2 else 3,
        )
    assert (
        0.4
        < np.mean([int(row[3]) < 4500 for row in sampled_rows if row[0] == "big"])
        < 0.6
    )
    assert draw_sample(rows[::-1], 1) == sampled_rows != draw_sample(rows, 2)


def test_confidence_intervals_match_reference_cluster_bootstrap(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 8, 600)
    fail_counts = rng.binomial(sizes, rng.choice([0.05, 0.8], 600))
    rows = [
        (
            "S",
            "Zinc",
            None,
            str(sample_id),
            "Fail" if i < fail_count else "Pass",
            bool(i < fail_count),
        )
        for sample_id, (size, fail_count) in enumerate(zip(sizes, fail_counts))
        for i in range(size)
    ] + [("T", "Lead", "L1", "0", "Fail", True), ("T", "Iron", "L1", "0", None, False)]
    schema = (
        "sheet string, parameter string, loc_id string, qc_sample string,"
        " qc_failed_overall string, is_fail boolean"
    )

    def compute_intervals(rows):
        interval_rows = rows_of(bootstrap_fail_ratios(make_df(spark, schema, rows)))
        return {row[:2]: row[2:] for row in interval_rows}

    actual = compute_intervals(rows)
    resample_indices = rng.integers(0, 600, (20_000, 600))
    ratios = fail_counts[resample_indices].sum(axis=1) / sizes[resample_indices].sum(
        axis=1
    )
    assert len(actual) == 4 and actual["T", "Lead"] == actual["T", None] == (
        1,
        1.0,
        1.0,
        1.0,
    )
    for group in (("S", "Zinc"), ("S", None)):
        assert actual[group][:2] == (600, fail_counts.sum() / sizes.sum())
        expected_bounds = np.quantile(ratios, [0.025, 0.975])
        assert actual[group][2:] == pytest.approx(
            expected_bounds, abs=0.3 * ratios.std()
        )
    assert compute_intervals(rows[::-1]) == actual
