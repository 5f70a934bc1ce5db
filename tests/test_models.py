"""Test fitted models against brute-force references or by their accuracy on held-out data."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from limnoqc.period import ASSESSMENT_CYCLE
from limnoqc.plans.calibration.crews import with_crew_calibration
from limnoqc.plans.calibration.tracking import get_probe_readings
from limnoqc.plans.chemistry.screening import chem_criteria
from limnoqc.plans.models.censored import fit_lognormal
from limnoqc.plans.models.communities import cluster_communities, community_clusters
from limnoqc.plans.models.laboratories import fit_bias_factors
from limnoqc.plans.models.precision import derive_control_limits
from limnoqc.plans.models.probe_faults import detect_probe_faults
from limnoqc.plans.models.replicate_failures import (
    FailureModel,
    forecast_year,
    build_replicate_cases,
)
from limnoqc.workspace import materialize
from tests.building import make_df, table
from tests.comparing import assert_same_rows, connect_duckdb, group_rows, rows_of


def test_control_limits_match_iterative_outlier_removal(either_spark):
    rng = random.Random(1)
    groups = {
        "skewed": [
            min(200.0, round(rng.lognormvariate(2, 0.8), 1)) for _ in range(400)
        ],
        "one slip": [7.3] * 30 + [200.0],
        "constant": [66.66666666666667] * 20,
        "two steps": [0.0] * 60 + [9.0] * 2 + [150.0] * 2,
        "too few": [1.0] * 19,
    }
    expected = []
    for code, values in groups.items():
        inliers, steps = values, 0
        while (
            max(inliers)
            > (limit := statistics.mean(inliers) + 3 * statistics.stdev(inliers)) + 1e-9
        ):
            inliers, steps = [
                value for value in inliers if value <= limit + 1e-9
            ], steps + 1
        if len(values) >= 20:
            mean = statistics.mean(inliers)
            expected.append(("A", code, len(values), len(inliers), steps, mean, limit))
    rows = [
        ("DUP", "A", code, rpd) for code, values in groups.items() for rpd in values
    ]
    rows += [("RNS", "A", "too few", 1.0), ("DUP", "A", "too few", None)]
    rows += [("DUP", None, "no lab", 1.0)] * 30
    schema = "qc_type string, qc_lab_id string, storet_num string, rpd double"
    assert max(row[4] for row in expected) > 3
    assert_same_rows(
        rows_of(derive_control_limits(make_df(either_spark, schema, rows))), expected
    )


def fit_lognormal_mle(detects, limits):
    """Maximise the left-censored lognormal likelihood using a simple pattern search."""

    def log_likelihood(mu, log_sigma):
        sigma = math.exp(log_sigma)
        total = sum(
            -log_sigma - ((math.log(value) - mu) / sigma) ** 2 / 2 for value in detects
        )
        cdfs = (
            math.erfc((mu - math.log(limit)) / sigma / math.sqrt(2)) / 2
            for limit in limits
        )
        return total + sum(math.log(cdf) if cdf else -math.inf for cdf in cdfs)

    best, step = (0.0, 2.0), 1.0
    while step > 1e-8:
        grid = [
            (best[0] + a * step, best[1] + b * step)
            for a in (0, -1, 1)
            for b in (0, -1, 1)
        ]
        candidate = max(grid, key=lambda point: log_likelihood(*point))
        best, step = candidate, step / 2 if candidate == best else step
    return math.exp(best[0]), math.exp(best[1])


def test_censored_fit_matches_maximum_likelihood_estimate(either_spark):
    rng = random.Random(2)
    draws = [rng.lognormvariate(1, 0.7) for _ in range(40)]
    series = {
        "usual": ([v for v in draws if v > 2] * 2, [2.0] * 20 + [1.0, 1.5, 3.0, 5.0]),
        "mostly hidden": (draws[:5], [0.5] * 300),
        "tight and far": ([1000 + n / 100 for n in range(6)], [0.001]),
        "limit far above": (draws[:8], [1e6] * 50),
    }
    ineligible = {
        "few values": ([1.0, 2.0, 3.0, 4.0] * 3, [1.0]),
        "all detected": (draws, []),
    }
    rows = [
        {"value": -1.0, "storet_num": "usual"},
        {"pquant": 0.0, "storet_num": "all detected"},
    ]
    for code, (detects, limits) in (series | ineligible).items():
        rows += [
            {"storet_num": code, "value": value, "pquant": 9.0} for value in detects
        ]
        rows += [{"storet_num": code, "pquant": limit} for limit in limits]
    expected = [
        (
            "L1",
            code,
            "mg/L",
            len(detects),
            len(limits),
            *fit_lognormal_mle(detects, limits),
        )
        for code, (detects, limits) in series.items()
    ]
    fitted_df = fit_lognormal(table(either_spark, "field_results", rows))
    assert_same_rows(rows_of(fitted_df), expected, tolerance=1e-5)


def test_bias_factors_match_ridge_regression_on_split_samples(spark):
    rng = random.Random(3)
    labs = ["A", "B", "C", "D", "a"]
    lab_pairs = ["AB", "BA", "BC", "Da"]
    splits = [(*rng.choice(lab_pairs), rng.lognormvariate(0.2, 0.3)) for _ in range(60)]
    design = np.array(
        [[(lab == qc) - (lab == field) for lab in labs] for qc, field, _ in splits]
    )
    targets = [math.log(ratio) for *_, ratio in splits] + [0] * len(labs)
    effects = np.linalg.lstsq(np.vstack([design, np.eye(len(labs))]), targets)[0]
    expected = zip(
        ["X"] * 5, labs, np.abs(design).sum(axis=0).tolist(), np.exp(effects).tolist()
    )

    rows = [
        ("SPL", "X", qc, field, 2 * ratio, 2.0, "u", "u") for qc, field, ratio in splits
    ] + [
        ("SPL", "X", "A", "A", 9.0, 1.0, "u", "u"),
        ("SPL", "X", "A", None, 9.0, 1.0, "u", "u"),
        ("SPL", "X", "A", "B", 9.0, 0.0, "u", "u"),
        ("SPL", "X", "A", "B", 9.0, 1.0, None, None),
        ("DUP", "X", "A", "B", 9.0, 1.0, "u", "u"),
    ]
    schema = (
        "qc_type string, storet_num string, qc_lab_id string, field_lab_id string,"
        " qc_value double, field_value double, units_qc string, units_field string"
    )
    assert_same_rows(rows_of(fit_bias_factors(make_df(spark, schema, rows))), expected)


def test_failure_model_beats_base_rate_without_target_leakage(spark, medium_dir):
    scored_df = materialize(chem_criteria(spark, medium_dir))
    forecast = rows_of(forecast_year(scored_df, 2025))
    cases = rows_of(build_replicate_cases(scored_df), "qc_sample", "failed")
    base_rate = np.mean([failed for sample, failed in cases if sample < "2025"])
    failed, probability = np.array([row[4:] for row in forecast], dtype=float).T
    assert len(forecast) == sum(sample >= "2025" for sample, _ in cases)
    assert np.mean((failed - probability) ** 2) < 0.95 * np.mean(
        (failed - base_rate) ** 2
    )

    # Alter the forecast year's outcomes, and add a lab and analyte code not seen in training.
    is_forecast = F.col("qc_sample") >= "2025"
    outcome = {"qc_value": 1.0, "text_qc_value": "1", "qc_failed_overall": "Fail"}
    outcome["rpd"] = F.col("rpd") + 1
    altered_df = scored_df.withColumns(
        {
            name: F.when(is_forecast, value).otherwise(F.col(name))
            for name, value in outcome.items()
        }
    )
    unseen = {
        "storet_num": F.lit("new"),
        "qc_lab_id": F.lit("new"),
        "qc_loq": F.lit(None),
    }
    duplicates_df = scored_df.filter(is_forecast & (F.col("qc_type") == "DUP"))
    unseen_df = (
        duplicates_df.dropna(subset=["rpd", "loc_id"]).limit(1).withColumns(unseen)
    )
    altered_forecast = rows_of(forecast_year(altered_df.union(unseen_df), 2025))
    assert [0 < row[5] < 1 for row in altered_forecast if row[2] == "new"] == [True]
    assert_same_rows(
        [row[:4] + row[5:] for row in altered_forecast if row[2] != "new"],
        [row[:4] + row[5:] for row in forecast],
    )


def test_community_clusters_are_compact_and_deterministic(spark, medium_dir):
    densities = (
        connect_duckdb(medium_dir)
        .sql(
            "SELECT loc_id, sample_num, taxacode, sum(density) FROM bioresults"
            " WHERE sample_type = 'PQN' AND density > 0"
            " AND loc_id || sample_num || taxacode IS NOT NULL GROUP BY ALL"
        )
        .fetchall()
    )
    taxa = sorted({row[2] for row in densities})
    by_sample = group_rows(densities, lambda row: row[:2])
    profiles = {
        sample: dict(row[2:] for row in rows) for sample, rows in by_sample.items()
    }
    actual = sorted(rows_of(community_clusters(spark, medium_dir)))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(p)) for key, p in profiles.items()
    )

    vectors = np.array(
        [[profiles[row[:2]].get(taxon, 0) for taxon in taxa] for row in actual]
    )
    vectors = np.sqrt(vectors / vectors.sum(axis=1, keepdims=True))
    labels = np.array([row[3] for row in actual])
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(4)])
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    inertia = distances[np.arange(len(labels)), labels].sum()
    assert inertia <= 0.75 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert sorted(rows_of(community_clusters(spark, medium_dir))) == actual


@pytest.mark.parametrize("distinct", [0, 1, 4])
def test_clustering_fills_as_many_clusters_as_distinct_profiles_allow(spark, distinct):
    densities = ([1.0] * 50 + [1.001, 1.002, 50.0])[: 49 + distinct] if distinct else []
    rows = [
        {"taxacode": None, "density": 1.0},
        {"loc_id": None, "taxacode": "A", "density": 1.0},
    ]
    for i, density in enumerate(densities):
        rows.append({"sample_num": str(i), "taxacode": "A", "density": density})
        rows.append({"sample_num": str(i), "taxacode": "", "density": 1.0})
    labels = rows_of(
        cluster_communities(table(spark, "bioresults", rows)), "cluster_no"
    )
    assert len(labels) == len(densities) and set(labels) == set(zip(range(distinct)))


def get_suspect_readings(spark, rows, calibration_days):
    """Return the flagged readings of a single crew that calibrates only for conductance."""
    readings = get_probe_readings(table(spark, "field_results", rows), ASSESSMENT_CYCLE)
    log_rows = [("crew", "Specific Conductance", day) for day in calibration_days]
    calibrations = make_df(
        spark, "workbook string, instrument string, cal_date date", log_rows
    )
    crews = table(spark, "sample_crews", rows)
    readings = with_crew_calibration(readings, crews, calibrations, ASSESSMENT_CYCLE)
    return detect_probe_faults(materialize(readings.dropna(subset="value"))).dropna(
        subset="symptom"
    )


def test_distinguishes_probe_faults_from_blooms_seasonality_and_outlier_stations(spark):
    rng = random.Random(5)
    rows = [{"lab_id": "FIELD", "storet_num": "00400", "value": None}]

    def add_sample(station, sample, algae=None, **errors):
        algae = rng.gauss(0, 1) if algae is None else algae
        level = 3 + 0.2 * algae + (2 if sample[4:6] == "07" else 0)
        readings = {
            "32241": math.exp(level + rng.gauss(0, 0.04))
            * errors.get("chlorophyll", 1),
            "32242": math.exp(level + rng.gauss(0, 0.04)),
            "00076": math.exp(level + rng.gauss(0, 0.04)),
            "00094": (100 + 40 * station)
            * rng.gauss(1, 0.02)
            * errors.get("conductance", 1),
        }
        base_row = {"loc_id": f"L{station}", "sample_num": sample, "lab_id": "FIELD"}
        rows.extend(
            base_row | {"storet_num": code, "value": v} for code, v in readings.items()
        )

    for i in range(1500):
        station = rng.choice([*range(20), 900])
        add_sample(
            station, f"2023{rng.choice(['03', '07'])}{rng.randrange(10, 28)}-{i}"
        )
    add_sample(1, "20230701-bloom", algae=2.8)
    add_sample(2, "20230701-slip", conductance=10)
    add_sample(3, "20230701-alone", algae=-1.5, chlorophyll=1.8)
    for depth in range(3):
        add_sample(4, f"20230702-{depth}", conductance=1.15)
        add_sample(4, f"20230730-{depth}", conductance=1.15)

    faults_df = get_suspect_readings(spark, rows, [date(2023, 7, 1)])
    detected = set(rows_of(faults_df, "sample_num", "storet_num", "symptom"))
    injected = {
        ("20230701-slip", "00094", "spike"),
        ("20230701-alone", "32241", "spike"),
    }
    injected |= {(f"20230702-{depth}", "00094", "offset") for depth in range(3)}
    injected |= {(f"20230730-{depth}", "00094", "drift") for depth in range(3)}
    assert injected <= detected
    assert len(detected - injected) < 0.002 * len(rows)
    assert "20230701-bloom" not in {row[0] for row in detected}


def test_flags_sentinel_values_and_slow_drift_but_not_low_oxygen_bottom_water(spark):
    rng, rows = random.Random(6), []
    calibration_days = [date(2023, 6, 1) + timedelta(days=30 * i) for i in range(-6, 6)]
    for i in range(3600):
        day, calibration_age = calibration_days[0] + timedelta(days=i % 360), i % 30
        drift = 0.006 * calibration_age * (day.month == 6)
        readings = {
            "00094": 300 * (rng.gauss(1, 0.02) + drift),
            "00299": rng.uniform(0, 2) if i % 97 == 0 else rng.gauss(9, 0.3),
        }
        if i % 500 == 0:
            readings |= dict.fromkeys(["00090", "00299", "00400"], -999.0)
        base_row = {"loc_id": f"L{i % 7}", "sample_num": f"{day:%Y%m%d}-{i}"}
        for code, value in readings.items():
            rows.append(
                base_row | {"storet_num": code, "value": value, "lab_id": "FIELD"}
            )

    faults_df = get_suspect_readings(spark, rows, calibration_days)
    by_symptom = group_rows(
        rows_of(faults_df, "symptom", "value", "sample_date"), lambda row: row[0]
    )
    assert [value for _, value, _ in by_symptom.pop("impossible")] == [-999.0] * 24
    drift_days = [day for *_, day in by_symptom.pop("drift")]
    assert {day.month for day in drift_days} == {6} and sum(
        day.day > 20 for day in drift_days
    ) > 95
    false_positives = [value for rows in by_symptom.values() for _, value, _ in rows]
    assert len(false_positives) < 5 and all(value > 2 for value in false_positives)


def test_failure_model_learns_rare_terms_in_large_vocabulary_after_observed_query(
    spark,
):
    spark.range(1).observe(Observation(), F.count("*")).count()
    features = "level is_probe is_non_detect limit_gap is_disputed sample_type qc_lab_id field_lab_id"
    constant_columns = [
        *features.split(),
        "units_field",
        "loc_id",
        "qc_sample",
        "qc_type",
    ]
    cases_df = spark.range(70_000).select(
        F.format_string("%05d", "id").alias("storet_num"),
        (F.col("id") % 2 == 1).alias("failed"),
        *(F.lit("same").alias(name) for name in constant_columns),
    )
    predictions_df = FailureModel.train(cases_df).predict(
        cases_df.filter("storet_num > '69900'")
    )
    medians = dict(
        rows_of(predictions_df.groupBy("failed").agg(F.median("fail_probability")))
    )
    # Most terms get their own weight w. With one training case, 4 * w converges to the residual.
    assert medians == pytest.approx({False: 0.4706, True: 0.5294}, abs=0.001)


def test_unconverged_series_returns_row_with_null_estimates(spark, monkeypatch):
    monkeypatch.setattr("limnoqc.plans.models.censored._STEPS_PER_SHUFFLE", 1)
    rows = [{"value": float(value)} for value in range(1, 6)] + [{"pquant": 0.1}]
    fitted_df = fit_lognormal(table(spark, "field_results", rows), max_passes=1)
    assert rows_of(fitted_df) == [("L1", "00001", "mg/L", 5, 1, None, None)]
