"""Detect probe readings that are anomalous given the station, season and other probes.

Readings are transformed to a log-like (asinh) scale, then three effects are removed: calendar
month, station, and the deviation predicted by the other probes in the same sample. An algal bloom
affects several probes and is absorbed by the last step, whereas a fault affects only one. Each
step is fitted on medians or clipped values to make it robust to the faults themselves.

Physically impossible and low-oxygen readings are scored but excluded from training. The residuals
are then regressed on the age of the sampling crew's calibration to detect drift that is too
gradual to produce outliers.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.text import map_code
from limnoqc.instruments import INSTRUMENT_BY_CODE
from limnoqc.operators.joins import null_safe_join
from limnoqc.operators.lookups import adaptive_lookup
from limnoqc.operators.stations import StationSharding, keys_with_shard
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.calibration.crews import with_crew_calibration
from limnoqc.plans.calibration.logs import extract_calibration_dates
from limnoqc.plans.calibration.tracking import EXPIRED, MISSING, get_probe_readings
from limnoqc.sources.tables import read_tables
from limnoqc.workspace import materialize

FAULT, DRIFT = "fault", "drift"
FAULT_SCORE_THRESHOLD = 4.0

# A probe is considered shifted when a visit has at least this many samples and all of their scores
# exceed the threshold in the same direction.
SHIFT_SAMPLES = 3
SHIFT_SCORE_THRESHOLD = 2.0

# Physically valid range for each probe code, with a margin for small zero-point errors.
PHYSICAL_LIMITS = {
    "00094": (0, 100_000),  # conductance, uS/cm
    "00400": (0, 14),  # pH
    "00299": (-0.3, 50),  # oxygen, mg/L
    "00301": (-3, 500),  # oxygen, percent of saturation
    "00090": (-900, 1200),  # redox potential, mV
    "32241": (-5, 5000),  # chlorophyll
    "32244": (-5, 5000),  # chlorophyll
    "32242": (-5, 5000),  # phycocyanin
    "00076": (-5, 10_000),  # turbidity
}

# Variation in a code's readings is additive up to about this magnitude and multiplicative above it.
LINEAR_RANGE = {"00400": 14.0, "00299": 20.0, "00301": 200.0, "00090": 1000.0}
_DEFAULT_LINEAR_RANGE = 0.05
_MAX_READING_MAGNITUDE = 1e15

# Oxygen depletion is natural in deep water, so readings up to these thresholds are exempt, unless
# the sample's other oxygen reading is not low and is several times higher (after normalising each
# by its threshold).
LOW_OXYGEN_THRESHOLDS = {"00299": 4.0, "00301": 45.0}
OXYGEN_MISMATCH_THRESHOLD = 4.0

# A trend with calibration age must exceed DRIFT_SIGNIFICANCE standard errors and span at least
# MIN_DRIFT_AGES distinct ages. Readings are flagged once the fitted drift exceeds DRIFT_DEVIATIONS
# residual standard deviations.
DRIFT_SIGNIFICANCE = 6.0
MIN_DRIFT_AGES = 5
DRIFT_DEVIATIONS = 3.0

_CODES = tuple(INSTRUMENT_BY_CODE)
_SAMPLE_KEY = ("loc_id", "sample_num")
_READING_KEY = (*_SAMPLE_KEY, "storet_num", "value")
_VISIT_KEY = ("loc_id", "sample_date", "storet_num")

# Minimum readings per code needed to estimate a station baseline. Stations with fewer are scored
# against the wider, pooled spread of all such stations.
MIN_STATION_READINGS = 5

# Spread is estimated separately for each side from the 2.5% tails (1.96 standard deviations), so
# rare but natural conditions, such as low redox potential in bottom water, are not outliers.
_SPREAD_QUANTILES = (0.025, 0.5, 0.975)
_QUANTILE_Z_SCORE = 1.96

# Training scores are clipped to this limit. Differences below the resolution (0.1%) are negligible.
_SCORE_CLIP_LIMIT = 3.0
_RESOLUTION = 1e-3
_DECIMALS = 6

# Shrinkage prior: a correlation estimated from this many samples is halved.
_PRIOR_SAMPLE_SIZE = 20
_MIN_EIGENVALUE = 0.02


def _linear_range() -> Column:
    return F.coalesce(
        map_code("storet_num", LINEAR_RANGE), F.lit(_DEFAULT_LINEAR_RANGE)
    )


def _scaled_value() -> Column:
    magnitude = F.least(F.abs("value"), F.lit(_MAX_READING_MAGNITUDE))
    return F.signum("value") * F.asinh(magnitude / _linear_range())


def _training_value(value: Column) -> Column:
    return F.when(F.col("teaches"), value)


def score_readings(
    readings: DataFrame, sharding: StationSharding = StationSharding()
) -> DataFrame:
    """Add `expected_value` and a robust z-score (`score`) to deduplicated readings.

    The model is trained only on rows where `teaches` is true.
    """
    initial_cols = {"residual": _scaled_value(), "has_history": F.lit(False)}
    rows = _remove_seasonal_effect(readings.withColumns(initial_cols))
    # Re-estimate seasonality without the station effect, so the visit schedule does not bias it.
    rows = _remove_seasonal_effect(
        materialize(sharding.route(_remove_station_effect, rows))
    )
    rows = _scored(materialize(_remove_cross_probe_effect(_scored(rows), sharding)))
    expected_value = F.sinh(_scaled_value() - F.col("residual")) * _linear_range()
    return rows.withColumn("expected_value", expected_value)


def _with_group_aggregates(
    rows: DataFrame, keys: list[str], **aggs: Column
) -> DataFrame:
    """Add per-group aggregates to each row with a broadcast join.

    Groups are by code and either month or `has_history`. With only nine codes, the table is tiny.
    """
    agg_df = rows.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggs.items()))
    return rows.drop(*aggs).join(F.broadcast(materialize(agg_df)), keys)


def _scored(rows: DataFrame) -> DataFrame:
    """Median-centre each code's `residual`, and add `score` and the code's quantiles (`usual`)."""
    quantiles = F.coalesce(
        F.percentile(_quantized_residual(), list(_SPREAD_QUANTILES)), F.lit([0.0] * 3)
    )
    residual = F.col("residual") - F.col("usual")[1]
    score_cols = {
        "residual": residual,
        "score": residual / _robust_scale(towards=residual),
    }
    return _with_group_aggregates(
        rows, ["storet_num", "has_history"], usual=quantiles
    ).withColumns(score_cols)


def _robust_scale(towards: Column) -> Column:
    lower, median, upper = (F.col("usual")[i] for i in range(3))
    spread = F.when(towards < 0, median - lower).otherwise(upper - median)
    return F.greatest(spread / _QUANTILE_Z_SCORE, F.lit(_RESOLUTION))


def _quantized_residual() -> Column:
    """Round training residuals to a fixed grid to limit the memory used by exact quantiles."""
    return _training_value(F.rint(F.col("residual") / _RESOLUTION) * _RESOLUTION)


def _clipped_score() -> Column:
    return _training_value(
        F.greatest(
            F.lit(-_SCORE_CLIP_LIMIT), F.least("score", F.lit(_SCORE_CLIP_LIMIT))
        )
    )


def _remove_seasonal_effect(rows: DataFrame) -> DataFrame:
    scored_df = _scored(rows).withColumn("month", F.month("sample_date"))
    seasonal_effect = F.avg(_clipped_score() * _robust_scale(towards=F.col("score")))
    return (
        _with_group_aggregates(
            scored_df, ["storet_num", "month"], season=seasonal_effect
        )
        .withColumn("residual", F.col("residual") - F.zeroifnull("season"))
        .select(*rows.columns)
    )


def _remove_station_effect(rows: DataFrame) -> DataFrame:
    series_keys = keys_with_shard(rows, ["loc_id", "storet_num"])
    baselines_df = rows.groupBy(*series_keys).agg(
        F.median(_quantized_residual()).alias("usual"),
        (F.count_if("teaches") >= MIN_STATION_READINGS).alias("has_history"),
    )
    baseline = F.when(F.col("has_history"), F.col("usual")).otherwise(0.0)
    return (
        null_safe_join(rows.drop("has_history"), baselines_df, series_keys, "inner")
        .withColumn("residual", F.col("residual") - baseline)
        .select(*rows.columns)
    )


def _join_on_sample(rows: DataFrame, samples: DataFrame) -> DataFrame:
    return null_safe_join(rows, samples, keys_with_shard(rows, _SAMPLE_KEY), "inner")


def _collect_sample_scores(rows: DataFrame) -> DataFrame:
    scores = [
        F.avg(F.when(F.col("storet_num") == code, _clipped_score())) for code in _CODES
    ]
    return rows.groupBy(*keys_with_shard(rows, _SAMPLE_KEY)).agg(
        F.array(*scores).alias("scores")
    )


def _remove_cross_probe_effect(rows: DataFrame, sharding: StationSharding) -> DataFrame:
    """Subtract the residual predicted from the other instruments' scores in the same sample."""
    samples = materialize(sharding.route(_collect_sample_scores, rows))
    weights_df = rows.sparkSession.createDataFrame(
        _compute_regression_weights(_estimate_correlations(samples))
    )
    samples = samples.withColumn(
        "present", F.transform("scores", lambda s: s.isNotNull())
    )
    terms = F.zip_with(
        "scores", "weights", lambda s, weight: F.coalesce(s * weight, F.lit(0.0))
    )
    predicted = F.col("predicted")
    return (
        sharding.route(_join_on_sample, rows, samples)
        .join(F.broadcast(weights_df), ["storet_num", "present"])
        .withColumn(
            "predicted", F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        .withColumn(
            "residual", F.col("residual") - predicted * _robust_scale(towards=predicted)
        )
        .select(*rows.columns)
    )


def _estimate_correlations(samples: DataFrame) -> np.ndarray:
    """Estimate a positive definite correlation matrix between probe codes.

    Correlations based on few samples are shrunk towards zero.
    """
    index_pairs = list(itertools.combinations(range(len(_CODES)), 2))

    def estimate_correlation(i: int, j: int) -> Column:
        a, b = F.col("scores")[i], F.col("scores")[j]
        raw_corr = F.try_divide(
            F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b))
        )
        shrinkage_factor = F.regr_count(a, b) / (
            F.regr_count(a, b) + _PRIOR_SAMPLE_SIZE
        )
        return F.coalesce(shrinkage_factor * raw_corr, F.lit(0.0))

    matrix = np.eye(len(_CODES))
    correlations = samples.agg(
        *(estimate_correlation(*pair) for pair in index_pairs)
    ).first()
    for (i, j), value in zip(index_pairs, correlations):
        matrix[i, j] = matrix[j, i] = value
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return (eigenvectors * np.maximum(eigenvalues, _MIN_EIGENVALUE)) @ eigenvectors.T


def _compute_regression_weights(correlations: np.ndarray) -> pa.Table:
    """Compute regression weights for each target code and set of present codes (4,608 rows).

    Codes from the target's instrument get zero weight, so a probe cannot mask its own fault.
    """
    instruments = np.array([INSTRUMENT_BY_CODE[code] for code in _CODES])
    rows = []
    for present in itertools.product((False, True), repeat=len(_CODES)):
        for target in range(len(_CODES)):
            predictors = np.flatnonzero(
                np.array(present) & (instruments != instruments[target])
            )
            weights = np.zeros(len(_CODES))
            weights[predictors] = np.linalg.solve(
                correlations[np.ix_(predictors, predictors)],
                correlations[predictors, target],
            )
            rows.append(
                {"storet_num": _CODES[target], "present": present, "weights": weights}
            )
    return pa.Table.from_pylist(rows)


def _flag_drift(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Set `has_drifted` where a group's scores trend significantly with calibration age.

    The seasonal effect absorbs part of the drift, so scores in a drifting group are re-centred on
    the fitted score at its minimum calibration age.
    """
    age = _training_value(F.col("age_days"))
    score = F.col("score")
    slope = F.try_divide(F.regr_sxy(score, age), F.regr_sxx(score, age))
    residual_sum_sq = F.greatest(
        F.regr_syy(score, age) - slope * F.regr_sxy(score, age), F.lit(0.0)
    )
    residual_std = F.sqrt(F.try_divide(residual_sum_sq, F.regr_count(score, age) - 2))
    is_significant = (
        F.abs(slope) * F.sqrt(F.regr_sxx(score, age))
        > DRIFT_SIGNIFICANCE * residual_std
    )
    has_trend = is_significant & (F.size(F.collect_set(age)) >= MIN_DRIFT_AGES)
    onset_age = F.when(
        has_trend,
        F.min(age) + F.try_divide(DRIFT_DEVIATIONS * residual_std, F.abs(slope)),
    )
    baseline_score = F.regr_avgy(score, age) - slope * (F.avg(age) - F.min(age))
    trends_df = (
        rows.groupBy(*keys)
        .agg(onset_age, slope, baseline_score)
        .toDF(*keys, "onset", "slope", "fresh")
    )
    has_drifted = F.col("has_drifted") | (
        (age > F.col("onset")) & (score * F.col("slope") > 0)
    )
    return (
        adaptive_lookup(rows, trends_df.dropna(), keys, "sample_num")
        .withColumn("score", score - F.zeroifnull("fresh"))
        .withColumn("has_drifted", has_drifted)
        .select(*rows.columns)
    )


def _with_eligibility_flags(rows: DataFrame) -> DataFrame:
    """Flag readings as in range (`is_possible`), exempt (`is_excused`) or training data (`teaches`)."""
    lower_bound, upper_bound = (
        map_code("storet_num", dict(zip(PHYSICAL_LIMITS, map(float, bounds))))
        for bounds in zip(*PHYSICAL_LIMITS.values())
    )
    is_in_range = F.col("value").between(lower_bound, upper_bound)
    oxygen_ratio = F.col("value") / map_code("storet_num", LOW_OXYGEN_THRESHOLDS)
    oxygenated_df = rows.filter(is_in_range & (oxygen_ratio > 1))
    sample_keys = keys_with_shard(rows, _SAMPLE_KEY)
    oxygenated_df = oxygenated_df.groupBy(*sample_keys).agg(
        F.max(oxygen_ratio).alias("ample")
    )
    is_low_oxygen = (oxygen_ratio <= 1).eqNullSafe(True)
    has_oxygen_mismatch = (
        F.col("ample") > OXYGEN_MISMATCH_THRESHOLD * oxygen_ratio
    ).eqNullSafe(True)
    flag_cols = {
        "is_possible": is_in_range,
        "is_excused": is_in_range & is_low_oxygen & ~has_oxygen_mismatch,
        "teaches": is_in_range & ~is_low_oxygen,
    }
    return (
        null_safe_join(rows, oxygenated_df, sample_keys, "left")
        .withColumns(flag_cols)
        .drop("ample")
    )


def detect_probe_faults(
    readings: DataFrame, sharding: StationSharding = StationSharding()
) -> DataFrame:
    """Add `expected_value`, `score` and `symptom` to materialized `with_crew_calibration` output.

    The score is an absolute robust z-score. The symptom is 'impossible' outside the physical
    limits and 'spike' for an isolated outlier. It is 'drift' when the error grows with calibration
    age, for one calibration or across all of a code's calibrations. A whole visit biased in one
    direction is also 'drift' if the calibration is expired or missing, and 'offset' otherwise. All
    other readings, including naturally low oxygen, have a null symptom. Readings are deduplicated
    for training, but every input row is scored.
    """
    deduped_df = sharding.route(
        lambda rows: _with_eligibility_flags(rows.distinct()), readings
    )
    scored = score_readings(materialize(deduped_df), sharding)
    scored = _flag_drift(scored.withColumn("has_drifted", F.lit(False)), ["storet_num"])
    scored = _flag_drift(scored, ["storet_num", "workbook", "last_cal_date"])
    return sharding.route(_with_verdicts, readings, scored)


def _with_verdicts(readings: DataFrame, scored: DataFrame) -> DataFrame:
    visit_keys = keys_with_shard(scored, _VISIT_KEY)
    reading_keys = keys_with_shard(scored, _READING_KEY)
    signed_score = _training_value(F.col("score"))
    abs_score = F.abs("score")
    is_one_sided = (F.min(signed_score) > SHIFT_SCORE_THRESHOLD) | (
        F.max(signed_score) < -SHIFT_SCORE_THRESHOLD
    )
    is_shifted = is_one_sided & (
        F.count_distinct(_training_value(F.col("sample_num"))) >= SHIFT_SAMPLES
    )
    shifted_visits_df = (
        scored.groupBy(*visit_keys)
        .agg(is_shifted.alias("is_shifted"))
        .filter("is_shifted")
    )
    is_overdue = F.col("status").isin(EXPIRED, MISSING)
    symptom = (
        F.when(~F.col("is_possible"), "impossible")
        .when(F.col("is_excused"), F.lit(None))
        .when(F.col("has_drifted") | (F.col("is_shifted") & is_overdue), DRIFT)
        .when(F.col("is_shifted"), "offset")
        .when(abs_score > FAULT_SCORE_THRESHOLD, "spike")
    )
    score = (
        F.when(~F.col("is_possible"), abs_score + FAULT_SCORE_THRESHOLD)
        .when(
            F.col("is_excused"),
            FAULT_SCORE_THRESHOLD * abs_score / (abs_score + FAULT_SCORE_THRESHOLD),
        )
        .otherwise(abs_score)
    )
    # Floating-point sums depend on row order, so round the results to keep reruns reproducible.
    verdicts_df = null_safe_join(scored, shifted_visits_df, visit_keys, "left").select(
        *reading_keys,
        F.round("expected_value", _DECIMALS).alias("expected_value"),
        F.round(score, _DECIMALS).alias("score"),
        symptom.alias("symptom"),
    )
    return null_safe_join(readings, verdicts_df, reading_keys, "inner")


def probe_fault_model(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return each probe reading with its expected value, score and any fault or drift finding."""
    tables = read_tables(
        spark, data_dir, ["field_results", "cal_log_rows", "sample_crews"]
    )
    readings = get_probe_readings(tables["field_results"], period).filter(
        F.isnotnull("value")
    )
    readings = materialize(readings.select(*_READING_KEY, "instrument", "sample_date"))
    calibrations_df = extract_calibration_dates(tables["cal_log_rows"])
    crews_df = tables["sample_crews"]
    sharding = StationSharding.among(readings)
    readings = with_crew_calibration(
        readings, crews_df, calibrations_df, period, sharding
    )
    has_drifted = F.col("symptom") == DRIFT
    finding = F.when(has_drifted, DRIFT).when(~has_drifted, FAULT).alias("finding")
    return detect_probe_faults(materialize(readings), sharding).select(
        *_READING_KEY,
        "instrument",
        "status",
        "age_days",
        "expected_value",
        "score",
        finding,
    )
