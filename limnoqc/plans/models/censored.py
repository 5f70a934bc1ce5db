"""Estimate typical concentrations from left-censored data (non-detects below a reporting limit).

The lognormal log-likelihood is concave in `scale` = 1 / sigma and `shift` = mu / sigma (Olsen,
"Note on the uniqueness of the maximum likelihood estimator for the Tobit model", 1978), and is
maximised by Newton's method for all series at once. Each series' detects are summarised by their
count, mean and variance, and its non-detects by one row per distinct limit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.statistics import inverse_mills_ratio
from limnoqc.operators.group_values import with_group_aggregates
from limnoqc.operators.joins import null_safe_join, union_all
from limnoqc.operators.skew import HotGroups, find_hot_groups
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.field_results import SERIES_KEY, deduplicate
from limnoqc.sources.tables import read_table
from limnoqc.workspace import materialize, materialize_step

_log = logging.getLogger(__name__)

MIN_DISTINCT_DETECTS = 5

# Newton's method converges quadratically, so after a step this small the next is rounding noise.
_STEP_TOLERANCE = 1e-7

# Windows over the same series share a shuffle, so without hot series a pass runs several steps.
_STEPS_PER_SHUFFLE = 4


def fit_lognormal(results: DataFrame, max_passes: int = 100) -> DataFrame:
    """Fit a maximum-likelihood lognormal to each series with enough detects and a non-detect.

    A series whose fit doesn't converge within `max_passes` over the data is returned with null
    estimates, and a warning is logged.
    """
    estimates = materialize(_initialize_estimates(results))
    hot = find_hot_groups(estimates, SERIES_KEY)
    finished = []
    for pass_number in range(1, max_passes + 1):
        for _ in range(1 if hot else _STEPS_PER_SHUFFLE):
            estimates = _newton_step(estimates, hot)
        estimates = materialize_step(estimates, pass_number)
        is_converged = F.col("step_size") < _STEP_TOLERANCE
        finished.append(estimates.filter(is_converged))
        estimates = estimates.filter(~is_converged.eqNullSafe(True))
        if estimates.isEmpty():
            break
    else:
        _log.warning(
            "the lognormal fit of some series did not converge; their estimates are null"
        )
        finished.append(estimates.withColumn("scale", F.lit(None).cast("double")))
    return (
        union_all(finished)
        .select(
            *SERIES_KEY,
            "detect_count",
            "nondetect_count",
            F.exp(F.col("centre") + F.col("shift") / F.col("scale")).alias(
                "geometric_mean"
            ),
            (1 / F.col("scale")).alias("log_sd"),
        )
        .distinct()
    )


def _initialize_estimates(results: DataFrame) -> DataFrame:
    """Return the initial estimates, with one row per series and limit.

    Log values are centred on `centre`, the mean log value of the series' detects.
    """
    is_detect = F.isnotnull("value").alias("is_detect")
    value_counts = materialize(
        results.select(
            *SERIES_KEY, is_detect, F.coalesce("value", "pquant").alias("amount")
        )
        .filter(F.col("amount") > 0)
        .dropna()
        .groupBy(*SERIES_KEY, "is_detect", "amount")
        .agg(F.count("*").alias("copies"))
    )
    log_amount = F.log("amount")
    weight = F.col("copies")
    detect_weight = F.when(F.col("is_detect"), weight)
    series_stats = (
        value_counts.groupBy(*SERIES_KEY)
        .agg(
            F.count(detect_weight).alias("distinct_detects"),
            F.sum(detect_weight).alias("detect_count"),
            (F.sum(weight) - F.sum(detect_weight)).alias("nondetect_count"),
            (F.sum(detect_weight * log_amount) / F.sum(detect_weight)).alias("centre"),
        )
        .filter(
            (F.col("distinct_detects") >= MIN_DISTINCT_DETECTS)
            & (F.col("nondetect_count") > 0)
        )
    )
    centred = null_safe_join(
        value_counts, series_stats, SERIES_KEY, "inner"
    ).withColumn("level", log_amount - F.col("centre"))
    squared_deviation = F.col("level") * F.col("level")
    initial_params = centred.groupBy(*SERIES_KEY).agg(
        F.sum(detect_weight * squared_deviation).alias("detect_squares"),
        F.sqrt(F.sum(weight) / F.sum(weight * squared_deviation)).alias("scale"),
        F.lit(0.0).alias("shift"),
    )
    limits = centred.filter(~F.col("is_detect")).drop(
        "is_detect", "amount", "distinct_detects"
    )
    return null_safe_join(limits, initial_params, SERIES_KEY, "inner")


def _newton_step(estimates: DataFrame, hot: HotGroups) -> DataFrame:
    scale = F.col("scale")
    shift = F.col("shift")
    level = F.col("level")
    detect_count = F.col("detect_count")
    sum_squares = F.col("detect_squares")

    # A non-detect adds log Phi(z) to the log-likelihood. `gradient` is its first derivative in z
    # and `curvature` its negated second derivative, both weighted by the number of non-detects.
    z = scale * level - shift
    gradient = F.col("copies") * F.col("mills")
    curvature = gradient * (z + F.col("mills"))
    aggregates = {
        "pull": F.sum(gradient),
        "pull_level": F.sum(gradient * level),
        "bend": F.sum(curvature),
        "bend_level": F.sum(curvature * level),
        "bend_square": F.sum(curvature * level * level),
    }
    aggregated = with_group_aggregates(
        estimates.withColumn("mills", inverse_mills_ratio(z)),
        SERIES_KEY,
        aggregates,
        hot,
    )

    grad_scale = detect_count / scale - scale * sum_squares + F.col("pull_level")
    grad_shift = -detect_count * shift - F.col("pull")
    curvature_scale = (
        detect_count / (scale * scale) + sum_squares + F.col("bend_square")
    )
    curvature_shift = detect_count + F.col("bend")
    mixed_partial = F.col("bend_level")
    determinant = curvature_scale * curvature_shift - mixed_partial * mixed_partial
    steps = {
        "scale_step": (curvature_shift * grad_scale + mixed_partial * grad_shift)
        / determinant,
        "shift_step": (mixed_partial * grad_scale + curvature_scale * grad_shift)
        / determinant,
    }

    # Damp any step that would more than halve the scale, which must stay positive.
    scale_step, shift_step = map(F.col, steps)
    damping = F.greatest(F.lit(1.0), -2 * scale_step / scale)
    updates = {
        "scale": scale + scale_step / damping,
        "shift": shift + shift_step / damping,
        "step_size": F.abs(scale_step / scale) + F.abs(shift_step),
    }
    return (
        aggregated.withColumns(steps)
        .withColumns(updates)
        .drop("mills", *aggregates, *steps)
    )


def nondetect_lognormal_fit(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Estimate each station's typical concentrations, treating non-detects as left-censored."""
    field_results = read_table(spark, data_dir, "field_results")
    return fit_lognormal(
        deduplicate(field_results, period, together=["loc_id", "storet_num"])
    )
