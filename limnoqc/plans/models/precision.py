"""Precision profiles and control limits for replicate relative percent difference (RPD)."""

from __future__ import annotations

import itertools
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoqc.codes import FIELD_DUPLICATE, LAB_DUPLICATE
from limnoqc.functions.criteria import LOW_LEVEL_LOQ_MULTIPLIER, is_replicate
from limnoqc.functions.statistics import fit_least_squares
from limnoqc.operators.joins import null_safe_join, union_all
from limnoqc.operators.skew import HotGroups, find_hot_groups
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.screening import chem_criteria
from limnoqc.workspace import materialize, materialize_step

MIN_PROFILE_PAIRS = 10
MIN_CONTROL_PAIRS = 20
CONTROL_LIMIT_SIGMAS = 3

_MIN_LIMIT_PROXIMITY_RANGE = 1e-6
_TOLERANCE = 1e-9
_METHOD_KEY = ("qc_lab_id", "storet_num")


def fit_precision_profiles(scored_df: DataFrame) -> DataFrame:
    """Fit a linear regression of duplicate RPD on quantitation limit proximity, per analyte."""
    loq = F.col("qc_loq")
    qc_value = F.col("qc_value")
    field_value = F.col("field_value")
    is_quantified = (loq > 0) & (qc_value >= loq) & (field_value >= loq)
    fit = fit_least_squares("rpd", "nearness")
    return (
        scored_df.filter(
            F.col("qc_type").isin(FIELD_DUPLICATE, LAB_DUPLICATE) & is_quantified
        )
        .filter(F.isnotnull("storet_num") & (F.col("units_qc") == F.col("units_field")))
        .withColumn("nearness", F.try_divide(2 * loq, qc_value + field_value))
        .groupBy("storet_num")
        .agg(
            F.count("*").alias("pair_count"),
            fit.intercept.alias("base_rpd"),
            fit.slope.alias("low_level_rpd"),
            (fit.intercept + fit.slope / LOW_LEVEL_LOQ_MULTIPLIER).alias(
                "rpd_at_5_loq"
            ),
            fit.rmse.alias("rmse"),
            (F.max("nearness") - F.min("nearness") > _MIN_LIMIT_PROXIMITY_RANGE).alias(
                "is_determined"
            ),
        )
        .filter((F.col("pair_count") >= MIN_PROFILE_PAIRS) & F.col("is_determined"))
        .drop("is_determined")
    )


def derive_control_limits(scored_df: DataFrame) -> DataFrame:
    """Compute an RPD control limit (mean + 3 sigma) per lab and analyte by sigma clipping.

    Values above the limit are dropped and the limit is recomputed until none exceed it, so the
    retained values are always those up to some cutoff. Non-skewed groups use running sums to
    evaluate every possible cutoff in a single pass. Hot groups have too many distinct values for
    that and need one distributed pass per iteration.
    """
    values = materialize(
        scored_df.filter(is_replicate())
        .select(*_METHOD_KEY, "rpd")
        .dropna()
        .groupBy(*_METHOD_KEY, "rpd")
        .agg(F.count("*").alias("copies"))
    )
    hot = find_hot_groups(values, _METHOD_KEY)
    clipped_df = hot.route(
        values,
        _METHOD_KEY,
        _sigma_clip_single_pass,
        partial(_sigma_clip_iteratively, hot=hot),
    )
    return clipped_df.filter(F.col("pair_count") >= MIN_CONTROL_PAIRS).select(
        *_METHOD_KEY,
        "pair_count",
        "kept.kept_count",
        "round_count",
        "kept.mean_rpd",
        "kept.control_limit",
    )


def _moment_aggs() -> list[Column]:
    """Return the aggregate expressions that `_retained_stats` takes as arguments.

    The sums are shifted by the group minimum (`least`) for numerical stability.
    """
    shifted_rpd = F.col("rpd") - F.col("least")
    frequency = F.col("copies")
    return [
        F.max("rpd"),
        F.sum(frequency),
        F.sum(frequency * shifted_rpd),
        F.sum(frequency * shifted_rpd * shifted_rpd),
    ]


def _retained_stats(
    max_rpd: Column, count: Column, shifted_sum: Column, shifted_sum_sq: Column
) -> Column:
    mean = F.col("least") + shifted_sum / count
    variance = F.greatest(
        F.try_divide(shifted_sum_sq - shifted_sum * shifted_sum / count, count - 1),
        F.lit(0.0),
    )
    return F.struct(
        max_rpd.alias("greatest"),
        count.alias("kept_count"),
        mean.alias("mean_rpd"),
        (mean + CONTROL_LIMIT_SIGMAS * F.sqrt(variance)).alias("control_limit"),
    )


def _exceeds_control_limit(value: Column, stats: Column) -> Column:
    return value > stats.control_limit + _TOLERANCE


def _sigma_clip_single_pass(values: DataFrame) -> DataFrame:
    running_window = (
        Window.partitionBy(*_METHOD_KEY)
        .orderBy("rpd")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_state(stats: Column, round_count: Column) -> Column:
        return F.struct(stats.alias("kept"), round_count.alias("round_count"))

    def update_cutoff(acc: Column, candidate: Column) -> Column:
        stats = acc.kept
        is_next_cutoff = _exceeds_control_limit(
            stats.greatest, stats
        ) & ~_exceeds_control_limit(candidate.greatest, stats)
        return F.when(
            is_next_cutoff, build_state(candidate, acc.round_count + 1)
        ).otherwise(acc)

    unclipped_stats = F.col("cut_offs")[0]
    return (
        values.withColumn("least", F.min("rpd").over(running_window))
        .withColumn(
            "kept",
            _retained_stats(
                *(moment.over(running_window) for moment in _moment_aggs())
            ),
        )
        .groupBy(*_METHOD_KEY)
        .agg(F.sort_array(F.collect_list("kept"), asc=False).alias("cut_offs"))
        .withColumn(
            "last",
            F.aggregate(
                "cut_offs", build_state(unclipped_stats, F.lit(0)), update_cutoff
            ),
        )
        .select(*_METHOD_KEY, unclipped_stats.kept_count.alias("pair_count"), "last.*")
    )


def _sigma_clip_iteratively(values: DataFrame, hot: HotGroups) -> DataFrame:
    values = materialize(values)
    groups_df = values.groupBy(*_METHOD_KEY).agg(
        F.sum("copies").alias("pair_count"),
        F.min("rpd").alias("least"),
        F.struct(F.max("rpd").alias("control_limit")).alias("kept"),
    )
    stats = F.col("kept")
    converged_dfs = []
    for step in itertools.count(1):
        groups_df = materialize_step(
            null_safe_join(
                values, hot.broadcast_if_few(groups_df), _METHOD_KEY, "inner"
            )
            .filter(~_exceeds_control_limit(F.col("rpd"), stats))
            .groupBy(*_METHOD_KEY, "pair_count", "least")
            .agg(
                _retained_stats(*_moment_aggs()).alias("kept"),
                F.lit(step - 1).alias("round_count"),
            ),
            step,
        )
        converged_dfs.append(
            groups_df.filter(~_exceeds_control_limit(stats.greatest, stats)).drop(
                "least"
            )
        )
        groups_df = groups_df.filter(_exceeds_control_limit(stats.greatest, stats))
        if groups_df.isEmpty():
            return union_all(converged_dfs)


def precision_profile_fit(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Model how replicate RPD increases as an analyte approaches its quantitation limit."""
    return fit_precision_profiles(chem_criteria(spark, data_dir, period))


def rpd_control_limits(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Compute RPD control limits per lab and analyte from in-control replicates."""
    return derive_control_limits(chem_criteria(spark, data_dir, period))
