"""Measure how sensitive the verdicts are to the details of the screening rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import FAIL
from limnoqc.functions.criteria import (
    ScreeningRules,
    is_within_low_level_tolerance,
    has_verdict,
    is_replicate,
)
from limnoqc.functions.measures import needs_conversion
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.screening import FIRST_CRITERION, Chemistry, apply_criteria

SWEPT_LIMITS = tuple(range(5, 51, 5))


def find_unit_conflicts(pairs: DataFrame) -> DataFrame:
    """Summarize the source unit mismatches in `Pairing.pairs` and their conversion outcomes."""
    is_converted = needs_conversion("units_qc", "units_field") | needs_conversion(
        "units_field", "units_qc"
    )
    outcome = (
        F.when(is_converted, "converted")
        .when(~is_converted, "unconverted")
        .otherwise("value_lost")
    )
    units_qc = F.col("source_units_qc")
    units_field = F.col("source_units_field")
    return (
        pairs.filter(F.col("has_field_result") & ~units_qc.eqNullSafe(units_field))
        .groupBy(
            "storet_num", units_qc.alias("units_qc"), units_field.alias("units_field")
        )
        .agg(
            F.count("*").alias("pair_count"),
            F.count_distinct("loc_id").alias("location_count"),
        )
        .withColumn("outcome", outcome)
    )


def compare_low_level_rules(merged: DataFrame) -> DataFrame:
    """Count failures under each variant of the second (low-level) criterion.

    Only replicates in `Pairing.merged` that exceed the RPD limit and have an LOQ are considered.
    """
    documented_rules = ScreeningRules(either_low=True)
    converted_rules = ScreeningRules(either_low=True, convert_limit=True)
    return (
        apply_criteria(merged)
        .filter(
            is_replicate() & (F.col(FIRST_CRITERION) == FAIL) & F.isnotnull("qc_loq")
        )
        .groupBy("qc_type", "parameter")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_if(has_verdict(FAIL)).alias("coded_fails"),
            F.count_if(~is_within_low_level_tolerance(documented_rules)).alias(
                "written_fails"
            ),
            F.count_if(~is_within_low_level_tolerance(converted_rules)).alias(
                "converted_fails"
            ),
        )
    )


def sweep_rpd_limit(
    scored: DataFrame, limits: Sequence[int] = SWEPT_LIMITS
) -> DataFrame:
    """Count, per parameter and RPD limit, the replicates over the limit and those that would fail.

    All limits are evaluated in a single pass; only the aggregates are exploded to a row per limit.
    """
    rpd = F.col("rpd")
    counts_by_limit = [
        F.struct(
            F.lit(limit).alias("rpd_limit"),
            F.count("*").alias("pair_count"),
            F.count_if(rpd > limit).alias("over_limit"),
            F.count_if((rpd > limit) & ~F.col("is_excused")).alias("fail_count"),
        )
        for limit in limits
    ]
    return (
        scored.filter(is_replicate() & F.isnotnull("parameter") & rpd.isNotNull())
        .withColumn("is_excused", is_within_low_level_tolerance())
        .groupBy("parameter")
        .agg(F.array(*counts_by_limit).alias("by_limit"))
        .select("parameter", F.inline("by_limit"))
    )


def unit_conflicts(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Report whether paired results with mismatched units are converted, lost or compared as is."""
    return find_unit_conflicts(Chemistry.read(spark, data_dir, period).pairing.pairs)


def criteria_as_documented(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Count replicate failures under the implemented, documented and unit-converted rules."""
    return compare_low_level_rules(
        Chemistry.read(spark, data_dir, period).pairing.merged
    )


def rpd_limit_sweep(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Count replicate failures per parameter across a range of RPD limits."""
    return sweep_rpd_limit(Chemistry.read(spark, data_dir, period).scored)
