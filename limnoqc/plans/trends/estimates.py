"""Approximate archive-wide quantiles and distinct counts using bounded-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.dates import sample_date, sample_year
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.sheets import RPD_SHEETS, sheet_rows
from limnoqc.sources.tables import read_table

# The quantile rank error is at most 0.05% of a group's row count.
_QUANTILE_ACCURACY = 2000

# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _approx_quantiles(value_col: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one column per named quantile, all estimated from a single sketch."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_rpd_quantiles(sheets: DataFrame) -> DataFrame:
    """Estimate the median and upper RPD quantiles per sheet and parameter, and per sheet."""
    quantiles = {"rpd_p50": 0.5, "rpd_p90": 0.9, "rpd_p99": 0.99}
    return (
        sheets.filter(F.col("sheet").isin(*RPD_SHEETS))
        .dropna(subset=["rpd", "parameter"])
        .groupingSets([["sheet", "parameter"], ["sheet"]], "sheet", "parameter")
        .agg(F.count("*").alias("pair_count"), *_approx_quantiles("rpd", quantiles))
    )


def estimate_monthly_ranges(field_results: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per analyte, unit and calendar month."""
    quantiles = {"low_value": 0.01, "mid_value": 0.5, "high_value": 0.99}
    month = F.month(sample_date("sample_num")).alias("month_no")
    return (
        field_results.select("storet_num", "units", month, "value")
        .dropna()
        .groupBy("storet_num", "units", "month_no")
        .agg(F.count("*").alias("result_count"), *_approx_quantiles("value", quantiles))
    )


def estimate_sampling_activity(field_results: DataFrame) -> DataFrame:
    """Count results and estimate distinct samples and stations per analyte and year, with totals.

    Subtotals and the grand total merge the finest-grain sketches, so the input is scanned once.
    """
    key_hashes = {
        "sample_count": F.xxhash64("loc_id", "sample_num"),
        "location_count": F.xxhash64("loc_id"),
    }
    sketches = [
        F.hll_sketch_agg(key, _HLL_LG_CONFIG_K).alias(name)
        for name, key in key_hashes.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in key_hashes
    ]
    return (
        field_results.withColumn("sample_year", sample_year("sample_num"))
        .dropna(subset=["loc_id", "storet_num", "sample_year"])
        .groupBy("storet_num", "sample_year")
        .agg(F.count("*").alias("results"), *sketches)
        .cube("storet_num", "sample_year")
        .agg(F.sum("results").alias("result_count"), *estimates)
    )


def approx_rpd_quantiles(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Estimate RPD quantiles per sheet and parameter, for when exact medians are too expensive."""
    return estimate_rpd_quantiles(sheet_rows(spark, data_dir, period))


def approx_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each analyte's typical range by calendar month, as thresholds for new results."""
    return estimate_monthly_ranges(read_table(spark, data_dir, "field_results"))


def approx_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sample and station counts per analyte and year, with totals."""
    return estimate_sampling_activity(read_table(spark, data_dir, "field_results"))
