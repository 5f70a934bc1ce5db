"""Limit of quantitation (LOQ) history, and the sensitivity of results to non-detects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoqc.functions.dates import sample_date, sample_year
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.field_results import results_dedup
from limnoqc.sources.tables import read_tables

_METHOD_KEY = ("lab_id", "storet_num", "units")

# Fraction of the LOQ substituted for a non-detect when computing each mean.
_SUBSTITUTION_FACTORS = {"mean_zero": 0.0, "mean_half": 0.5, "mean_full": 1.0}


def find_limit_periods(field_results: DataFrame, qc_results: DataFrame) -> DataFrame:
    """Return the validity periods of each LOQ per lab, analyte and unit.

    The daily LOQ is the most frequently reported value. Results are aggregated by day first, so
    the window partitions used for change detection hold at most one row per day.
    """

    def select_limits(results: DataFrame, sample_id_col: str) -> DataFrame:
        return results.select(
            *_METHOD_KEY, sample_date(sample_id_col).alias("day"), "pquant"
        )

    day_window = Window.partitionBy(*_METHOD_KEY).orderBy("day")
    period_window = Window.partitionBy(*_METHOD_KEY).orderBy("valid_from")
    return (
        select_limits(field_results, "sample_num")
        .union(select_limits(qc_results, "qc_sample"))
        .filter(F.col("pquant") > 0)
        .dropna()
        .groupBy(*_METHOD_KEY, "day", "pquant")
        .agg(F.count("*").alias("uses"))
        .groupBy(*_METHOD_KEY, "day")
        .agg(F.min(F.struct(-F.col("uses"), "pquant")).pquant.alias("loq"))
        .withColumn(
            "is_change", ~F.col("loq").eqNullSafe(F.lag("loq").over(day_window))
        )
        .withColumn("run", F.count_if("is_change").over(day_window))
        .groupBy(*_METHOD_KEY, "run", "loq")
        .agg(F.min("day").alias("valid_from"), F.count("*").alias("day_count"))
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(period_window), 1))
        .select(*_METHOD_KEY, "valid_from", "valid_to", "loq", "day_count")
    )


def summarize_non_detects(results: DataFrame) -> DataFrame:
    """Count non-detects and compute means under three substitutions per analyte, unit and year."""
    is_non_detect = F.isnull("value")
    mean_exprs = [
        F.avg(F.coalesce("value", F.col("pquant") * factor)).alias(name)
        for name, factor in _SUBSTITUTION_FACTORS.items()
    ]
    return (
        results.dropna("all", subset=["value", "pquant"])
        .groupBy("storet_num", "units", sample_year("sample_num").alias("sample_year"))
        .agg(
            F.count("*").alias("result_count"),
            F.count_if(is_non_detect).alias("nondetect_count"),
            *mean_exprs,
            F.max(F.when(is_non_detect, F.col("pquant"))).alias("max_loq"),
        )
    )


def loq_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab's LOQ history per analyte as validity periods."""
    tables = read_tables(spark, data_dir, ["field_results", "qc_results"])
    return find_limit_periods(tables["field_results"], tables["qc_results"])


def nondetect_summary(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Report non-detect counts and the sensitivity of the mean to the substituted value."""
    return summarize_non_detects(results_dedup(spark, data_dir, period))
