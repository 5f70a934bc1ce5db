"""Rolling fail rates and failure streaks.

Verdicts are aggregated per day before any window function is applied, so window partition size is
bounded by the number of days, even when the data is skewed towards one lab or station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoqc.codes import FAIL
from limnoqc.functions.criteria import VERDICT_COLUMN, has_verdict
from limnoqc.functions.dates import sample_date
from limnoqc.period import ASSESSMENT_CYCLE, LOOK_BACK_DAYS, Period
from limnoqc.plans.chemistry.screening import chem_screened


def _count_daily_verdicts(screened: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        screened.filter(F.isnotnull(VERDICT_COLUMN))
        .groupBy(*keys, sample_date("qc_sample").alias("sample_date"))
        .agg(
            F.count("*").alias("day_total"),
            F.count_if(has_verdict(FAIL)).alias("day_fails"),
        )
    )


def compute_trailing_fail_rates(
    screened: DataFrame, lookback_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Compute the trailing fail ratio per lab, analyte and sampling day.

    The window covers the sampling day and the preceding `lookback_days` days.
    """
    keys = ("qc_lab_id", "storet_num")
    date_window = Window.partitionBy(*keys).orderBy(F.unix_date("sample_date"))

    def trailing_sum(count_col: str) -> Column:
        """Subtract two cumulative sums, as a sliding frame would be re-aggregated for every day."""
        running_total = F.sum(count_col).over(
            date_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        expired_total = F.sum(count_col).over(
            date_window.rangeBetween(Window.unboundedPreceding, -lookback_days - 1)
        )
        return running_total - F.coalesce(expired_total, F.lit(0))

    return (
        _count_daily_verdicts(screened, keys)
        .withColumns(
            {
                "total": trailing_sum("day_total"),
                "fail_count": trailing_sum("day_fails"),
            }
        )
        .withColumn("fail_ratio", F.col("fail_count") / F.col("total"))
        .drop("day_fails")
    )


def find_failure_streaks(screened: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive sampling days on which an analyte failed at a station."""
    keys = ("loc_id", "storet_num")
    date_window = Window.partitionBy(*keys).orderBy("sample_date")
    has_failures = F.col("day_fails") > 0
    # Gaps and islands: all days in a streak have the same number of preceding failure-free days.
    window_cols = {
        "clean_days_before": F.count_if(~has_failures).over(date_window),
        "next_date": F.lead("sample_date").over(date_window),
    }
    return (
        _count_daily_verdicts(screened.dropna(subset=list(keys)), keys)
        .withColumns(window_cols)
        .filter(has_failures)
        .groupBy(*keys, "clean_days_before")
        .agg(
            F.min("sample_date").alias("first_date"),
            F.max("sample_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.sum("day_fails").alias("fail_count"),
            F.max_by("next_date", "sample_date").alias("recovered_on"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("clean_days_before")
    )


def rolling_fail_rate(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Compute the rolling 365-day fail rate per lab, analyte and sampling day."""
    return compute_trailing_fail_rates(chem_screened(spark, data_dir, period))


def fail_streaks(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Find stations where an analyte fails QC on consecutive sampling days."""
    return find_failure_streaks(chem_screened(spark, data_dir, period))
