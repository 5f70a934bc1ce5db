"""Analyze the intervals between a crew's calibrations to find lapses and estimate sensor drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoqc.functions.statistics import fit_least_squares
from limnoqc.functions.text import map_code
from limnoqc.instruments import OXYGEN_PROBE, CALIBRATION_VALID_DAYS
from limnoqc.operators.joins import null_safe_join
from limnoqc.plans.calibration.logs import cal_dates, extract_dated_entries
from limnoqc.sources.tables import read_table

_CALIBRATION_DAY_KEY = ("workbook", "instrument", "cal_date")


def _compute_calibration_intervals(calibrations: DataFrame) -> DataFrame:
    """Compute days since the previous calibration for each distinct date after a log's first."""
    window = Window.partitionBy("workbook", "instrument").orderBy("cal_date")
    return (
        calibrations.select(*_CALIBRATION_DAY_KEY)
        .distinct()
        .withColumn("wait", F.datediff("cal_date", F.lag("cal_date").over(window)))
        .filter(F.isnotnull("wait"))
    )


def find_lapses(calibrations: DataFrame) -> DataFrame:
    """Find coverage gaps between consecutive calibrations for each workbook and instrument.

    The oxygen probe is recalibrated for every trip, so its gaps do not count as lapses.
    """
    lapse_days = F.col("wait") - map_code("instrument", CALIBRATION_VALID_DAYS) - 1
    return (
        _compute_calibration_intervals(
            calibrations.filter(F.col("instrument") != OXYGEN_PROBE)
        )
        .filter(lapse_days > 0)
        .select(
            "workbook",
            "instrument",
            F.date_sub("cal_date", lapse_days).alias("lapse_start"),
            F.date_sub("cal_date", 1).alias("lapse_end"),
            lapse_days.alias("lapse_days"),
        )
    )


def fit_drift(entries: DataFrame) -> DataFrame:
    """Fit a least-squares line of drift against days since the last calibration, per instrument."""
    fit = fit_least_squares("drift", "wait")
    return (
        null_safe_join(
            entries.filter(F.isnotnull("drift")),
            _compute_calibration_intervals(entries),
            _CALIBRATION_DAY_KEY,
            "inner",
        )
        .groupBy("instrument")
        .agg(
            F.count("*").alias("entry_count"),
            fit.intercept.alias("base_drift"),
            fit.slope.alias("drift_per_day"),
            fit.rmse.alias("rmse"),
            (F.min("wait") < F.max("wait")).alias("is_determined"),
        )
        .filter("is_determined")
        .drop("is_determined")
    )


def calibration_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date ranges in each crew's workbook during which a calibration was expired."""
    return find_lapses(cal_dates(spark, data_dir))


def sensor_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drift rate per instrument type, to assess the allowed calibration intervals."""
    return fit_drift(extract_dated_entries(read_table(spark, data_dir, "cal_log_rows")))
