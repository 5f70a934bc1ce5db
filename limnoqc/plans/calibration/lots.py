"""Trace each lot of calibration standard to its calibrations and the readings that depend on them.

A workbook lists its lots with their strength and expiry date. A log row records only the strength
of the standard used, so it is attributed to every lot of that strength in its workbook.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoqc.functions.dates import parse_date_prefix
from limnoqc.functions.text import parse_number
from limnoqc.instruments import LOTS_SHEET
from limnoqc.operators.joins import null_safe_join
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.calibration.crews import (
    LOG_KEY,
    count_daily_readings_by_calibration,
    uses_by_workbook,
)
from limnoqc.plans.calibration.logs import (
    extract_standards_cells,
    extract_standards_used,
)
from limnoqc.plans.calibration.tracking import get_probe_readings
from limnoqc.sources.tables import read_tables
from limnoqc.workspace import materialize

_STANDARD_KEY = ("workbook", "strength")


def parse_standard_lots(log_rows: DataFrame) -> DataFrame:
    """Parse non-empty lot sheet rows, using the first non-null cell for duplicate headers."""

    def get_cell_by_header(header: str) -> Column:
        return F.min_by("cell", F.when(F.col("heading") == header, F.col("cell_no")))

    cells = extract_standards_cells(log_rows.filter(F.col("sheet") == LOTS_SHEET))
    return cells.groupBy("workbook", "row_no").agg(
        get_cell_by_header("Solution").alias("solution"),
        get_cell_by_header("Lot").alias("lot"),
        parse_number(get_cell_by_header("Strength")).alias("strength"),
        parse_date_prefix(get_cell_by_header("Expires")).alias("expires"),
    )


def count_standard_usage(
    log_rows: DataFrame, readings: DataFrame, crews: DataFrame, period: Period
) -> DataFrame:
    """Count `calibrations` and dependent `readings` per workbook, `strength` and `cal_date`.

    In each of its crew's workbooks, a reading is attributed to all of its instrument's log rows
    from the latest calibration date, whether or not those rows record a standard.
    """
    entries = extract_standards_used(log_rows)
    daily_counts = count_daily_readings_by_calibration(
        uses_by_workbook(readings, crews, period), entries
    )
    by_calibration = daily_counts.groupBy(
        *LOG_KEY, F.col("last_cal_date").alias("cal_date")
    )
    return (
        entries.withColumn("strength", F.explode("strengths"))
        .groupBy(*LOG_KEY, "cal_date", "strength")
        .count()
        .join(
            by_calibration.agg(F.sum("readings").alias("readings")),
            [*LOG_KEY, "cal_date"],
            "left",
        )
        .groupBy(*_STANDARD_KEY, "cal_date")
        .agg(F.sum("count").alias("calibrations"), F.sum("readings").alias("readings"))
    )


def trace_lots(lots: DataFrame, usage: DataFrame) -> DataFrame:
    """Add total and post-expiry counts of calibrations and readings to materialized lots.

    Usage and expiry dates are unioned into one timeline per standard, bounded by the number of
    calendar days. This avoids a many-to-many join between a workbook's lots and calibrations.
    """
    expiries = lots.select(
        *_STANDARD_KEY, F.col("expires").alias("cal_date")
    ).distinct()
    timeline = usage.unionByName(expiries, allowMissingColumns=True)
    # Sort by date descending, with expiry rows first so same-day calibrations aren't post-expiry.
    desc_window = Window.partitionBy(*_STANDARD_KEY).orderBy(
        F.desc("cal_date"), "calibrations"
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_expiry = F.isnotnull("cal_date")
    counts = {
        "calibration_count": F.sum("calibrations").over(full_window),
        "expired_count": F.when(has_expiry, F.sum("calibrations").over(running_window)),
        "reading_count": F.sum("readings").over(full_window),
        "affected_count": F.when(has_expiry, F.sum("readings").over(running_window)),
    }
    expiry_counts = timeline.withColumns(counts).filter(F.isnull("calibrations"))
    expiry_counts = expiry_counts.select(
        *_STANDARD_KEY, F.col("cal_date").alias("expires"), *counts
    )
    return null_safe_join(
        lots,
        expiry_counts.fillna(0, list(counts)),
        [*_STANDARD_KEY, "expires"],
        "inner",
    )


def standard_lot_trace(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Count the calibrations and probe readings per standard lot, in total and after expiry."""
    tables = read_tables(
        spark, data_dir, ["cal_log_rows", "field_results", "sample_crews"]
    )
    log_rows = tables["cal_log_rows"]
    readings = get_probe_readings(tables["field_results"], period)
    usage = count_standard_usage(log_rows, readings, tables["sample_crews"], period)
    return trace_lots(materialize(parse_standard_lots(log_rows)), usage)
