"""Match sampling days to the latest calibration of every instrument used on them.

Readings and calibrations are both aggregated to instrument-days before they are joined. Later steps
therefore scale with the number of days, not with the number of readings or workbooks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import PROBE_LAB
from limnoqc.functions.dates import sample_date
from limnoqc.functions.text import concat_distinct, map_code, trim_white_space
from limnoqc.instruments import (
    INSTRUMENT_NAMES,
    INSTRUMENT_BY_CODE,
    INSTRUMENTS,
    OXYGEN_PROBE,
    CALIBRATION_VALID_DAYS,
)
from limnoqc.operators.as_of import with_nearest_dates
from limnoqc.operators.joins import null_safe_join, union_all
from limnoqc.operators.skew import NO_HOT_GROUPS, HotGroups
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.calibration.logs import extract_calibration_dates
from limnoqc.plans.chemistry.field_results import (
    SAMPLE_KEY,
    deduplicate,
    has_hot_samples,
    hot_results,
)
from limnoqc.session import run_concurrently
from limnoqc.sources.datasets import write_dataset
from limnoqc.sources.tables import read_tables
from limnoqc.workspace import materialize, new_scratch_path

VALID = "valid"
EXPIRED = "expired"
MISSING = "missing"
NOT_COLLECTED = "not_collected"

INSTRUMENT_DAY_KEY = ("sample_date", "instrument")

# Broadcast calendars of up to 100 years (seven rows per day); longer ones use a shuffle join.
_MAX_BROADCAST_DAYS = 36_525


def get_probe_readings(
    field_results: DataFrame, period: Period, hot: HotGroups | None = None
) -> DataFrame:
    """Return the period's deduplicated probe readings, with sample date and instrument.

    The lab filter runs after deduplication because `lab_id` can differ between duplicates.

    Args:
        hot: Precomputed hot result keys, if available.
    """
    instrument_results = field_results.filter(
        F.col("storet_num").isin(*INSTRUMENT_BY_CODE)
    )
    if hot is None and has_hot_samples(field_results, period):
        hot = hot_results(field_results, period)
    elif hot is None:
        instrument_results = instrument_results.repartition(*SAMPLE_KEY)
        hot = NO_HOT_GROUPS
    return (
        deduplicate(instrument_results, period, hot=hot)
        .filter(F.col("lab_id") == PROBE_LAB)
        .withColumn("sample_date", sample_date("sample_num"))
        .withColumn("instrument", map_code("storet_num", INSTRUMENT_BY_CODE))
    )


def calibration_status_expr() -> Column:
    """Classify `last_cal_date` as valid, expired or missing as of the sample date."""
    is_valid = F.datediff("sample_date", "last_cal_date") <= map_code(
        "instrument", CALIBRATION_VALID_DAYS
    )
    return F.when(is_valid, VALID).when(~is_valid, EXPIRED).otherwise(MISSING)


def with_calibrations(instrument_days: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Add the previous and next calibration dates and the status to each instrument-day."""
    return with_nearest_dates(
        instrument_days,
        calibrations,
        ["instrument"],
        day="sample_date",
        event_day="cal_date",
        previous="last_cal_date",
        following="following_cal_date",
    ).withColumn("status", calibration_status_expr())


def with_daily_calibrations(
    readings: DataFrame, calibrations: DataFrame, period: Period
) -> DataFrame:
    """Apply `with_calibrations` through a calendar lookup to avoid shuffling the readings."""
    instrument_days = readings.sparkSession.range(period.day_count).select(
        F.date_add(F.lit(period.start), F.col("id").cast("int")).alias("sample_date"),
        F.explode(F.lit(list(INSTRUMENT_NAMES))).alias("instrument"),
    )
    calendar = with_calibrations(instrument_days, calibrations)
    if period.day_count <= _MAX_BROADCAST_DAYS:
        calendar = F.broadcast(calendar)
    return null_safe_join(readings, calendar, INSTRUMENT_DAY_KEY, "inner")


def _get_daily_analytes(readings: DataFrame, analytes: DataFrame) -> DataFrame:
    analyte_names = analytes.select(
        "storet_num", trim_white_space("anl_short").alias("parameter")
    )
    daily_codes = readings.select(*INSTRUMENT_DAY_KEY, "storet_num").distinct()
    return daily_codes.join(analyte_names, "storet_num", "left")


def _collected_analyte_aggs() -> list[Column]:
    return [
        concat_distinct("parameter").alias("collected_parameters"),
        concat_distinct("storet_num").alias("storet_collected"),
    ]


def summarize_sampling_days(readings: DataFrame, analytes: DataFrame) -> DataFrame:
    """Return one row per day with probe readings, listing the parameters and codes collected."""
    by_day = _get_daily_analytes(readings, analytes).groupBy("sample_date")
    return by_day.agg(*_collected_analyte_aggs())


def build_tracking_sheet(
    readings: DataFrame, analytes: DataFrame, calibrations: DataFrame
) -> DataFrame:
    """Return each sampling day with the valid calibration date, if any, of each instrument used.

    Days with only oxygen readings are flagged as lake profiles.
    """
    valid_date = F.when(F.col("status") == VALID, F.col("last_cal_date"))
    date_aggs = [
        F.max(F.when(F.col("instrument") == inst.name, valid_date)).alias(
            inst.date_column
        )
        for inst in INSTRUMENTS
    ]
    only_oxygen = F.bool_and(F.col("instrument") == OXYGEN_PROBE)
    return (
        with_calibrations(_get_daily_analytes(readings, analytes), calibrations)
        .groupBy("sample_date")
        .agg(
            *_collected_analyte_aggs(), *date_aggs, only_oxygen.alias("is_lake_profile")
        )
    )


def split_off_lake_profiles(sheet: DataFrame) -> dict[str, DataFrame]:
    """Split the sheet into `calibration_sheet` and `lake_profiles` (omitted from the report)."""
    is_profile = F.col("is_lake_profile")
    return {
        "calibration_sheet": sheet.filter(~is_profile),
        "lake_profiles": sheet.filter(is_profile),
    }


def write_tracking_sheets(sheet: DataFrame, output_dir: str) -> DataFrame:
    """Write lake-profile days and other days separately, sorted by date, and return their union."""
    jobs = [
        partial(write_dataset, df, f"{output_dir}/{name}", order_by=["sample_date"])
        for name, df in split_off_lake_profiles(materialize(sheet)).items()
    ]
    return union_all(run_concurrently(sheet.sparkSession, jobs)).orderBy("sample_date")


def build_instrument_status(readings: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Return the last calibration, age and status of all seven instruments per sampling day."""
    instrument_days = (
        readings.select(*INSTRUMENT_DAY_KEY)
        .distinct()
        .groupBy("sample_date")
        .agg(F.collect_set("instrument").alias("used"))
        .withColumn("instrument", F.explode(F.lit(list(INSTRUMENT_NAMES))))
    )
    is_used = F.array_contains("used", F.col("instrument"))
    last_date = F.when(is_used, F.col("last_cal_date"))
    return with_calibrations(instrument_days, calibrations).select(
        *INSTRUMENT_DAY_KEY,
        last_date.alias("last_cal_date"),
        F.datediff("sample_date", last_date).alias("age_days"),
        F.when(is_used, F.col("status")).otherwise(NOT_COLLECTED).alias("status"),
    )


def find_procedure_deviations(
    readings: DataFrame, calibrations: DataFrame, period: Period
) -> DataFrame:
    """Return readings with no valid calibration, plus the previous and next calibration dates."""
    return (
        with_daily_calibrations(readings, calibrations, period)
        .filter(F.col("status") != VALID)
        .select(
            "loc_id",
            "sample_num",
            "storet_num",
            "value",
            *INSTRUMENT_DAY_KEY,
            "last_cal_date",
            "following_cal_date",
        )
    )


def trip_days(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return the period's field sampling days and the calibrated parameters collected on each."""
    tables = read_tables(spark, data_dir, ["field_results", "analytes"])
    readings = get_probe_readings(tables["field_results"], period)
    return summarize_sampling_days(readings, tables["analytes"]).orderBy("sample_date")


def calibration_sheet(
    spark: SparkSession,
    data_dir: str,
    period: Period = ASSESSMENT_CYCLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the sheets that match each sampling day to its instruments' valid calibrations."""
    tables = read_tables(spark, data_dir, ["field_results", "analytes", "cal_log_rows"])
    readings = get_probe_readings(tables["field_results"], period)
    sheet = build_tracking_sheet(
        readings, tables["analytes"], extract_calibration_dates(tables["cal_log_rows"])
    )
    return write_tracking_sheets(
        sheet, output_dir or new_scratch_path(spark, "calibration_tracking")
    )


def calibration_status(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Classify each sampling day and instrument as valid, expired, missing or not collected."""
    tables = read_tables(spark, data_dir, ["field_results", "cal_log_rows"])
    readings = get_probe_readings(tables["field_results"], period)
    return build_instrument_status(
        readings, extract_calibration_dates(tables["cal_log_rows"])
    )


def uncalibrated_readings(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return all probe readings taken without a valid calibration (procedure deviations)."""
    tables = read_tables(spark, data_dir, ["field_results", "cal_log_rows"])
    readings = get_probe_readings(tables["field_results"], period)
    return find_procedure_deviations(
        readings, extract_calibration_dates(tables["cal_log_rows"]), period
    )
