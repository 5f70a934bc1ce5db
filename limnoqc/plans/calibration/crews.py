"""Match each probe reading to the applicable calibration in its crew's workbooks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoqc.operators.as_of import with_previous_date
from limnoqc.operators.lookups import salted_join
from limnoqc.operators.stations import StationSharding, keys_with_shard
from limnoqc.period import Period
from limnoqc.plans.calibration.tracking import calibration_status_expr
from limnoqc.workspace import materialize

NO_CREW = "no_crew"

# Keys that identify an instrument's use for a sample and an instrument's log in a workbook.
PROBE_USE_KEY = ("loc_id", "sample_num", "instrument")
LOG_KEY = ("workbook", "instrument")


def uses_by_workbook(
    readings: DataFrame, crews: DataFrame, period: Period
) -> DataFrame:
    """Count `readings` per `PROBE_USE_KEY`, with one row per distinct workbook of the sample."""
    usage = readings.groupBy(*keys_with_shard(readings, PROBE_USE_KEY), "sample_date")
    usage = usage.agg(F.count("*").alias("readings"))
    workbooks = crews.filter(period.spans("sample_num")).dropna().distinct()
    return usage.join(workbooks, keys_with_shard(usage, ["loc_id", "sample_num"]))


def count_daily_readings_by_calibration(
    usage: DataFrame, calibrations: DataFrame
) -> DataFrame:
    """Sum `readings` per `LOG_KEY` and day, and add the as-of `last_cal_date` regardless of age."""
    daily_counts = usage.groupBy(*LOG_KEY, "sample_date").agg(
        F.sum("readings").alias("readings")
    )
    return with_previous_date(
        daily_counts,
        calibrations,
        LOG_KEY,
        day="sample_date",
        event_day="cal_date",
        previous="last_cal_date",
    )


def with_crew_calibration(
    readings: DataFrame,
    crews: DataFrame,
    calibrations: DataFrame,
    period: Period,
    sharding: StationSharding = StationSharding(),
) -> DataFrame:
    """Join materialized readings to their workbooks' latest calibration as of the sample date.

    Adds `workbook`, `last_cal_date`, `age_days` and `status`. The status is 'no_crew' for readings
    without a workbook.
    """
    usage = materialize(
        sharding.route(partial(uses_by_workbook, period=period), readings, crews)
    )
    last_cal_dates = count_daily_readings_by_calibration(usage, calibrations).drop(
        "readings"
    )
    candidates = salted_join(
        usage, last_cal_dates, [*LOG_KEY, "sample_date"], "loc_id", "inner"
    )
    candidates = materialize(
        candidates.select(*PROBE_USE_KEY, "last_cal_date", "workbook")
    )

    def join_latest_calibration(
        readings: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        keys = keys_with_shard(readings, PROBE_USE_KEY)
        latest = F.max(F.struct("last_cal_date", "workbook")).alias("latest")
        return readings.join(
            candidates.groupBy(*keys).agg(latest).select(*keys, "latest.*"),
            keys,
            "left",
        )

    status = F.when(F.isnull("workbook"), NO_CREW).otherwise(calibration_status_expr())
    status_cols = {
        "age_days": F.datediff("sample_date", "last_cal_date"),
        "status": status,
    }
    return sharding.route(join_latest_calibration, readings, candidates).withColumns(
        status_cols
    )
