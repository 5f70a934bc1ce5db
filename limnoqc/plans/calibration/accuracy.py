"""Compare each post-calibration reading with the standard the probe was calibrated against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoqc.functions.text import parse_number
from limnoqc.instruments import (
    INSTRUMENTS,
    LOGGED_STANDARDS,
    PIGMENT_STANDARDS_SHEET,
    TURBIDITY_STANDARD,
)
from limnoqc.operators.joins import union_all
from limnoqc.plans.calibration.logs import parse_instrument_log
from limnoqc.sources.tables import read_table
from limnoqc.workspace import materialize

# Pigment standards depend on temperature. Maps each reading to its column in the workbook's lookup
# table and the log column that holds the temperature.
_TABULATED_STANDARDS = {
    "chl_rfu_calibrated": ("Chl RFU", "chl_temp"),
    "chl_ugl_calibrated": ("Chl ug/L", "chl_temp"),
    "pc_rfu_calibrated": ("PC RFU", "pc_rfu_temp"),
}
_TEMPERATURE_HEADER = "Temp °C"
_MMHG_PER_PERCENT_SATURATION = 7.6

_CURVE_KEY = ["workbook", "reading_name"]


def build_standard_curves(log_rows: DataFrame) -> DataFrame:
    """Compute the mean pigment `standard` per workbook, `reading_name` and `temperature`."""

    def parse_numeric_column(header: str) -> Column:
        index = F.array_position("headings", header).cast("int") - 1
        return parse_number(F.get("cells", index))

    sheet_rows = log_rows.filter(F.col("sheet") == PIGMENT_STANDARDS_SHEET)
    headers = sheet_rows.filter(F.col("row_no") == 1).select(
        "workbook", F.col("cells").alias("headings")
    )
    columns = [
        parse_numeric_column(header).alias(name)
        for name, (header, _) in _TABULATED_STANDARDS.items()
    ]
    return (
        sheet_rows.filter(F.col("row_no") > 1)
        .join(headers, "workbook")
        .select(
            "workbook",
            parse_numeric_column(_TEMPERATURE_HEADER).alias("temperature"),
            *columns,
        )
        .unpivot(["workbook", "temperature"], None, "reading_name", "standard")
        .dropna()
        .groupBy(*_CURVE_KEY, "temperature")
        .agg(F.avg("standard").alias("standard"))
    )


def _interpolate_curves(readings: DataFrame, curves: DataFrame) -> DataFrame:
    """Linearly interpolate the curves at each distinct reading temperature; null if out of range."""
    points = (
        curves.unionByName(
            readings.select(*_CURVE_KEY, "temperature").dropna(),
            allowMissingColumns=True,
        )
        .groupBy(*_CURVE_KEY, "temperature")
        .agg(F.max("standard").alias("standard"))
    )
    known_point = F.when(F.isnotnull("standard"), F.struct("temperature", "standard"))
    window = Window.partitionBy(*_CURVE_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lower, upper = (
        F.last(known_point, ignorenulls=True).over(
            window.orderBy(sort_order("temperature"))
        )
        for sort_order in (F.asc, F.desc)
    )
    slope = F.try_divide(
        upper.standard - lower.standard, upper.temperature - lower.temperature
    )
    interpolated = lower.standard + slope * (F.col("temperature") - lower.temperature)
    return points.withColumn("standard", F.coalesce("standard", interpolated))


def check_calibrations(log_rows: DataFrame) -> DataFrame:
    """Return each logged post-calibration reading with its `target` and percent `recovery`."""
    null_double = F.lit(None).cast("double")
    saturation = F.col("barom_pressure_mmhg") / _MMHG_PER_PERCENT_SATURATION
    target_and_temperature = {
        **{
            name: (F.col(column), null_double)
            for name, column in LOGGED_STANDARDS.items()
        },
        **{
            name: (null_double, F.col(column))
            for name, (_, column) in _TABULATED_STANDARDS.items()
        },
        "turb_124_calibrated": (F.lit(TURBIDITY_STANDARD), null_double),
        "calibrated_do_pct": (saturation, null_double),
    }

    def explode_readings(reading_names: tuple[str, ...]) -> Column:
        structs = [
            F.struct(
                F.lit(name).alias("reading_name"),
                F.col(name).alias("reading"),
                target.alias("target"),
                temperature.alias("temperature"),
            )
            for name, (target, temperature) in target_and_temperature.items()
            if name in reading_names
        ]
        return F.inline(F.array(*structs))

    row_key = ["workbook", "instrument", "row_no"]
    readings = union_all(
        parse_instrument_log(log_rows, instrument)
        .withColumn("instrument", F.lit(instrument.name))
        .select(*row_key, "cal_date", explode_readings(instrument.readings))
        for instrument in INSTRUMENTS
    )
    readings = materialize(readings.filter(F.isnotnull("reading")))
    standards = _interpolate_curves(readings, build_standard_curves(log_rows))
    pigment_readings = readings.filter(F.isnotnull("temperature")).drop("target")
    pigment_readings = pigment_readings.join(
        standards, [*_CURVE_KEY, "temperature"], "left"
    )
    return (
        readings.filter(F.isnull("temperature"))
        .unionByName(pigment_readings.withColumnRenamed("standard", "target"))
        .select(*row_key, "reading_name", "cal_date", "reading", "target")
        .withColumn("recovery", F.try_divide(100 * F.col("reading"), "target"))
    )


def calibration_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each calibration's accuracy, taking pigment standards from its workbook's table."""
    return check_calibrations(read_table(spark, data_dir, "cal_log_rows"))
