"""Parse the raw rows of the calibration workbooks into typed logs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.dates import parse_date_prefix
from limnoqc.functions.text import parse_number, map_code
from limnoqc.instruments import (
    HEADER_ROWS,
    INSTRUMENT_NAMES,
    INSTRUMENTS,
    LOGGED_STANDARDS,
    STANDARDS_SHEETS,
    TURBIDITY_PROBE,
    TURBIDITY_STANDARD,
    Instrument,
)
from limnoqc.operators.joins import null_safe_join, union_all
from limnoqc.sources.datasets import write_datasets
from limnoqc.sources.tables import read_table
from limnoqc.workspace import new_scratch_path

_log = logging.getLogger(__name__)

# Zero-based indices of the leading cells in each log row.
_ANALYST, _DATE, _TIME, _DUE_DATE = range(4)


def _get_cell(index: int) -> Column:
    return F.get("cells", index)


def _entries(log_rows: DataFrame, *sheets: str) -> DataFrame:
    return log_rows.filter(
        F.col("sheet").isin(*sheets) & (F.col("row_no") > HEADER_ROWS)
    )


def parse_instrument_log(log_rows: DataFrame, instrument: Instrument) -> DataFrame:
    """Parse the non-empty rows of an instrument's sheets into one typed column per cell.

    Cells that are missing or cannot be parsed as the expected type become null.
    """
    columns = {
        "analyst": _get_cell(_ANALYST),
        "cal_date": parse_date_prefix(_get_cell(_DATE)),
        "cal_time": _get_cell(_TIME),
    }
    if instrument.has_due_date:
        columns["next_cal_date"] = parse_date_prefix(_get_cell(_DUE_DATE))
    for name in instrument.readings:
        columns[name] = parse_number(_get_cell(_get_reading_index(instrument, name)))
    return (
        _entries(log_rows, instrument.name)
        .filter(F.exists("cells", lambda cell: cell.isNotNull()))
        .withColumns(columns)
        .select("workbook", "row_no", *columns)
    )


def _get_reading_index(instrument: Instrument, reading_name: str) -> int:
    first_reading_index = _DUE_DATE + 1 if instrument.has_due_date else _DUE_DATE
    return first_reading_index + instrument.readings.index(reading_name)


def unpivot_readings(log_df: DataFrame, instrument: Instrument) -> DataFrame:
    """Unpivot an instrument's typed log into the long format shared by all instruments."""
    if not instrument.has_due_date:
        log_df = log_df.withColumn("next_cal_date", F.lit(None).cast("date"))
    row_key = ["workbook", "instrument", "row_no"]
    metadata_cols = ["analyst", "cal_date", "cal_time", "next_cal_date"]
    return (
        log_df.withColumn("instrument", F.lit(instrument.name))
        .unpivot(
            [*row_key, *metadata_cols],
            list(instrument.readings),
            "reading_name",
            "reading",
        )
        .select(*row_key, "reading_name", *metadata_cols, "reading")
    )


def missing_sheets(log_rows: DataFrame) -> DataFrame:
    """Return the (workbook, instrument) pairs for which the instrument's sheet is missing."""
    instrument_sheet = F.when(F.col("sheet").isin(*INSTRUMENT_NAMES), F.col("sheet"))
    workbooks = log_rows.groupBy("workbook").agg(
        F.collect_set(instrument_sheet).alias("sheets")
    )
    missing_instruments = F.array_except(F.lit(list(INSTRUMENT_NAMES)), "sheets")
    return workbooks.select(
        "workbook", F.explode(missing_instruments).alias("instrument")
    )


def extract_dated_entries(log_rows: DataFrame) -> DataFrame:
    """Return log rows with a parseable date, and their drift if both readings are present."""

    def parse_drift_reading(position: int) -> Column:
        indices = {
            inst.name: _get_reading_index(inst, inst.drift_readings[position])
            for inst in INSTRUMENTS
        }
        return parse_number(F.get("cells", map_code("sheet", indices)))

    return (
        _entries(log_rows, *INSTRUMENT_NAMES)
        .select(
            "workbook",
            F.col("sheet").alias("instrument"),
            "row_no",
            parse_date_prefix(_get_cell(_DATE)).alias("cal_date"),
            (parse_drift_reading(0) - parse_drift_reading(1)).alias("drift"),
        )
        .filter(F.isnotnull("cal_date"))
    )


def extract_calibration_dates(log_rows: DataFrame) -> DataFrame:
    """Return the workbook, instrument, row number and date of log rows with a parseable date."""
    return extract_dated_entries(log_rows).drop("drift")


def extract_standards_used(log_rows: DataFrame) -> DataFrame:
    """Return the distinct standard `strengths` for each log row with a parseable date."""
    strengths = F.when(F.col("sheet") == TURBIDITY_PROBE, F.lit([TURBIDITY_STANDARD]))
    for inst in INSTRUMENTS:
        if columns := [
            name for name in LOGGED_STANDARDS.values() if name in inst.readings
        ]:
            logged_strengths = F.array(
                *(
                    parse_number(_get_cell(_get_reading_index(inst, name)))
                    for name in columns
                )
            )
            strengths = strengths.when(F.col("sheet") == inst.name, logged_strengths)
    # Adding zero normalizes -0.0 to 0.0, so the two deduplicate to one strength.
    strengths = F.array_distinct(
        F.transform(F.array_compact(strengths), lambda x: x + 0.0)
    )
    entries = _entries(log_rows, *INSTRUMENT_NAMES).select(
        "workbook", "sheet", parse_date_prefix(_get_cell(_DATE)), strengths
    )
    return entries.toDF("workbook", "instrument", "cal_date", "strengths").dropna(
        subset="cal_date"
    )


def extract_standards_cells(log_rows: DataFrame) -> DataFrame:
    """Return the non-null cells of the standards sheets, labeled with their workbook's headers."""
    sheet_key = ["workbook", "sheet"]
    rows = log_rows.filter(F.col("sheet").isin(*STANDARDS_SHEETS))
    headers = rows.filter(F.col("row_no") == 1).select(
        *sheet_key, F.col("cells").alias("headings")
    )
    return (
        null_safe_join(rows.filter(F.col("row_no") > 1), headers, sheet_key, "left")
        .select(
            *sheet_key,
            "row_no",
            "headings",
            F.posexplode("cells").alias("place", "cell"),
        )
        .filter(F.isnotnull("cell"))
        .withColumns(
            {
                "cell_no": F.col("place") + 1,
                "heading": F.get("headings", F.col("place")),
            }
        )
        .select(*sheet_key, "row_no", "cell_no", "heading", "cell")
    )


def load_logs(log_rows: DataFrame, output_dir: str) -> DataFrame:
    """Write one typed table per instrument and `missing_sheets`; return all stored readings."""
    tables = {inst.name: parse_instrument_log(log_rows, inst) for inst in INSTRUMENTS}
    stored = write_datasets(
        {**tables, "missing_sheets": missing_sheets(log_rows)}, output_dir
    )
    if not stored["missing_sheets"].isEmpty():
        _log.warning(
            "some workbooks lack instrument sheets; see %s/missing_sheets", output_dir
        )
    return union_all(unpivot_readings(stored[inst.name], inst) for inst in INSTRUMENTS)


def cal_log_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the seven instrument sheets of every workbook into typed logs; one row per reading."""
    log_rows = read_table(spark, data_dir, "cal_log_rows")
    return load_logs(
        log_rows, output_dir or new_scratch_path(spark, "calibration_logs")
    )


def cal_standards_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cells of the two standards sheets of every workbook, with their headers."""
    return extract_standards_cells(read_table(spark, data_dir, "cal_log_rows"))


def cal_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned calibration dates for all seven instruments."""
    return extract_calibration_dates(read_table(spark, data_dir, "cal_log_rows"))
