"""Test calibration log loading and tracking on worked examples."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet as pq

from limnoqc.instruments import INSTRUMENT_NAMES
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.calibration import tracking
from limnoqc.plans.calibration.intervals import find_lapses
from limnoqc.plans.calibration.logs import load_logs
from tests.building import make_df, save_tables, table
from tests.comparing import assert_same_rows, rows_of

DAY = date(2023, 6, 15)
CALIBRATION_SCHEMA = "workbook string, instrument string, cal_date date"


def test_calibration_is_valid_through_last_allowed_day(spark):
    age_days = {
        "Specific Conductance": 7,
        "pH": 8,
        "DO": 1,
        "ORP": 60,
        "Chlorophyll": 61,
    }
    age_days |= {"Phycocyanin": -1, "Turbidity": 0}
    calibrations = [
        ("crew", instrument, DAY - timedelta(age))
        for instrument, age in age_days.items()
    ]
    storet_codes = ["00094", "00400", "00301", "00090", "32244", "32242"]
    results = [{"storet_num": code, "lab_id": "FIELD"} for code in storet_codes]
    results.append({"storet_num": "00076", "lab_id": "LAB"})
    readings = tracking.get_probe_readings(
        table(spark, "field_results", results), ASSESSMENT_CYCLE
    )
    status = tracking.build_instrument_status(
        readings, make_df(spark, CALIBRATION_SCHEMA, calibrations * 2)
    )
    assert_same_rows(
        rows_of(status, "instrument", "age_days", "status"),
        [
            ("Specific Conductance", 7, "valid"),
            ("pH", 8, "expired"),
            ("DO", 1, "expired"),
            ("ORP", 60, "valid"),
            ("Chlorophyll", 61, "expired"),
            ("Phycocyanin", None, "missing"),
            ("Turbidity", None, "not_collected"),
        ],
    )


def test_lapse_starts_the_day_after_last_valid_day(spark):
    offsets = [0, 8, 8, 17]
    calibrations = [
        ("crew", instrument, DAY + timedelta(n))
        for instrument in ("pH", "DO")
        for n in offsets
    ]
    lapse_date = DAY + timedelta(16)
    assert rows_of(find_lapses(make_df(spark, CALIBRATION_SCHEMA, calibrations))) == [
        ("crew", "pH", lapse_date, lapse_date, 1)
    ]


def test_lake_profiles_are_written_to_separate_sheet_in_date_order(spark, tmp_path):
    codes_by_day = {
        "20230903": ["00400"],
        "20230902": ["00299", "00301"],
        "20230901": ["00299", "00094"],
    }
    results = [
        {"sample_num": day, "storet_num": code, "lab_id": "FIELD"}
        for day, codes in codes_by_day.items()
        for code in codes
    ]
    data_dir = save_tables(tmp_path / "data", {"field_results": results})

    def write_sheets_and_read_days(period):
        tracking.calibration_sheet(spark, data_dir, period, str(tmp_path))
        sheets = (
            pq.read_table(tmp_path / name)
            for name in ("calibration_sheet", "lake_profiles")
        )
        return [
            [sample_date.day for sample_date in sheet["sample_date"].to_pylist()]
            for sheet in sheets
        ]

    assert write_sheets_and_read_days(ASSESSMENT_CYCLE) == [[1, 3], [2]]
    assert write_sheets_and_read_days(Period.calendar_year(2010)) == [[], []]


def test_load_logs_casts_unparseable_cells_to_null_and_reports_missing_sheets(
    spark, tmp_path, caplog
):
    log_rows = [
        {"sheet": "ORP", "row_no": 4, "cells": ["Example", "2024-01-03"]},
        {
            "sheet": "ORP",
            "row_no": 6,
            "cells": ["AB", "n/a", "9:00", "2023-08-14", "7,02", "231"],
        },
        {"sheet": "ORP", "row_no": 7, "cells": [None, None]},
        {"sheet": "pH", "row_no": 1, "cells": []},
    ]
    readings = load_logs(table(spark, "cal_log_rows", log_rows), str(tmp_path))
    assert readings.count() == 4
    assert pq.read_table(tmp_path / "ORP").to_pylist() == [
        {
            "workbook": "crew",
            "row_no": 6,
            "analyst": "AB",
            "cal_date": None,
            "cal_time": "9:00",
            "next_cal_date": date(2023, 8, 14),
            "orp_temp": None,
            "orp_initial": 231.0,
            "orp_standard": None,
            "orp_calibrated": None,
        }
    ]
    missing_instruments = pq.read_table(tmp_path / "missing_sheets")[
        "instrument"
    ].to_pylist()
    assert sorted([*missing_instruments, "ORP", "pH"]) == sorted(INSTRUMENT_NAMES)
    assert "lack instrument sheets" in caplog.text
