"""Test report writing: output folders, reruns, interruptions and the CLI."""

from __future__ import annotations

import csv
from datetime import date

import pytest

from limnoqc.cli import main
from limnoqc.period import Period
from limnoqc.plans.report.run import REPORT_TABLES, write_report
from limnoqc.sources.tables import read_tables
from tests.building import parse_utc
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    rows_of,
)

REPORT_PERIOD_ARGS = ["--start", "2022-01-01", "--end", "2025-12-31"]


def test_report_on_empty_input_defaults_to_past_year_and_lists_empty_datasets(
    spark, empty_dir, tmp_path
):
    tables_without_plan_and_crews = read_tables(spark, empty_dir, REPORT_TABLES)
    report = write_report(tables_without_plan_and_crews, str(tmp_path), closeout=True)
    assert (
        report.folder.endswith(f"_to_{date.today()}")
        and report.analysis.period == Period.of()
    )
    assert_same_rows(
        rows_of(report.contents()),
        [
            ("locations_sampled", None, 0, None),
            ("bio_merged", None, 0, None),
            ("bray_curtis", None, 0, 0),
            ("bio_summary", None, 0, None),
            ("calibration_sheet", None, 0, None),
            ("calibration_status", None, 0, None),
            ("stage_row_counts", None, 14, None),
        ],
    )
    assert {row[1:] for row in rows_of(report.datasets["stage_row_counts"])} == {
        (0,) * 7
    }


def test_cli_runs_named_query(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "trip_days" in capsys.readouterr().out
    dates = ["--start", "2023-01-01", "--end", "2023-12-31"]
    main(
        [
            "query",
            "trip_days",
            "--data-dir",
            small_dir,
            "--output-dir",
            str(tmp_path),
            *dates,
        ]
    )
    days = rows_of(spark.read.parquet(str(tmp_path / "result")), "sample_date")
    assert {day.year for (day,) in days} == {2023}


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["report"], "source table qc_results is missing"),
        (["query", "no_such_query"], "there is no query named"),
        (["query", "cal_dates", *REPORT_PERIOD_ARGS], "takes no dates"),
    ],
)
def test_cli_exits_with_error_message_on_invalid_input(
    spark, tmp_path, capsys, command, message
):
    with pytest.raises(SystemExit):
        main([*command, "--data-dir", str(tmp_path), "--output-dir", str(tmp_path)])
    assert message in capsys.readouterr().err
