"""Test carrying reviewer marks over between reports. All notes are synthetic test data."""

from __future__ import annotations

from limnoqc.cli import main
from limnoqc.plans.report.review import (
    ORPHANED_MARKS,
    SHEETS,
    carry_over,
    build_review_worklist,
)
from limnoqc.sources.datasets import write_datasets
from limnoqc.sources.issues import VersionedFolder, publish
from tests.building import make_df
from tests.comparing import assert_same_rows, get_file_mtimes, rows_of

_SHEET_SCHEMA = (
    "sheet string, loc_id string, qc_sample string, qc_type string, storet_num string,"
    " text_qc_value string, text_field_value string, qc_failed_overall string,"
    " notes string, dont_use string, is_fail boolean"
)
_ASSERTED_COLUMNS = ("storet_num", "review_state", "notes", "dont_use")


def sheets(spark, *rows):
    """Build sheet rows for one QC sample from analyte, QC text, verdict and optional marks."""
    padded_rows = [(*row, None, None)[:5] for row in rows]
    sheet_rows = [
        (
            "Sheet",
            None,
            "Q",
            "DUP",
            code,
            text,
            None,
            verdict,
            *marks,
            verdict == "Fail",
        )
        for code, text, verdict, *marks in padded_rows
    ]
    return make_df(spark, _SHEET_SCHEMA, sheet_rows)


def test_marks_are_kept_reopened_or_orphaned_without_changing_row_data(
    either_spark, tmp_path
):
    old_df = sheets(
        either_spark,
        ("copied", "1", "Fail", "rerun asked", "yes"),
        (None, None, None, "b"),
        (None, "2", "Pass", "a", ""),
        ("retyped", "1", "Fail", None, "yes"),
        ("rejudged", "1", "Fail", "note"),
        ("narrowed", "1", "Fail", "note"),
        ("narrowed", "2", "Pass"),
        ("gone", "1", "Fail", "lost?"),
        ("unmarked", "1", "Fail", "", ""),
    )
    new_df = sheets(
        either_spark,
        *[("copied", "1", "Fail")] * 5,
        (None, "2", "Pass"),
        (None, None, None),
        ("retyped", "1 ", "Fail"),
        ("rejudged", "1", "Pass"),
        ("narrowed", "1", "Fail"),
        ("unmarked", "1", "Fail"),
        ("fine", "1", "Pass"),
    )
    result = carry_over({SHEETS: old_df}, new_df, str(tmp_path))

    expected = [
        ("copied", "kept", "rerun asked", "yes", 5, 5),
        (None, "kept", "a; b", None, 2, 0),
        ("retyped", "reopened", None, "yes", 1, 1),
        ("rejudged", "reopened", "note", None, 1, 0),
        ("narrowed", "reopened", "note", None, 1, 1),
        ("gone", "orphaned", "lost?", None, 0, 0),
        ("unmarked", "new", None, None, 1, 1),
    ]
    assert_same_rows(
        [row[4:] for row in rows_of(build_review_worklist(result))], expected
    )
    expected_sheet_rows = [row[:4] for row in expected for _ in range(row[4])] + [
        ("fine", "new", None, None)
    ]
    assert_same_rows(rows_of(result[SHEETS], *_ASSERTED_COLUMNS), expected_sheet_rows)
    assert_same_rows(
        *(rows_of(df.drop(*_ASSERTED_COLUMNS[1:])) for df in (result[SHEETS], new_df))
    )
    assert rows_of(result[ORPHANED_MARKS], *_ASSERTED_COLUMNS) == [expected[5][:4]]


def test_successive_carry_overs_preserve_all_marks_and_earlier_sheets(
    spark, tmp_path, capsys
):
    def publish_sheets(name, df):
        version = VersionedFolder(spark, f"{tmp_path}/{name}").begin()
        publish(version, write_datasets({SHEETS: df}, version.path))
        return f"{tmp_path}/{name}"

    first_dir = publish_sheets(
        "old", sheets(spark, ("away", "1", "Fail", "x"), ("moved", "1", "Fail", "y"))
    )
    second_dir = publish_sheets("second", sheets(spark, ("moved", "2", "Fail")))
    mtimes, results = get_file_mtimes(tmp_path), []
    for _ in range(2):
        main(
            [
                "carry-over",
                first_dir,
                second_dir,
                "--output-dir",
                f"{tmp_path}/out",
                "--format",
                "csv",
            ]
        )
        results.append(VersionedFolder(spark, f"{tmp_path}/out").read())
    assert (
        "orphaned" in capsys.readouterr().out
        and mtimes.items() < get_file_mtimes(tmp_path).items()
    )
    assert_same_rows(*(rows_of(build_review_worklist(result)) for result in results))

    third_df = sheets(spark, ("away", "1", "Fail"), ("moved", "2", "Fail"))
    final_result = carry_over(results[1], third_df, f"{tmp_path}/out")
    expected = [("away", "reopened", "x", None), ("moved", "reopened", "y", None)]
    assert_same_rows(
        rows_of(build_review_worklist(final_result), *_ASSERTED_COLUMNS), expected
    )
