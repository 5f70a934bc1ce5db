"""Tests for source schema validation, file formats and workbook parsing."""

from __future__ import annotations

import itertools
import uuid
import zipfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from limnoqc.sources.columns import SourceError, conform_to_schema
from limnoqc.sources.datasets import write_dataset
from limnoqc.sources.tables import read_table, read_tables
from limnoqc.sources.workbooks import read_workbooks
from tests.building import make_df, save_table, table
from tests.comparing import assert_same_rows, connect_duckdb, count_spark_jobs, rows_of


def test_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SourceError, match="source table taxa is missing"):
        read_tables(spark, str(tmp_path), ["taxa"])


def test_error_reports_missing_and_mistyped_columns(spark):
    with pytest.raises(
        SourceError, match="storet_num has type int.*anl_short is missing"
    ):
        conform_to_schema(make_df(spark, "storet_num int", []), "analytes")


def test_error_reports_part_file_with_missing_column(spark, tmp_path):
    parts = [
        tmp_path / "field_results.parquet" / f"part [{n}].parquet" for n in range(3)
    ]
    for part in parts:
        save_table(part, "field_results", [{"value": 1.0}])
    assert (
        rows_of(read_table(spark, str(tmp_path), "field_results"), "value")
        == [(1.0,)] * 3
    )
    pq.write_table(pq.read_table(parts[1]).drop_columns("value"), parts[1])
    with pytest.raises(
        SourceError, match=r"column value is missing, in .*part \[1\].parquet"
    ):
        read_table(spark, str(tmp_path), "field_results")


@pytest.fixture(params=["by Arrow", "only by Spark"])
def reachable(request, spark, tmp_path):
    """Return a Spark session and the test directory as a local path or a ViewFS URI."""
    if request.param == "by Arrow":
        return spark, str(tmp_path)
    session = spark.newSession()
    mount_id = uuid.uuid4().hex
    session.conf.set(f"fs.viewfs.mounttable.v{mount_id}.link./lakes", tmp_path.as_uri())
    return session, f"viewfs://v{mount_id}/lakes"


def test_file_validation_job_count_is_independent_of_file_count(reachable, tmp_path):
    spark, data_dir = reachable
    table_names = ["field_results", "cal_log_rows"]
    job_counts = []
    for file_count in (40, 120):
        for name, index in itertools.product(table_names, range(file_count)):
            save_table(tmp_path / f"{name}.parquet" / f"{index}.parquet", name, [{}])
        job_counts.append(
            count_spark_jobs(spark, lambda: read_tables(spark, data_dir, table_names))
        )
    assert 0 < job_counts[0] == job_counts[1] <= 8

    invalid_file = tmp_path / "cal_log_rows.parquet" / "77.parquet"
    pq.write_table(pq.read_table(invalid_file).drop_columns("cells"), invalid_file)
    with pytest.raises(SourceError, match="column cells is missing, in .*/77.parquet"):
        read_tables(spark, data_dir, table_names)


@pytest.mark.parametrize(
    ("column", "values", "is_faulty"),
    [
        ("loaded_at", None, True),
        ("units", None, True),
        ("storet_num", pa.array([94]), True),
        ("value", pa.array([2], pa.int32()), False),
        ("value", pa.array([-1.7654321e308]), False),
    ],
)
def test_rejects_only_files_with_incompatible_schema(
    reachable, tmp_path, column, values, is_faulty
):
    spark, data_dir = reachable
    parts = [
        tmp_path / "field_results.parquet" / f"part [{n}].parquet" for n in range(3)
    ]
    for part in parts:
        save_table(part, "field_results", [{}])
    modified = pq.read_table(parts[1]).drop_columns(column)
    pq.write_table(
        modified.append_column(column.upper(), values) if values else modified, parts[1]
    )
    if is_faulty:
        with pytest.raises(SourceError, match=r"part \[1\].parquet"):
            read_table(spark, data_dir, "field_results")
    else:
        stored_rows = rows_of(read_table(spark, data_dir, "field_results"), column)
        assert_same_rows(stored_rows, [(None,), (float(values[0].as_py()),), (None,)])


def test_conform_to_schema_ignores_column_case_and_order_and_widens_types(spark):
    schema = (
        "ITIS_TSN int, extra int, Com_Name string, sci_name string, taxacode string"
    )
    taxa_df = conform_to_schema(
        make_df(spark, schema, [(5, 0, None, "x", "007")]), "taxa"
    )
    assert taxa_df.dtypes[-1] == ("itis_tsn", "bigint")
    assert rows_of(taxa_df) == [("007", "x", None, 5)]


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_reads_csv_and_orc_sources(spark, tmp_path, file_format):
    results_df = table(
        spark, "field_results", [{"value": 0.1 + 0.2, "text_value": ""}, {}]
    )
    reordered_df = results_df.select(*sorted(results_df.columns))
    write_dataset(
        reordered_df, f"{tmp_path}/field_results.{file_format}", file_format=file_format
    )
    stored_df = read_table(spark, str(tmp_path), "field_results", file_format)
    assert_same_rows(rows_of(stored_df), rows_of(results_df))


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    # Edge-case strings: every short sequence of characters that need special handling in CSV.
    characters = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "µ", "\0", chr(0xFEFF)]
    texts = [
        "".join(c)
        for size in range(4)
        for c in itertools.product(characters, repeat=size)
    ]
    numbers = itertools.cycle([None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308, 1e22])
    rows = [
        (text, next(numbers), text)
        for text in [None, *texts, "NULL", "\\N", "x" * 50_000]
    ]
    df = make_df(spark, "first string, number double, last string", rows)
    stored_df = write_dataset(df, str(tmp_path), file_format="csv")
    assert Counter(rows_of(stored_df)) == Counter(rows)


def entries(spark, *rows):
    return make_df(spark, "key int, text string", rows)


def save_workbook(path, rows_xml):
    """Write a minimal XLSX workbook with a single 'pH' sheet, using the standard layout."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    parts = {
        "workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}">'
        '<sheets><sheet name="pH" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "_rels/workbook.xml.rels": "<Relationships>"
        '<Relationship Id="rId7" Target="worksheets/sheet1.xml"/></Relationships>',
        "sharedStrings.xml": f"<sst {main_xmlns}><si><t>00452</t></si>"
        "<si><r><t>Temp </t></r><r><t>°C</t></r></si></sst>",
        "styles.xml": f"<styleSheet {main_xmlns}><numFmts>"
        '<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="20"/><xf numFmtId="165"/>'
        "</cellXfs></styleSheet>",
        "worksheets/sheet1.xml": f"<worksheet {main_xmlns}>"
        f"<sheetData>{rows_xml}</sheetData></worksheet>",
    }
    path.parent.mkdir()
    with zipfile.ZipFile(path, "w") as workbook:
        for name, content in parts.items():
            workbook.writestr(f"xl/{name}", content)


def test_reads_workbook_cells_as_strings(spark, tmp_path):
    save_workbook(
        tmp_path / "FY2024" / "crew.xlsx",
        '<row r="1"><c r="A1" t="s"><v>1</v></c><c r="C1" t="s"><v>0</v></c></row>'
        '<row r="6"><c r="A6" t="inlineStr"><is><t>AB</t></is></c><c r="B6" s="1"><v>45457</v></c>'
        '<c r="C6" s="2"><v>0.375</v></c><c r="D6" s="3"><v>7.0199999999999996</v></c>'
        '<c r="E6" s="3"/><c r="F6"><v>1E-5</v></c><c r="G6"><v>500</v></c></row><row/>',
    )
    (tmp_path / "FY2024" / "~$crew.xlsx").write_text(
        "the lock file of an open workbook"
    )
    workbook = f"file:{tmp_path}/FY2024/crew.xlsx"
    assert rows_of(read_workbooks(spark, str(tmp_path))) == [
        (workbook, "pH", 1, ["Temp °C", None, "00452"]),
        (
            workbook,
            "pH",
            6,
            ["AB", "2024-06-14 00:00:00", "09:00", "7.02", None, "0.00001", "500"],
        ),
        (workbook, "pH", 7, []),
    ]
