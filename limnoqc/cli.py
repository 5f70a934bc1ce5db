"""Run the library's jobs from the command line: `python -m limnoqc --help`."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from pathlib import Path

from limnoqc.catalog import discover_queries
from limnoqc.functions.criteria import DEFAULT_SCREENING_RULES, ScreeningRules
from limnoqc.period import Period
from limnoqc.plans.incremental.store_loading import load_store
from limnoqc.plans.report.review import SHEETS, carry_over, build_review_worklist
from limnoqc.plans.report.run import (
    PLANNING_TABLES,
    REPORT_TABLES,
    read_report,
    write_report,
)
from limnoqc.session import build_session
from limnoqc.sources.columns import MissingTableError
from limnoqc.sources.database import Database, extract_sources
from limnoqc.sources.datasets import FILE_FORMATS, write_dataset
from limnoqc.sources.tables import read_tables
from limnoqc.sources.workbooks import read_workbooks

_MAX_DISPLAY_ROWS = 100


def _run_report(options: argparse.Namespace) -> None:
    period = Period.of(options.start, options.end)
    spark = build_session()
    tables = read_tables(spark, options.data_dir, REPORT_TABLES)
    for name in PLANNING_TABLES if options.closeout else ():
        with suppress(MissingTableError):
            tables |= read_tables(spark, options.data_dir, [name])
    report = write_report(
        tables,
        options.output_dir,
        period.start,
        period.end,
        rules=ScreeningRules(
            options.rpd_limit, options.either_low, options.convert_limit
        ),
        file_format=options.format,
        brief=options.brief,
        closeout=options.closeout,
    )
    print(f"Report written to {report.issue}")
    report.contents().orderBy("dataset", "sheet").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    if not options.brief:
        report.datasets["stage_row_counts"].show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_carry_over(options: argparse.Namespace) -> None:
    spark = build_session()
    reviewed, new = (
        read_report(spark, path) for path in (options.reviewed_dir, options.report_dir)
    )
    merged = carry_over(reviewed, new[SHEETS], options.output_dir, options.format)
    build_review_worklist(merged).groupBy("review_state").count().orderBy(
        "review_state"
    ).show()


def _run_store(options: argparse.Namespace) -> None:
    store = load_store(build_session(), options.data_dir, options.store_dir)
    store.statistics.orderBy("table_name", "key_count").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries().get(options.name)
    if query is None:
        raise ValueError(
            f"there is no query named {options.name}; see the list command"
        )
    query_params = inspect.signature(query).parameters
    kwargs = {}
    if options.start or options.end:
        if "period" not in query_params:
            raise ValueError(
                f"{options.name} covers the whole archive and takes no dates"
            )
        kwargs["period"] = Period.of(options.start, options.end)
    if "output_dir" in query_params:
        kwargs["output_dir"] = options.output_dir
    result_df = query(build_session(), options.data_dir, **kwargs)
    path = f"{options.output_dir}/result"
    write_dataset(result_df, path, file_format=options.format)
    print(f"Result written to {path}")


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:31} {inspect.getdoc(query).splitlines()[0]}")


def _run_extract(options: argparse.Namespace) -> None:
    database = Database(
        **json.loads(Path(options.connection_file).read_text(encoding="utf-8"))
    )
    period = Period.of(options.start, options.end)
    extract_sources(build_session(), database, period, options.data_dir).show(
        truncate=False
    )


def _import_workbooks(options: argparse.Namespace) -> None:
    workbook_df = read_workbooks(build_session(), options.workbook_dir)
    written_df = write_dataset(workbook_df, f"{options.data_dir}/cal_log_rows.parquet")
    print(f"{written_df.count()} workbook rows stored in {options.data_dir}")


def _build_parser() -> argparse.ArgumentParser:
    dates = argparse.ArgumentParser(add_help=False)
    dates.add_argument(
        "--start", type=date.fromisoformat, help="first sample date, yyyy-mm-dd"
    )
    dates.add_argument(
        "--end", type=date.fromisoformat, help="last sample date, yyyy-mm-dd"
    )
    job = argparse.ArgumentParser(add_help=False, parents=[dates])
    job.add_argument("--data-dir", required=True, help="folder of the source tables")
    job.add_argument("--output-dir", required=True, help="folder to write to")
    job.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="format to write"
    )

    parser = argparse.ArgumentParser(
        "limnoqc", description="Quality control of lake monitoring."
    )
    commands = parser.add_subparsers(required=True)

    report = commands.add_parser(
        "report",
        parents=[job],
        help="write the QC report, by default of the last 365 days",
    )
    report.add_argument(
        "--rpd-limit", type=float, default=DEFAULT_SCREENING_RULES.rpd_limit
    )
    report.add_argument(
        "--either-low",
        action="store_true",
        help="excuse a small gap whichever result is low",
    )
    report.add_argument(
        "--convert-limit",
        action="store_true",
        help="convert limits along with their values",
    )
    report.add_argument(
        "--brief",
        action="store_true",
        help="leave out calibration verdicts and row counts",
    )
    report.add_argument(
        "--closeout",
        action="store_true",
        help="add plan against collection, and deviations",
    )
    report.set_defaults(run=_run_report)

    review = commands.add_parser(
        "carry-over", help="copy reviewers' marks to the next sheets"
    )
    review.add_argument(
        "reviewed_dir", help="the reviewed report, or an earlier carry-over"
    )
    review.add_argument("report_dir", help="the next report")
    review.add_argument("--output-dir", required=True, help="folder to write to")
    review.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="format to write"
    )
    review.set_defaults(run=_run_carry_over)

    store = commands.add_parser(
        "store", help="load the source tables into a bucketed store"
    )
    store.add_argument(
        "store_dir", help="the store, which other commands take as --data-dir"
    )
    store.add_argument("--data-dir", required=True, help="folder of the source tables")
    store.set_defaults(run=_run_store)

    query = commands.add_parser("query", parents=[job], help="run one named query")
    query.add_argument("name")
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the named queries").set_defaults(
        run=_list_queries
    )

    extract = commands.add_parser(
        "extract", parents=[dates], help="fetch the source tables"
    )
    extract.add_argument(
        "connection_file", help="JSON with url, and properties, names or slices"
    )
    extract.add_argument(
        "--data-dir", required=True, help="folder to store the tables in"
    )
    extract.set_defaults(run=_run_extract)

    workbooks = commands.add_parser("workbooks", help="read the calibration workbooks")
    workbooks.add_argument("workbook_dir", help="folder of .xlsx files")
    workbooks.add_argument(
        "--data-dir", required=True, help="folder to store their rows in"
    )
    workbooks.set_defaults(run=_import_workbooks)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid source data or arguments exit with a message, not a traceback."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
