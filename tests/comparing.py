"""Helpers to compare Spark results with expected rows and the library's reference SQL."""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {
    "VARCHAR": "string",
    "DOUBLE": "double",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as plain tuples, optionally selecting only the given columns."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error can't reorder distinct rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert rows match in any order, counting duplicates and comparing floats with `tolerance`."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{len(actual)} rows, {len(expected)} expected; first difference:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    frame: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert a DataFrame's schema and rows match the result of running `sql` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert frame.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(rows_of(frame), expected.fetchall(), tolerance)


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    """Group rows by the result of the `key` function."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def get_physical_plan(frame: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    explain = frame.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(frame._jdf.queryExecution(), "formatted")


def get_shuffled_columns(
    plans: Iterable[str], operator: str = "Exchange"
) -> list[set[str]]:
    """Return the input columns of each shuffle (or other `operator`) in the formatted plans."""
    pattern = re.compile(rf"^\(\d+\) {operator}\b.*\nInput \[\d+\]: (.*)", re.MULTILINE)
    return [
        set(re.findall(r"(\w+)#", inputs))
        for plan in plans
        for inputs in pattern.findall(plan)
    ]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def get_operators_above_scans(frame: DataFrame, column: str) -> list[list[str]]:
    """For each file scan that reads `column`, return the scan and its ancestors up to the root."""
    scan_paths, path = [], []
    for line in frame._jdf.queryExecution().executedPlan().toString().splitlines():
        operator = line.lstrip(" :+-")
        path[(len(line) - len(operator)) // 3 :] = [operator]
        if operator.startswith("FileScan") and f"{column}#" in operator:
            scan_paths.append(path[::-1])
    return scan_paths
