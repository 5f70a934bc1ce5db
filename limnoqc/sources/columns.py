"""Validate source tables, and each of their Parquet files, against the declared schemas.

Spark reads a column that is missing from a file as null, so every file has to be checked. The
number of Spark jobs required does not depend on the number of files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from limnoqc.session import run_concurrently
from limnoqc.sources.files import escape_glob
from limnoqc.sources.schemas import SCHEMAS

# Reading this many footers takes less time than starting a task.
FOOTERS_PER_TASK = 64

# Stored types that can be losslessly widened to each declared type.
_NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}

# One sentinel per declared type, far outside the real data so min/max statistics can skip files.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "array<string>": "array('\U0010ffff absent')",
    "int": "-2147483629",
    "bigint": "-9223372036854775783",
    "double": "-1.7654321E308",
    "timestamp": "TIMESTAMP '9999-01-02 03:04:05Z'",
}


class SourceError(ValueError):
    """A source table is missing or does not match its declared schema."""


class MissingTableError(SourceError):
    """A source table has no data files."""

    def __init__(self, name: str, path: str) -> None:
        super().__init__(f"source table {name} is missing or unreadable at {path}")


def conform_to_schema(df: DataFrame, name: str, file: str | None = None) -> DataFrame:
    """Select and cast a source table's declared columns, raising `SourceError` on a mismatch.

    Column names are matched case-insensitively, and extra columns are dropped.
    """
    _require_columns(dict(df.dtypes), name, file)
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in SCHEMAS[name])
    )


def _require_columns(dtypes: Mapping[str, str], name: str, file: str | None) -> None:
    actual_types = {column.lower(): dtype for column, dtype in dtypes.items()}
    errors = []
    for field in SCHEMAS[name]:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual != expected and actual not in _NARROWER_TYPES.get(expected, ()):
            errors.append(f"column {field.name} has type {actual}, not {expected}")
    if errors:
        location = f", in {file}" if file else ""
        raise SourceError(f"source table {name}: {'; '.join(errors)}{location}")


def check_files(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> None:
    """Validate each file's schema, raising a `SourceError` that names a mismatched file.

    The footers of all tables are read in a single pass. Tables that Arrow can't read fall back to
    validation through Spark's own readers.

    Args:
        files: Parquet file URIs, keyed by table name.
    """
    fallback_tables = []
    for name, schema_json, file in _read_distinct_footers(spark, files):
        if schema_json is None:
            fallback_tables.append(name)
        else:
            _require_columns(json.loads(schema_json), name, unquote(file))
    run_concurrently(
        spark,
        [
            partial(_validate_columns_by_scan, spark, name, files[name])
            for name in fallback_tables
        ],
    )


def _make_footer_reader() -> Callable[[str], str | None]:
    """Return a function that reads a file's column types as JSON.

    The function is defined locally so that executors can run it without importing this package.
    """

    def to_spark_type_name(arrow_type: pa.DataType) -> str:
        try:
            # Arrow reports Spark's INT96 timestamps as timezone-naive nanosecond timestamps.
            return from_arrow_type(
                arrow_type, arrow_type != pa.timestamp("ns")
            ).simpleString()
        except TypeError:
            return str(arrow_type)

    def read_schema_json(file):
        try:
            return json.dumps(
                {
                    field.name: to_spark_type_name(field.type)
                    for field in pq.read_schema(file)
                }
            )
        except (OSError, pa.ArrowException):
            return None

    return read_schema_json


def _read_distinct_footers(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> list[tuple]:
    """Return (table, schema JSON, example file) for each distinct file schema in each table."""
    entries = [
        {"table": name, "file": file}
        for name, table_files in files.items()
        for file in table_files
    ]
    read_schema_json = _make_footer_reader()
    if len(entries) <= FOOTERS_PER_TASK:
        file_by_schema = {
            (entry["table"], read_schema_json(entry["file"])): entry["file"]
            for entry in entries
        }
        return [(*schema_key, file) for schema_key, file in file_by_schema.items()]
    num_tasks = len(entries) // FOOTERS_PER_TASK + 1
    files_df = spark.createDataFrame(pa.Table.from_pylist(entries)).coalesce(num_tasks)
    schemas_df = files_df.withColumn(
        "columns", F.udf(read_schema_json, "string", useArrow=True)("file")
    )
    return schemas_df.groupBy("table", "columns").agg(F.min("file")).collect()


def schema_with_sentinels(name: str) -> StructType:
    """Return a table's schema with sentinel defaults for columns missing from a Parquet file."""
    schema = StructType()
    for field in SCHEMAS[name]:
        sentinel = _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        schema.add(field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
    return schema


def is_missing_sentinel(field: StructField) -> Column:
    """Return a condition that is true where a `schema_with_sentinels` field holds its sentinel."""
    return F.col(field.name) == F.expr(field.metadata["EXISTS_DEFAULT"])


def _validate_columns_by_scan(
    spark: SparkSession, name: str, files: Sequence[str]
) -> None:
    """Detect missing columns by scanning the files for sentinels, with one scan per data type.

    Files that have the column are skipped using footer statistics, unless Parquet keeps none for
    the type. A missing column yields the sentinel, and a type mismatch causes a read error.
    Empty files are harmless and pass validation.
    """
    schema = schema_with_sentinels(name)
    conditions_by_type = {}
    for field in schema:
        conditions_by_type.setdefault(field.dataType, []).append(
            is_missing_sentinel(field)
        )
    df = spark.read.schema(schema).parquet(
        *(escape_glob(unquote(file)) for file in files)
    )
    scans = (
        df.where(reduce(or_, conditions)) for conditions in conditions_by_type.values()
    )
    candidate_files = reduce(
        DataFrame.union, (scan.select("_metadata.file_path") for scan in scans)
    )
    file = ""
    try:
        while (
            file := candidate_files.where(F.col("file_path") > file)
            .agg(F.min("file_path"))
            .first()[0]
        ):
            conform_to_schema(
                spark.read.parquet(escape_glob(unquote(file))), name, unquote(file)
            )
    except (Py4JJavaError, PySparkException) as error:
        reason = next(
            (line for line in str(error).splitlines() if "_READ_FILE" in line), None
        )
        if reason is None:
            raise
        raise SourceError(
            f"source table {name}: {unquote(reason.partition('] ')[2])}"
        ) from error
