"""Read source tables from a folder or a store, validated against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from limnoqc.session import run_concurrently
from limnoqc.sources.columns import MissingTableError, check_files, conform_to_schema
from limnoqc.sources.datasets import dataset_reader
from limnoqc.sources.files import HadoopFolder
from limnoqc.sources.origins import TableOrigin, register_origin
from limnoqc.sources.schemas import SCHEMAS
from limnoqc.sources.store import STORED_TABLES, SourceStore

Tables = Mapping[str, DataFrame]


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str], file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Read and validate source tables up front, so a job fails fast on an invalid table.

    Each table is the file or folder `<folder>/<name>.<file_format>`, and all its Parquet files are
    validated. If `folder` is a `SourceStore`, the stored tables are already validated, and any
    others are read from the store's source folder.
    """
    names = list(names)
    store = SourceStore.find(spark, folder)
    if store is None:
        return _read_files(spark, folder, names, file_format)
    unstored_names = [name for name in names if name not in STORED_TABLES]
    file_tables = _read_files(spark, store.data_dir, unstored_names, file_format)
    return {
        name: file_tables[name] if name in file_tables else store.table(name)
        for name in names
    }


def read_table(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read and validate a single source table. See `read_tables`."""
    return read_tables(spark, folder, [name], file_format)[name]


def _read_files(
    spark: SparkSession, folder: str, names: list[str], file_format: str
) -> dict[str, DataFrame]:
    open_table = partial(
        _open_table, spark, HadoopFolder(spark, folder), file_format=file_format
    )
    results = run_concurrently(spark, [partial(open_table, name) for name in names])
    if file_format == "parquet":
        check_files(spark, {name: files for name, (_, files) in zip(names, results)})
    return {name: df for name, (df, _) in zip(names, results)}


def _open_table(
    spark: SparkSession, folder: HadoopFolder, name: str, file_format: str
) -> tuple[DataFrame, list[str]]:
    """Return a table's DataFrame and its input file paths."""
    basename = f"{name}.{file_format}"
    path = f"{folder.path}/{basename}"
    reader = dataset_reader(spark, file_format)
    try:
        if file_format == "parquet":
            df = reader.schema(SCHEMAS[name]).load(path)
        else:
            if file_format == "csv":
                reader = reader.schema(
                    _schema_from_header(reader.load(path).schema, name)
                )
            df = conform_to_schema(reader.load(path), name, path)
    except AnalysisException as error:
        raise MissingTableError(name, path) from error
    if not (files := df.inputFiles()):
        raise MissingTableError(name, path)
    # A folder given as a glob pattern has no fingerprint, so nothing is cached for its tables.
    if folder.has(basename):
        df = register_origin(df, TableOrigin((path, folder.stamp(basename))))
    return df, files


def _schema_from_header(header: StructType, name: str) -> StructType:
    """Build a schema with the CSV header's column order and the declared column types."""
    declared_fields = {field.name: field for field in SCHEMAS[name]}
    return StructType(
        [declared_fields.get(field.name.lower(), field) for field in header]
    )
