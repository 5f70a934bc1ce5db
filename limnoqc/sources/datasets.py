"""Write result datasets as Parquet, ORC or CSV, and read them back."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limnoqc.session import run_concurrently
from limnoqc.sources.files import HadoopFolder
from limnoqc.workspace import materialize

FILE_FORMATS = ("parquet", "orc", "csv")

# CSV options that round-trip any string: quotes are doubled, null is an empty field, an empty
# string is "", whitespace is kept, and a fixed record separator preserves embedded line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each), so keep them small.
_WRITE_OPTIONS = {"csv": {**_CSV_OPTIONS, "maxRecordsPerFile": "1000000"}}

# Spark reads "" as null unless nullValue is set, so use a random token that no file contains.
# It also drops NUL characters from quoted strings unless charToEscapeQuoteEscaping is set.
_READ_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "charToEscapeQuoteEscaping": '"',
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
}


def dataset_reader(
    spark: SparkSession, file_format: str = "parquet"
) -> DataFrameReader:
    """Return a reader configured for files written by `write_dataset`."""
    return spark.read.format(file_format).options(**_READ_OPTIONS.get(file_format, {}))


def read_dataset(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a dataset, which may be empty, with its columns in `schema` order."""
    return (
        dataset_reader(spark, file_format)
        .schema(schema)
        .load(path)
        .select(*schema.names)
    )


def write_dataset(
    rows: DataFrame,
    path: str,
    *,
    split_by: Sequence[str] = (),
    order_by: Sequence[Column | str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the entire dataset at `path`, and return a DataFrame that reads it back.

    Args:
        split_by: Low-cardinality partition columns. Each task writes its own files for each
            partition, so there is no shuffle and a skewed value causes no bottleneck.
        order_by: Sort order within each output partition.
    """
    if order_by:
        rows = rows.orderBy(*split_by, *order_by)
    options = {
        **_WRITE_OPTIONS.get(file_format, {}),
        "partitionOverwriteMode": "static",
    }
    rows.write.save(
        path, file_format, mode="overwrite", partitionBy=list(split_by), **options
    )
    return read_dataset(rows.sparkSession, path, rows.schema, file_format)


def write_datasets(
    datasets: Mapping[str, DataFrame], output_dir: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write datasets concurrently, one subfolder per name, and read them back keyed by name."""
    spark = next(iter(datasets.values())).sparkSession
    jobs = [
        partial(write_dataset, df, f"{output_dir}/{name}", file_format=file_format)
        for name, df in datasets.items()
    ]
    return dict(zip(datasets, run_concurrently(spark, jobs)))


def overwrite_year_partitions(
    rows: DataFrame,
    path: str,
    year_col: Column,
    years: Sequence[int],
    retain_condition: Column | None = None,
) -> DataFrame:
    """Overwrite the given `sample_year` partitions of a Parquet table, and read them back.

    Other partitions are unchanged. A listed year with no rows to write is truncated.

    Args:
        retain_condition: Selects the existing rows to retain in the overwritten partitions.
    """
    output_df = rows.withColumn("sample_year", year_col)
    if retain_condition is not None and HadoopFolder(rows.sparkSession, path).names():
        existing_df = _read_year_partitions(
            rows.sparkSession, path, output_df.schema, years
        )
        output_df = output_df.unionByName(
            materialize(existing_df.filter(retain_condition))
        )
    observation = Observation()
    output_df.observe(
        observation, F.collect_set("sample_year").alias("years")
    ).write.save(
        path,
        "parquet",
        "overwrite",
        partitionBy="sample_year",
        partitionOverwriteMode="dynamic",
    )
    for empty_year in set(years) - set(observation.get["years"]):
        rows.limit(0).write.parquet(
            f"{path}/sample_year={empty_year}", mode="overwrite"
        )
    return _read_year_partitions(rows.sparkSession, path, output_df.schema, years).drop(
        "sample_year"
    )


def _read_year_partitions(
    spark: SparkSession, path: str, schema: StructType, years: Sequence[int]
) -> DataFrame:
    """Read the given year partitions without listing or reading any other subfolder."""
    partition_dirs = set(HadoopFolder(spark, path).names()) & {
        f"sample_year={year}" for year in years
    }
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{name}" for name in sorted(partition_dirs)))
