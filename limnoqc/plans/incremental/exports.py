"""Lossless CSV export and import of QC results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limnoqc.functions.dates import sample_date
from limnoqc.session import run_concurrently
from limnoqc.sources.datasets import read_dataset, write_dataset
from limnoqc.sources.schemas import SCHEMAS
from limnoqc.sources.tables import read_table
from limnoqc.workspace import materialize, new_scratch_path

EXPORT_SCHEMA = StructType(
    [field for field in SCHEMAS["qc_results"] if field.name != "loaded_at"]
)


def export_qc_results(qc_results: DataFrame, output_dir: str) -> str:
    """Write QC results as UTF-8 CSV files with a header, and return the export directory."""
    export_dir = f"{output_dir}/export"
    write_dataset(
        qc_results.select(*EXPORT_SCHEMA.names), export_dir, file_format="csv"
    )
    return export_dir


def load_qc_export(spark: SparkSession, export_dir: str, output_dir: str) -> DataFrame:
    """Load exported QC results, overwriting any previous load, and return all stored records.

    Records with a sample date go to `qc_results`, partitioned by sample year, and the rest to
    `quarantine`. An invalid header or malformed record fails the load before anything is
    overwritten.
    """
    parsed = read_dataset(spark, export_dir, EXPORT_SCHEMA, "csv")
    records = materialize(parsed.withColumn("sample_date", sample_date("qc_sample")))
    has_date = F.isnotnull("sample_date")
    valid_df = records.filter(has_date).withColumn("sample_year", F.year("sample_date"))
    accepted, quarantined = run_concurrently(
        spark,
        [
            partial(
                write_dataset,
                valid_df,
                f"{output_dir}/qc_results",
                split_by=["sample_year"],
            ),
            partial(
                write_dataset, records.filter(~has_date), f"{output_dir}/quarantine"
            ),
        ],
    )
    return (
        accepted.drop("sample_year")
        .withColumn("accepted", F.lit(True))
        .unionByName(quarantined.withColumn("accepted", F.lit(False)))
    )


def qc_export_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all QC results as CSV and load the files into a table partitioned by year."""
    output_dir = output_dir or new_scratch_path(spark, "qc_export")
    export_dir = export_qc_results(
        read_table(spark, data_dir, "qc_results"), output_dir
    )
    return load_qc_export(spark, export_dir, output_dir)
