"""Build the twelve prepared tables used as input to screening and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.operators.joins import union_all
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.biology.merging import Biology
from limnoqc.plans.chemistry.screening import Chemistry
from limnoqc.plans.stations.locations import get_sampled_stations
from limnoqc.sources.datasets import write_datasets
from limnoqc.sources.schemas import DATABASE_TABLES
from limnoqc.sources.tables import read_tables
from limnoqc.workspace import new_scratch_path


def build_prepared_tables(
    chemistry: Chemistry, biology: Biology, locations: DataFrame
) -> dict[str, DataFrame]:
    """Return the filtered, deduplicated and joined tables for a period, keyed by name."""
    all_field_results = chemistry.tables["field_results"]
    return {
        "qc_results": chemistry.qc_results,
        "qc_samples": chemistry.tables["qc_samples"],
        "results_dedup": chemistry.field_results,
        "analytes": chemistry.tables["analytes"],
        "chem_merged": chemistry.merged,
        "qc_biosamples": biology.qc_samples,
        "bio_qc_results": biology.qc_results,
        "bio_field_results": biology.field_results,
        "taxa": biology.tables["taxa"],
        "sample_type_codes": biology.tables["sample_type_codes"],
        "bio_merged": biology.merged,
        "locations_sampled": get_sampled_stations(
            locations, all_field_results, chemistry.period
        ),
    }


def _count_rows_and_locations(name: str, df: DataFrame) -> DataFrame:
    location_count = (
        F.count_distinct("loc_id") if "loc_id" in df.columns else F.lit(None)
    )
    return df.agg(
        F.lit(name).alias("dataset"),
        F.count("*").alias("row_count"),
        location_count.cast("bigint").alias("location_count"),
    )


def prepare_tables(
    spark: SparkSession,
    data_dir: str,
    period: Period = ASSESSMENT_CYCLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the twelve prepared tables and return the row and station counts for each."""
    tables = read_tables(spark, data_dir, DATABASE_TABLES)
    chemistry = Chemistry(tables, period)
    biology = Biology(tables, period)
    prepared = build_prepared_tables(chemistry, biology, tables["locations"])
    written = write_datasets(
        prepared, output_dir or new_scratch_path(spark, "prepared")
    )
    return union_all(
        _count_rows_and_locations(name, df) for name, df in written.items()
    )
