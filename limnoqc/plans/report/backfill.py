"""Resumable backfill of historical chemistry sheets, with one report per year."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limnoqc.functions.criteria import verdict_counts
from limnoqc.operators.joins import union_all
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.screening import Chemistry
from limnoqc.plans.chemistry.sheets import route_to_sheets
from limnoqc.session import run_concurrently
from limnoqc.sources.datasets import read_dataset, write_dataset
from limnoqc.sources.files import HadoopFolder
from limnoqc.sources.schemas import CHEMISTRY_TABLES
from limnoqc.sources.tables import Tables, read_tables
from limnoqc.workspace import new_scratch_path

FINISHED_MARKER = "_FINISHED"


class AnnualReportStore:
    """A directory of annual reports, which is also the only record of backfill progress.

    A year is complete once its marker file, which contains the schema of its sheets, is published.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._output_dir = output_dir

    def unfinished(self, years: Sequence[int]) -> list[int]:
        """Return the years whose reports are missing or partially written."""
        return [year for year in years if not self._folder(year).has(FINISHED_MARKER)]

    def backfill(
        self, tables: Tables, years: Sequence[int], at_most: int | None = None
    ) -> None:
        """Write reports for pending years, overwriting partial output and skipping completed years.

        Args:
            at_most: Maximum number of years to write, for example to fit a maintenance window.
        """
        pending_years = self.unfinished(years)[:at_most]
        run_concurrently(
            self._spark, [partial(self._write, tables, year) for year in pending_years]
        )

    def read(self, year: int) -> DataFrame:
        """Read the sheets for a completed year."""
        schema = StructType.fromJson(
            json.loads(self._folder(year).read_text(FINISHED_MARKER))
        )
        return read_dataset(self._spark, f"{self._path(year)}/chem_qc_sheets", schema)

    def tally(self, years: Sequence[int]) -> DataFrame:
        """Count rows, passes and failures per sheet for each of the given completed years."""
        return (
            union_all(
                self.read(year).withColumn("report_year", F.lit(year)) for year in years
            )
            .groupBy("report_year", "sheet")
            .agg(F.count("*").alias("row_count"), *verdict_counts())
            .drop("na_count")
        )

    def _write(self, tables: Tables, year: int) -> None:
        sheets_df = route_to_sheets(
            Chemistry(tables, Period.calendar_year(year)).screened
        )
        dataset = write_dataset(
            sheets_df, f"{self._path(year)}/chem_qc_sheets", split_by=["sheet"]
        )
        self._folder(year).publish_text(FINISHED_MARKER, dataset.schema.json())

    def _path(self, year: int) -> str:
        return f"{self._output_dir}/{Period.calendar_year(year).report_name}"

    def _folder(self, year: int) -> HadoopFolder:
        return HadoopFolder(self._spark, self._path(year))


def annual_report_backfill(
    spark: SparkSession,
    data_dir: str,
    period: Period = ASSESSMENT_CYCLE,
    output_dir: str | None = None,
    years_per_run: int = 2,
) -> DataFrame:
    """Backfill the period's annual reports in batches and return counts per year and sheet."""
    if years_per_run < 1:
        raise ValueError("a run must write at least one year")
    tables = read_tables(spark, data_dir, CHEMISTRY_TABLES)
    store = AnnualReportStore(
        spark, output_dir or new_scratch_path(spark, "annual_reports")
    )
    while store.unfinished(period.years):
        store.backfill(tables, period.years, at_most=years_per_run)
    return store.tally(period.years)
