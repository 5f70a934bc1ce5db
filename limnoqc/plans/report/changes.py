"""Detect verdict changes caused by late-arriving data since an earlier report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.criteria import VERDICT_COLUMN, worst_verdict_or_default
from limnoqc.functions.dates import is_loaded_between
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.screening import Chemistry
from limnoqc.session import run_concurrently
from limnoqc.sources.schemas import CHEMISTRY_TABLES
from limnoqc.sources.tables import Tables, read_tables

# Date of the last fiscal year-end report.
LAST_REPORT_DAY = date(2025, 10, 1)

_QC_RESULT_KEY = ("loc_id", "qc_sample", "storet_num", "qc_type")


def filter_loaded_before(tables: Tables, cutoff_date: date) -> dict[str, DataFrame]:
    """Drop rows loaded on or after `cutoff_date` (UTC) from tables with a `loaded_at` column."""
    return {
        name: (
            df.filter(is_loaded_between(None, cutoff_date))
            if "loaded_at" in df.columns
            else df
        )
        for name, df in tables.items()
    }


def find_changed_verdicts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the QC results whose worst verdict differs between two screenings."""

    def tag_snapshot(screened_df: DataFrame, is_new: bool) -> DataFrame:
        return screened_df.select(
            *_QC_RESULT_KEY, VERDICT_COLUMN, F.lit(is_new).alias("is_new")
        )

    is_new = F.col("is_new")
    return (
        tag_snapshot(old_df, False)
        .union(tag_snapshot(new_df, True))
        .groupBy(*_QC_RESULT_KEY)
        .agg(
            worst_verdict_or_default(~is_new).alias("old_verdict"),
            worst_verdict_or_default(is_new).alias("new_verdict"),
            F.count_if(~is_new).alias("old_rows"),
            F.count_if(is_new).alias("new_rows"),
        )
        .filter(F.col("old_verdict") != F.col("new_verdict"))
    )


def report_changes(
    spark: SparkSession,
    data_dir: str,
    period: Period = ASSESSMENT_CYCLE,
    since: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Return the QC verdicts that late-arriving data has changed since an earlier report."""
    tables = read_tables(spark, data_dir, CHEMISTRY_TABLES)
    old = Chemistry(filter_loaded_before(tables, since), period)
    new = Chemistry(tables, period)
    return find_changed_verdicts(
        *run_concurrently(spark, [lambda: old.screened, lambda: new.screened])
    )
