"""Summary statistics for the chemistry sheets. Each summary covers all sheets in one pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoqc.functions.criteria import VERDICT_COLUMN, verdict_counts
from limnoqc.operators.medians import with_median_proxy
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.sheets import RPD_SHEETS, sheet_rows
from limnoqc.workspace import materialize

_CUBE_DIMENSIONS = ("sheet", "qc_lab_id", "parameter", "year")


def _with_year(sheets: DataFrame) -> DataFrame:
    return sheets.withColumn("year", F.substring("qc_sample", 1, 4))


def pass_fail_by(sheets: DataFrame, dimension: str) -> DataFrame:
    """Compute verdict counts and fail ratio, grouped by sheet and `dimension`.

    `dimension` is an input column or the derived sampling `year`. Rows without a verdict are
    counted separately and excluded from the ratio.
    """
    return (
        _with_year(sheets)
        .groupBy("sheet", dimension)
        .agg(*verdict_counts())
        .withColumn("total", F.col("pass_count") + F.col("fail_count"))
        .withColumn("fail_ratio", F.try_divide("fail_count", "total"))
    )


def order_by_fail_ratio(dimension: str) -> list[Column]:
    """Return the per-sheet sort order for `pass_fail_by`: fail ratio descending, nulls last."""
    return [F.desc_nulls_last("fail_ratio"), F.asc_nulls_last(dimension)]


def verdict_shares(sheets: DataFrame) -> DataFrame:
    """Compute each verdict's row count and percentage per sheet, including null verdicts."""
    sheet_total = F.sum("row_count").over(Window.partitionBy("sheet"))
    return (
        sheets.groupBy("sheet", VERDICT_COLUMN)
        .agg(F.count("*").alias("row_count"))
        .withColumn("percentage", F.col("row_count") / sheet_total * 100)
    )


def rpd_statistics(sheets: DataFrame) -> DataFrame:
    """Compute the RPD count, mean and exact median for stored sediment and replicate sheets."""
    rpds = sheets.filter(F.col("sheet").isin(*RPD_SHEETS)).select("sheet", "rpd")
    return (
        with_median_proxy(rpds, ["sheet"], "rpd", "middle")
        .groupBy("sheet")
        .agg(
            F.count("rpd").alias("rpd_count"),
            F.avg("rpd").alias("mean_rpd"),
            F.median("middle").alias("median_rpd"),
        )
    )


class SheetSummary(NamedTuple):
    """A summary table definition: the function that builds it and its per-sheet sort order."""

    of: Callable[[DataFrame], DataFrame]
    order: Sequence[Column | str] = ()


def get_sheet_summaries() -> dict[str, SheetSummary]:
    """Return the report's per-sheet summary definitions, keyed by dataset name."""

    def build_ranked_summary(dimension: str) -> SheetSummary:
        return SheetSummary(
            partial(pass_fail_by, dimension=dimension), order_by_fail_ratio(dimension)
        )

    return {
        "sheet_stats_by_location": build_ranked_summary("loc_id"),
        "sheet_stats_by_parameter": build_ranked_summary("parameter"),
        "sheet_stats_by_year": SheetSummary(
            partial(pass_fail_by, dimension="year"), ["year"]
        ),
        "sheet_stats_overall": SheetSummary(verdict_shares),
        "sheet_rpd_stats": SheetSummary(rpd_statistics),
    }


def compute_fail_rate_cube(sheets: DataFrame) -> DataFrame:
    """Compute fail rates for every grouping set of sheet, lab, parameter and year.

    `left_out` is the grouping ID, with a bit set for each rolled-up dimension: 8, 4, 2 and 1
    respectively. Counts are pre-aggregated so the cube doesn't expand each input row 16 times.
    """
    return (
        _with_year(sheets.filter(F.isnotnull(VERDICT_COLUMN)))
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(F.count("*").alias("judged"), F.count_if("is_fail").alias("failed"))
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("left_out"),
            F.sum("judged").alias("total"),
            F.sum("failed").alias("fail_count"),
        )
        .select("left_out", *_CUBE_DIMENSIONS, "total", "fail_count")
        .withColumn("fail_ratio", F.col("fail_count") / F.col("total"))
    )


def sheet_stats_by_location(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Count passes and failures per station on each sheet, highest fail ratio first."""
    counts = pass_fail_by(sheet_rows(spark, data_dir, period), "loc_id")
    return counts.orderBy("sheet", *order_by_fail_ratio("loc_id"))


def sheet_stats_by_parameter(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Count passes and failures per parameter on each sheet, highest fail ratio first."""
    counts = pass_fail_by(sheet_rows(spark, data_dir, period), "parameter")
    return counts.orderBy("sheet", *order_by_fail_ratio("parameter"))


def sheet_stats_by_year(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Count passes and failures per sampling year on each sheet."""
    return pass_fail_by(sheet_rows(spark, data_dir, period), "year").orderBy(
        "sheet", "year"
    )


def sheet_stats_overall(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Compute the overall pass and fail rates of each sheet."""
    return verdict_shares(sheet_rows(spark, data_dir, period))


def sheet_rpd_stats(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Compute the mean and exact median RPD of the sediment, duplicate and split sheets."""
    return rpd_statistics(
        materialize(sheet_rows(spark, data_dir, period).select("sheet", "rpd"))
    )


def fail_rate_subtotals(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Compute fail rates by sheet, lab, parameter and year, with all subtotals for drill-down."""
    return compute_fail_rate_cube(sheet_rows(spark, data_dir, period))
