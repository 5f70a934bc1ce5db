"""Lab turnaround times, which indicate when a period's report can be finalized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoqc.functions.dates import sample_date, utc_date
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.sources.tables import read_tables

# Entry delay percentiles reported for each lab.
_DELAY_PERCENTILES = (50, 90, 99)


def compute_entry_delays(
    field_results: DataFrame, qc_results: DataFrame, period: Period
) -> DataFrame:
    """Compute the p50, p90, p99 and maximum days from sampling to entry per lab and sample year.

    Delays are whole days, so their histogram is small and gives exact quantiles.
    """

    def select_delays(results: DataFrame, sample_id_col: str) -> DataFrame:
        sampling_date = sample_date(sample_id_col)
        return results.filter(period.holds(sample_id_col)).select(
            "lab_id",
            F.year(sampling_date).alias("sample_year"),
            F.datediff(utc_date("loaded_at"), sampling_date).alias("days"),
        )

    lab_year_window = Window.partitionBy("lab_id", "sample_year")
    count_exprs = {
        "entered": F.sum("count").over(lab_year_window.orderBy("days")),
        "result_count": F.sum("count").over(lab_year_window),
    }
    percentile_exprs = [
        F.min(
            F.when(
                100 * F.col("entered") >= percentile * F.col("result_count"),
                F.col("days"),
            )
        ).alias(f"days_to_{percentile}_percent")
        for percentile in _DELAY_PERCENTILES
    ]
    return (
        select_delays(field_results, "sample_num")
        .union(select_delays(qc_results, "qc_sample"))
        .groupBy("lab_id", "sample_year", "days")
        .count()
        .withColumns(count_exprs)
        .groupBy("lab_id", "sample_year", "result_count")
        .agg(*percentile_exprs, F.max("days").alias("days_to_last"))
    )


def lab_turnaround(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Report the days from sampling to result entry per lab and sample year."""
    tables = read_tables(spark, data_dir, ["field_results", "qc_results"])
    return compute_entry_delays(tables["field_results"], tables["qc_results"], period)
