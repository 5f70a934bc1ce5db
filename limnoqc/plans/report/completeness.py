"""Check sampling completeness by comparing collected samples with the plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.dates import sample_year
from limnoqc.operators.joins import union_all
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.sources.tables import Tables, read_tables

NORMAL_SAMPLE = "NORMAL"

_PLAN_KEY = ("loc_id", "plan_year", "sample_kind")


def compare_collected_to_plan(tables: Tables, period: Period) -> DataFrame:
    """Compute projected, collected and shortfall counts per station, year and sample kind.

    Every calendar year that overlaps the period is compared in full.

    Args:
        tables: Must contain `field_results`, `qc_samples` and `sampling_plan`.
    """
    years = period.years
    whole_years = period.whole_years

    def get_distinct_samples(df: DataFrame, sample_id_col: str) -> DataFrame:
        return (
            df.filter(whole_years.holds(sample_id_col))
            .select("loc_id", "sample_kind", sample_id_col)
            .distinct()
            .withColumn("plan_year", sample_year(sample_id_col))
            .select(*_PLAN_KEY, F.lit(0).alias("planned"), F.lit(1).alias("taken"))
        )

    normal_df = tables["field_results"].withColumn("sample_kind", F.lit(NORMAL_SAMPLE))
    qc_df = tables["qc_samples"].withColumnRenamed("qc_type", "sample_kind")
    plan_df = tables["sampling_plan"].filter(
        F.col("plan_year").between(years[0], years[-1])
    )
    count_dfs = [
        get_distinct_samples(normal_df, "sample_num"),
        get_distinct_samples(qc_df, "qc_sample"),
        plan_df.fillna(0, ["planned"]).withColumn("taken", F.lit(0)),
    ]
    return (
        union_all(count_dfs)
        .dropna(subset=list(_PLAN_KEY))
        .groupBy(*_PLAN_KEY)
        .agg(F.sum("planned").alias("projected"), F.sum("taken").alias("collected"))
        .withColumn(
            "shortfall", F.greatest(F.col("projected") - F.col("collected"), F.lit(0))
        )
    )


def samples_collected_vs_projected(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Compare normal and QC sample counts with the plan for each calendar year of the period."""
    tables = read_tables(
        spark, data_dir, ["field_results", "qc_samples", "sampling_plan"]
    )
    return compare_collected_to_plan(tables, period)
