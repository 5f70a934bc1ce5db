"""Publish field results annotated with the outcome of their QC replicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import UNCHECKED
from limnoqc.functions.criteria import is_replicate, worst_verdict
from limnoqc.functions.dates import sample_year
from limnoqc.operators.joins import null_safe_join, union_all
from limnoqc.operators.stations import SHARD_COL, StationSubset, keys_with_shard
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.field_results import RESULT_KEY, deduplicate
from limnoqc.plans.chemistry.screening import Chemistry
from limnoqc.sources.datasets import overwrite_year_partitions
from limnoqc.workspace import new_scratch_path


def with_replicate_summary(field_results: DataFrame, screened: DataFrame) -> DataFrame:
    """Add the count, maximum RPD and worst verdict of each field result's replicates."""
    key = keys_with_shard(field_results, RESULT_KEY)
    replicate_stats = (
        screened.filter(is_replicate())
        .withColumnRenamed("assoc_samp", "sample_num")
        .groupBy(*key)
        .agg(
            F.count("*").alias("replicate_count"),
            F.max("rpd").alias("max_rpd"),
            worst_verdict().alias("qc_verdict"),
        )
    )
    qualified = null_safe_join(field_results, replicate_stats, key, "left").drop(
        SHARD_COL
    )
    return qualified.fillna({"replicate_count": 0, "qc_verdict": UNCHECKED})


def results_qualified(
    spark: SparkSession,
    data_dir: str,
    period: Period = ASSESSMENT_CYCLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the period's field results with their QC verdicts, partitioned by sample year.

    Each run overwrites only the rows in its period. Other year partitions are untouched, and if the
    period covers part of a year, existing rows for the rest of that year are preserved.
    """
    chemistry = Chemistry.read(spark, data_dir, period)

    def qualify_subset(subset: StationSubset) -> DataFrame:
        entries = subset.of(chemistry.tables["field_results"])
        results = deduplicate(entries, period, hot=chemistry.hot_results)
        return with_replicate_summary(results, chemistry.screened_in(subset))

    qualified = union_all(map(qualify_subset, chemistry.stations.parts))
    path = output_dir or new_scratch_path(spark, "results_qualified")
    in_period = period.spans("sample_num")
    keep_condition = None if period == period.whole_years else ~in_period
    stored = overwrite_year_partitions(
        qualified, path, sample_year("sample_num"), period.years, keep_condition
    )
    return stored.filter(in_period)
