"""Tests that observed metrics stay exact when Spark recomputes or skips partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from limnoqc.operators.tallies import ObservedMetrics
from tests.comparing import count_spark_jobs


def test_totals_across_dataframes_trigger_no_extra_jobs(spark):
    metrics = ObservedMetrics()
    first_df = metrics.watch(spark.range(100, numPartitions=4), rows=1, ids=F.col("id"))
    second_df = metrics.watch(spark.range(3, numPartitions=8), rows=1)
    first_df.union(second_df).filter("id > 1").groupBy(
        F.col("id") % 3
    ).count().collect()
    assert count_spark_jobs(spark, metrics.totals) == 0
    assert metrics.totals() == {"rows": 103, "ids": 4950}


def test_recomputed_partitions_are_counted_once(spark):
    metrics = ObservedMetrics()
    # Sampling range boundaries for the sort recomputes the input, as executor loss would.
    metrics.watch(spark.range(100, numPartitions=4), rows=1).orderBy(
        F.hash("id")
    ).collect()
    assert metrics.totals() == {"rows": 100} and metrics.recounted == {"rows"}


def test_rows_pruned_by_optimizer_are_counted(spark):
    metrics = ObservedMetrics()
    metrics.watch(spark.range(100), rows=1).join(
        spark.range(5).limit(0), "id"
    ).collect()
    assert metrics.totals() == {"rows": 100} and metrics.recounted == {"rows"}
