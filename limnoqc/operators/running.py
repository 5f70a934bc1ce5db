"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnoqc.operators.joins import null_safe_join
from limnoqc.workspace import materialize


def with_exclusive_running_sum(
    df: DataFrame, group_cols: Sequence[str], order_col: str, amount: Column
) -> DataFrame:
    """Add a `before` column with the sum of `amount` over the preceding rows of each group.

    `order_col` must have no ties within a group. Groups are range-partitioned and summed across
    many tasks; only the per-range totals are combined in a single task.
    """

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], sort_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    range_key = [*group_cols, "_range"]
    partitioned = df.repartitionByRange(*group_cols, order_col).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = partitioned.groupBy(*range_key).agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        *range_key,
        sum_preceding(F.col("_total"), group_cols, "_range").alias("_carried"),
    )
    running_sum = F.col("_carried") + sum_preceding(amount, range_key, order_col)
    joined = null_safe_join(partitioned, offsets, range_key, "inner")
    return joined.withColumn("before", running_sum).drop("_range", "_carried")
