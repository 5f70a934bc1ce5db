"""Stratified random samples of an exact size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnoqc.operators.joins import null_safe_join

# Each stratum is split into 2**12 hash buckets, so that no task has to sort a whole stratum.
_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_cols: Sequence[str],
    one_in_n: int,
    seed: int,
) -> DataFrame:
    """Sample `ceil(stratum_size / one_in_n)` rows per stratum and add a `stratum_size` column.

    Each row gets a seeded hash of its stratum and ids, and the rows with the smallest hashes in
    each stratum are selected. The sample is therefore independent of row order and partitioning.
    Rows are bucketed by the hash's leading bits and counted to derive each bucket's quota. Only
    buckets with a positive quota are ranked.

    Args:
        df: One row per distinct combination of `strata_cols` and `id_cols`.
    """
    row_hash = F.xxhash64(F.lit(seed), *strata_cols, *id_cols)
    hashed = df.withColumns(
        {"_ticket": row_hash, "_bucket": F.shiftright(row_hash, 64 - _BUCKET_BITS)}
    )
    bucket_key = [*strata_cols, "_bucket"]
    stratum_window = Window.partitionBy(*strata_cols)
    stratum_size = F.sum("_held").over(stratum_window)
    preceding_count = F.sum("_held").over(stratum_window.orderBy("_bucket")) - F.col(
        "_held"
    )
    quotas = (
        hashed.groupBy(*bucket_key)
        .agg(F.count("*").alias("_held"))
        .withColumns(
            {
                "stratum_size": stratum_size,
                "_quota": F.ceil(stratum_size / one_in_n) - preceding_count,
            }
        )
        .filter(F.col("_quota") > 0)
    )
    rank = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("_ticket", *id_cols)
    )
    return (
        null_safe_join(hashed, quotas, bucket_key, "inner")
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= F.col("_quota"))
        .select(*df.columns, "stratum_size")
    )
