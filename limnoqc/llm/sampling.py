"""Deterministic random numbers and bounded samples for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.operators.lookups import adaptive_lookup


def uniform(*key_cols: Column | str) -> Column:
    """Hash `key_cols` to a uniform value strictly between 0 and 1, stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*key_cols), 12) + 0.5) / float(2**52)


def balanced_sample(df: DataFrame, group_col: str, id_col: str, size: int) -> DataFrame:
    """Sample at most `size` rows, about evenly across groups. Larger groups fill any shortfall.

    The sample and its order don't depend on how `df` is partitioned.
    """
    group_sizes_df = df.groupBy(group_col).agg(F.count("*").alias("_group_rows"))
    approx_rank = uniform(id_col) * F.col("_group_rows")
    candidates_df = adaptive_lookup(df, group_sizes_df, [group_col], id_col).filter(
        approx_rank < size
    )
    sorted_df = candidates_df.orderBy(approx_rank, F.xxhash64(*df.columns))
    return sorted_df.limit(size).drop("_group_rows")
