"""Join a DataFrame to a lookup table with unique keys, when one key may hold most of the rows.

Every row gets one of 64 salts, hashed from a column that varies within its key. Lookup rows are
replicated only for the salts their key uses, so the lookup never outgrows the input and no key
sampling is needed. Adaptive execution splits any partitions that are still skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.operators.joins import null_safe_join
from limnoqc.session import is_broadcast_enabled
from limnoqc.workspace import materialize

SALT_MASK_COLUMN = "_salts"
MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 50_000

_NUM_SALTS = 64


def _salt(salt_by: str) -> Column:
    return F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS))


def collect_salt_mask(salt_by: str) -> Column:
    """Aggregate the salts used by a group's rows into a bitmask."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _salt(salt_by))
    return F.bit_or(bit).alias(SALT_MASK_COLUMN)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Perform a null-safe left or inner join, salting each key to spread its rows across tasks.

    A lookup table aggregated from `df` saves a shuffle by including `collect_salt_mask(salt_by)`.
    """
    if SALT_MASK_COLUMN not in lookup_df.columns:
        lookup_df = null_safe_join(
            df.groupBy(*keys).agg(collect_salt_mask(salt_by)), lookup_df, keys, "inner"
        )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    replicated_df = (
        lookup_df.withColumn("_salt", all_salts)
        .filter(F.bit_get(SALT_MASK_COLUMN, "_salt") == 1)
        .drop(SALT_MASK_COLUMN)
    )
    salted_df = df.withColumn("_salt", _salt(salt_by))
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def is_broadcastable(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether a materialized table of ids and numbers can be broadcast in a few megabytes.

    Spark's own estimate uses compressed file sizes and doesn't account for row fan-out.

    Args:
        row_count: An upper bound on the row count of `df`, if already known.
    """
    if not is_broadcast_enabled(df.sparkSession):
        return False
    return (df.count() if row_count is None else row_count) <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `is_broadcastable`, else sort-merge so neither side is broadcast."""
    return df.hint("broadcast" if is_broadcastable(df) else "merge")


def lookup_with_row_count(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    lookup_count: int | None = None,
) -> DataFrame:
    """Broadcast-join the lookup table if it `is_broadcastable`, else sort-merge `salted_join`."""
    if is_broadcastable(lookup_df, lookup_count):
        return null_safe_join(
            df, F.broadcast(lookup_df.drop(SALT_MASK_COLUMN)), keys, how
        )
    return salted_join(df.hint("merge"), lookup_df, keys, salt_by, how)


def adaptive_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform a null-safe left join: broadcast if the lookup's byte size is small, else salted."""
    lookup_df = materialize(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES and is_broadcast_enabled(df.sparkSession):
        return null_safe_join(df, F.broadcast(lookup_df), keys, "left")
    return salted_join(df, lookup_df, keys, salt_by)
