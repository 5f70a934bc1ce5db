"""Write tables bucketed by station and sample, and join them without a shuffle.

Spark avoids shuffling a bucketed table only for a plain equi-join on exactly its bucket columns.
Rows are therefore bucketed by one non-null number, `SLOT_COLUMN`, which is the only join key; the
full key is then compared null-safely among the few rows of a slot.

A hot sample would skew its bucket. Its rows are salted across negative slots instead, and go
through a regular shuffle join.

In every key here, the first column is the station and the second the sample.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limnoqc.operators.joins import null_safe_join, union_all, prefilter_unmatched
from limnoqc.operators.skew import HotGroups

SLOT_COLUMN = "sample_slot"

_NULL_KEY_SLOTS = 2**16


def _compute_slot(keys: Sequence[str]) -> Column:
    """Hash station and sample. Null samples never match, so salt them with the remaining keys."""
    station, sample, *other_keys = keys
    salts = (F.when(F.isnull(sample), F.col(name)) for name in other_keys)
    return F.shiftrightunsigned(F.xxhash64(station, sample, *salts), 1)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a name for the external table bucketing needs. Drop it on exit, keeping its files."""
    table_name = f"limnoqc_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame,
    path: str,
    sample_keys: Sequence[str],
    num_buckets: int,
    hot_samples: HotGroups,
) -> None:
    """Write a DataFrame read directly from files to a new directory, with one file per bucket.

    Files are sorted by sample id, so reading a period can skip the data outside it.
    """
    row_id_hash = F.hash(F.monotonically_increasing_id())
    slotted_df = hot_samples.route(
        df.withColumn(
            SLOT_COLUMN, -1 - F.pmod(row_id_hash, F.lit(_NULL_KEY_SLOTS)).cast("bigint")
        ),
        sample_keys,
        ordinary=lambda regular_df: regular_df.withColumn(
            SLOT_COLUMN, _compute_slot(sample_keys)
        ),
        hot=lambda hot_df: hot_df,
    )
    writer = slotted_df.repartition(num_buckets, SLOT_COLUMN).write.bucketBy(
        num_buckets, SLOT_COLUMN
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.sortBy(*reversed(sample_keys)).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession, path_glob: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Read rows and slots from the matching directories, all written with `num_buckets` buckets."""
    location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}, {SLOT_COLUMN} BIGINT) USING parquet"
            f" CLUSTERED BY ({SLOT_COLUMN}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def prefilter_by_sample(
    df: DataFrame,
    other_df: DataFrame,
    sample_keys: Sequence[str],
    other_count: float | None = None,
) -> DataFrame:
    """Prefilter rows whose sample is missing from `other_df`, without shuffling `df`.

    Bucketed input is semi-joined bucket by bucket, which works for any size of `other_df`.
    Unbucketed input falls back to `prefilter_unmatched`.
    """
    if SLOT_COLUMN not in df.columns:
        return prefilter_unmatched(df, other_df, sample_keys, other_count)
    salted_slots_df = df.sparkSession.range(-_NULL_KEY_SLOTS, 0, numPartitions=1)
    slots_df = (
        other_df.select(*sample_keys)
        .distinct()
        .select(_compute_slot(sample_keys))
        .union(salted_slots_df)
        .toDF(SLOT_COLUMN)
    )
    return df.join(slots_df.hint("shuffle_hash"), SLOT_COLUMN, "left_semi")


def split_join_inputs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_samples: HotGroups
) -> list[tuple[DataFrame, DataFrame]]:
    """Split join inputs into a pair with slots on both sides and a pair with slots on neither."""
    if SLOT_COLUMN not in left.columns + right.columns:
        return [(left, right)]
    shuffle_inputs = []
    if hot_samples:
        (left, hot_left), (right, hot_right) = (
            hot_samples.split(side, keys[:2]) for side in (left, right)
        )
        shuffle_inputs = [(hot_left.drop(SLOT_COLUMN), hot_right.drop(SLOT_COLUMN))]
    left, right = (
        (
            side
            if SLOT_COLUMN in side.columns
            else side.withColumn(SLOT_COLUMN, _compute_slot(keys))
        )
        for side in (left, right)
    )
    return [(left, right), *shuffle_inputs]


def join_on_slots(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe left join of two inputs with slots, preserving partitioning by slot."""
    aliases = {name: f"_right_{name}" for name in (SLOT_COLUMN, *keys)}
    # Compare the trailing key columns first, as they are the most likely to differ within a slot.
    left_key = F.struct(*reversed(keys))
    right_key = F.struct(*(F.col(aliases[name]).alias(name) for name in reversed(keys)))
    # Express key equality as a range predicate so Spark doesn't repartition by the full key.
    condition = (F.col(SLOT_COLUMN) == F.col(aliases[SLOT_COLUMN])) & left_key.between(
        right_key, right_key
    )
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def bucketed_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_samples: HotGroups
) -> DataFrame:
    """Perform a null-safe left join that shuffles only the `hot_samples` of a bucketed side.

    The sample column must be non-null on at least one of the two sides.
    """
    return union_all(
        (
            join_on_slots(*sides, keys).drop(SLOT_COLUMN)
            if SLOT_COLUMN in sides[0].columns
            else null_safe_join(*sides, keys, "left")
        )
        for sides in split_join_inputs(left, right, keys, hot_samples)
    )
