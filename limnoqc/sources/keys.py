"""Join keys for the sample and result tables, and exact statistics on their distribution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.operators.joins import null_safe_join, union_all
from limnoqc.operators.skew import find_hot_groups, key_array
from limnoqc.period import Period
from limnoqc.session import estimate_num_tasks

# Above this row count, a key is tracked individually and a sample is too large for a bucketed join.
LARGE_KEY_ROWS = 500
HEAVY_KEY_PERCENT = 1

STATION, SAMPLE, MATCH = KEY_LEVELS = ("station", "sample", "match")

QC_SAMPLE_KEY = ("loc_id", "qc_sample")

# The join key of each table. The first column identifies the station, the second the sample.
MATCH_KEYS = {
    "qc_results": ("loc_id", "qc_sample", "qc_type"),
    "qc_samples": ("loc_id", "qc_sample", "qc_type"),
    "field_results": ("loc_id", "sample_num", "storet_num"),
    "qc_biosamples": ("loc_id", "qc_sample", "qc_type", "sample_type"),
    "qc_bioresults": ("loc_id", "qc_sample", "qc_type", "sample_type"),
    "bioresults": ("loc_id", "sample_num", "taxacode"),
}


class MatchSpec(NamedTuple):
    """Table names for a QC join: `qc` rows join to their `originals` through the sample `links`."""

    qc: str
    links: str
    originals: str

    @property
    def linked(self) -> str:
        """The table name used in statistics for QC rows rekeyed to match their originals."""
        return f"linked_{self.qc}"

    @property
    def linked_key(self) -> tuple[str, str, str]:
        """The join key to the originals: station, associated sample, and analyte or taxon."""
        return "loc_id", "assoc_samp", MATCH_KEYS[self.originals][-1]

    def can_match(self, period: Period) -> Column:
        """Return the condition for a joinable `assoc_samp`; chemistry limits it to the period."""
        return (
            period.spans("assoc_samp")
            if self == CHEMISTRY
            else F.isnotnull("assoc_samp")
        )

    def link_copies(self, links: DataFrame) -> DataFrame:
        """Deduplicate links, recording each link's row count in `copies`."""
        join_key = MATCH_KEYS[self.links]
        return links.groupBy(*join_key, "assoc_samp").agg(F.count("*").alias("copies"))

    def linked_counts(self, qc: DataFrame, link_counts: DataFrame) -> DataFrame:
        """Return partial row counts per `linked_key`.

        Duplicate links multiply the count instead of fanning out the join.
        """
        join_key = MATCH_KEYS[self.qc]
        joined_df = null_safe_join(
            qc.groupBy(*join_key, self.linked_key[-1]).count(),
            link_counts,
            join_key,
            "left",
        )
        row_count = F.col("count").cast("double") * F.coalesce("copies", F.lit(1))
        return joined_df.select(*self.linked_key, row_count.alias("count"))


CHEMISTRY = MatchSpec("qc_results", "qc_samples", "field_results")
BIOLOGY = MatchSpec("qc_bioresults", "qc_biosamples", "bioresults")


def _key_levels(key_cols: Sequence[str]) -> list[tuple[str, Column]]:
    return [
        (STATION, key_array(key_cols[:1])),
        (SAMPLE, key_array(key_cols[:2])),
        (MATCH, key_array(key_cols)),
    ]


def _rollup_key_sizes(
    counts: DataFrame, table_name: str, key_levels: Sequence[tuple[str, Column]]
) -> DataFrame:
    """Roll up full-key counts into a `size` for each `key` at each of the given levels."""
    level_structs = [
        F.struct(F.lit(level).alias("key_level"), key.alias("key"))
        for level, key in key_levels
    ]
    exploded_df = counts.select(
        F.lit(table_name).alias("table_name"),
        F.inline(F.array(*level_structs)),
        "count",
    )
    return exploded_df.groupBy("table_name", "key_level", "key").agg(
        F.sum("count").alias("size")
    )


def _compute_table_key_sizes(
    df: DataFrame, table_name: str, num_tasks: int
) -> DataFrame:
    """Compute key sizes like `_rollup_key_sizes`, for a table whose keys are mostly distinct.

    Map-side aggregation gains nothing here, so except for hot samples, keys are shuffled
    unaggregated into partitions of bounded size.
    """
    join_key = MATCH_KEYS[table_name]
    sample_key = join_key[:2]

    def count_keys(subset: DataFrame) -> DataFrame:
        match_counts = subset.groupBy(*join_key).count()
        sample_counts = match_counts.groupBy(*sample_key).agg(
            F.sum("count").alias("count")
        )
        return union_all(
            counts.select(F.lit(level), key_expr, "count").toDF(
                "key_level", "key", "size"
            )
            for counts, (level, key_expr) in zip(
                (sample_counts, match_counts), _key_levels(join_key)[1:]
            )
        )

    hot_groups = find_hot_groups(df, sample_key)
    sizes = hot_groups.route(
        df,
        sample_key,
        lambda subset: count_keys(subset.repartition(num_tasks, *sample_key)),
        count_keys,
    )
    sample_sizes = sizes.filter(F.col("key_level") == SAMPLE).withColumn(
        "key", F.slice("key", 1, 1)
    )
    station_sizes = sample_sizes.groupBy("key").agg(F.sum("size").alias("size"))
    sizes = sizes.unionByName(station_sizes.withColumn("key_level", F.lit(STATION)))
    return sizes.withColumn("table_name", F.lit(table_name))


def profile_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Compute a table's key statistics at all levels with one shuffle of the key columns.

    Each large or heavy `key` gets its own row; the rest are aggregated into a row with a null key.
    """
    size = F.col("size")
    key = F.col("key")
    row_count = df.count()
    is_heavy = 100 * size > HEAVY_KEY_PERCENT * row_count
    tracked_key = F.when(is_heavy | (size > LARGE_KEY_ROWS), key).alias("key")
    sizes = _compute_table_key_sizes(
        df, table_name, estimate_num_tasks(df.sparkSession, row_count)
    )
    return sizes.groupBy("table_name", "key_level", tracked_key).agg(
        F.sum(size).alias("row_count"),
        F.sum(F.when(F.exists(key, F.isnull), size).otherwise(0)).alias(
            "null_key_rows"
        ),
        F.count("*").alias("key_count"),
        F.count_if(size > 1).alias("repeated_keys"),
        F.count_if(is_heavy).alias("heavy_keys"),
        F.max(size).alias("max_key_rows"),
    )


def summarize_key_profiles(profiles: DataFrame) -> DataFrame:
    """Aggregate `profile_keys` output per table and key level, with zeros for empty tables."""
    all_levels = [
        {"table_name": name, "key_level": level}
        for name in MATCH_KEYS
        for level in KEY_LEVELS
    ]
    all_levels = profiles.sparkSession.createDataFrame(pa.Table.from_pylist(all_levels))
    sum_cols = (
        "row_count",
        "null_key_rows",
        "key_count",
        "repeated_keys",
        "heavy_keys",
    )
    max_key_rows = F.max("max_key_rows").alias("max_key_rows")
    return (
        profiles.unionByName(all_levels, allowMissingColumns=True)
        .groupBy("table_name", "key_level")
        .agg(*(F.sum(name).alias(name) for name in sum_cols), max_key_rows)
        .fillna(0)
    )


def _listed(key_stats: DataFrame, size_col: str, is_heavy: Column) -> DataFrame:
    size_col = F.col(size_col).cast("double").alias("size")
    return key_stats.select(
        "table_name", "key_level", "key", size_col, is_heavy.alias("is_heavy")
    )


def large_keys(profiles: DataFrame) -> DataFrame:
    """Return the keys tracked individually in the profiles, with their `size` and `is_heavy` flag.

    Rows with a null key hold the table's total row count.
    """
    tracked_keys = _listed(
        profiles.filter(F.isnotnull("key")), "row_count", F.col("heavy_keys") > 0
    )
    totals = (
        summarize_key_profiles(profiles)
        .filter(F.col("row_count") > 0)
        .withColumn("key", F.lit(None))
    )
    return tracked_keys.union(_listed(totals, "row_count", F.lit(False)))


def find_large_linked_keys(
    tables: Mapping[str, DataFrame], match_spec: MatchSpec
) -> DataFrame:
    """Return the equivalent of `large_keys` for QC rows keyed by their associated original."""
    link_counts = match_spec.link_copies(tables[match_spec.links])
    counts = match_spec.linked_counts(tables[match_spec.qc], link_counts)
    total_level = MATCH, F.lit(None).cast("array<string>")
    sizes = _rollup_key_sizes(
        counts,
        match_spec.linked,
        [*_key_levels(match_spec.linked_key)[1:], total_level],
    )
    return _listed(sizes.filter(F.col("size") > LARGE_KEY_ROWS), "size", F.lit(False))
