"""Build per-sample taxon density profiles for whole-sample comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.functions.measures import bray_curtis_index


def sum_taxon_densities(counts: DataFrame, sample_key: Sequence[str]) -> DataFrame:
    """Sum positive densities by sample and taxon, ignoring null taxon codes."""
    return (
        counts.filter(F.isnotnull("taxacode") & (F.col("density") > 0))
        .groupBy(*sample_key, "taxacode")
        .agg(F.sum("density").alias("density"))
    )


def build_density_profiles(counts: DataFrame, sample_key: Sequence[str]) -> DataFrame:
    """Return the key, `taxa` array and `total` density of each sample with a positive density.

    `taxa` holds (taxacode, density) structs sorted by code. Densities are summed per taxon before
    being collected, so the array size is bounded by the number of taxa, not of input rows.
    """
    return (
        sum_taxon_densities(counts, sample_key)
        .groupBy(*sample_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("taxacode", "density"))).alias("taxa")
        )
        .withColumn("total", _array_sum(F.col("taxa.density")))
    )


def _array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def shared_density(taxa_a: Column, taxa_b: Column) -> Column:
    """Sum the per-taxon minimum density over the taxa present in both profiles."""
    min_densities = F.map_zip_with(
        F.map_from_entries(taxa_a),
        F.map_from_entries(taxa_b),
        lambda _, a, b: F.when(a.isNull() | b.isNull(), 0.0).otherwise(F.least(a, b)),
    )
    return _array_sum(F.map_values(min_densities))


def with_side_suffix(profiles: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    """Append `_<side>` to the names of `taxa`, `total` and any `extra_cols`."""
    renames = {name: f"{name}_{side}" for name in ("taxa", "total", *extra_cols)}
    return profiles.withColumnsRenamed(renames)


def dissimilarity(side_a: str, side_b: str) -> Column:
    """Return the Bray-Curtis index between the two profiles with the given column suffixes."""
    shared_sum = shared_density(F.col(f"taxa_{side_a}"), F.col(f"taxa_{side_b}"))
    return bray_curtis_index(
        F.col(f"total_{side_a}"), F.col(f"total_{side_b}"), shared_sum
    )
