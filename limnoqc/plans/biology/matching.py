"""Find the most similar original for each plankton QC sample to detect swapped labels.

A visit (the samples with the same station, type and day) normally has only a few originals, which
are joined directly to each QC sample. Hot visits, those with many originals, skip this pairwise
join. They are split into tiles of bounded size, and each tile returns only the best original for
each of its QC samples.

For total densities A and B, |A - B| / (A + B) is a lower bound on the Bray-Curtis index, and a
taxon that dominates only one of the samples tightens that bound. Originals are therefore grouped
into bands by total and, where many share one, by dominant taxon. Each QC sample is compared with
the band with the smallest lower bound first, and bands that cannot improve on that match are
pruned. Samples with identical profiles are deduplicated before the search. The result is exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import COUNTED_PLANKTON_TYPES
from limnoqc.functions.dates import sample_date
from limnoqc.operators.joins import null_safe_join
from limnoqc.operators.lookups import salted_join
from limnoqc.plans.biology.profiles import (
    with_side_suffix,
    build_density_profiles,
    dissimilarity,
)
from limnoqc.session import run_concurrently
from limnoqc.sources.tables import read_tables
from limnoqc.workspace import materialize

# Visits with more than MAX_JOINED_ORIGINALS distinct originals are hot and are split into tiles
# of roughly TILE_SAMPLES samples per side.
MAX_JOINED_ORIGINALS = 16
TILE_SAMPLES = 1000

# Maximum ratio between the total densities of originals in the same band.
_BAND_RATIO = 1.25
_ROUNDING_TOLERANCE = 1e-9

# A dominant taxon gets its own band when its originals fill at least this fraction of a tile.
_OWN_BAND_FRACTION = 0.25

_VISIT_KEY = ("loc_id", "sample_type", "sample_date")
_QC_SAMPLE_KEY = (*_VISIT_KEY, "qc_sample")
_PAIR_KEY = (*_QC_SAMPLE_KEY, "sample_num")
_QC_PROFILE_KEY = (*_VISIT_KEY, "qc_profile")
_BAND_KEY = (*_VISIT_KEY, "band")
_MATCH_SCHEMA = (
    "loc_id string, sample_type string, sample_date date, qc_profile string, sample_num string,"
    " candidate_count bigint, best_index double"
)


def find_best_matches(
    qc_bioresults: DataFrame, bioresults: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each counted QC sample's most similar original with the same station, type and day."""
    qc_samples = build_density_profiles(
        _filter_counted_plankton(qc_bioresults, "qc_sample"), _QC_SAMPLE_KEY
    )
    qc_samples = qc_samples.withColumn("qc_profile", F.sha1(F.to_json("taxa")))
    # Deduplicate originals with identical profiles, since ties are broken by the lowest sample ID.
    originals = (
        build_density_profiles(
            _filter_counted_plankton(bioresults, "sample_num"),
            [*_VISIT_KEY, "sample_num"],
        )
        .groupBy(*_VISIT_KEY, "taxa", "total")
        .agg(F.min("sample_num").alias("sample_num"), F.count("*").alias("copies"))
    )
    jobs = [partial(materialize, df) for df in (qc_samples, originals)]
    qc_samples, originals = run_concurrently(links.sparkSession, jobs)
    visits = originals.groupBy(*_VISIT_KEY).agg(
        F.sum("copies").alias("candidate_count"),
        F.count("*").alias("distinct_originals"),
    )
    replicates = null_safe_join(
        qc_samples.drop("qc_sample").distinct(), visits, _VISIT_KEY, "inner"
    )

    is_hot = F.col("distinct_originals") > MAX_JOINED_ORIGINALS
    matches = _compare_by_join(replicates.where(~is_hot), originals)
    if not visits.where(is_hot).isEmpty():
        hot_replicates = materialize(replicates.where(is_hot))
        hot_originals = null_safe_join(
            originals, visits.where(is_hot), _VISIT_KEY, "left_semi"
        )
        matches = matches.unionByName(
            _compare_by_band(hot_replicates, materialize(_assign_bands(hot_originals)))
        )
    best_matches = matches.groupBy(*_QC_PROFILE_KEY, "candidate_count").agg(
        F.min(F.struct("best_index", "sample_num")).alias("best")
    )
    qc_sample_keys = qc_samples.drop("taxa", "total")
    best_matches = salted_join(
        qc_sample_keys, best_matches, _QC_PROFILE_KEY, "qc_sample", "inner"
    ).select("*", "best.*")
    linked_pairs = (
        _filter_counted_plankton(links, "qc_sample")
        .select(*_QC_SAMPLE_KEY, "assoc_samp")
        .toDF(*_PAIR_KEY)
        .distinct()
    )
    return null_safe_join(
        best_matches,
        linked_pairs.withColumn("is_linked", F.lit(True)),
        _PAIR_KEY,
        "left",
    ).select(
        "loc_id",
        "qc_sample",
        "sample_type",
        "candidate_count",
        F.col("sample_num").alias("best_sample"),
        "best_index",
        F.isnotnull("is_linked").alias("is_linked"),
    )


def _filter_counted_plankton(rows: DataFrame, id_col: str) -> DataFrame:
    dated_rows = rows.withColumn("sample_date", sample_date(id_col)).dropna(
        subset=list(_VISIT_KEY)
    )
    return dated_rows.where(F.col("sample_type").isin(*COUNTED_PLANKTON_TYPES))


def _compare_by_join(replicates: DataFrame, originals: DataFrame) -> DataFrame:
    pairs = null_safe_join(
        with_side_suffix(replicates, "qc"),
        with_side_suffix(originals, "og"),
        _VISIT_KEY,
        "inner",
    )
    bc_index = dissimilarity("og", "qc").alias("best_index")
    return pairs.select(*_QC_PROFILE_KEY, "sample_num", "candidate_count", bc_index)


def _assign_bands(originals: DataFrame) -> DataFrame:
    """Add each original's `band`, its `peak` density, and the band's `dominant` taxon, if any."""
    peak = F.array_max("taxa.density")
    peak_taxon = F.get("taxa.taxacode", F.array_position("taxa.density", peak) - 1)
    level = F.floor(F.log(_BAND_RATIO, "total"))
    group_keys = [*_VISIT_KEY, "level", "taxon"]
    binned = originals.withColumns({"peak": peak, "taxon": peak_taxon, "level": level})
    is_frequent = F.count("*") >= _OWN_BAND_FRACTION * TILE_SAMPLES
    dominant_taxa = binned.groupBy(*group_keys).agg(
        F.when(is_frequent, F.col("taxon")).alias("dominant")
    )
    banded = salted_join(binned, dominant_taxa, group_keys, "sample_num", "inner")
    return banded.withColumn("band", F.concat_ws(" ", "level", "dominant"))


def _compare_by_band(replicates: DataFrame, originals: DataFrame) -> DataFrame:
    def compute_lower_bound(stats: Column) -> Column:
        total, dominant = F.col("total"), stats.dominant
        dominant_density = F.zeroifnull(
            F.try_element_at(F.map_from_entries("taxa"), dominant)
        )
        qc_density = F.when(dominant.isNull(), F.array_max("taxa.density")).otherwise(
            dominant_density
        )
        # Summed over all taxa, |og - qc| = 2 * max(og - qc, 0) - (og - qc).
        excess = F.greatest(stats.peak - qc_density, F.lit(0.0))
        min_l1_distance = F.greatest(excess, 2 * excess - (stats.most - total))
        bound_from_totals = (stats.least - total) / (stats.least + total)
        lower_bound = F.greatest(
            min_l1_distance / (stats.most + total), bound_from_totals
        )
        return F.struct(lower_bound.alias("least_index"), stats.band.alias("band"))

    min_max_aggs = F.min("total").alias("least"), F.max("total").alias("most")
    band_stats = originals.groupBy(*_BAND_KEY, "dominant").agg(
        *min_max_aggs, F.min("peak").alias("peak")
    )
    band_list = F.collect_list(
        F.struct("band", "dominant", "least", "most", "peak")
    ).alias("bands")
    replicates = null_safe_join(
        replicates, band_stats.groupBy(*_VISIT_KEY).agg(band_list), _VISIT_KEY, "inner"
    )
    ranked_bands = F.sort_array(F.transform("bands", compute_lower_bound))
    initial_matches = materialize(
        _compare_in_tiles(replicates, F.slice(ranked_bands, 1, 1), originals)
    )
    upper_bounds = initial_matches.groupBy(*_QC_PROFILE_KEY).agg(
        (F.min("best_index") + _ROUNDING_TOLERANCE).alias("to_beat")
    )
    remaining_bands = F.filter(
        ranked_bands, lambda band, i: (i > 0) & (band.least_index <= F.col("to_beat"))
    )
    replicates = null_safe_join(replicates, upper_bounds, _QC_PROFILE_KEY, "inner")
    return initial_matches.unionByName(
        _compare_in_tiles(replicates, remaining_bands, originals)
    )


def _compare_in_tiles(
    replicates: DataFrame, bands: Column, originals: DataFrame
) -> DataFrame:
    replicates = replicates.withColumn("band", F.explode(bands.band))
    band_sizes = originals.groupBy(*_BAND_KEY).agg(F.count("*").alias("in_band"))
    grid = null_safe_join(replicates, band_sizes, _BAND_KEY, "inner").groupBy(
        *_BAND_KEY, "candidate_count"
    )
    grid = grid.agg(
        F.ceil(F.count("*") / TILE_SAMPLES).alias("qc_tile"),
        F.ceil(F.max("in_band") / TILE_SAMPLES).alias("og_tile"),
    )

    def assign_tiles(
        profiles: DataFrame, id_col: str, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        """Hash each sample to one grid row or column and replicate it to every tile in it."""
        samples = profiles.select(
            *_BAND_KEY, id_col, "taxa.taxacode", "taxa.density", "total"
        )
        return (
            null_safe_join(samples, grid, _BAND_KEY, "inner")
            .withColumn(hash_axis, F.pmod(F.xxhash64(id_col), hash_axis))
            .withColumn(
                replication_axis,
                F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1)),
            )
        )

    def find_best_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        qc = tile.dropna(subset="qc_profile")
        og = tile.dropna(subset="sample_num").sort_values("sample_num")
        if qc.empty or og.empty:
            return pd.DataFrame()
        # Taxa on only one side add no shared density. They map to index -1, an all-zero last row.
        qc_taxa, og_taxa = (
            pd.Index(np.concatenate(side["taxacode"].tolist())) for side in (qc, og)
        )
        shared_taxa = qc_taxa.unique().intersection(og_taxa.unique())
        densities = np.zeros((len(shared_taxa) + 1, len(og)))
        for col_idx, original in enumerate(og.itertuples()):
            densities[shared_taxa.get_indexer(original.taxacode), col_idx] = (
                original.density
            )
        densities[-1] = 0
        og_ids = og["sample_num"].to_numpy()
        og_totals = og["total"].to_numpy()
        best_samples, best_indexes = [], []
        for sample in qc.itertuples():
            aligned_densities = densities[shared_taxa.get_indexer(sample.taxacode)]
            shared_sums = np.minimum(aligned_densities, sample.density[:, None]).sum(
                axis=0
            )
            bc_indexes = 1 - 2 * shared_sums / (og_totals + sample.total)
            best_samples.append(og_ids[bc_indexes.argmin()])
            best_indexes.append(bc_indexes.min())
        matches = qc[[*_QC_PROFILE_KEY, "candidate_count"]]
        return matches.assign(sample_num=best_samples, best_index=best_indexes)

    tiled_replicates = assign_tiles(replicates, "qc_profile", "qc_tile", "og_tile")
    tiled_originals = assign_tiles(originals, "sample_num", "og_tile", "qc_tile")
    tiles = tiled_replicates.unionByName(tiled_originals, allowMissingColumns=True)
    return tiles.groupBy(*_BAND_KEY, "qc_tile", "og_tile").applyInPandas(
        find_best_in_tile, _MATCH_SCHEMA
    )


def bio_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plankton QC sample's most similar original and whether the two are linked."""
    tables = read_tables(
        spark, data_dir, ["qc_bioresults", "bioresults", "qc_biosamples"]
    )
    return find_best_matches(
        tables["qc_bioresults"], tables["bioresults"], tables["qc_biosamples"]
    )
