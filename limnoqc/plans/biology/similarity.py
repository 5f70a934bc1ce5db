"""Search the whole archive for samples from different stations that are as similar as replicates.

A Bray-Curtis index u corresponds to a weighted Jaccard similarity of (1 - u) / (1 + u), so weighted
MinHash (Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010) hashes
similar samples to the same bucket. Samples with identical counts are deduplicated into one profile.
The exact index is computed only for samples from different stations that share a bucket and have
sufficiently close totals.

A large archive needs hundreds of LSH bands, too many to shuffle one row per band. Bands are
therefore grouped into families that share a hash prefix. Each profile is shuffled once per family,
to the task that holds all profiles with that prefix. The task computes the remaining hashes,
compares the candidates and emits only the similar pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import BRAY_CURTIS_LIMIT, COUNTED_PLANKTON_TYPES
from limnoqc.operators.joins import null_safe_join
from limnoqc.plans.biology.profiles import with_side_suffix, build_density_profiles
from limnoqc.shipping import ship_package
from limnoqc.sources.tables import read_table
from limnoqc.workspace import materialize

PROFILES_PER_BLOCK = 25_000

_SAMPLE_KEY = ("sample_type", "loc_id", "sample_num")

_PROFILE_BATCH_SIZE = 256
_DENSITY_BATCH_SIZE = 2**21
_ROUNDING_TOLERANCE = 1e-9

# Each extra hash per band cuts random collisions about fourfold but needs two thirds more bands.
_MIN_BAND_WIDTH = 5
_SAMPLES_AT_MIN_BAND_WIDTH = 20_000
_COLLISION_REDUCTION_PER_HASH = 4

# Bands in a family share a hash prefix. The family recall applies to pairs that match on it.
_MIN_SHARED_HASHES = 2
_MAX_LOCAL_HASHES = 7
_FAMILY_RECALL = 0.8

# Up to this bucket size, comparing all pairs is cheaper than computing more hashes.
_FEW_PROFILES = 100


def compute_band_count(
    width: int, limit: float, recall: float, compare_prob: float = 1.0
) -> int:
    """Return the number of bands of `width` hashes needed to reach `recall` for pairs at `limit`.

    Args:
        compare_prob: Probability that a pair that collides in a band is then compared.
    """
    match_prob = compare_prob * _min_jaccard_similarity(limit) ** width
    return math.ceil(math.log(1 - recall) / math.log(1 - match_prob))


def choose_band_width(num_samples: int) -> int:
    """Choose the hashes per band to keep random collisions per sample about constant at any size."""
    growth = max(num_samples / _SAMPLES_AT_MIN_BAND_WIDTH, 1)
    return _MIN_BAND_WIDTH + math.ceil(math.log(growth, _COLLISION_REDUCTION_PER_HASH))


def _min_jaccard_similarity(limit: float) -> float:
    """Return the weighted Jaccard similarity at `limit`, a lower bound on a match's totals ratio."""
    return (1 - limit) / (1 + limit)


class _ProfileBatch:
    """The profiles held by one task, with their entries stored in flat arrays."""

    def __init__(self, taxon_ids: pa.Array, densities: pa.Array) -> None:
        self._lengths = pc.list_value_length(taxon_ids).to_numpy().astype(np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._densities = pc.list_flatten(densities).to_numpy()
        ids = pc.list_flatten(taxon_ids).to_numpy()
        self.taxon_ids, self._taxa = np.unique(ids, return_inverse=True)

    def buckets(self, bands: int, width: int, seeds: list[int]) -> np.ndarray:
        """Compute each profile's bucket per band from `bands * width` weighted MinHash values."""
        num_hashes = bands * width
        draws = np.empty((3, len(self.taxon_ids), num_hashes), np.float32)
        for taxon_idx, taxon_id in enumerate(self.taxon_ids.tolist()):
            rng = np.random.default_rng([*seeds, taxon_id % 2**64])
            (step, scale), offset = rng.gamma(2.0, size=(2, num_hashes)), rng.random(
                num_hashes
            )
            draws[:, taxon_idx] = step, offset, np.log(scale) + step * (offset - 1)
        multipliers = np.random.default_rng(seeds).integers(0, 2**63, num_hashes) | 1
        log_densities = np.log(self._densities).astype(np.float32)

        buckets = np.empty((len(self._starts), bands), np.int64)
        for batch_start in range(0, len(buckets), _PROFILE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PROFILE_BATCH_SIZE)
            starts = self._starts[batch]
            lengths = self._lengths[batch]
            minima = np.full((len(starts), num_hashes), np.inf, np.float32)
            for position in range(lengths.max()):
                entry_idx = starts + np.minimum(position, lengths - 1)
                step, offset, base = draws.take(self._taxa[entry_idx], axis=1)
                level = np.floor(log_densities[entry_idx, None] / step + offset)
                np.minimum(minima, base - step * level, out=minima)
            # The minimum is determined by the selected taxon and level, so hash it in their place.
            buckets[batch] = (
                (minima.view(np.int32) * multipliers)
                .reshape(-1, bands, width)
                .sum(axis=2)
            )
        return buckets

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Sum the minimum density of each shared taxon for each pair of profiles."""
        unique_left, rows = np.unique(left, return_inverse=True)
        dense_left = np.zeros((len(unique_left), len(self.taxon_ids)))
        entry_rows, taxa, densities = self._entries(unique_left)
        dense_left[entry_rows, taxa] = densities
        pairs, taxa, densities = self._entries(right)
        return np.bincount(
            pairs, np.minimum(dense_left[rows[pairs], taxa], densities), len(left)
        )

    def _entries(
        self, profile_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the profiles' entries as COO arrays: position in `profile_idx`, taxon, density."""
        lengths = self._lengths[profile_idx]
        entry_rows = np.repeat(np.arange(len(profile_idx)), lengths)
        offsets = self._starts[profile_idx] - (np.cumsum(lengths) - lengths)
        entry_idx = np.arange(len(entry_rows)) + offsets[entry_rows]
        return entry_rows, self._taxa[entry_idx], self._densities[entry_idx]


def _iter_candidate_pairs(
    buckets: np.ndarray, stations: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield same-bucket, different-station row pairs as 2 x n arrays, with n <= `batch_size`."""
    order = np.lexsort((stations, buckets))
    new_bucket, new_station = (
        np.diff(values[order]) != 0 for values in (buckets, stations)
    )

    def get_run_ends(is_boundary: np.ndarray) -> np.ndarray:
        ends = np.flatnonzero(np.r_[is_boundary, True]) + 1
        return np.repeat(ends, np.diff(ends, prepend=0))

    bucket_ends = get_run_ends(new_bucket)
    cumulative_pairs = np.cumsum(bucket_ends - get_run_ends(new_bucket | new_station))
    for batch_start in range(0, cumulative_pairs[-1], batch_size):
        pair_idx = np.arange(
            batch_start, min(batch_start + batch_size, cumulative_pairs[-1])
        )
        rows = np.searchsorted(cumulative_pairs, pair_idx, "right")
        yield order[
            np.stack([rows, bucket_ends[rows] - (cumulative_pairs[rows] - pair_idx)])
        ]


def find_similar_samples(
    bioresults: DataFrame,
    limit: float = BRAY_CURTIS_LIMIT,
    recall: float = 0.99,
    band_width: int | None = None,
    seed: int = 1,
    block_profiles: int = PROFILES_PER_BLOCK,
) -> DataFrame:
    """Find same-type, cross-station pairs of counted samples with a Bray-Curtis index <= `limit`.

    Args:
        recall: Probability of finding a pair exactly at the limit; closer pairs have higher recall.
        band_width: Number of hashes per band. By default it grows with the archive, along with the
            number of bands, so that recall is the same at every size.
        block_profiles: Roughly half the maximum number of profiles per task. Larger buckets are
            split into blocks that are compared pairwise, so no pair is lost.
    """
    if not (0 < limit < 1 and 0 < recall < 1):
        raise ValueError("limit and recall must lie strictly between 0 and 1")
    counted_results = bioresults.filter(
        F.col("sample_type").isin(*COUNTED_PLANKTON_TYPES)
    )
    digest = F.unhex(F.sha1(F.to_json(F.struct("sample_type", "taxa"))))
    samples = build_density_profiles(
        counted_results.dropna(subset=list(_SAMPLE_KEY)), _SAMPLE_KEY
    )
    samples = materialize(samples.withColumn("profile", digest))
    band_width = band_width or choose_band_width(samples.count())
    shared_hashes = max(
        min(band_width, _MIN_SHARED_HASHES), band_width - _MAX_LOCAL_HASHES
    )
    num_families = compute_band_count(shared_hashes, limit, recall, _FAMILY_RECALL)
    ship_package(bioresults.sparkSession)
    profiles = materialize(
        _distinct_profiles(samples, num_families, shared_hashes, seed)
    )
    matches = _search_tiles(
        _replicate_to_tiles(profiles, block_profiles),
        limit,
        band_width - shared_hashes,
        seed,
    )
    profile_pairs = materialize(_symmetrize_pairs(matches, profiles))

    side_cols = ("profile", "loc_id", "sample_num")
    samples_a = with_side_suffix(
        samples.select("sample_type", *side_cols), "a", *side_cols
    )
    samples_b = with_side_suffix(samples.select(*side_cols), "b", *side_cols)
    pairs = null_safe_join(profile_pairs, samples_a, ["profile_a"], "inner")
    return _join_later_stations(pairs, samples_b, ["profile_b"]).select(
        "sample_type",
        "loc_id_a",
        "sample_num_a",
        "loc_id_b",
        "sample_num_b",
        "bray_curtis_index",
    )


def _distinct_profiles(
    samples: DataFrame, num_families: int, width: int, seed: int
) -> DataFrame:
    """Deduplicate profiles and add `buckets`, one per family.

    `loc_id` is null for profiles that occur at multiple stations.
    """

    @F.arrow_udf("array<bigint>")
    def weighted_minhash(taxon_ids: pa.Array, densities: pa.Array) -> pa.Array:
        buckets = (
            _ProfileBatch(taxon_ids, densities)
            .buckets(num_families, width, [seed, 0])
            .ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(0, buckets.size + 1, num_families, np.int32), buckets
        )

    single_station = F.when(F.min("loc_id") == F.max("loc_id"), F.min("loc_id"))
    entry_cols = {
        "taxon_ids": F.transform("taxa.taxacode", lambda code: F.xxhash64(code)),
        "densities": F.col("taxa.density"),
    }
    return (
        samples.filter(F.col("total") < math.inf)
        .groupBy("profile", "sample_type", "taxa", "total")
        .agg(single_station.alias("loc_id"))
        .withColumns(entry_cols)
        .withColumn("buckets", weighted_minhash(*entry_cols))
        .drop("taxa")
    )


def _replicate_to_tiles(profiles: DataFrame, block_profiles: int) -> DataFrame:
    """Replicate profiles so that any two in a bucket share a `family`, `cell` and `tile`."""
    num_cells = 2 * profiles.count() // block_profiles + 1
    bucketed = (
        profiles.select("*", F.posexplode("buckets").alias("family", "bucket"))
        .withColumn("bucket", F.xxhash64("sample_type", "bucket"))
        .withColumn("cell", F.pmod("bucket", F.lit(num_cells)))
    )
    required_blocks = F.greatest(F.ceil(F.count("*") / block_profiles), F.lit(2))
    block_counts = materialize(
        bucketed.groupBy("family", "cell").agg(required_blocks.alias("blocks"))
    )
    num_blocks = F.col("blocks")
    block = F.pmod(F.xxhash64("profile"), num_blocks)
    # Each tile searches all of its profiles, so a block need not be paired with itself.
    other_blocks = F.array_remove(F.sequence(F.lit(0), num_blocks - 1), block)
    tiles = F.transform(
        other_blocks,
        lambda other: F.greatest(block, other) * num_blocks + F.least(block, other),
    )
    station_hash = F.xxhash64("loc_id", F.when(F.isnull("loc_id"), F.col("profile")))
    return (
        bucketed.join(F.broadcast(block_counts), ["family", "cell"])
        .withColumn("station", station_hash)
        .withColumn("tile", F.explode(tiles))
        .drop("sample_type", "loc_id", "buckets", "blocks")
    )


def _search_tiles(
    tiles: DataFrame, limit: float, local_hashes: int, seed: int
) -> DataFrame:
    """Find similar profile pairs that could span two stations, with one row per shared tile."""
    output_cols = ["profile_a", "profile_b", "bray_curtis_index"]
    min_ratio = _min_jaccard_similarity(limit) - _ROUNDING_TOLERANCE

    def find_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        profiles = _ProfileBatch(tile["taxon_ids"], tile["densities"])
        digests = tile["profile"]
        totals, stations, buckets = (
            tile[name].to_numpy() for name in ("total", "station", "bucket")
        )
        weighted_bucket_size = (
            np.unique(buckets, return_counts=True)[1] ** 2
        ).sum() / len(tile)
        buckets = buckets[:, None]
        digests = digests.combine_chunks()
        if local_hashes and weighted_bucket_size > _FEW_PROFILES:
            bands = compute_band_count(local_hashes, limit, _FAMILY_RECALL)
            family = tile["family"][0].as_py()
            buckets = buckets + profiles.buckets(
                bands, local_hashes, [seed, family + 1]
            )

        batch_size = _DENSITY_BATCH_SIZE // len(profiles.taxon_ids) + 1
        for band in range(buckets.shape[1]):
            for pairs in _iter_candidate_pairs(buckets[:, band], stations, batch_size):
                a, b = pairs[
                    :,
                    totals[pairs].min(axis=0) >= min_ratio * totals[pairs].max(axis=0),
                ]
                bray_curtis = 1 - 2 * profiles.shared(a, b) / (totals[a] + totals[b])
                matches = np.flatnonzero(bray_curtis <= limit)
                new_matches = matches[
                    (buckets[a[matches], :band] != buckets[b[matches], :band]).all(
                        axis=1
                    )
                ]
                if len(new_matches):
                    pair_digests = digests.take(a[new_matches]), digests.take(
                        b[new_matches]
                    )
                    yield pa.record_batch(
                        [*pair_digests, bray_curtis[new_matches]], output_cols
                    )

    schema = "profile_a binary, profile_b binary, bray_curtis_index double"
    return tiles.groupBy("family", "cell", "tile").applyInArrow(
        find_similar_pairs, schema
    )


def _symmetrize_pairs(matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each distinct pair in both orders, plus a self-pair for each multi-station profile."""
    pair_cols = ("profile_a", "profile_b")
    unique_pairs = matches.select(
        F.least(*pair_cols), F.greatest(*pair_cols), "bray_curtis_index"
    ).distinct()
    return (
        unique_pairs.toDF(*matches.columns)
        .withColumn(
            "ends",
            F.explode(F.array(F.array(*pair_cols), F.array(*reversed(pair_cols)))),
        )
        .select(F.get("ends", 0), F.get("ends", 1), "bray_curtis_index")
        .union(
            profiles.filter(F.isnull("loc_id")).select("profile", "profile", F.lit(0.0))
        )
        .toDF(*matches.columns)
    )


def _join_later_stations(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Join `left` to `right` on `keys` where `loc_id_a` is null or less than `loc_id_b`.

    Joining to the distinct stations first avoids generating same-station row pairs.
    """
    station_pairs = null_safe_join(
        left, right.select(*keys, "loc_id_b").distinct(), keys, "inner"
    )
    ordered_pairs = station_pairs.filter(
        F.isnull("loc_id_a") | (F.col("loc_id_a") < F.col("loc_id_b"))
    )
    return null_safe_join(ordered_pairs, right, [*keys, "loc_id_b"], "inner")


def similar_bio_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate plankton samples across stations, which may be copied or misfiled."""
    return find_similar_samples(read_table(spark, data_dir, "bioresults"))
