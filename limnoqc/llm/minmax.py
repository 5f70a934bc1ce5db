"""Min-max hash signatures of word shingles, and exact comparison of small groups of texts.

Each permutation of the shingles gives two signature values, its minimum and its maximum (Ji et
al., "Min-max hash for Jaccard similarity", 2013). Each value matches between two sets with
probability equal to their Jaccard similarity, so this needs half as many permutations as MinHash
and has slightly lower variance.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from limnoqc.llm.tasks import to_list_array, iter_slices, to_struct_array
from limnoqc.llm.words import (
    TokenizedTexts,
    distinct,
    run_indices,
    splitmix64,
    window_hashes,
)

SKETCH_SCHEMA = (
    "n_words bigint, n_shingles bigint, digest binary, buckets array<bigint>"
)

_SHINGLE_BATCH_SIZE = 4096

# Above this total size, texts are compared by 64-bit shingle hashes, one hash range at a time.
_BYTES_AT_ONCE = 8 * 2**20


def min_max_signatures(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Return one signature row per set of 64-bit hashes: all permutation minima, then maxima."""
    seeds = splitmix64(np.arange(n_permutations))[:, None]
    multipliers = seeds.astype(np.uint32) | 1
    offsets = (seeds >> 32).astype(np.uint32)
    signatures = np.zeros((len(sets), 2, n_permutations), np.uint32)
    signatures[:, 0] = np.iinfo(np.uint32).max
    for hashes, (minima, maxima) in zip(sets, signatures):
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * hashes[start : start + _SHINGLE_BATCH_SIZE].astype(
                np.uint32
            )
            permuted += offsets
            np.minimum(minima, permuted.min(axis=1), out=minima)
            np.maximum(maxima, permuted.max(axis=1), out=maxima)
    return signatures.reshape(len(sets), -1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near duplicates.

    Each text is represented by its set of `width`-word shingles, with A-Z lowercased. A shorter
    text produces one shingle, and a text with no words produces an empty set.

    Attributes:
        percent: Minimum Jaccard similarity, as a percentage, for two sets to be linked.
        band_rows: Number of signature values that must match for two sets to share a bucket.
        miss_chance: False negative rate: the probability that two sets exactly at `percent` share
            no bucket. It determines the number of bands and drops sharply as similarity rises.
    """

    width: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.width, self.band_rows) < 1:
            raise ValueError(f"{self} needs a percent from 1 to 100 and positive sizes")

    @property
    def bands(self) -> int:
        """Number of LSH bands, kept even so a permutation's min and max fall in different bands."""
        miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            2 * math.ceil(math.log(self.miss_chance, miss_prob) / 2) if miss_prob else 2
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes, and its word count."""
        hashes, n_words = window_hashes(pc.ascii_lower(texts), self.width)
        ends = np.cumsum(np.maximum(n_words - self.width + 1, n_words > 0))
        return [
            distinct(text_hashes) for text_hashes in np.split(hashes, ends[:-1])
        ], n_words

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's word and shingle counts, shingle set digest and bucket per band."""
        sets, n_words = self.hashed_sets(texts)
        signatures = min_max_signatures(sets, self.bands * self.band_rows // 2)
        buckets = splitmix64(np.arange(self.bands))
        for row in range(self.band_rows):
            buckets = splitmix64(buckets ^ signatures[:, row :: self.band_rows])
        return to_struct_array(
            n_words=n_words,
            n_shingles=np.array([len(hashes) for hashes in sets]),
            digest=pa.array(
                [hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets]
            ),
            buckets=to_list_array(
                buckets.view(np.int64).ravel(), np.full(len(sets), self.bands)
            ),
        )

    def _holdings(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shingle ids and their text indices, one partition of the shingles at a time."""
        n_partitions = pc.sum(pc.binary_length(texts)).as_py() // _BYTES_AT_ONCE + 1
        if n_partitions == 1:
            words = TokenizedTexts.of(pc.ascii_lower(texts))
            yield words.shingle_ids(self.width), run_indices(
                words.shingle_counts(self.width)
            )
            return
        sets = [
            hashes
            for (batch,) in iter_slices(texts)
            for hashes in self.hashed_sets(batch)[0]
        ]
        bounds = np.arange(1, n_partitions, dtype=np.uint64) * np.uint64(
            2**64 // n_partitions
        )
        for subsets in zip(
            *(np.split(hashes, np.searchsorted(hashes, bounds)) for hashes in sets)
        ):
            shingle_ids = np.unique(np.concatenate(subsets), return_inverse=True)[1]
            yield shingle_ids, run_indices(
                np.array([len(hashes) for hashes in subsets])
            )

    def overlaps(self, texts: pa.Array) -> np.ndarray:
        """Return the pairwise shingle intersection sizes, with set sizes on the diagonal."""
        n_texts = len(texts)
        intersections = np.zeros((n_texts, n_texts))
        sizes = np.zeros(n_texts)
        for shingles, text_indices in self._holdings(texts):
            shingles, text_indices = np.divmod(
                distinct(shingles * n_texts + text_indices), n_texts
            )
            sizes += np.bincount(text_indices, minlength=n_texts)
            is_shared = np.bincount(shingles) > 1
            text_indices = text_indices[is_shared[shingles]]
            shingles = shingles[is_shared[shingles]]
            columns = np.cumsum(is_shared)[shingles] - 1
            for start in range(0, is_shared.sum(), _SHINGLE_BATCH_SIZE):
                batch = slice(
                    *np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE])
                )
                incidence = np.zeros(
                    (n_texts, columns[batch][-1] - start + 1), np.float32
                )
                incidence[text_indices[batch], columns[batch] - start] = 1
                intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, sizes)
        return intersections

    def first_linked(self, texts: pa.Array) -> np.ndarray:
        """Label each non-empty text with the lowest index in its connected component.

        Edges are based on exact Jaccard similarity among the given texts.
        """
        n_texts = len(texts)
        intersections = self.overlaps(texts)
        sizes = intersections.diagonal()
        is_linked = 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )

        labels = is_linked.argmax(axis=1)
        while True:
            new_labels = np.where(is_linked, labels, n_texts).min(axis=1)
            if (new_labels == labels).all():
                return labels
            labels = new_labels[new_labels]
