"""Fingerprint texts by consistent weighted sampling (Ioffe, 2010).

A text is treated as a bag of ASCII-lowercased words, each weighted by 1 + ln(term frequency). Each
fingerprint position samples one word and a quantised level below its weight. The probability that
two texts match at a position equals their generalised Jaccard similarity: the sum of the minimum
weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from limnoqc.llm.tasks import map_text_batches, to_binary_array
from limnoqc.llm.words import splitmix64, word_hashes

NUM_SAMPLES = 128

_BYTES_PER_SAMPLE = 2
_ROW_BITS = 12
_TERM_BATCH_SIZE = 240


@lru_cache(maxsize=2)
def _build_variate_tables(samples: int) -> np.ndarray:
    """Build tables for a Gamma(2) step, a uniform offset and two exponentials summing to a Gamma(2).

    Each term indexes each table with different bits of its hash, which is far cheaper than
    generating random numbers per term. Each column holds independently permuted, evenly spaced
    quantiles.
    """
    num_rows = 2**_ROW_BITS
    permutations = (
        splitmix64(np.arange(5 * num_rows * samples))
        .reshape(5, num_rows, samples)
        .argsort(axis=1)
    )
    offset, *uniforms = (permutations + 0.5) / num_rows
    exp1, exp2, exp3, exp4 = -np.log(uniforms)
    return np.array([exp1 + exp2, offset, exp3, exp4], np.float32)


def weighted_minhash(
    terms: np.ndarray, weights: np.ndarray, samples: int = NUM_SAMPLES
) -> np.ndarray:
    """Return one hash per sample, given distinct 64-bit term hashes and positive weights."""
    tables = _build_variate_tables(samples)
    sample_indices = np.arange(samples)
    shifts = _ROW_BITS * np.arange(len(tables))[:, None]
    table_rows = (terms.view(np.int64) >> shifts) & (2**_ROW_BITS - 1)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    min_scores = np.full(samples, np.inf, np.float32)
    signature = np.zeros(samples, np.uint64)
    for start in range(0, len(terms), _TERM_BATCH_SIZE):
        batch = slice(start, start + _TERM_BATCH_SIZE)
        step, offset, exp_a, exp_b = (
            table.take(rows[batch], axis=0) for table, rows in zip(tables, table_rows)
        )
        level = np.floor(log_weights[batch] / step + offset)
        scores = np.log(exp_a + exp_b) - step * (level - offset + 1)
        min_indices = scores.argmin(axis=0)
        candidates = terms[batch][min_indices] + level[
            min_indices, sample_indices
        ].astype(np.int64).view(np.uint64)
        signature = np.where(
            scores[min_indices, sample_indices] < min_scores, candidates, signature
        )
        min_scores = np.minimum(scores[min_indices, sample_indices], min_scores)
    return splitmix64(signature)


def fingerprint(text: Column | str, samples: int = NUM_SAMPLES) -> Column:
    """Return a deterministic fingerprint of the full text, using two bytes per sample.

    Identical texts have identical fingerprints, as do all texts that are null or contain no words.
    Long texts are tokenized in chunks and use about 20 bytes of memory per word.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        (all_hashes, word_counts), signatures = word_hashes(pc.ascii_lower(texts)), []
        for hashes in np.split(all_hashes, np.cumsum(word_counts)[:-1]):
            terms, term_counts = np.unique(hashes, return_counts=True)
            signatures.append(weighted_minhash(terms, 1 + np.log(term_counts), samples))
        return to_binary_array(
            np.array(signatures).astype(f"<u{_BYTES_PER_SAMPLE}")
        ).cast(pa.binary())

    return map_text_batches(fingerprint_batch, "binary", text)


def fingerprint_similarity(
    left: Column | str, right: Column | str, samples: int = NUM_SAMPLES
) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""

    def accumulate_matches(acc: Column, start: Column) -> Column:
        left_sample, right_sample = (
            F.substring(col, start, _BYTES_PER_SAMPLE) for col in (left, right)
        )
        return acc + (left_sample == right_sample).cast("int")

    starts = F.sequence(
        F.lit(1), F.lit(samples * _BYTES_PER_SAMPLE), F.lit(_BYTES_PER_SAMPLE)
    )
    return F.aggregate(starts, F.lit(0), accumulate_matches) / samples
