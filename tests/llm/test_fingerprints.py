"""Test weighted MinHash fingerprints against the exact weighted Jaccard similarity."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from limnoqc.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint,
    fingerprint_similarity,
    weighted_minhash,
)
from limnoqc.llm.words import splitmix64
from tests.building import make_df
from tests.comparing import group_rows, rows_of
from tests.llm.corpus import corpus, make_edge_case_corpus, prose, split_words


@pytest.mark.parametrize("size", [1, 3, 600])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng, errors = np.random.default_rng(size), []
    for trial in range(300):
        terms = splitmix64(np.arange(size) + size * trial)
        left_weights, right_weights = rng.lognormal(0, 1, (2, size))
        collisions = weighted_minhash(terms, left_weights) == weighted_minhash(
            terms, right_weights
        )
        jaccard = (
            np.minimum(left_weights, right_weights).sum()
            / np.maximum(left_weights, right_weights).sum()
        )
        errors.append(collisions.mean() - jaccard)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 1.15 * math.sqrt(
        0.25 / NUM_SAMPLES
    )


def test_fingerprint_similarity_approximates_weighted_jaccard(spark):
    rng = random.Random(14)
    text = prose(rng, 400)
    variants = [
        text[:prefix_len] + prose(rng, 200, "cc") for prefix_len in range(0, 2400, 200)
    ] + [text * 9]
    pairs = make_df(
        spark, "a string, b string", [(text, variant) for variant in variants]
    )
    fingerprints = pairs.select(
        "b", fingerprint("a").alias("x"), fingerprint("b").alias("y")
    )
    for variant, estimate in rows_of(
        fingerprints.select("b", fingerprint_similarity("x", "y"))
    ):
        left_weights, right_weights = (
            Counter(
                {
                    word: 1 + math.log(n)
                    for word, n in Counter(split_words(document)).items()
                }
            )
            for document in (text, variant)
        )
        jaccard = (left_weights & right_weights).total() / (
            left_weights | right_weights
        ).total()
        assert estimate == pytest.approx(jaccard, abs=0.13)


def test_fingerprints_match_iff_normalised_words_match(spark):
    documents = make_edge_case_corpus(spark).select("text")
    fingerprints = rows_of(
        documents.union(documents.repartition(3)).select("text", fingerprint("text"))
    )
    by_words = group_rows(
        fingerprints, lambda row: " ".join(split_words(row[0], lower=True))
    )
    assert all(len({value for _, value in rows}) == 1 for rows in by_words.values())
    assert len({value for _, value in fingerprints}) == len(by_words)
    assert {len(value) for _, value in fingerprints} == {2 * NUM_SAMPLES}
    assert rows_of(corpus(spark, []).select(fingerprint("text"))) == []
