"""Test the context tree weighting (CTW) and unigram models against their textbook definitions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from limnoqc.llm.context_tree import compute_ngram_log_probs
from limnoqc.llm.likelihood import score_likelihood
from tests.building import make_df
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    corpus,
    junk,
    ascii_lower,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

DEPTH = 2


def _count_ngrams(text: str | None) -> Counter:
    padded = b"\xff" * DEPTH + ascii_lower(text).encode() + b"\xff"
    return Counter(
        padded[start : start + DEPTH + 1] for start in range(len(padded) - DEPTH)
    )


def _bit_decisions(byte: int) -> list[tuple[str, int]]:
    bits = f"{byte:08b}"
    return [(bits[:i], int(bits[i])) for i in range(8)]


def _reference_log_weighted_prob(events: list[tuple[bytes, int, int]]) -> float:
    """Compute the CTW log probability recursively from (context, bit, count) events."""
    zeros, ones = (
        sum(count for _, bit, count in events if bit == value) for value in (0, 1)
    )
    log_kt = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
    )
    log_kt -= math.log(math.pi)
    if not events or not events[0][0]:
        return log_kt
    children = defaultdict(list)
    for context, bit, count in events:
        children[context[-1]].append((context[:-1], bit, count))
    log_split = sum(map(_reference_log_weighted_prob, children.values()))
    return max(log_kt, log_split) + math.log(
        (1 + math.exp(-abs(log_kt - log_split))) / 2
    )


def test_scores_match_reference_ctw_and_unigram_models(spark):
    rng = random.Random(11)
    rows = edge_case_rows() + [
        (21, prose(rng, 30)),
        (24, junk(rng, 30)),
        (27, prose(rng, 9, "cc")),
    ]
    train_texts = [row[1] for row in rows if row[0] is not None and row[0] % 3]
    events = defaultdict(list)
    for ngram, count in sum(map(_count_ngrams, train_texts), Counter()).items():
        for prefix, bit in _bit_decisions(ngram[-1]):
            events[prefix].append((ngram[:-1], bit, count))
    train_log_probs = {
        prefix: _reference_log_weighted_prob(group) for prefix, group in events.items()
    }

    @cache
    def log10_p(ngram: bytes) -> float:
        return sum(
            _reference_log_weighted_prob([*events[prefix], (ngram[:-1], bit, 1)])
            - train_log_probs.get(prefix, 0)
            for prefix, bit in _bit_decisions(ngram[-1])
        ) / math.log(10)

    counts = Counter(
        token for text in train_texts for token in [*split_words(text, True), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*split_words(text, True), None]]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        score = sum(
            count * log10_p(ngram) for ngram, count in _count_ngrams(text).items()
        )
        n_known = sum(map(bool, token_counts))
        held_out = doc_id is None or doc_id % 3 == 0
        bits = -score * math.log2(10) / _count_ngrams(text).total()
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                n_known,
                counts.total(),
                base_score,
                score,
                bits,
            )
        )

    documents = with_conflicting_columns(corpus(spark, rows).coalesce(2))
    actual = rows_of(
        score_likelihood(documents, F.col("doc_id") % 3 > 0, DEPTH, broadcast_terms=99)
    )
    assert_same_rows(actual, expected, tolerance=1e-7)
    bits_per_byte = {row[0]: row[-1] for row in actual}
    assert bits_per_byte[21] < 2.5 < bits_per_byte[24]


def test_next_byte_probabilities_sum_to_one_for_each_context(spark):
    rng = random.Random(12)
    contexts = [
        int.from_bytes(context) for context in (b"abc", b"xbc", b"\xff\xffc", b"new")
    ]
    ngram_counts = [
        (
            context * 256 + byte,
            rng.choice([0, 0, 1, 10**11]) * (context != contexts[-1]),
        )
        for context in contexts
        for byte in range(256)
    ]
    log_probs = compute_ngram_log_probs(
        make_df(spark, "gram bigint, count bigint", ngram_counts), 3
    )
    totals = Counter()
    for ngram, log10_p in rows_of(log_probs):
        totals[ngram // 256] += 10**log10_p
    assert list(totals.values()) == pytest.approx([1] * 4)


@pytest.mark.parametrize("rows", [[], [(1, "é b"), (2, None)]])
def test_untrained_model_scores_eight_bits_per_byte(spark, rows):
    scores = score_likelihood(corpus(spark, rows), F.lit(False), depth=0)
    actual = rows_of(scores, "n_known", "train_tokens", "base_score", "bits_per_byte")
    assert_same_rows(actual, [(0, 0, 0.0, 8.0)] * len(rows))
