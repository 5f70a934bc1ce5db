"""Test text statistics against a Python reference and check the risk of calibrated cutoffs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from limnoqc.llm.quality_rules import (
    RiskLimit,
    apply_quality_rules,
    binomial_upper_bound,
    calibrate_cutoffs,
    text_statistics,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    corpus,
    junk,
    labels,
    make_edge_case_corpus,
    edge_case_rows,
    prose,
    split_words,
)

_MEASUREMENTS_SCHEMA = (
    "doc_id bigint, stratum string, severity double, base_failed boolean"
)


def _reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a ", "é# ", "b\n", " \n"], k=n % 60)) for n in range(200)
    ]
    boundary_text = "a b c d e a b c d e " + " ".join(map(str, range(40)))
    rows = edge_case_rows() + list(
        enumerate([*texts, boundary_text, boundary_text[:-3]], 100)
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = rows_of(
        text_statistics(corpus(spark, rows).coalesce(1)), "doc_id", *columns
    )
    assert_same_rows(actual, [(row[0], *_reference_statistics(row[1])) for row in rows])
    assert [row[-1] for row in actual[-2:]] == [False, True]


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 72), (3, 40), (150, 900), (599, 600)]
)
def test_binomial_cdf_at_upper_bound_equals_significance_level(events, trials):
    rate = binomial_upper_bound(events, trials, 0.025)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert sum(terms) == pytest.approx(0.025)


def test_cutoffs_meet_risk_limit_in_all_strata_when_classes_overlap(spark):
    rng = random.Random(6)
    # Severity of good documents is uniform on [0, 2], so factor f falsely rejects 1 - f / 2 of them.
    good = [(f"s{n % 40}", rng.uniform(0, 2), 1) for n in range(12_000)]
    bad = [(f"s{n % 40}", rng.uniform(1, 2), 0) for n in range(24_000)]
    rows = list(enumerate(good + bad))
    measurements_df = make_df(
        spark,
        _MEASUREMENTS_SCHEMA,
        [(n, name, value, False) for n, (name, value, _) in rows],
    )
    labels_df = labels(spark, [(n, label) for n, (*_, label) in rows])
    cutoffs = rows_of(
        calibrate_cutoffs(measurements_df, labels_df, RiskLimit(0.3)),
        "factor",
        "risk_bound",
    )
    assert len(cutoffs) == 40
    assert all(
        0.05 < 1 - factor / 2 <= 0.3 and bound <= 0.3 for factor, bound in cutoffs
    )


def test_rejects_unseen_junk_and_pools_or_skips_strata_with_too_few_labels(
    either_spark,
):
    rng = random.Random(7)
    strata = ["aa"] * 300 + ["bb", None] * 120 + ["unlabelled"] * 10
    rows = [
        (n, (prose if n % 5 else junk)(rng, 50), lang) for n, lang in enumerate(strata)
    ]
    labels_df = labels(
        either_spark, [(n, int(n % 5 > 0)) for n in range(540) if n % 4 < 2]
    )
    unpooled_df = apply_quality_rules(corpus(either_spark, rows), labels_df)
    for n, stratum, bound, kept in rows_of(
        unpooled_df, "doc_id", "stratum", "risk_bound", "kept"
    ):
        assert (bound is not None) == (stratum == "aa") and kept == (
            n % 5 > 0 or bound is None
        )
    pooled_df = apply_quality_rules(
        corpus(either_spark, rows), labels_df, pool_small=True
    )
    for n, stratum, is_pooled, kept in rows_of(
        pooled_df, "doc_id", "stratum", "is_pooled", "kept"
    ):
        assert is_pooled == {"aa": False, "unlabelled": None}.get(stratum, True)
        assert kept == (n % 5 > 0 or stratum == "unlabelled")


def test_duplicate_rows_and_labels_do_not_inflate_sample_size(spark):
    measurements_df = make_df(
        spark, _MEASUREMENTS_SCHEMA, [(1, "aa", 0.5, False)] * 200
    )
    cutoffs_df = calibrate_cutoffs(
        measurements_df, labels(spark, [(1, 1)] * 200), pool_small=False
    )
    assert rows_of(cutoffs_df, "stratum", "is_pooled", "factor") == [
        ("aa", False, None)
    ]


def test_only_base_rules_apply_without_valid_labels(spark):
    invalid_labels_df = labels(spark, [(8, None), (None, 1), (10, 1), (10, 0)])
    verdicts = rows_of(
        apply_quality_rules(make_edge_case_corpus(spark), invalid_labels_df),
        "base_failed",
        "kept",
    )
    assert len(verdicts) == len(edge_case_rows()) and set(verdicts) == {
        (True, False),
        (False, True),
    }
    assert rows_of(apply_quality_rules(corpus(spark, []), labels(spark, []))) == []
