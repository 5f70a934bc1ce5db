"""Filter low-quality documents by text statistics, with a bound on the false rejection rate.

Each rule has a conventional threshold. A stratum, such as a language, scales all thresholds by one
factor, calibrated on its labelled documents (Angelopoulos et al., "Learn then test", 2021). Factors
are tested from lenient to strict, and each is certified while the exact binomial upper bound on the
fraction of good documents it rejects stays within the allowed risk. Fixed-sequence testing controls
the error across factors, and the Bonferroni correction across strata. The guarantee holds for all
certified factors simultaneously, so the one that best separates good from bad can be chosen freely.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from limnoqc.llm.tables import resolve_quality_labels, read_corpus_table
from limnoqc.llm.tasks import map_text_batches, ship_package, to_struct_array
from limnoqc.llm.words import (
    WHITE_SPACE_BYTES,
    TokenizedTexts,
    byte_histograms,
    is_oversized_text,
    concat_ranges,
    run_indices,
    run_offsets,
    window_hashes,
)
from limnoqc.operators.joins import null_safe_join
from limnoqc.operators.lookups import adaptive_lookup
from limnoqc.session import set_default_arrow_batch_size
from limnoqc.workspace import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Each rule limits a ratio of two statistics: (numerator, denominator, threshold at factor 1).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "capitals": ("n_capitals", "word_chars", 0.15),
    "digits": ("n_digits", "word_chars", 0.3),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.2),
    "long_words": ("word_chars", "n_words", 10.0),
    "short_words": ("n_words", "word_chars", 1 / 3),
}
THRESHOLD_FACTORS = tuple(2 ** (eighths / 8) for eighths in range(-16, 41))

_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)
_SYMBOL_BYTES = list(b"#*$%&|<>")
_CHAR_START_BYTES = [
    byte for byte in range(256) if byte >> 6 != 0b10 and byte not in WHITE_SPACE_BYTES
]


@dataclass(frozen=True)
class RiskLimit:
    """The maximum false rejection rate (`share`) in any stratum, and its `confidence` level."""

    share: float = 0.05
    confidence: float = 0.9


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    deduped_text_indices = np.unique(
        line_ids.astype(np.int64) * len(texts) + text_indices
    ) % len(texts)
    counts = np.bincount(text_indices, minlength=len(texts))
    return counts, counts - np.bincount(deduped_text_indices, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's words, and how many are covered by a shingle repeated within that text."""
    n_texts = len(words.counts)
    shingle_counts = words.shingle_counts(REPEAT_WINDOW)
    shingle_keys = words.shingle_ids(REPEAT_WINDOW) * n_texts + run_indices(
        shingle_counts
    )
    _, inverse, occurrences = np.unique(
        shingle_keys, return_inverse=True, return_counts=True
    )
    repeat_starts = concat_ranges(run_offsets(words.counts), shingle_counts)[
        occurrences[inverse] > 1
    ]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return words.counts, np.bincount(
        run_indices(words.counts)[is_covered], minlength=n_texts
    )


def _count_repeated_words_hashed(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `_count_repeated_words`, but for one long text, comparing shingles by 64-bit hash."""
    hashes, counts = window_hashes(text, REPEAT_WINDOW)
    order = hashes.argsort()
    hashes.sort()
    equals_previous = hashes[1:] == hashes[:-1]
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[order[1:]] = equals_previous
    is_repeat[order[:-1]] |= equals_previous
    is_covered = np.zeros(len(hashes) + REPEAT_WINDOW, bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[offset : offset + len(hashes)] |= is_repeat
    return counts, is_covered.sum(keepdims=True)


def _measure(texts: pa.Array) -> pa.Array:
    if is_oversized_text(texts):
        n_words, n_repeat_words = _count_repeated_words_hashed(texts)
    else:
        n_words, n_repeat_words = _count_repeated_words(TokenizedTexts.of(texts))
    histogram = byte_histograms(texts)
    n_lines, n_dup_lines = _count_lines(texts)
    return to_struct_array(
        n_words=n_words,
        word_chars=histogram[:, _CHAR_START_BYTES].sum(axis=1),
        n_symbols=histogram[:, _SYMBOL_BYTES].sum(axis=1),
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        n_lines=n_lines,
        n_capitals=histogram[:, list(string.ascii_uppercase.encode())].sum(axis=1),
        n_digits=histogram[:, list(string.digits.encode())].sum(axis=1),
    )


def text_statistics(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute text statistics per input row, with `doc_id` and `stratum`. Null texts count as empty.

    `base_failed` marks texts that are too short or repetitive regardless of the cutoff. `severity`
    is the highest ratio of a rule's value to its threshold, and `worst_rule` names that rule; ties
    go to the last name alphabetically. A text over a megabyte is tokenized in chunks, and takes
    about five times its size in memory.
    """
    counts = map_text_batches(
        _measure, ", ".join(f"{name} bigint" for name in _STATISTIC_COLUMNS), "text"
    )
    counts_df = documents.select(
        "doc_id", F.col(stratum).alias("stratum"), counts.alias("counts")
    )
    ratios = [
        F.struct(
            F.coalesce(
                F.try_divide(numerator, denominator) / threshold, F.lit(0.0)
            ).alias("ratio"),
            F.lit(name).alias("rule"),
        )
        for name, (numerator, denominator, threshold) in RULES.items()
    ]
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return counts_df.select("doc_id", "stratum", "counts.*").withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
            "severity": F.greatest(*ratios).ratio,
            "worst_rule": F.greatest(*ratios).rule,
        }
    )


def _binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Return the binomial P(X <= `events`), assuming `events` does not exceed the mean."""
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    last_term = math.exp(
        log_comb + events * math.log(rate) + (trials - events) * math.log1p(-rate)
    )
    # Truncate the sum, since the remaining terms are below double precision.
    counts = np.arange(events, max(0, events - 10 * math.isqrt(events) - 100), -1)
    ratios = counts / (trials - counts + 1) * (1 - rate) / rate
    return last_term * (1 + np.cumprod(ratios).sum())


@lru_cache(maxsize=4096)
def binomial_upper_bound(events: int, trials: int, error: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the rate, at confidence `1 - error`."""
    if events >= trials:
        return 1.0
    low, high = events / trials, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        if _binomial_cdf(events, trials, middle) > error:
            low = middle
        else:
            high = middle
    return high


def _choose_factor(
    label_counts: list[Row], max_risk: float, error: float
) -> dict | None:
    """Choose the certified factor with the fewest misclassifications, or None if there is none.

    `label_counts` holds the good and bad document counts by number of factors exceeded.
    """
    good_counts, bad_counts = np.zeros((2, len(THRESHOLD_FACTORS) + 1), np.int64)
    for row in label_counts:
        good_counts[row["exceeded"]], bad_counts[row["exceeded"]] = (
            row["good"],
            row["bad"],
        )
    trials = int(good_counts.sum())
    false_rejects = trials - np.cumsum(good_counts)
    false_accepts = np.cumsum(bad_counts)
    bounds = {}
    for level in reversed(range(len(THRESHOLD_FACTORS))):
        bound = binomial_upper_bound(int(false_rejects[level]), trials, error)
        if bound > max_risk:
            break
        bounds[level] = bound
    if not bounds:
        return None
    n_errors = false_rejects + false_accepts
    best_levels = [
        level for level in bounds if n_errors[level] == n_errors[list(bounds)].min()
    ]
    median_level = best_levels[len(best_levels) // 2]
    return {
        "factor": THRESHOLD_FACTORS[median_level],
        "risk_bound": bounds[median_level],
        "good_labels": trials,
    }


def calibrate_cutoffs(
    stats_df: DataFrame,
    labels: DataFrame,
    risk: RiskLimit = RiskLimit(),
    pool_small: bool = False,
) -> DataFrame:
    """Return each labelled `stratum`'s `factor`, `risk_bound` and sample size (`good_labels`).

    Only documents that pass the fixed rules are used. A stratum whose labels certify no factor has
    a null factor and bound. With `pool_small`, strata with too few labels are tested as one group
    and marked `is_pooled`; their bound then holds only for the group as a whole.
    """
    ship_package(stats_df.sparkSession)
    # Deduplicate, since repeated rows are not independent samples.
    passed_by_doc = stats_df.filter(~F.col("base_failed")).groupBy("doc_id", "stratum")
    holdout_df = passed_by_doc.agg(F.max("severity").alias("worst")).join(
        resolve_quality_labels(labels), "doc_id"
    )
    n_exceeded = F.size(
        F.filter(F.lit(list(THRESHOLD_FACTORS)), lambda factor: F.col("worst") > factor)
    )
    label_counts_df = materialize(
        holdout_df.groupBy("stratum", n_exceeded.alias("exceeded")).agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )
    sizes_df = label_counts_df.groupBy("stratum").agg(
        F.sum("good").alias("good_labels")
    )
    alpha = (1 - risk.confidence) / max(sizes_df.count(), 1)
    min_good_labels = math.log(alpha) / math.log1p(-risk.share)
    is_pooled = (F.col("good_labels") < min_good_labels) & F.lit(pool_small)
    tested_as = F.when(~is_pooled, F.col("stratum")).alias("tested_as")
    strata_df = sizes_df.select("stratum", is_pooled.alias("is_pooled"), tested_as)
    group_keys = ["is_pooled", "tested_as"]

    @F.udf("factor double, risk_bound double, good_labels bigint", useArrow=True)
    def choose_factor_udf(label_counts):
        return _choose_factor(label_counts, risk.share, alpha)

    factors_df = (
        null_safe_join(label_counts_df, strata_df, ["stratum"], "inner")
        .groupBy(*group_keys, "exceeded")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .groupBy(*group_keys)
        .agg(
            choose_factor_udf(
                F.collect_list(F.struct("exceeded", "good", "bad"))
            ).alias("choice")
        )
    )
    return null_safe_join(strata_df, factors_df, group_keys, "inner").select(
        "stratum", "is_pooled", "choice.*"
    )


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskLimit = RiskLimit(),
    pool_small: bool = False,
) -> DataFrame:
    """Join `text_statistics` with the output of `calibrate_cutoffs` and add the `kept` flag.

    A text is kept unless it fails the fixed rules or its severity strictly exceeds its stratum's
    factor. Without a factor, as in a stratum with few labels, only the fixed rules apply. Null is
    treated as its own stratum. Null and empty texts fail the fixed rules.

    Args:
        labels: `doc_id` and `quality` of a random sample of the documents.
    """
    stats_df = materialize(text_statistics(documents, stratum))
    cutoffs_df = calibrate_cutoffs(stats_df, labels, risk, pool_small)
    joined_df = adaptive_lookup(stats_df, cutoffs_df, ["stratum"], "doc_id")
    is_within_cutoff = F.isnull("factor") | (F.col("severity") <= F.col("factor"))
    return joined_df.withColumn("kept", ~F.col("base_failed") & is_within_cutoff)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules for its language."""
    set_default_arrow_batch_size(spark)
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_rules(documents, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "worst_rule",
        "severity",
        "factor",
        "risk_bound",
    )
