"""Score the quality of documents from few labels, by co-training (Blum and Mitchell, 1998).

Two logistic regressions are trained on separate feature views. The content view uses only the text:
hashed words, character frequencies and repetition. The metadata view uses only other columns. In
each round both score all unlabelled documents, and each trains on the other's confident
predictions. Each view is calibrated on held-out labels, so a weak view contributes little when
their log likelihood ratios are summed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from limnoqc.llm.sampling import balanced_sample
from limnoqc.llm.tables import resolve_quality_labels, read_corpus_table
from limnoqc.llm.tasks import (
    to_list_array,
    map_text_batches,
    to_binary_array,
    to_struct_array,
)
from limnoqc.llm.words import byte_histograms, flatten_bytes, word_hashes
from limnoqc.session import set_default_arrow_batch_size
from limnoqc.workspace import materialize

VIEWS = ("content", "metadata")

WORD_BUCKETS = 2**20
METADATA_BUCKETS = 2**16

_ASCII_SIZE = 128
# A text profile has one byte per feature: a has-words flag, two repetition measures, the frequency
# of each ASCII character, and the combined frequency of all other bytes.
_PROFILE_BYTES = 3 + _ASCII_SIZE + 1
_FEATURES_SCHEMA = "profile binary, words array<int>, metadata array<int>"
_SCORES_SCHEMA = "content double, metadata double, both double"

_DENSE_PENALTY = 0.01
_SPARSE_PENALTIES = {"content": 0.3, "metadata": 6.0}
_NUM_FOLDS = 4
_PSEUDO_LABEL_WEIGHT = 0.25


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training settings for a quality classifier.

    Attributes:
        categories: Categorical columns of the metadata view.
        amounts: Numeric columns of the metadata view, binned into half powers of two.
        max_labels: Maximum number of labelled documents sampled for training. Fitting takes
            about 50 bytes of memory per distinct word per document.
        exchanges: Number of co-training rounds.
        max_pseudo_labels: Maximum number of pseudo-labels in the last round; earlier rounds use
            fewer. They are sampled from all the documents on which a view is confident.
        confidence: Minimum calibrated probability for a prediction to become a pseudo-label.
    """

    categories: Sequence[str] = ("source", "lang")
    amounts: Sequence[str] = ("n_chars",)
    max_labels: int = 8000
    exchanges: int = 3
    max_pseudo_labels: int = 6000
    confidence: float = 0.9


def _quantize_frequencies(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Quantize the square root of each relative frequency to one byte."""
    return np.rint(255 * np.sqrt(counts / np.maximum(total, 1))).astype(np.uint8)


def _words(hashes: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Return a text's word counts and its packed (hash bucket, quantized frequency) entries.

    The counts are of all words, words equal to the previous one, and words equal to any earlier one.
    """
    repeats = [
        np.count_nonzero(arr[1:] == arr[:-1]) for arr in (hashes, np.sort(hashes))
    ]
    buckets, counts = np.unique(
        hashes.astype(np.uint32) % WORD_BUCKETS, return_counts=True
    )
    return [len(hashes), *repeats], buckets << 8 | _quantize_frequencies(
        counts, len(hashes)
    )


def _encode_content(texts: pa.Array) -> pa.Array:
    hashes, n_words = word_hashes(texts)
    word_stats, entries = zip(*map(_words, np.split(hashes, np.cumsum(n_words)[:-1])))
    byte_counts = np.add.reduceat(
        byte_histograms(texts), np.arange(_ASCII_SIZE + 1), axis=1
    )
    profile = [
        _quantize_frequencies(np.array(word_stats), n_words[:, None]),
        _quantize_frequencies(byte_counts, byte_counts.sum(axis=1, keepdims=True)),
    ]
    return to_struct_array(
        profile=to_binary_array(np.hstack(profile)).cast(pa.binary()),
        words=to_list_array(
            np.concatenate(entries).view(np.int32), np.array([*map(len, entries)])
        ),
    )


def _encode_views(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    profile, words = _encode_content(texts).flatten()
    return to_struct_array(profile=profile, words=words, metadata=metadata)


def _metadata(settings: CoTrainingConfig) -> Column:
    """Hash each metadata column and each pairwise feature cross into a bucket."""
    log_bins = [F.floor(2 * F.log2(column)) for column in settings.amounts]
    hashes = [
        F.hash(F.lit(i), col) for i, col in enumerate([*settings.categories, *log_bins])
    ]
    hashes += [F.hash(*pair) for pair in combinations(hashes, 2)]
    return F.array(*(F.pmod(value, METADATA_BUCKETS) for value in hashes)).cast(
        "array<int>"
    )


def _extract_features(settings: CoTrainingConfig) -> Column:
    """Encode both views as a text profile plus four bytes per distinct word or metadata feature."""
    return map_text_batches(
        _encode_views, _FEATURES_SCHEMA, "text", _metadata(settings)
    )


def _decode_profiles(features: pa.StructArray) -> np.ndarray:
    return flatten_bytes(features.field("profile"))[0].reshape(-1, _PROFILE_BYTES)


def _build_design_matrix(features: pa.StructArray, view: str) -> DesignMatrix:
    """Build the design matrix for one view, with the intercept as its first column."""
    lists = features.field("words" if view == "content" else "metadata")
    lengths = lists.value_lengths().to_numpy()
    entries = lists.flatten().to_numpy().astype(np.intp)
    intercept = np.ones((len(features), 1))
    if view == "metadata":
        return DesignMatrix(
            intercept, lengths, entries, np.ones(len(entries)), METADATA_BUCKETS
        )
    dense = np.hstack([intercept, _decode_profiles(features) / 255])
    return DesignMatrix(
        dense, lengths, entries >> 8, (entries & 255) / 255, WORD_BUCKETS
    )


class _TrainingExamples(NamedTuple):
    """Encoded features and binary labels (1 or 0) for a bounded sample of documents."""

    features: pa.Array
    is_good: np.ndarray

    @classmethod
    def of(cls, sample: pa.Table) -> _TrainingExamples:
        return cls(
            sample["features"].combine_chunks(),
            sample["is_good"].to_numpy().astype(float),
        )


def _fit_view(
    view: str, labelled: _TrainingExamples, taught: _TrainingExamples
) -> np.ndarray:
    """Fit one view on labelled and pseudo-labelled (`taught`) examples, then calibrate it.

    The returned coefficients give the log likelihood ratio of good to bad.
    """
    full_design = _build_design_matrix(
        pa.concat_arrays([labelled.features, taught.features]), view
    )
    design, active_cols = full_design.compacted()
    targets = np.r_[labelled.is_good, taught.is_good]
    n_labelled = len(labelled.is_good)
    weights = np.where(np.arange(len(targets)) < n_labelled, 1, _PSEUDO_LABEL_WEIGHT)
    penalties = np.where(
        active_cols < design.dense_width, _DENSE_PENALTY, _SPARSE_PENALTIES[view]
    )
    coefs = fit_logistic(design, targets, weights, penalties, np.zeros(design.width))

    margins = np.ones((n_labelled, 2))
    label_order = np.argsort(labelled.is_good, kind="stable")
    for fold in range(_NUM_FOLDS):
        held_out = label_order[fold::_NUM_FOLDS]
        fold_weights = weights.copy()
        fold_weights[held_out] = 0
        fold_coefs = fit_logistic(design, targets, fold_weights, penalties, coefs)
        margins[held_out, 0] = design.margins(fold_coefs)[held_out]

    # Platt's smoothed targets keep the scale finite when the classes are perfectly separable.
    n_good = labelled.is_good.sum()
    platt_design = DesignMatrix.of(margins)
    platt_targets = np.where(
        labelled.is_good, (n_good + 1) / (n_good + 2), 1 / (n_labelled - n_good + 2)
    )
    scale, shift = fit_logistic(
        platt_design, platt_targets, weights[:n_labelled], _DENSE_PENALTY, np.zeros(2)
    )
    calibrated_coefs = np.zeros(full_design.width, np.float32)
    if scale > 0:
        calibrated_coefs[active_cols] = scale * coefs
        calibrated_coefs[0] += shift - math.log(n_good / (n_labelled - n_good))
    return calibrated_coefs


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model: prior log-odds of good, and per-view coefficients and pseudo-label counts."""

    settings: CoTrainingConfig
    prior: float
    evidence: dict[str, np.ndarray]
    pseudo_labels: dict[str, int]

    def _probabilities(self, encoded: pa.Array) -> pa.Array:
        log_ratios = dict.fromkeys(VIEWS, np.zeros(len(encoded)))
        for view, coefs in self.evidence.items():
            log_ratios[view] = _build_design_matrix(encoded, view).margins(coefs)
        log_ratios["both"] = sum(log_ratios.values())
        has_words = _decode_profiles(encoded)[:, 0] > 0
        probs = {
            name: sigmoid(self.prior + llr) * has_words
            for name, llr in log_ratios.items()
        }
        return to_struct_array(**probs)

    def scores(self, features: Column | str) -> Column:
        """Return the probability of being good per view and for `both`; 0 if a text has no words."""

        @F.arrow_udf(_SCORES_SCHEMA)
        def predict_proba(encoded: pa.Array) -> pa.Array:
            return self._probabilities(encoded)

        return predict_proba(features)

    def document_scores(self) -> Column:
        """Extract features and compute `scores` in one UDF, for documents without stored features.

        Spark starts a worker for each Python stage of a task. It pools them and reuses them in
        turn, so each would end up holding whatever later jobs load, such as a tokenizer.
        """

        def predict_proba(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return self._probabilities(_encode_views(texts, metadata))

        return map_text_batches(
            predict_proba, _SCORES_SCHEMA, "text", _metadata(self.settings)
        )


def _fetch_features(sample_df: DataFrame, features_df: DataFrame) -> pa.Table:
    """Collect the features of a bounded sample, using a broadcast join to avoid shuffling them."""
    joined_df = features_df.select("row", "features").join(
        F.broadcast(sample_df), "row"
    )
    return joined_df.toArrow().sort_by([("doc_id", "ascending"), ("row", "ascending")])


def _select_pseudo_labels(
    features_df: DataFrame, labels: DataFrame, classifier: QualityClassifier, size: int
) -> dict[str, _TrainingExamples]:
    """Sample pseudo-labels for each view from the other view's confident predictions.

    Documents on which the views confidently disagree are excluded.
    """
    confidence = classifier.settings.confidence

    def get_confident_label(view: str) -> Column:
        score = F.col("scores")[view]
        return F.when(F.greatest(score, 1 - score) >= confidence, score > 0.5)

    pseudo_labels = [
        F.struct(
            F.lit(student).alias("student"),
            F.nullif(get_confident_label(teacher), ~get_confident_label(student)).alias(
                "is_good"
            ),
        )
        for student, teacher in zip(VIEWS, reversed(VIEWS))
    ]
    scored_df = materialize(
        features_df.withColumn("scores", classifier.scores("features")).drop("features")
    )
    candidates_df = (
        scored_df.join(labels, "doc_id", "left_anti")
        .select("row", "doc_id", F.explode(F.array(*pseudo_labels)).alias("lesson"))
        .filter(F.isnotnull("lesson.is_good"))
    )
    sample_df = balanced_sample(candidates_df, "lesson", "doc_id", size)
    sample = _fetch_features(sample_df.select("row", "doc_id", "lesson.*"), features_df)
    students = sample["student"].to_numpy()
    return {
        view: _TrainingExamples.of(sample.filter(students == view)) for view in VIEWS
    }


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> QualityClassifier:
    """Co-train a classifier on `documents`, given `labels` with the `quality` (1 or 0) of a subset.

    Texts without words are excluded. If either class is missing, no view is fitted and every text
    gets the smoothed fraction of good labels, or 0.5 if there are no labels. Features are
    materialized once, at about three quarters of the text size; only ids and scores are shuffled.
    """
    encoded_df = documents.select(
        "doc_id", _extract_features(settings).alias("features")
    )
    features_df = materialize(
        encoded_df.withColumn("row", F.monotonically_increasing_id())
    )
    features_df = features_df.filter(
        F.substring("features.profile", 1, 1) != F.lit(b"\0")
    )
    labels = resolve_quality_labels(labels)
    labelled_df = materialize(features_df.drop("features").join(labels, "doc_id"))
    n_good, n_bad = labelled_df.agg(
        F.count_if("is_good"), F.count_if(~F.col("is_good"))
    ).first()
    prior = math.log((n_good + 1) / (n_bad + 1))
    if not n_good or not n_bad:
        return QualityClassifier(settings, prior, {}, {})

    sample = _fetch_features(
        balanced_sample(labelled_df, "is_good", "doc_id", settings.max_labels),
        features_df,
    )
    labelled = _TrainingExamples.of(sample)
    if labelled.is_good.all() or not labelled.is_good.any():
        raise ValueError(
            "max_labels is too small to hold both a good and a bad document"
        )

    empty_examples = _TrainingExamples.of(sample.slice(0, 0))
    supervised_coefs = {
        view: _fit_view(view, labelled, empty_examples) for view in VIEWS
    }

    def fit_classifier(taught: dict[str, _TrainingExamples]) -> QualityClassifier:
        counts = {view: len(examples.is_good) for view, examples in taught.items()}
        refit_coefs = {
            view: _fit_view(view, labelled, taught[view])
            for view in VIEWS
            if counts[view]
        }
        return QualityClassifier(
            settings, prior, supervised_coefs | refit_coefs, counts
        )

    classifier = fit_classifier(dict.fromkeys(VIEWS, empty_examples))
    for round_num in range(1, settings.exchanges + 1):
        size = settings.max_pseudo_labels * round_num // settings.exchanges
        classifier = fit_classifier(
            _select_pseudo_labels(features_df, labels, classifier, size)
        )
    return classifier


def classify_quality(
    documents: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the probability of being good), the `kept` flag, and a score per view.

    A document is kept if it scores at least `threshold`. A null text, or one without words, scores
    0. Null metadata is treated as its own value. Duplicate rows get the same scores. No shuffle is
    needed. A long text is tokenized in chunks, and takes about 20 bytes of memory per word.
    """
    scores = classifier.document_scores()
    view_scores = {f"{view}_score": scores[view] for view in VIEWS}
    return documents.withColumns(
        {"score": scores.both, "kept": scores.both >= threshold, **view_scores}
    )


def filter_by_quality(
    documents: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `classify_quality` marks as `kept`, with their columns unchanged."""
    return documents.filter(classifier.document_scores().both >= threshold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's combined, content and metadata quality scores and its `kept` flag."""
    set_default_arrow_batch_size(spark)
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = classify_quality(documents, train_quality_classifier(documents, labels))
    return scored_df.select(
        "doc_id", "score", "kept", "content_score", "metadata_score"
    )
