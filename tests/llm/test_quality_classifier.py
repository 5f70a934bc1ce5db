"""Test the co-trained quality classifier and its accuracy on unlabelled documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from limnoqc.llm import quality_classifier
from limnoqc.llm.logistic import DesignMatrix, fit_logistic
from limnoqc.llm.quality_classifier import (
    CoTrainingConfig,
    classify_quality,
    filter_by_quality,
    quality_scores,
    train_quality_classifier,
)
from limnoqc.llm.tables import is_in_fold, read_corpus_table
from tests.comparing import get_shuffled_columns, get_physical_plan, rows_of
from tests.llm.corpus import (
    corpus,
    labels,
    make_edge_case_corpus,
    edge_case_rows,
    prose,
    split_words,
)


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    design = rng.normal(size=(300, 4))
    weights = rng.random(300)
    targets = (design[:, 0] > 0).astype(float)
    coefs = fit_logistic(
        DesignMatrix.of(design), targets, weights, 0.1, np.full(4, -20.0)
    )
    probs = 1 / (1 + np.exp(-design @ coefs))
    assert design.T @ (weights * (probs - targets)) == pytest.approx(
        -0.1 * coefs, abs=1e-2
    )


def test_sparse_fit_matches_dense_reference():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(400, 3))
    sparse = rng.random((400, 60))
    sparse[rng.random(sparse.shape) > 0.03] = sparse[:, 7] = sparse[-1] = 0
    rows, columns = np.nonzero(sparse)
    design = DesignMatrix(
        dense, np.count_nonzero(sparse, axis=1), columns, sparse[rows, columns], 60
    )
    matrix = np.hstack([dense, sparse])
    targets = (matrix @ rng.normal(size=63) > rng.normal(size=400)).astype(float)

    expected_coefs = np.zeros(63)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-matrix @ expected_coefs))
        hessian = matrix.T * (probs * (1 - probs)) @ matrix + np.eye(63) / 2
        expected_coefs -= np.linalg.solve(
            hessian, matrix.T @ (probs - targets) + expected_coefs / 2
        )
    compact, active_columns = design.compacted()
    coefs = fit_logistic(compact, targets, np.ones(400), 0.5, np.zeros(compact.width))
    assert 3 + 7 not in active_columns and coefs == pytest.approx(
        expected_coefs[active_columns], abs=5e-3
    )
    assert design.margins(expected_coefs) == pytest.approx(matrix @ expected_coefs)


def test_word_features_distinguish_large_vocabulary_of_anagrams(spark):
    rng = random.Random(4)
    # Use synthetic anagrams so that only word features can separate the two classes.
    words = sorted({"".join(rng.sample("abcdefghij", 10)) for _ in range(4000)})
    rows = [(n, " ".join(rng.choices(words[n % 2 :: 2], k=12))) for n in range(2000)]
    docs_df = corpus(spark, rows)
    labels_df = labels(spark, [(n, n % 2) for n in range(1500)])
    classifier = train_quality_classifier(
        docs_df, labels_df, CoTrainingConfig(exchanges=0)
    )
    predictions = rows_of(classify_quality(docs_df, classifier), "doc_id", "kept")
    assert np.mean([kept == n % 2 for n, kept in predictions if n >= 1500]) > 0.99


def _make_noisy_sources(spark):
    """Return documents and labels where source is a noisy predictor of the label.

    Odd-numbered documents form the low-quality class, and most are deliberately corrupted.
    """
    rng, rows = random.Random(5), []
    for n in range(900):
        text = prose(rng, 40).replace(
            "a", "#", n % 2 * rng.choice([0, 1, 3, 9, 9, 9, 9, 9])
        )
        source = rng.choices([n % 2, 1 - n % 2, 2], [40, 1, 10])[0]
        rows.append((n, text, "aa", f"s{source}"))
    return corpus(spark, rows), labels(spark, [(n, 1 - n % 2) for n in range(300)])


def test_pseudo_labels_match_confident_non_conflicting_predictions_of_other_view(
    spark, monkeypatch
):
    docs_df, labels_df = _make_noisy_sources(spark)
    baseline = train_quality_classifier(
        docs_df, labels_df, CoTrainingConfig(exchanges=0)
    )
    scored_df = classify_quality(docs_df.filter("doc_id >= 300"), baseline).withColumn(
        "words", quality_classifier._extract_features(baseline.settings).words
    )
    expected = {"content": [], "metadata": []}
    num_conflicts = 0
    for row in scored_df.collect():
        for student, teacher in (("content", "metadata"), ("metadata", "content")):
            student_score = row[f"{student}_score"]
            teacher_score = row[f"{teacher}_score"]
            if (
                min(student_score, teacher_score) <= 0.2
                and max(student_score, teacher_score) >= 0.8
            ):
                num_conflicts += 1
            elif not 0.2 < teacher_score < 0.8:
                expected[student].append((row.words, float(teacher_score > 0.5)))

    actual = {}
    original_fit_view = quality_classifier._fit_view

    def fit_view_spy(view, labelled, pseudo_labelled):
        actual[view] = sorted(
            zip(
                pseudo_labelled.features.field("words").to_pylist(),
                pseudo_labelled.is_good,
            )
        )
        return original_fit_view(view, labelled, pseudo_labelled)

    monkeypatch.setattr(quality_classifier, "_fit_view", fit_view_spy)
    co_trained = train_quality_classifier(
        docs_df, labels_df, CoTrainingConfig(exchanges=1, confidence=0.8)
    )
    assert num_conflicts and all(
        100 < len(examples) < 600 for examples in expected.values()
    )
    assert actual == {view: sorted(examples) for view, examples in expected.items()}
    assert co_trained.pseudo_labels == {
        view: len(examples) for view, examples in expected.items()
    }


def test_content_and_metadata_views_use_disjoint_columns(spark):
    docs_df, labels_df = _make_noisy_sources(spark)
    classifier = train_quality_classifier(
        docs_df, labels_df, CoTrainingConfig(exchanges=0)
    )

    def score_with(**overrides) -> np.ndarray:
        modified_df = docs_df.withColumns(
            {name: F.lit(value) for name, value in overrides.items()}
        )
        scored_df = classify_quality(modified_df, classifier)
        return np.array(rows_of(scored_df, "content_score", "metadata_score"))

    baseline = score_with(unused=0)
    assert np.isclose(score_with(text="a\nb"), baseline).all(axis=0).tolist() == [
        False,
        True,
    ]
    assert np.isclose(score_with(source="s0", n_chars=1), baseline).all(
        axis=0
    ).tolist() == [True, False]


def test_scoring_uses_one_arrow_eval_node_and_matches_feature_scores(spark):
    docs_df, labels_df = _make_noisy_sources(spark)
    classifier = train_quality_classifier(
        docs_df, labels_df, CoTrainingConfig(exchanges=0)
    )
    # The long edge-case text splits the batch; each slice must stay aligned with its metadata.
    docs_df = corpus(spark, [*edge_case_rows(), *rows_of(docs_df)]).coalesce(1)
    scored_df = classify_quality(docs_df, classifier)
    for result_df in (scored_df, filter_by_quality(docs_df, classifier)):
        assert (
            len(get_shuffled_columns([get_physical_plan(result_df)], "ArrowEvalPython"))
            == 1
        )

    features = quality_classifier._extract_features(classifier.settings)
    expected_df = docs_df.select(classifier.scores(features).alias("scores")).select(
        "scores.*"
    )
    actual = rows_of(scored_df, "content_score", "metadata_score", "score")
    assert np.array(actual) == pytest.approx(np.array(rows_of(expected_df)), abs=1e-12)


def test_co_training_generalises_both_views_to_unlabelled_document_types(spark):
    rng = random.Random(10)
    # Some texts are deliberately corrupted. Only the first two document types are labelled.
    doc_types = [
        (str, "library"),
        (lambda text: text.replace("a", "#"), "farm"),
        (str.upper, "farm"),
        (lambda text: text.replace("a", "#"), "new farm"),
        (str, "new library"),
    ]
    rows = [
        (n, doc_types[n % 5][0](prose(rng, 80)), "aa", doc_types[n % 5][1])
        for n in range(1000)
    ]
    docs_df = corpus(spark, rows)
    labels_df = labels(spark, [(n, 1 - n % 5) for n in range(300) if n % 5 < 2])

    def compute_mean_scores(exchanges: int) -> np.ndarray:
        classifier = train_quality_classifier(
            docs_df, labels_df, CoTrainingConfig(exchanges=exchanges)
        )
        scored_df = classify_quality(docs_df, classifier)
        scores = np.array(rows_of(scored_df, "content_score", "metadata_score", "kept"))
        return scores[300:].reshape(-1, 5, 3).mean(axis=0)

    baseline = compute_mean_scores(0)
    co_trained = compute_mean_scores(2)
    assert co_trained[2, 0] < 0.1 < baseline[2, 0]
    assert co_trained[3, 1] < 0.2 < baseline[3, 1]
    assert co_trained[:, 2].tolist() == [1, 0, 0, 0, 1]


@pytest.mark.parametrize(
    "known",
    [[], [(3, 1), (4, None), (None, 0)], [(0, 1), (8, 1), (9, 0), (9, 0), (10, 1)]],
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, known):
    docs_df = make_edge_case_corpus(spark)
    classifier = train_quality_classifier(
        docs_df, labels(spark, known), CoTrainingConfig(exchanges=1)
    )
    scored = rows_of(
        classify_quality(docs_df, classifier), "doc_id", "text", "score", "kept"
    )
    assert len(scored) == len(edge_case_rows()) and scored[-2] == pytest.approx(
        scored[-3]
    )
    for _, text, score, kept in scored:
        assert (0 < score <= 1) == bool(split_words(text)) and kept == (score >= 0.5)
        assert classifier.evidence or kept == bool(split_words(text))
    filtered_df = filter_by_quality(docs_df, classifier)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows_of(filtered_df, "doc_id") == [row[:1] for row in scored if row[3]]


def test_empty_corpus_produces_no_scores(spark):
    classifier = train_quality_classifier(
        corpus(spark, []), labels(spark, [(1, 1), (2, 0)])
    )
    assert rows_of(classify_quality(corpus(spark, []), classifier)) == []


def test_predicts_held_out_labels_of_sample_corpus(spark, medium_dir, tmp_path):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, n) for n in ("documents", "labels")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.filter(~is_in_fold(0, 3)).write.parquet(f"{tmp_path}/labels.parquet")
    held_out_df = quality_scores(spark, str(tmp_path)).join(
        labels_df.filter(is_in_fold(0, 3)), "doc_id"
    )
    kept, quality = np.array(rows_of(held_out_df, "kept", "quality")).T
    assert (kept == quality).mean() > max(0.9, quality.mean() + 0.03)
