"""Test the RNN's gradients and language identification on held-out texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from limnoqc.llm.languages import (
    LanguageIdentifier,
    identify_languages,
    predicted_languages,
    train_language_identifier,
)
from limnoqc.llm.recurrent import PADDING, BidirectionalRnn
from limnoqc.llm.tables import read_corpus_table
from tests.comparing import rows_of
from tests.llm.corpus import (
    SYLLABLES,
    corpus,
    make_edge_case_corpus,
    edge_case_rows,
    prose,
)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(3)
    network = BidirectionalRnn(
        *(5 * param.astype(float) for param in BidirectionalRnn.untrained(3, 2, rng))
    )
    windows = np.array([[1, 2, 3, 1, 2], [3, 1, *[PADDING] * 3]]).T
    labels = np.array([0, 1])
    initial_state = rng.uniform(-1, 1, (2, 2, 3))

    def compute_loss() -> float:
        probs = network.label(windows, initial_state)
        return -(np.log(probs[:, 0, 0]).mean() + np.log(probs[:2, 1, 1]).mean()) / 2

    for weights, gradient in zip(
        network, network.gradient(windows, labels, initial_state)[0]
    ):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )
        weights += delta


def test_predictions_ignore_padding_and_depend_on_both_neighbours():
    network = BidirectionalRnn.untrained(4, 3, np.random.default_rng(0))

    def predict_middle(*symbols: int) -> list[float]:
        return network.label(np.array([symbols]).T)[1, :, 0].tolist()

    assert predict_middle(1, 2, 3) == pytest.approx(
        predict_middle(1, 2, 3, PADDING, PADDING)
    )
    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(2)
    languages = ["aa"] * 60 + ["bb", "cc"] * 10
    rows = [(100 + n, prose(rng, 30, lang), lang) for n, lang in enumerate(languages)]
    invalid_rows = [
        (300, "123", "digits"),
        (301, None, "null"),
        (302, "no language", None),
    ]
    return train_language_identifier(corpus(spark, rows + invalid_rows), steps=80)


def reference_probabilities(network, text):
    """Compute language probabilities with one byte-level pass over the full text per direction."""
    logits = np.tile(network.biases.T.astype(float), (len(text.encode()), 1))
    for direction, step in enumerate((1, -1)):
        state = np.zeros(network.inputs.shape[2])
        for position, byte in list(enumerate(text.encode()))[::step]:
            input_proj = network.inputs[:, byte + direction * (PADDING + 1)]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += network.outputs[direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("reluctance", [0, 7], ids=["as trained", "hardly forgetting"])
def test_windowed_inference_matches_full_sequence_inference(identifier, reluctance):
    rng = random.Random(3)
    inputs = identifier.network.inputs.copy()
    inputs[0] -= reluctance
    network = identifier.network._replace(inputs=inputs)
    texts = [
        prose(rng, 300, "bb") + prose(rng, 200, "cc"),
        "é",
        "ü" * 256,
        "a" + "ü" * 512,
    ]
    actual = LanguageIdentifier(identifier.languages, network).probabilities(
        pa.array(texts)
    )
    expected = np.array([reference_probabilities(network, text) for text in texts])
    assert actual == pytest.approx(expected, abs=1e-4)


def test_training_uses_each_byte_of_sampled_documents_once(spark):
    rng = random.Random(4)
    rows = [
        (n, prose(rng, 40 * n + 1, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 6)
    ]
    documents = corpus(spark, [*rows, rows[0], (99, "too long " * 9000, "aa")])
    with mock.patch.object(
        BidirectionalRnn,
        "gradient",
        autospec=True,
        side_effect=BidirectionalRnn.gradient,
    ) as spy:
        train_language_identifier(documents, max_bytes=100_000, steps=1)
    byte_counts = Counter(
        byte for call in spy.mock_calls for byte in call.args[1].flat if byte != PADDING
    )
    assert byte_counts == Counter("".join(row[1] for row in rows).encode())


def test_classifies_unseen_documents_using_full_text(spark, identifier):
    rng = random.Random(5)
    rows = [
        (n, prose(rng, 6, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    rows.append((99, prose(rng, 1000, "aa") + prose(rng, 2000, "cc"), "cc"))
    predictions = identify_languages(corpus(spark, rows), identifier)
    actual = rows_of(predictions, "lang", "lang_pred", "score")
    assert identifier.languages == ("aa", "bb", "cc")
    assert all(lang == predicted for lang, predicted, _ in actual)
    assert 0.6 < actual[-1][2] < 0.8


def test_texts_without_letters_are_undetermined(spark, identifier):
    actual = rows_of(
        identify_languages(make_edge_case_corpus(spark), identifier),
        "text",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(edge_case_rows()) and actual[-2] == pytest.approx(
        actual[-3]
    )
    for text, predicted, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (predicted != "und") == has_letter == (0 < score <= 1)


def test_empty_training_set_predicts_undetermined(spark, identifier):
    untrained_identifier = train_language_identifier(
        make_edge_case_corpus(spark).limit(0)
    )
    predictions = identify_languages(corpus(spark, [(1, "text")]), untrained_identifier)
    assert rows_of(predictions, "lang_pred", "score") == [("und", 0.0)]
    assert rows_of(identify_languages(corpus(spark, []), identifier)) == []


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    true_langs = dict(
        rows_of(read_corpus_table(spark, medium_dir, "documents"), "doc_id", "lang")
    )
    actual = rows_of(predicted_languages(spark, medium_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in actual
    )
    assert (
        np.mean(
            [
                true_langs[doc_id] == predicted
                for doc_id, held_out, predicted, _ in actual
                if held_out
            ]
        )
        > 0.97
    )
