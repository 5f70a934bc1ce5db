"""Identify the language of documents with a byte-level bidirectional RNN.

The network classifies each byte using its full left and right context, and a document's
probabilities are the mean over all its bytes. Prediction needs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.llm.recurrent import PADDING, BidirectionalRnn, train_network
from limnoqc.llm.sampling import balanced_sample
from limnoqc.llm.tables import is_in_fold, read_corpus_table
from limnoqc.llm.tasks import map_text_batches, to_struct_array
from limnoqc.llm.words import flatten_bytes, run_indices, run_offsets
from limnoqc.session import set_default_arrow_batch_size
from limnoqc.workspace import materialize

UNDETERMINED = "und"

# Window sizes for truncated backpropagation in training, and for each input column at inference.
_TRAINING_WINDOW_BYTES = 64
_INFERENCE_WINDOW_BYTES = 512


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _build_byte_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows of `width` bytes, one per column, and each window's text index."""
    flat_bytes, lengths = flatten_bytes(texts)
    window_counts = -(-lengths // width)
    padded = np.full(window_counts.sum() * width, PADDING, np.int16)
    for target, source, length in zip(
        run_offsets(window_counts) * width, run_offsets(lengths), lengths
    ):
        padded[target : target + length] = flat_bytes[source : source + length]
    return padded.reshape(-1, width).T, run_indices(window_counts)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its ordered language labels; both unset without training data."""

    languages: tuple[str, ...] = ()
    network: BidirectionalRnn | None = None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean probabilities with shape (texts, languages). Empty texts get all zeros."""
        windows, text_indices = _build_byte_windows(texts, _INFERENCE_WINDOW_BYTES)
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            totals,
            text_indices,
            self.network.label_totals(windows, np.diff(text_indices) == 0),
        )
        return totals / np.maximum(
            totals.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )


def _sample_training_data(
    documents: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample the `lang` and full `text` of distinct rows, within a per-language byte budget."""
    row_hash = F.xxhash64("doc_id", "lang", "text").alias("identity")
    eligible_df = documents.filter(F.isnotnull("lang") & _has_letter()).select(
        "lang", row_hash, "text"
    )
    sizes_df = materialize(
        eligible_df.select("lang", "identity", F.octet_length("text").alias("size"))
    )
    candidates = balanced_sample(
        sizes_df.distinct(), "lang", "identity", max_documents
    ).collect()
    max_bytes_per_lang = max_bytes / max(len({row.lang for row in candidates}), 1)
    selected_hashes, bytes_by_lang = [], Counter()
    for row in candidates:
        if bytes_by_lang[row.lang] + row.size <= max_bytes_per_lang:
            bytes_by_lang[row.lang] += row.size
            selected_hashes.append(row.identity)
    keys_df = sizes_df.sparkSession.createDataFrame(
        pa.table({"identity": pa.array(selected_hashes, "int64")})
    )
    sample_df = eligible_df.join(F.broadcast(keys_df), "identity", "left_semi")
    return sample_df.distinct().toArrow().sort_by("identity")


def train_language_identifier(
    documents: DataFrame,
    max_documents: int = 2048,
    max_bytes: int = 3_000_000,
    hidden_size: int = 8,
    steps: int = 400,
) -> LanguageIdentifier:
    """Train on the full text of sampled documents that have a `lang` and at least one letter.

    Args:
        max_documents: The maximum number of sampled documents, split evenly across languages.
        max_bytes: The maximum sample size, also split evenly. Documents are never truncated.
        hidden_size: The hidden state size per direction. Dozens of languages need more than 8.
        steps: The minimum number of training batches. Small samples run for multiple epochs.
    """
    sample = _sample_training_data(documents, max_documents, max_bytes)
    if not sample.num_rows:
        return LanguageIdentifier()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices = _build_byte_windows(
        sample["text"].combine_chunks(), _TRAINING_WINDOW_BYTES
    )
    network = train_network(windows, labels[text_indices], hidden_size, steps)
    return LanguageIdentifier(tuple(languages), network)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add the most likely language of each `text` as `lang_pred`, and its probability as `score`.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    is untrained. Ties are broken by language name, and duplicate rows get the same prediction. A
    long text uses about three times its size in memory.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probabilities = identifier.probabilities(texts)
        return to_struct_array(
            language=pa.array(identifier.languages).take(probabilities.argmax(axis=1)),
            score=probabilities.max(axis=1),
        )

    if not identifier.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    eligible_text = F.when(_has_letter(), F.col("text"))
    prediction = map_text_batches(
        predict_batch, "language string, score double", eligible_text
    )
    language = F.when(prediction.score > 0, prediction.language).otherwise(UNDETERMINED)
    return documents.withColumns({"lang_pred": language, "score": prediction.score})


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on a 75% training split."""
    set_default_arrow_batch_size(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(2, 4)
    identifier = train_language_identifier(documents.filter(~is_held_out))
    predictions_df = identify_languages(documents, identifier)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
