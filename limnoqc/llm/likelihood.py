"""Score documents with a byte-level context-tree model and a word unigram baseline.

Both models are fitted on counts from all training documents and stored in one table that maps each
term to its log probability. Texts are scanned twice and never shuffled. A bounded number of the
most frequent terms are broadcast and scored during the scan; the rest are scored through a join.
This covers every term while keeping hot keys out of the join.

A term is a 64-bit key: a byte with its context if positive, or a word hash if negative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.llm.context_tree import compute_ngram_log_probs
from limnoqc.llm.tables import is_in_fold, read_corpus_table
from limnoqc.llm.tasks import (
    SLICE_BYTES,
    to_list_array,
    map_text_batches,
    ship_package,
    iter_slices,
    to_struct_array,
)
from limnoqc.llm.words import (
    TokenizedTexts,
    flatten_bytes,
    is_oversized_text,
    iter_text_chunks,
    run_offsets,
)
from limnoqc.session import set_default_arrow_batch_size
from limnoqc.workspace import materialize

MAX_DEPTH = 6
UNIGRAM_SMOOTHING = 0.1

# This byte never occurs in UTF-8. It terminates each text and pads the context at its start.
_BOUNDARY_BYTE = 0xFF
_END_TOKEN = -1
_MAX_BUFFERED_COUNT_ROWS = 2_000_000
_PARTIAL_SCORES_SCHEMA = (
    "n_bytes bigint, n_tokens bigint, n_known bigint, base_score double, score double,"
    " rare_terms array<struct<term: bigint, times: bigint>>"
)


def _encode_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key for each byte and end marker, and the n-gram count per text."""
    content, lengths = flatten_bytes(texts)
    symbols = np.insert(content, np.cumsum(lengths), _BOUNDARY_BYTE)
    offsets = run_offsets(lengths + 1)
    ngrams = np.zeros((len(symbols), 8), np.uint8)
    for lag in range(depth + 1):
        ngrams[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[offsets] = _BOUNDARY_BYTE
    return ngrams.view("<i8").ravel(), lengths + 1


def _encode_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token key for each word and end marker, and the token count per text."""
    words = TokenizedTexts.of(texts)
    terms = (words.hashes() | 2**63).view(np.int64)
    return np.insert(terms, np.cumsum(words.counts), _END_TOKEN), words.counts + 1


def _iter_ngram_chunks(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a slice's encoded n-grams, chunking an oversized text with overlap for context."""
    if not is_oversized_text(texts):
        yield _encode_ngrams(texts, depth)
        return
    content, _ = flatten_bytes(texts)
    for start in range(0, len(content) + 1, SLICE_BYTES):
        overlap = min(start, depth)
        chunk = pa.array([content[start - overlap : start + SLICE_BYTES].tobytes()])
        ngrams = _encode_ngrams(chunk, depth)[0][overlap : overlap + SLICE_BYTES]
        yield ngrams, np.array([len(ngrams)])


def _iter_token_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a slice's encoded tokens; an oversized text is chunked, with its end token last."""
    if is_oversized_text(texts):
        for tokens, counts in map(_encode_tokens, iter_text_chunks(texts)):
            if len(tokens) > 1:
                yield tokens[:-1], counts - 1
        texts = pa.array([""])
    yield _encode_tokens(texts)


def _count_terms(texts: DataFrame, depth: int) -> DataFrame:
    """Count occurrences of each `term` in all texts (`uses`) and in training texts (`count`)."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("term", use_threads=False)
        sums = groups.aggregate([("uses", "sum"), ("count", "sum")])
        return sums.rename_columns(
            {"uses_sum": "uses", "count_sum": "count"}
        ).to_batches()

    def iter_batch_counts(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for is_training in (True, False):
            subset = batch["text"].filter(pc.equal(batch["is_training"], is_training))
            for (text_slice,) in iter_slices(subset):
                lowered = pc.ascii_lower(text_slice)
                for chunk_terms, _ in chain(
                    _iter_ngram_chunks(lowered, depth), _iter_token_chunks(lowered)
                ):
                    terms, counts = np.unique(chunk_terms, return_counts=True)
                    yield pa.table(
                        {"term": terms, "uses": counts, "count": counts * is_training}
                    )

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk_counts in iter_batch_counts(batch):
                buffer.append(chunk_counts)
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNT_ROWS:
                    yield from merge_counts(buffer)
                    buffer = []
        if buffer:
            yield from merge_counts(buffer)

    ship_package(texts.sparkSession)
    partial_counts = texts.mapInArrow(
        count_partition_terms, "term bigint, uses bigint, count bigint"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def _get_top_terms(model: DataFrame, limit: int) -> pd.DataFrame:
    """Return up to `limit` of the most frequent terms, using a histogram to avoid a sort."""
    frequency_bin = F.floor(4 * F.log2("uses"))
    min_bin, n_terms = math.inf, 0
    for bin_id, bin_size in sorted(
        model.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        n_terms += bin_size
        if n_terms <= limit:
            min_bin = bin_id
    top_terms = model.where(frequency_bin >= min_bin).select(
        "term", "log10_p", "is_known"
    )
    return top_terms.toArrow().to_pandas().set_index("term")


def _score_frequent_terms(
    texts: pa.Array, top_terms: pd.DataFrame, depth: int
) -> pa.Array:
    """Return each text's partial scores over `top_terms`, and the rare terms left to look up."""
    texts = pc.ascii_lower(texts)
    # Missing terms get index -1, which selects these appended defaults.
    log10_p = np.append(top_terms["log10_p"].to_numpy(), 0.0)
    is_known = np.append(top_terms["is_known"].to_numpy(), False)
    rare_tables = []

    def score_chunks(chunks: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        totals = np.zeros((3, len(texts)))
        for terms, counts in chunks:
            term_indices = top_terms.index.get_indexer(terms)
            offsets = run_offsets(counts)
            known_counts = np.add.reduceat(
                is_known[term_indices], offsets, dtype=np.int64
            )
            totals += [
                counts,
                known_counts,
                np.add.reduceat(log10_p[term_indices], offsets),
            ]
            misses = np.flatnonzero(term_indices < 0)
            text_indices = np.searchsorted(offsets, misses, "right") - 1
            misses = pa.table({"owner": text_indices, "term": terms[misses]})
            rare_tables.append(
                misses.group_by(["owner", "term"], False).aggregate([([], "count_all")])
            )
        return totals

    ngram_counts, _, score = score_chunks(_iter_ngram_chunks(texts, depth))
    n_tokens, n_known, base_score = score_chunks(_iter_token_chunks(texts))
    text_indices, terms, term_counts = (
        col.to_numpy() for col in pa.concat_tables(rare_tables).sort_by("owner")
    )
    rare_counts = np.bincount(text_indices, minlength=len(texts))
    return to_struct_array(
        n_bytes=ngram_counts.astype(np.int64) - 1,
        n_tokens=n_tokens.astype(np.int64),
        n_known=n_known.astype(np.int64),
        base_score=base_score,
        score=score,
        rare_terms=to_list_array(
            to_struct_array(term=terms, times=term_counts), rare_counts
        ),
    )


def score_likelihood(
    documents: DataFrame,
    is_training: Column,
    depth: int = 3,
    broadcast_terms: int = 2**20,
) -> DataFrame:
    """Train on the rows where `is_training` is true and score all documents, lowercasing A-Z.

    Returns one row per input row, with `doc_id` and `held_out`. `score` is the log10 probability
    of the text and its end marker under the context tree. `bits_per_byte` is the code length per
    byte, counting the end marker as a byte. The baseline uses the words plus one end token:
    `n_tokens` is their count, `n_known` is how many occur among the `train_tokens` training
    tokens, and `base_score` is their smoothed log10 probability.

    Null text is treated as empty, so only its end marker is scored. Duplicate rows each count in
    training and scoring. With no training documents, every byte costs eight bits. Long texts are
    scored in one-megabyte chunks, which does not affect the result.

    Args:
        depth: Maximum context length in bytes, up to `MAX_DEPTH`.
        broadcast_terms: Maximum number of terms to broadcast for lookup during the scan. Does not
            affect the result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}, not {depth}")
    texts = documents.select(
        "doc_id", "text", is_training.eqNullSafe(True).alias("is_training")
    )
    counts = materialize(_count_terms(texts.drop("doc_id"), depth))
    is_token = F.col("term") < 0
    is_known = F.col("count") > 0
    totals = counts.where(is_token & is_known).agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    )
    n_train_tokens, vocab_size = totals.first()

    ngrams = counts.where(~is_token).withColumnRenamed("term", "gram")
    ngram_log_probs = compute_ngram_log_probs(ngrams, depth).join(ngrams, "gram")
    smoothed_total = n_train_tokens + UNIGRAM_SMOOTHING * (vocab_size + 1)
    model = materialize(
        counts.where(is_token)
        .withColumn(
            "log10_p", F.log10((F.col("count") + UNIGRAM_SMOOTHING) / smoothed_total)
        )
        .unionByName(ngram_log_probs.withColumnRenamed("gram", "term"))
        .select("term", "uses", "log10_p", is_known.alias("is_known"))
    )

    top_terms_bc = documents.sparkSession.sparkContext.broadcast(
        _get_top_terms(model, broadcast_terms)
    )
    sums = map_text_batches(
        lambda batch: _score_frequent_terms(batch, top_terms_bc.value, depth),
        _PARTIAL_SCORES_SCHEMA,
        "text",
    )
    partial_scores = texts.select("doc_id", "is_training", sums.alias("sums"))
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.select("row", F.inline("sums.rare_terms"))
        .join(model, "term")
        .groupBy("row")
        .agg(
            F.sum(F.when(is_token & F.col("is_known"), F.col("times"))).alias(
                "n_known"
            ),
            F.sum(F.when(is_token, F.col("times") * F.col("log10_p"))).alias(
                "base_score"
            ),
            F.sum(F.when(~is_token, F.col("times") * F.col("log10_p"))).alias("score"),
        )
    )

    def sum_partials(name: str) -> Column:
        return F.col("sums")[name] + F.zeroifnull(name)

    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "sums.n_tokens",
        sum_partials("n_known").alias("n_known"),
        F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        sum_partials("base_score").alias("base_score"),
        sum_partials("score").alias("score"),
        (-sum_partials("score") * math.log2(10) / (F.col("sums.n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on 90% of the corpus."""
    set_default_arrow_batch_size(spark)
    return score_likelihood(
        read_corpus_table(spark, data_dir, "documents"), ~is_in_fold(0, 10)
    )
