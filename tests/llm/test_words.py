"""Test the batch processing helpers against pure-Python reference implementations."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from limnoqc.llm import filter_audit, likelihood, quality_classifier, quality_rules
from limnoqc.llm.fingerprints import fingerprint
from limnoqc.llm.minmax import SimilarityConfig
from limnoqc.llm.sampling import balanced_sample
from limnoqc.llm.tasks import iter_slices
from limnoqc.llm.words import TokenizedTexts, byte_histograms, word_counts
from limnoqc.session import set_default_arrow_batch_size
from tests.building import make_df
from tests.comparing import group_rows, rows_of
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("ab é\0\n\v\x1c\xa0", max_size=14), max_size=8)


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None)
def test_words_and_shingles_of_batch_slices_match_python_reference(texts, width):
    batches = [
        batch for (batch,) in iter_slices(pa.array(texts, pa.string()), max_bytes=20)
    ]
    assert [text for batch in batches for text in batch.to_pylist()] == [
        text or "" for text in texts
    ]
    shingle_hash_pairs = set()
    for batch in batches:
        expected, tokenized = [
            split_words(text) for text in batch.to_pylist()
        ], TokenizedTexts.of(batch)
        assert tokenized.vocabulary.take(tokenized.ids).to_pylist() == sum(expected, [])
        assert (
            list(tokenized.counts)
            == list(word_counts(batch))
            == list(map(len, expected))
        )
        assert list(byte_histograms(batch)[:, ord("a")]) == [
            doc.count("a") for doc in batch.tolist()
        ]
        shingles = [
            tuple(doc[start : start + width])
            for doc in filter(None, expected)
            for start in range(max(1, len(doc) - width + 1))
        ]
        ids = tokenized.shingle_ids(width)
        assert (
            len(set(zip(shingles, ids, strict=True)))
            == len(set(shingles))
            == len(set(ids))
        )
        shingle_hash_pairs |= set(zip(shingles, tokenized.shingle_hashes(width)))
    assert (
        len(shingle_hash_pairs)
        == len(dict(shingle_hash_pairs))
        == len({value for _, value in shingle_hash_pairs})
    )


@given(
    st.lists(
        st.sampled_from(["a ", "a ", "B\n", "é#", "  ", "a b a b a "]), max_size=30
    )
)
@settings(deadline=None, max_examples=60)
def test_chunked_and_unchunked_text_give_same_results(parts):
    text = pa.array(["".join(parts)])
    config = SimilarityConfig(width=3)

    def compute_results():
        chunks = [
            *likelihood._iter_ngram_chunks(text, 3),
            *likelihood._iter_token_chunks(text),
        ]
        return [
            filter_audit._compute_text_metrics(text),
            quality_rules._measure(text),
            quality_classifier._encode_content(text),
            word_counts(text).tolist(),
            config.sketch(text),
            config.overlaps(
                pa.array(["".join(parts), "a a " + "".join(parts[3:])])
            ).tolist(),
            np.concatenate([terms for terms, _ in chunks]).tolist(),
        ]

    expected = compute_results()
    with (
        mock.patch("limnoqc.llm.words.PIECE_BYTES", 5),
        mock.patch("limnoqc.llm.likelihood.SLICE_BYTES", 4),
        mock.patch("limnoqc.llm.minmax._BYTES_AT_ONCE", 20),
    ):
        assert compute_results() == expected


def test_building_column_does_not_modify_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    try:
        fingerprint("text")
        assert spark.conf.get(config_key, None) is None
    finally:
        set_default_arrow_batch_size(spark)
    assert spark.conf.get(config_key) == original_value


def test_balanced_sample_respects_limit_and_keeps_all_rows_of_small_groups(
    either_spark,
):
    rows = [("hot", n) for n in range(3000)] + [(None, n) for n in range(3000, 3010)]
    df = make_df(either_spark, "kind string, id bigint", rows)
    sample = rows_of(balanced_sample(df, "kind", "id", 100))
    assert (
        80 < len(sample) <= 100
        and len(group_rows(sample, lambda row: row[0])[None]) == 10
    )
    assert rows_of(balanced_sample(df.repartition(3), "kind", "id", 100)) == sample
