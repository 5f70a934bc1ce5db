"""Test best-fit packing against a linear scan of bins and check that tokens round-trip."""

from __future__ import annotations

import math
import os
import weakref
import zlib
from array import array
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from limnoqc.llm import packing
from limnoqc.llm.packing import (
    TOKENIZER_FILE,
    BestFitPacker,
    assemble_sequences,
    tokenize_with_checksums,
    tokenize_into_pieces,
    plan_shard_layout,
    pack_documents,
    pack_pieces,
    packing_manifest,
)
from limnoqc.llm.sampling import uniform
from tests.comparing import assert_same_rows, group_rows, rows_of
from tests.llm.corpus import (
    corpus,
    make_edge_case_corpus,
    edge_case_rows,
    with_conflicting_columns,
)


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_bitset_placement_matches_linear_scan_of_open_bins(lengths, max_open):
    packer, free_spaces, used_by_bin = BestFitPacker(12, max_open), [], {}
    for length in lengths:
        free = min((space for space in free_spaces if space >= length), default=12)
        if free < 12:
            free_spaces.remove(free)
        elif len(free_spaces) == max_open and length < 12:
            free_spaces.remove(min(free_spaces))
        free_spaces += [free - length] * (free > length)
        bin_id, offset = packer.place(length)
        assert offset == 12 - free == used_by_bin.get(bin_id, 0)
        assert packer.open_bins == len(free_spaces) <= max_open
        used_by_bin[bin_id] = offset + length


def test_rejects_piece_larger_than_capacity():
    with pytest.raises(ValueError, match="13 tokens"):
        BestFitPacker(12, 2).place(13)


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    tokenizer = Tokenizer.from_file(_tokenizer_path(TOKENIZER_FILE))
    expected = []
    for doc_id, text, *_ in edge_case_rows():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            token_bytes = array("I", ids[start : start + 4096]).tobytes()
            expected.append(
                (doc_id, piece, start, zlib.crc32(token_bytes), token_bytes)
            )

    pieces_df = with_conflicting_columns(
        tokenize_with_checksums(make_edge_case_corpus(spark))
    ).drop("unorderable")
    packed_df = pack_pieces(pieces_df, shards=11).cache()
    sequences = dict(rows_of(assemble_sequences(packed_df), "sequence_id", "ids"))
    columns = "doc_id", "piece", "start", "ids_crc32", "sequence_id", "offset", "length"
    restored = [
        (*piece, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *piece, sequence_id, offset, length in rows_of(packed_df, *columns)
    ]
    assert_same_rows(restored, expected)
    assert max(map(len, sequences.values())) == 4 * 4096
    assert sum(map(len, sequences.values())) == sum(len(row[-1]) for row in expected)


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = _tokenizer_path("byte_bpe_50k.json")
    text = "a  b\n\n c d"
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    pieces_df = tokenize_into_pieces(
        corpus(spark, [(1, text)]), path, capacity=len(ids), end_id=7
    )
    assert rows_of(pieces_df, "ids") == [
        (array("I", piece_ids).tobytes(),) for piece_ids in (ids, [7])
    ]


def test_packing_is_near_optimal_and_independent_of_partitioning(spark, medium_dir):
    manifest_df = packing_manifest(spark, medium_dir).cache()
    sequences = group_rows(
        rows_of(manifest_df, "sequence_id", "length"), lambda row: row[0]
    )
    total_tokens = sum(length for pieces in sequences.values() for _, length in pieces)
    assert len(sequences) <= math.ceil(total_tokens / 4096) + 1
    assert_same_rows(
        rows_of(pack_pieces(manifest_df.repartition(5), 1)), rows_of(manifest_df)
    )


def test_packing_in_multiple_waves_reduces_sequence_count(spark):
    length = F.least(F.ceil(-900 * F.log(uniform("id"))), F.lit(4096)).alias("length")
    pieces_df = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length
    )
    min_sequences = math.ceil(pieces_df.agg(F.sum("length")).first()[0] / 4096)

    def count_extra_sequences(waves: int) -> int:
        packed_df = pack_pieces(pieces_df, shards=1, waves=waves, max_open=256)
        return len(set(rows_of(packed_df, "sequence_id"))) - min_sequences

    assert 0 <= count_extra_sequences(waves=5) <= 1 < count_extra_sequences(waves=1)


def test_shard_layout_scales_with_text_bytes(spark, monkeypatch):
    monkeypatch.setattr(packing, "TEXT_BYTES_PER_SHARD", 1000)
    monkeypatch.setattr(packing, "TEXT_BYTES_PER_WAVE", 400)
    assert plan_shard_layout(
        corpus(spark, [(1, "é" * 2000), (2, "a" * 500), (3, None)])
    ) == (5, 3)


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_distributed_evenly_across_shards(spark, doc_id):
    columns = F.lit(doc_id).cast("bigint").alias("doc_id"), F.lit(
        "one two three"
    ).alias("text")
    placements = rows_of(
        pack_documents(spark.range(40_000).select(*columns)), "sequence_id", "offset"
    )
    assert len(placements) == len(set(placements)) == 40_000
    rows_per_shard = Counter(sequence_id % 3 for sequence_id, _ in placements)
    assert list(rows_per_shard.values()) == pytest.approx([40_000 / 3] * 3, rel=0.05)


def test_empty_corpus_produces_no_pieces(spark):
    assert rows_of(pack_documents(corpus(spark, []))) == []


def test_released_tokenizer_is_freed_and_rebuilt_on_demand():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8"
    ) as file:
        tokenizer_json = file.read()
    encoder_ref = weakref.ref(packing._get_encoder(tokenizer_json))
    texts = pa.array(["two words"])
    ids = encoder_ref().word_by_word(texts)
    packing.release_tokenizer()
    assert (
        encoder_ref() is None
        and packing._get_encoder(tokenizer_json).word_by_word(texts) == ids
    )
