"""Test source mixing against a reference implementation that sorts by sampling key."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from limnoqc.llm.mixing import mix_sources, materialize_mix, assign_cyclic_weights
from limnoqc.llm.sampling import uniform
from tests.building import make_df
from tests.comparing import assert_same_rows, group_rows, rows_of
from tests.llm.corpus import (
    corpus,
    make_edge_case_corpus,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)

_WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(uncoalesced_spark):
    sources = ["b", None, "é", "B", "a10", "a2", "", "b"]
    documents = corpus(
        uncoalesced_spark, [(n, "x", "aa", source) for n, source in enumerate(sources)]
    )
    expected = {"": 1, "B": 2, "a10": 3, "a2": 1, "b": 2, "é": 3, None: 1}
    assert dict(rows_of(assign_cyclic_weights(documents))) == expected


def test_samples_full_epochs_then_closest_prefix_in_key_order(uncoalesced_spark):
    rng = random.Random(9)
    sizes = {
        "hot": [1, 3, 11, 25] * 225,
        "mid": [10] * 80,
        None: [20] * 9,
        "tiny": [20],
    }
    rows = [
        (f"{size} " * size, None, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rng.shuffle(rows)
    documents = corpus(uncoalesced_spark, [(n, *row) for n, row in enumerate(rows)])
    weights = [
        ("hot", 10.0),
        ("mid", 2.0),
        (None, 1.0),
        ("tiny", 4.0),
        ("tiny", 3.0),
        ("no", 9.0),
    ]
    # Of 10,000 words, "tiny" is capped at 60. Null hits its cap of 540 only after that excess is redistributed.
    targets = {"tiny": 60.0, None: 540.0, "mid": 9400 / 6, "hot": 9400 * 5 / 6}
    quality = F.col("doc_id") % 3 + 1
    draws = rows_of(
        documents.select("doc_id", "source", "text", uniform("doc_id", F.lit(0)))
    )

    expected = []
    for source, source_rows in group_rows(draws, lambda row: row[1]).items():
        source_size = sum(sizes[source])
        target = targets[source]
        epochs, remaining = divmod(target, source_size)
        for doc_id, _, text, _ in sorted(
            source_rows, key=lambda row: -math.log(row[3]) / (row[0] % 3 + 1)
        ):
            size = len(split_words(text))
            expected.append(
                (
                    doc_id,
                    size,
                    source_size,
                    target,
                    size * int(epochs + (size / 2 < remaining)),
                )
            )
            remaining -= size
    mix = mix_sources(
        documents, make_df(uncoalesced_spark, _WEIGHTS_SCHEMA, weights), quality
    )
    assert_same_rows(
        rows_of(mix, "doc_id", "size", "source_size", "target", "taken"), expected
    )


def test_sampling_favours_prose_over_symbol_heavy_text(spark):
    documents = corpus(
        spark, [(n, "word" if n % 2 else "w###", "aa", "s") for n in range(2000)]
    )
    mix = mix_sources(
        documents, make_df(spark, _WEIGHTS_SCHEMA, [("s", 1.0)]), budget_share=0.1
    )
    sample_counts = Counter(text for (text,) in rows_of(materialize_mix(mix), "text"))
    assert sample_counts.total() == 200 and 3 < sample_counts["w###"] < 25


@pytest.mark.parametrize("repeated_id", [7, None])
def test_heavily_duplicated_row_is_sampled_only_up_to_budget(
    uncoalesced_spark, repeated_id
):
    rows = [(n, "a b c", "aa", "s") for n in [*range(100, 200), *[repeated_id] * 900]]
    documents = with_conflicting_columns(corpus(uncoalesced_spark, rows))
    weights = make_df(uncoalesced_spark, _WEIGHTS_SCHEMA, [("s", 1.0)])
    original_rows, repartitioned_rows = (
        rows_of(mix_sources(df, weights, budget_share=1.5), "doc_id", "copies")
        for df in (documents, documents.repartition(3, "doc_id"))
    )
    assert Counter(copies for _, copies in original_rows) == {1: 500, 2: 500}
    assert_same_rows(original_rows, repartitioned_rows)


def test_edge_cases_preserve_schema_and_oversized_budget_is_capped_at_three_epochs(
    spark,
):
    documents = make_edge_case_corpus(spark)
    weights = make_df(spark, _WEIGHTS_SCHEMA, [("s0", 1.0), (None, 2.0)])
    invalid_quality = F.when(F.col("doc_id") > 4, float("nan")).when(
        F.col("doc_id") > 2, -1
    )
    mixed_documents = materialize_mix(
        mix_sources(documents, weights, invalid_quality, budget_share=50)
    )
    assert mixed_documents.dtypes == documents.dtypes
    eligible_rows = [
        row for row in edge_case_rows() if row[3] == "s0" and split_words(row[1])
    ]
    assert_same_rows(
        rows_of(mixed_documents, "doc_id", "text", "lang", "source"), eligible_rows * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    documents = corpus(spark, rows)
    mix = mix_sources(documents, assign_cyclic_weights(documents))
    assert rows_of(mix, "size", "source_size", "target", "taken") == [
        (0, 0, 0.0, 0)
    ] * len(rows)
