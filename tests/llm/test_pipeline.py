"""End-to-end tests of the five pipeline stages on a corpus with injected data quality issues."""

from __future__ import annotations

import os
import random
from array import array
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from limnoqc.llm.packing import TOKENIZER_FILE
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import corpus, junk, labels, prose, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    clean_rows = [
        (n, prose(rng, 120), "aa", ["a", "a", "a", None][n % 4]) for n in range(100)
    ]
    junk_rows = [(n, junk(rng, 120), "aa", "a") for n in range(100, 140)]
    duplicates = [
        (140, clean_rows[0][1], "aa", "a"),
        (141, clean_rows[1][1] + "tako", None, "a"),
        clean_rows[2],
    ]
    # This credential is fake.
    secret_row = (142, prose(rng, 120) + "password = minakota", "aa", None)
    rows = [*clean_rows, *junk_rows, *duplicates, secret_row, (143, None), (144, "")]
    label_rows = [(n, int(n < 100)) for n in range(0, 140, 2)]
    labels(spark, label_rows).write.parquet(str(tmp_path / "labels.parquet"))

    docs_df = with_conflicting_columns(corpus(spark, rows))
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        stage_outputs.append(docs_df := spark.read.parquet(str(tmp_path / name)))

    filtered, deduplicated, redacted, mixed = (
        rows_of(df, "doc_id", "text") for df in stage_outputs[:4]
    )
    assert_same_rows(
        filtered, [row[:2] for row in (*clean_rows, *duplicates, secret_row)]
    )
    assert_same_rows(deduplicated, [row[:2] for row in (*clean_rows, secret_row)])
    assert dict(redacted) == dict(deduplicated) | {
        142: secret_row[1].removesuffix("minakota") + "[REDACTED]"
    }
    assert set(mixed) < set(redacted) and Counter(n for n, _ in mixed)[142] in (2, 3)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encoded = [
        (n, tokenizer.encode(text, add_special_tokens=False).ids) for n, text in mixed
    ]
    expected = [(n, array("I", [*ids, 1]).tobytes()) for n, ids in encoded]
    assert_same_rows(rows_of(docs_df, "doc_id", "ids"), expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows_of(packed_df, "doc_id", "sequence_id", "ids") == []
