"""Test that corpus query results exactly match their reference SQL definitions."""

from __future__ import annotations

import zlib

import pyarrow as pa

from limnoqc.llm.likelihood import likelihood_scores
from limnoqc.llm.near_duplicates import duplicate_components
from limnoqc.llm.quality_rules import rule_verdicts
from limnoqc.statements import build_statement
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    rows_of,
)


def test_lsh_clusters_match_sql_join_on_shingles(spark, medium_dir):
    clusters_df = duplicate_components(spark, medium_dir)
    assert not clusters_df.filter("NOT kept").isEmpty()
    assert_matches_sql(clusters_df, build_statement("duplicate_components"), medium_dir)


def test_text_statistics_match_reference_sql(spark, medium_dir):
    expected = connect_duckdb(medium_dir).sql(build_statement("text_statistics"))
    verdicts_df = rule_verdicts(spark, medium_dir)
    assert_same_rows(rows_of(verdicts_df, *expected.columns), expected.fetchall())


def test_unigram_baseline_matches_reference_sql(spark, medium_dir):
    connection = connect_duckdb(medium_dir)
    ids = connection.sql("SELECT doc_id FROM documents").fetchall()
    held_out_ids = [
        doc_id for (doc_id,) in ids if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    connection.register("held_out_ids", pa.table({"doc_id": held_out_ids}))
    expected = connection.sql(build_statement("unigram_scores"))
    scores_df = likelihood_scores(spark, medium_dir)
    assert_same_rows(rows_of(scores_df, *expected.columns), expected.fetchall())
