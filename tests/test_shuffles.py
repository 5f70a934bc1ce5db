"""Test how often jobs shuffle their rows. All stations and readings are synthetic test data."""

from __future__ import annotations

import re

import pytest

from limnoqc.catalog import discover_queries
from limnoqc.plans.incremental.store_loading import load_store
from limnoqc.plans.report.review import SHEETS, carry_over
from tests.building import save_tables
from tests.comparing import get_shuffled_columns, get_physical_plan

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def pair_dir(tmp_path_factory):
    """Return a data directory containing one pH reading and its QC duplicate."""
    reading = {
        "storet_num": "00400",
        "value": 7.0,
        "text_value": "7",
        "lab_id": "FIELD",
    }
    rows = {"field_results": [reading], "qc_results": [reading], "qc_samples": [{}]}
    rows |= {
        "analytes": [{"storet_num": "00400", "anl_short": "pH"}],
        "sample_crews": [{}],
    }
    return save_tables(tmp_path_factory.mktemp("pair"), rows)


@pytest.fixture
def shuffles(spark, pair_dir, stored_plans):
    """Return a helper that runs a query and lists shuffled column sets containing given columns."""

    def find_shuffles(name, *columns):
        stored_plans.append(get_physical_plan(QUERIES[name](spark, pair_dir)))
        return [
            shuffled
            for shuffled in get_shuffled_columns(stored_plans)
            if shuffled >= set(columns)
        ]

    return find_shuffles


def test_refresh_shuffles_scored_pairs_once(shuffles):
    assert len(shuffles("screened_refresh", "rpd")) == 1


def test_streaming_verdicts_shuffle_scored_pairs_once(shuffles):
    assert len(shuffles("stream_sample_verdicts", "rpd")) == 1


def test_streaming_verdicts_prune_value_columns_before_shuffling_pairs(shuffles):
    (shuffled_columns,) = shuffles("stream_sample_verdicts", "rpd")
    assert not shuffled_columns & {
        "qc_value",
        "text_qc_value",
        "field_value",
        "text_field_value",
    }


def test_screening_does_not_shuffle_pairs(shuffles):
    assert shuffles("chem_screened", "qc_value", "field_value") == []


def test_closeout_does_not_shuffle_pairs(shuffles):
    assert shuffles("closeout_report_run", "qc_value", "field_value") == []


def test_unmarked_rows_bypass_the_join_with_the_marks(
    spark, pair_dir, stored_plans, tmp_path
):
    sheets_df = QUERIES[SHEETS](spark, pair_dir)
    result_df = carry_over({SHEETS: sheets_df}, sheets_df, str(tmp_path))[SHEETS]
    assert [row.review_state for row in result_df.collect()] == ["new"]
    assert any("BroadcastHashJoin LeftAnti" in plan for plan in stored_plans)


def test_deviations_shuffle_results_only_by_station(shuffles):
    column_sets = shuffles("sop_deviations", "loc_id", "storet_num")
    assert column_sets and all("_share" in columns for columns in column_sets)


def test_bucket_count_scales_with_row_count_regardless_of_compression(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("limnoqc.plans.incremental.store_loading.BUCKET_ROWS", 2)
    num_buckets = spark.sparkContext.defaultParallelism + 3
    data_dir = save_tables(tmp_path / "data", {"field_results": [{}] * 2 * num_buckets})
    store = load_store(spark, data_dir, str(tmp_path / "store"))
    assert store.layouts["field_results"].buckets == num_buckets


def test_upsert_shuffles_delivery_once(shuffles):
    column_sets = shuffles("results_upsert", "storet_num")
    assert sum(bool(columns & {"text_value", "max"}) for columns in column_sets) == 1


def test_probe_readings_are_shuffled_only_by_station_after_deduplication(shuffles):
    assert (
        sum(
            "_share" not in columns
            for columns in shuffles("probe_fault_model", "value")
        )
        == 1
    )


def test_published_results_are_shuffled_once(shuffles):
    assert len(shuffles("results_qualified", "sample_num", "text_value")) == 1


@pytest.fixture
def split_columns(spark, monkeypatch):
    """Record the columns that batch writes are partitioned by, and therefore sorted by first."""
    writer_class = type(spark.range(0).write)
    columns = []
    original_partition_by = writer_class.partitionBy

    def partition_by_spy(writer, *names):
        columns.extend(names)
        return original_partition_by(writer, *names)

    monkeypatch.setattr(writer_class, "partitionBy", partition_by_spy)
    return columns


def test_prepared_results_are_shuffled_by_sample(shuffles, stored_plans):
    assert len(shuffles("prepare_tables", "sample_num", "text_value")) == 1
    assert re.search(
        r"hashpartitioning\(loc_id#\d+, sample_num#\d+, \d+\)", "".join(stored_plans)
    )


def test_two_archives_are_paired_without_sorting_either(spark, pair_dir, split_columns):
    assert QUERIES["stream_replicate_pairs"](spark, pair_dir).count() == 1
    assert set(split_columns) == {"part"}
