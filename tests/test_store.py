"""Tests for the bucketed store: contents, statistics, query plans and incremental loads."""

from __future__ import annotations

import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from limnoqc.catalog import discover_queries
from limnoqc.cli import main
from limnoqc.plans.incremental import store_loading
from limnoqc.plans.incremental.store_loading import load_store
from limnoqc.sources.columns import SourceError, check_files
from limnoqc.sources.origins import clear_statistics_cache
from limnoqc.sources.store import STORED_TABLES, SourceStore
from limnoqc.sources.tables import read_table, read_tables
from limnoqc.statements import build_statement
from tests.building import SAMPLE, generate_edge_case_tables, save_table, save_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    count_spark_jobs,
    rows_of,
    get_operators_above_scans,
)
from tests.stopping import InjectedFailure

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def unbroadcast_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.shuffle.partitions", 3 * spark.sparkContext.defaultParallelism
    )
    return session


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Return the source and store directories for edge-case tables with skewed sample keys."""
    tables = generate_edge_case_tables()
    skewed_rows = [
        {"storet_num": f"{n:05d}", "taxacode": f"T{n}", "density": 1.0}
        for n in range(2000)
    ]
    hot_key_rows = [
        {"loc_id": None, "storet_num": "00600", "taxacode": "T1", "density": 2.0}
    ] * 600
    for name in ("field_results", "bioresults"):
        tables[name] += skewed_rows + hot_key_rows
    for name in ("qc_results", "qc_bioresults"):
        tables[name] += skewed_rows[:700] + hot_key_rows[:2]
    for name in ("qc_samples", "qc_biosamples"):
        tables[name] += [{}, {"loc_id": None}]
    data_dir = save_tables(tmp_path_factory.mktemp("crowded"), tables)
    store_dir = str(tmp_path_factory.mktemp("store") / "the lakes' store")
    main(["store", store_dir, "--data-dir", data_dir])
    return data_dir, store_dir


@pytest.fixture(scope="module")
def even_store(spark, small_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    load_store(spark, small_dir, store_dir)
    return store_dir


def test_store_preserves_rows_and_computes_exact_statistics(spark, crowded):
    source_dfs, stored_dfs = (
        read_tables(spark, path, STORED_TABLES) for path in crowded
    )
    for name in STORED_TABLES:
        assert stored_dfs[name].dtypes == source_dfs[name].dtypes
        assert_same_rows(
            rows_of(stored_dfs[name]), rows_of(source_dfs[name]), tolerance=0
        )
    store = SourceStore.find(spark, crowded[1])
    assert_matches_sql(
        store.statistics, build_statement("source_store_build"), crowded[0]
    )
    heavy_keys = rows_of(store.large_keys.filter("is_heavy"))
    assert len(heavy_keys) == store.statistics.agg(F.sum("heavy_keys")).first()[0]
    assert ("bioresults", "sample", ["L1", SAMPLE]) in [row[:3] for row in heavy_keys]
    assert spark.catalog.listTables() == []


def test_skewed_sample_is_distributed_across_all_buckets(spark, crowded):
    sample_filters = [("loc_id", "=", "L1"), ("sample_num", "=", SAMPLE)]
    files = Path(crowded[1]).glob("loads/*/field_results/*.parquet")
    row_counts = [
        pq.read_table(file, filters=sample_filters).num_rows for file in files
    ]
    assert sum(row_counts) > 2000
    assert max(row_counts) < 2 * sum(row_counts) / spark.sparkContext.defaultParallelism


def test_qc_link_join_avoids_shuffle_and_pairing_shuffles_once(
    unbroadcast_spark, even_store
):
    merged_df = QUERIES["chem_merged"](unbroadcast_spark, even_store)
    (operators,) = (
        ops
        for ops in get_operators_above_scans(merged_df, "pquant")
        if "qc_sample#" in ops[0]
    )
    op_types = [
        match[0] for op in operators if (match := re.search("Exchange|LeftOuter", op))
    ]
    assert op_types == ["LeftOuter", "Exchange", "LeftOuter", "Exchange", "LeftOuter"]
    assert "GreaterThanOrEqual(qc_sample,20220101)" in operators[0]


def test_store_reads_skip_file_validation_and_sampling(spark, even_store):
    clear_statistics_cache()
    check_patch = mock.patch("limnoqc.sources.tables.check_files")
    with check_patch as mock_check, mock.patch(
        "limnoqc.sources.hot_keys.thin_sample", side_effect=InjectedFailure
    ):
        assert (
            count_spark_jobs(spark, lambda: QUERIES["chem_screened"](spark, even_store))
            == 1
        )
    assert list(mock_check.call_args.args[1]) == ["analytes"]


def test_store_loads_are_incremental_and_atomic(spark, tmp_path):
    data_dir = tmp_path / "data"
    store_dir = tmp_path / "store"
    for name in STORED_TABLES:
        save_table(data_dir / f"{name}.parquet" / "first.parquet", name, [])
    first_file, late_file = (
        data_dir / "field_results.parquet" / f"{n}.parquet" for n in ("first", "l [8]")
    )
    save_table(first_file, "field_results", [{"value": 1.0}] * 2)

    def run_load():
        with mock.patch.object(store_loading, "check_files", wraps=check_files) as spy:
            store = load_store(spark, str(data_dir), str(store_dir))
        return store, sum(
            len(files) for call in spy.mock_calls for files in call.args[1].values()
        )

    def read_values():
        return sorted(
            row[2]
            for row in rows_of(read_table(spark, str(store_dir), "field_results"))
        )

    assert run_load()[1] == 6
    initial_mtimes = get_file_mtimes(store_dir)
    assert run_load()[1] == 0 and get_file_mtimes(store_dir) == initial_mtimes

    pq.write_table(pq.read_table(first_file).drop_columns("units"), late_file)
    with pytest.raises(
        SourceError, match=r"column units is missing, in .*l \[8\].parquet"
    ):
        run_load()
    save_table(
        late_file, "field_results", [{"value": 2.0}, {"value": 3.0, "loc_id": None}]
    )
    with mock.patch.object(
        store_loading, "publish", side_effect=InjectedFailure
    ), pytest.raises(InjectedFailure):
        run_load()
    assert read_values() == [1.0, 1.0]

    store, checked_count = run_load()
    assert checked_count == 1 and read_values() == [1.0, 1.0, 2.0, 3.0]
    assert initial_mtimes.items() < get_file_mtimes(store_dir).items()
    assert [
        len(store.layouts[name].loads) for name in ("field_results", "qc_results")
    ] == [2, 1]
    assert_matches_sql(
        store.statistics, build_statement("source_store_build"), str(data_dir)
    )

    save_table(first_file, "field_results", [{"value": 4.0}] * 3)
    store, checked_count = run_load()
    assert checked_count == 1 and read_values() == [2.0, 3.0, 4.0, 4.0, 4.0]
    assert store.checked_files.count() == 7
    unused_dirs = [Path(path).name for path in store.unused_folders()]
    assert unused_dirs.count("field_results") == 3 and "qc_results" not in unused_dirs
