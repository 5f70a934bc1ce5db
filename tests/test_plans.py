"""Test physical plan structure and the storage location of intermediate results."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from limnoqc.catalog import discover_queries
from limnoqc.operators.skew import HotGroups
from limnoqc.period import ASSESSMENT_CYCLE
from limnoqc.plans.chemistry.pairing import PAIR_KEY, link_samples
from limnoqc.sources.hot_keys import hot_keys
from limnoqc.sources.keys import CHEMISTRY
from limnoqc.sources.origins import clear_statistics_cache
from limnoqc.sources.tables import read_tables
from limnoqc.workspace import materialize, get_shared_folder
from tests.building import SAMPLE, save_table, save_tables
from tests.comparing import count_spark_jobs, get_physical_plan

QUERIES = discover_queries()


def test_screening_shuffles_each_input_once_and_pushes_down_period_filter(
    spark, small_dir
):
    plan = get_physical_plan(QUERIES["chem_screened"](spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 3
    for sample_id in ("sample_num", "qc_sample"):
        assert (
            f"GreaterThanOrEqual({sample_id},20220101), LessThan({sample_id},20251232)"
            in plan
        )


def test_screening_at_scale_pushes_period_to_qc_samples_and_prefilters_field_results(
    spark, small_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("limnoqc.operators.joins.MAX_BROADCAST_HASHES", 10)
    plan = get_physical_plan(QUERIES["chem_screened"](session, small_dir))
    scans = [node for node in plan.split("\n\n") if "qc_samples.parquet" in node]
    assert scans and all("LessThan(qc_sample,20251232)" in scan for scan in scans)
    assert len(re.findall(r"^\(\d+\) BroadcastExchange", plan, re.MULTILINE)) == 1
    assert "BroadcastHashJoin LeftSemi" in plan and "bit_or" in plan


@pytest.mark.parametrize("name", ["chem_screened", "bray_curtis", "results_dedup"])
def test_key_sampling_runs_few_jobs_and_is_cached(spark, medium_dir, name):
    clear_statistics_cache()
    cold_jobs, warm_jobs = (
        count_spark_jobs(spark, lambda: QUERIES[name](spark, medium_dir))
        for _ in range(2)
    )
    assert 0 < cold_jobs <= 6 and warm_jobs == 0


def test_statistics_are_not_reused_for_changed_files_or_derived_dataframes(
    spark, tmp_path
):
    data_dir = save_tables(tmp_path, {"qc_samples": [{}], "qc_results": [{}]})
    tables = read_tables(spark, data_dir, CHEMISTRY)
    assert not hot_keys(tables, CHEMISTRY, ASSESSMENT_CYCLE).matches
    save_table(tmp_path / "field_results.parquet", "field_results", [{}] * 20_000)
    tables = read_tables(spark, data_dir, CHEMISTRY)
    stats = hot_keys(tables, CHEMISTRY, ASSESSMENT_CYCLE)
    assert (
        list(stats.matches.sizes)
        == list(stats.originals.sizes)
        == [("L1", SAMPLE, "00001")]
    )
    tables["field_results"] = tables["field_results"].limit(1)
    assert not hot_keys(tables, CHEMISTRY, ASSESSMENT_CYCLE).matches


def test_hot_key_filter_is_pushed_down_through_join(spark, small_dir):
    tables = read_tables(spark, small_dir, ["qc_results", "qc_samples"])
    linked_df = link_samples(tables["qc_results"], tables["qc_samples"])
    _, hot_df = HotGroups({("L1", None, "00600"): 1e9}).split(linked_df, PAIR_KEY)
    assert "EqualTo(loc_id,L1), EqualTo(storet_num,00600)" in get_physical_plan(hot_df)


def test_locations_sampled_prunes_results_scan_to_two_columns(spark, small_dir):
    plan = get_physical_plan(QUERIES["locations_sampled"](spark, small_dir))
    assert "ReadSchema: struct<loc_id:string,sample_num:string>" in plan


@pytest.mark.parametrize(
    "name", ["location_scorecard", "calibration_status", "qc_link_audit"]
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert not re.search("NestedLoop|CartesianProduct|Python|InPandas", plan)


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3 and str(checkpoint_dir) in get_shared_folder(
        spark
    )


def test_cluster_without_checkpoint_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
