"""Test that incremental merges are unaffected by delivery order, replays and failed runs."""

from __future__ import annotations

from datetime import date

import pytest

from limnoqc.period import ASSESSMENT_CYCLE
from limnoqc.plans.chemistry.screening import chem_screened
from limnoqc.plans.incremental.current_results import CurrentResults, results_upsert
from limnoqc.plans.incremental.current_screening import (
    CurrentScreening,
    screened_refresh,
)
from limnoqc.plans.incremental.exports import (
    EXPORT_SCHEMA,
    export_qc_results,
    load_qc_export,
)
from tests.building import save_tables, table, tables, parse_utc
from tests.comparing import assert_same_rows, get_file_mtimes, rows_of
from tests.stopping import InjectedFailure, power_cut_before_commit_of


def test_export_reload_overwrites_previous_load_unless_malformed(spark, tmp_path):
    export_dir = tmp_path / "export"
    store_dir = tmp_path / "store"

    def export_and_load(*sample_ids):
        rows = [{"qc_sample": sample_id} for sample_id in sample_ids]
        export_qc_results(table(spark, "qc_results", rows), str(tmp_path))
        return rows_of(
            load_qc_export(spark, str(export_dir), str(store_dir)),
            "qc_sample",
            "accepted",
        )

    assert_same_rows(
        export_and_load("20220101", "20230229"),
        [("20220101", True), ("20230229", False)],
    )
    assert export_and_load("20240101") == [("20240101", True)]
    assert [path.name for path in store_dir.glob("qc_results/*=*")] == [
        "sample_year=2024"
    ]

    mtimes_before = get_file_mtimes(store_dir)
    # A deliberately corrupted record.
    record = "L1,20240102,LAB,00001,mg/L,not a number,,,DUP,"
    (export_dir / "more.csv").write_text(f"{','.join(EXPORT_SCHEMA.names)}\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_qc_export(spark, str(export_dir), str(store_dir))
    assert get_file_mtimes(store_dir) == mtimes_before


def test_merge_keeps_latest_record_regardless_of_delivery_order(spark, tmp_path):
    initial_rows = [
        {"value": 1.0},
        {"sample_num": "undated", "value": 5.0},
        {"loc_id": None},
    ]
    corrections = [
        {"value": 2.0, "lab_snum": "A", "loaded_at": parse_utc("2024-03-01T01:00")},
        {"value": 3.0, "lab_snum": None, "loaded_at": parse_utc("2024-03-01T01:00")},
    ]
    current = CurrentResults(spark, str(tmp_path))
    current.merge(table(spark, "field_results", corrections), "corrections")
    with power_cut_before_commit_of("current"), pytest.raises(InjectedFailure):
        current.merge(table(spark, "field_results", initial_rows), "first")
    assert rows_of(current.read(), "value") == [(2.0,)]

    current = CurrentResults(spark, str(tmp_path))
    for delivery_id in ("first", "first", "first_under_another_name"):
        current.merge(table(spark, "field_results", initial_rows), delivery_id)
    initial_date = date(2023, 7, 1)
    correction_date = date(2024, 3, 1)
    assert_same_rows(
        rows_of(current.read(), "value", "first_loaded", "last_loaded"),
        [(2.0, initial_date, correction_date), (5.0, initial_date, initial_date)],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/delivery=first"))
    assert rows_of(quarantined_df, "loc_id") == [(None,)]


def test_late_arriving_results_update_verdicts_without_rewriting_other_stations(
    spark, tmp_path
):
    analyte_names = {"K": "Kjeldahl, Tot", "N": "NO2+NO3, Tot", "T": "Nitrogen, Tot"}
    analytes = [
        {"storet_num": code, "anl_short": name} for code, name in analyte_names.items()
    ]
    blank = {"qc_type": "RNS", "storet_num": "K", "value": 0.0, "pquant": 0.1}
    other_station_blank = blank | {"loc_id": "L2", "qc_sample": "20251001"}

    def open_screening():
        links = table(spark, "qc_samples", [{}])
        return CurrentScreening(
            str(tmp_path), links, table(spark, "analytes", analytes), ASSESSMENT_CYCLE
        )

    def apply_delivery(delivery_id, qc_results, field_results):
        delivery = tables(spark, qc_results=qc_results, field_results=field_results)
        open_screening().apply(
            delivery_id, delivery["qc_results"], delivery["field_results"]
        )

    def read_verdicts():
        return rows_of(
            open_screening().read(), "qc_sample", "storet_num", "qc_failed_overall"
        )

    replicates = [
        {"storet_num": code, "value": 1.0, "pquant": 0.1} for code in analyte_names
    ]
    apply_delivery(
        "first",
        [*replicates, blank | {"qc_sample": "20240101"}, other_station_blank],
        [],
    )
    unchanged = [("20230615Q", "K", "Pass"), ("20251001", "K", "Pass")]
    before = [
        ("20230615Q", "N", "Pass"),
        ("20230615Q", "T", "Pass"),
        ("20240101", "K", "Pass"),
    ]
    assert_same_rows(read_verdicts(), unchanged + before)

    # The field result makes a nitrogen component fail; the blank replaces its later-loaded duplicate.
    earlier_blank = blank | {
        "qc_sample": "20220101",
        "loaded_at": parse_utc("2022-02-01"),
    }
    late_delivery = ("late", [earlier_blank], [{"storet_num": "N", "value": 9.0}])
    with power_cut_before_commit_of("screened"), pytest.raises(InjectedFailure):
        apply_delivery(*late_delivery)
    assert_same_rows(read_verdicts(), unchanged + before)

    apply_delivery(*late_delivery)
    after = [
        ("20230615Q", "N", "Fail"),
        ("20230615Q", "T", "Fail"),
        ("20220101", "K", "Pass"),
    ]
    assert_same_rows(read_verdicts(), unchanged + after)
    assert set(
        rows_of(open_screening().screened.rows_written_by("late"), "loc_id")
    ) == {("L1",)}
    mtimes_before = get_file_mtimes(tmp_path)
    apply_delivery(*late_delivery)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_upsert_merges_newer_and_backdated_rows_and_is_idempotent(spark, tmp_path):
    def run_upsert(rows):
        data_dir = save_tables(tmp_path / f"{len(rows)}-rows", {"field_results": rows})
        return rows_of(
            results_upsert(spark, data_dir, str(output_dir)), "storet_num", "value"
        )

    output_dir = tmp_path / "stored"
    loaded_at = parse_utc("2026-02-01T12:00")
    initial_rows = [
        {"value": 1.0, "loaded_at": loaded_at},
        {"loc_id": None, "loaded_at": loaded_at},
    ]
    new_rows = [
        {"value": 2.0, "loaded_at": loaded_at.replace(hour=13)},
        {"storet_num": "B", "value": 3.0},
    ]
    assert run_upsert(initial_rows) == [("00001", 1.0)]
    assert_same_rows(run_upsert(initial_rows + new_rows), [("00001", 2.0), ("B", 3.0)])
    assert spark.read.parquet(str(output_dir / "quarantine")).count() == 1
    mtimes_before = get_file_mtimes(output_dir)
    run_upsert(initial_rows + new_rows)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_incremental_refresh_matches_full_screening_after_failed_run(spark, tmp_path):
    def write_sources(replicates, field_results):
        rows_by_table = {
            "qc_results": [
                {"value": 1.0, "text_value": text, **late_arrival}
                for text in replicates
            ],
            "field_results": [
                {"value": 9.0, **overrides} for overrides in field_results
            ],
            "qc_samples": [{}],
            "analytes": [{"anl_short": "Zinc"}],
        }
        return save_tables(tmp_path / replicates, rows_by_table)

    def refresh(data_dir):
        return screened_refresh(spark, data_dir, output_dir=str(tmp_path / "stored"))

    late_arrival = {"loaded_at": parse_utc("2026-05-01")}
    assert rows_of(refresh(write_sources("a", [])), "qc_failed_overall") == [("Pass",)]
    with power_cut_before_commit_of("screened"), pytest.raises(InjectedFailure):
        refresh(write_sources("ab", [late_arrival]))
    final_data_dir = write_sources("abb", [late_arrival])
    refreshed_df = refresh(final_data_dir)
    assert rows_of(refreshed_df, "qc_failed_overall") == [("Fail",)] * 3
    assert_same_rows(
        rows_of(refreshed_df), rows_of(chem_screened(spark, final_data_dir))
    )


def test_refresh_applies_sample_link_and_analyte_name_changes_after_failed_run(
    spark, tmp_path
):
    def refresh(label, linked_sample, analyte_name):
        rows_by_table = {
            "qc_results": [
                {"value": 1.0},
                {"loc_id": "L2", "storet_num": "N"},
                {"loc_id": "L3"},
            ],
            "field_results": [
                {"value": 9.0},
                {"value": 1.0, "sample_num": "20240101B"},
            ],
            "qc_samples": [{"assoc_samp": linked_sample}] if linked_sample else [],
            "analytes": [
                {"anl_short": "Zinc"},
                {"storet_num": "N", "anl_short": analyte_name},
            ],
        }
        data_dir = save_tables(tmp_path / label, rows_by_table)
        refreshed_df = screened_refresh(
            spark, data_dir, output_dir=str(tmp_path / "stored")
        )
        assert_same_rows(rows_of(refreshed_df), rows_of(chem_screened(spark, data_dir)))
        return dict(rows_of(refreshed_df, "loc_id", "qc_failed_overall"))

    assert refresh("unlinked", None, None) == {"L1": "Pass", "L2": None, "L3": "Pass"}
    with power_cut_before_commit_of("screened"), pytest.raises(InjectedFailure):
        refresh("named", "20240101B", "Nickel")
    assert refresh("relinked", "20230615A", "Nickel") == {
        "L1": "Fail",
        "L2": "Pass",
        "L3": "Pass",
    }
    latest_commit_dir = max((tmp_path / "stored/screened/data").iterdir())
    assert set(rows_of(spark.read.parquet(str(latest_commit_dir)), "loc_id")) == {
        ("L1",),
        ("L2",),
    }
