"""Test chemistry screening on worked examples."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from limnoqc.codes import MISSING_LOQ
from limnoqc.functions.criteria import ScreeningRules
from limnoqc.operators import dedup
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.field_results import deduplicate, results_dedup
from limnoqc.plans.chemistry.pairing import normalize_pair_values
from limnoqc.plans.chemistry.qualified import results_qualified
from limnoqc.plans.chemistry.screening import (
    Chemistry,
    apply_criteria,
    apply_nitrogen_rule,
)
from limnoqc.plans.chemistry.sheets import write_sheets
from limnoqc.workspace import materialize
from tests.building import make_df, save_tables, table, tables, parse_utc
from tests.comparing import (
    assert_same_rows,
    get_file_mtimes,
    get_physical_plan,
    rows_of,
)

VERDICT_COLUMNS = ("qc_failed_criteria1", "qc_failed_criteria2", "qc_failed_overall")
PAIR_SCHEMA = "qc_type string, parameter string, qc_value double, field_value double, qc_loq double"

PASSES = ("Pass", None, "Pass")
FAILS = ("Fail", "Fail", "Fail")
PASSES_ON_CRITERIA2 = ("Fail", "Pass", "Pass")

# Maps (QC type, parameter, QC value, field value, LOQ) to the three expected verdicts.
CRITERIA_CASES = {
    ("DUP", "Zinc", 12.0, 10.0, 0.1): PASSES,
    ("DUP", "Zinc", 11.0, 9.0, 0.1): PASSES,
    ("DUP", "Zinc", 0.0, 0.0, 0.1): PASSES,
    ("DUP", "Zinc", -5.0, 5.0, 0.1): PASSES,
    ("DUP", "Zinc", 5.0, None, 0.1): PASSES,
    ("SPL", "Zinc", 2.0, 1.0, 0.1): FAILS,
    ("DDL", "Zinc", 5.0, 3.0, 1.0): PASSES_ON_CRITERIA2,
    ("DDL", "Zinc", 5.0, 2.5, 1.0): FAILS,
    ("DDL", "Zinc", 3.0, 5.0, 1.0): FAILS,
    ("DDL", "Zinc", 7.0, 5.0, 1.0): FAILS,
    ("DUP", "Zinc", 2.0, 1.0, None): ("Fail", MISSING_LOQ, "Fail"),
    ("FBLK", "Zinc", 0.1, None, 0.1): FAILS,
    ("RNS", "Zinc", 0.05, 9.0, 0.1): PASSES,
    ("RNS", "Zinc", None, None, 0.1): PASSES,
    ("FBLK", "ORP", 9.0, 1.0, None): (None, MISSING_LOQ, None),
    ("TBLK", "Zinc", 9.0, 1.0, 0.1): PASSES,
    ("dup", "Zinc", 9.0, 1.0, 0.1): PASSES,
    (None, "ORP", 5.0, 3.0, 1.0): FAILS,
    (None, None, 9.0, 1.0, 0.1): PASSES,
}


def test_apply_criteria_returns_expected_verdicts(spark):
    scored_df = apply_criteria(make_df(spark, PAIR_SCHEMA, CRITERIA_CASES))
    actual = rows_of(scored_df, *scored_df.columns[:5], *VERDICT_COLUMNS)
    assert {row[:5]: row[5:] for row in actual} == CRITERIA_CASES


@pytest.mark.parametrize(
    ("rules", "verdicts"),
    [
        (ScreeningRules(), FAILS),
        (ScreeningRules(rpd_limit=50), PASSES),
        (ScreeningRules(either_low=True), PASSES_ON_CRITERIA2),
        (ScreeningRules(either_low=True, convert_limit=True), FAILS),
    ],
)
def test_rule_options_change_verdict_of_low_value_converted_pair(
    spark, rules, verdicts
):
    pair_df = make_df(
        spark,
        f"{PAIR_SCHEMA}, qc_converted boolean",
        [("DUP", "Zinc", 0.2, 0.3, 0.1, True)],
    )
    assert rows_of(apply_criteria(pair_df, rules), *VERDICT_COLUMNS) == [verdicts]


def test_units_are_normalized_after_non_detects_are_imputed(spark):
    expected = {
        ("ug/L", "mg/L"): (2.0, "mg/L", 3000.0, "mg/L"),
        ("mg/L", "ug/L"): (2000.0, "mg/L", 3.0, "mg/L"),
        ("ug/L", "ug/L"): (2000.0, "ug/L", 3000.0, "ug/L"),
        ("ug/L", "mg/l"): (2000.0, "ug/L", 3000.0, "mg/l"),
        ("ug/L", None): (None, None, None, None),
        ("mg/L", None): (2000.0, "mg/L", None, None),
        (None, "mg/L"): (None, None, 3000.0, "mg/L"),
        (None, "ug/L"): (2000.0, None, None, None),
        ("NTU", None): (2000.0, "NTU", 3000.0, None),
        (None, None): (None, None, None, None),
    }
    schema = (
        "was_qc string, was_field string, units_qc string, units_field string,"
        " qc_value double, qc_loq double, field_value double, field_loq double"
    )
    pairs = [(*units, *units, None, 4000.0, 3000.0, 1.0) for units in expected]
    actual = rows_of(
        normalize_pair_values(make_df(spark, schema, pairs)),
        *(
            "was_qc",
            "was_field",
            "qc_value",
            "units_qc",
            "field_value",
            "units_field",
            "qc_loq",
        ),
    )
    assert {row[:2]: row[2:6] for row in actual} == expected
    assert {row[6] for row in actual} == {4000.0}


def test_total_nitrogen_verdict_is_derived_from_components(either_spark):
    kjeldahl = "Kjeldahl, Tot"
    nitrate = "NO2+NO3, Tot"
    cases = {
        "both pass": ([(kjeldahl, "Pass"), (nitrate, "Pass")], "Pass"),
        "a rerun passes": (
            [(kjeldahl, "Fail"), (kjeldahl, "Pass"), (nitrate, "Pass")],
            "Pass",
        ),
        "one fails": ([(kjeldahl, "Pass"), (nitrate, "Fail")], "Fail"),
        "one is absent": ([(kjeldahl, "Pass")], "Fail"),
        "one is undecided": ([(kjeldahl, None), (nitrate, "Pass")], None),
        "undecided and failed": ([(kjeldahl, None), (nitrate, "Fail")], "Fail"),
        "an unnamed row passed": (
            [(kjeldahl, "Pass"), (None, "Pass"), ("Zinc", "Pass")],
            None,
        ),
        "an unnamed row failed": ([(kjeldahl, "Pass"), (None, "Fail")], "Fail"),
    }
    rows, expected = [], []
    for name, (other_results, total_verdict) in cases.items():
        rows.append((None, name, "Nitrogen, Tot", "x", "y", "Fail"))
        expected.append((None, name, "Nitrogen, Tot", None, None, total_verdict))
        for parameter, verdict in other_results:
            rows.append((None, name, parameter, "x", "y", verdict))
            expected.append(
                rows[-1] if parameter else (None, name, None, None, None, None)
            )
    columns = ("loc_id", "qc_sample", "parameter", *VERDICT_COLUMNS)
    schema = ", ".join(f"{name} string" for name in columns)
    assert_same_rows(
        rows_of(apply_nitrogen_rule(make_df(either_spark, schema, rows))), expected
    )


def test_deduplicate_keeps_earliest_record(spark):
    rows = [
        {"text_value": "1", "lab_snum": "a", "loaded_at": parse_utc("2023-08-01")},
        {"text_value": "1", "lab_snum": None},
        {"text_value": "1", "lab_snum": "z"},
        {"storet_num": "disputed", "text_value": "1", "lab_snum": "copy"},
        {"storet_num": "disputed", "text_value": "1", "lab_snum": "copy"},
        {"storet_num": "disputed", "text_value": None, "lab_snum": "blank"},
        {"sample_num": "20230229", "lab_snum": "undated"},
    ]
    deduplicated_df = deduplicate(table(spark, "field_results", rows), ASSESSMENT_CYCLE)
    assert sorted(rows_of(deduplicated_df, "lab_snum")) == [
        ("blank",),
        ("copy",),
        ("copy",),
        ("z",),
    ]


def test_pairing_is_null_safe_and_deduplicates_unlinked_blanks_across_dates(spark):
    blanks = [
        {"qc_type": "FBLK", "qc_sample": sample_id}
        for sample_id in ("20220301", "20240301")
    ]
    sources = tables(
        spark,
        qc_results=[{"loc_id": None, "storet_num": None, "value": 2.0}, *blanks],
        qc_samples=[
            {"loc_id": None},
            *(blank | {"assoc_samp": None} for blank in blanks),
        ],
        field_results=[
            {"loc_id": None, "storet_num": None, "value": 1.0, "text_value": "1"},
            {"loc_id": None, "storet_num": None, "value": 3.0, "text_value": "3"},
            {"loc_id": "", "storet_num": "", "value": 9.0},
        ],
        analytes=[{"storet_num": None, "anl_short": " Unassigned"}],
    )
    merged_df = Chemistry(sources, ASSESSMENT_CYCLE).merged
    assert_same_rows(
        rows_of(merged_df, "qc_sample", "parameter", "field_value"),
        [
            ("20230615Q", " Unassigned", 1.0),
            ("20230615Q", " Unassigned", 3.0),
            ("20220301", None, None),
        ],
    )


def test_pairs_for_skewed_key_are_distributed_across_partitions(spark):
    sources = tables(
        spark, qc_results=[{}], qc_samples=[{}], field_results=[{"value": 1.0}]
    )
    template_row = sources["qc_results"].first()
    dtypes = sources["qc_results"].dtypes
    literal_cols = [
        F.lit(template_row[name]).cast(dtype).alias(name) for name, dtype in dtypes
    ]
    sources["qc_results"] = materialize(
        spark.range(160_000, numPartitions=16).select(*literal_cols)
    )
    pairs = Chemistry(sources, ASSESSMENT_CYCLE).pairs
    partition_sizes = rows_of(
        pairs.groupBy(F.spark_partition_id()).agg(F.sum("field_value"))
    )
    assert sum(count for _, count in partition_sizes) == 160_000
    assert max(count for _, count in partition_sizes) <= 60_000


def test_write_sheets_routes_rows_and_overwrites_on_rerun(spark, tmp_path):
    schema = "sample_type string, qc_type string, field_lab_id string, qc_failed_overall string"
    edge_case_types = [
        "../é" * 100,
        "MS/MSD",
        "MS.MSD",
        "x" * 41,
        "other",
        "",
        "Phys_DUP",
    ]
    routes = {
        ("S", "SPK", None, "Fail"): "Sediment QC Results",
        ("W", "DUP", "FIELD", "Pass"): "DUP Phys QC Results",
        ("s", "DUP", "Field", None): "DUP Chem QC Results",
        ("W", "TBLK", None, "Pass"): "TBLK Chem QC Results",
        ("W", "DUP", None, "Pass"): None,
        ("W", "SPL ", "LAB", "Pass"): None,
        ("W", None, "LAB", "Pass"): None,
        **{("W", qc_type, "LAB", "Pass"): None for qc_type in edge_case_types},
        (None, "SPL", "LAB", "Pass"): None,
    }
    written_df = write_sheets(make_df(spark, schema, routes), str(tmp_path))
    assert_same_rows(
        rows_of(written_df),
        [
            (sheet, *row, None, None, row[3] == "Fail")
            for row, sheet in routes.items()
            if sheet
        ],
    )
    water_df = spark.read.parquet(str(tmp_path / "sheets/medium=water"))
    groups = [group for (group,) in rows_of(water_df, "qc_group")]
    assert len(groups) == len(set(groups)) == 6 + len(edge_case_types)
    assert {"Phys_DUP", "Chem_DUP", "TBLK", "DUP", "SPL ", "other", None} < set(groups)

    write_sheets(make_df(spark, schema, [("W", "RNS", None, "Pass")]), str(tmp_path))
    assert [path.name for path in tmp_path.rglob("sheet=*")] == [
        "sheet=RNS Chem QC Results"
    ]


def test_publishing_overwrites_only_year_partitions_in_period(spark, tmp_path):
    def publish(period, years, value):
        rows = [{"sample_num": f"{year}0601", "value": value} for year in years]
        data_dir = save_tables(
            tmp_path / f"from-{period.start}", {"field_results": rows}
        )
        return results_qualified(spark, data_dir, period, str(output_dir))

    output_dir = tmp_path / "published"
    publish(ASSESSMENT_CYCLE, ASSESSMENT_CYCLE.years, 1.0)
    mtimes_before = get_file_mtimes(output_dir / "sample_year=2022")
    republished_df = publish(
        Period(date(2023, 1, 1), date(2024, 12, 31)), [2022, 2023], 2.0
    )
    assert rows_of(republished_df, "sample_num", "qc_verdict") == [
        ("20230601", "Unchecked")
    ]
    assert publish(Period.calendar_year(2025), [], 3.0).isEmpty()

    assert get_file_mtimes(output_dir / "sample_year=2022") == mtimes_before
    stored_df = spark.read.parquet(str(output_dir))
    assert_same_rows(
        rows_of(stored_df, "sample_year", "value"), [(2022, 1.0), (2023, 2.0)]
    )


def test_publishing_fiscal_year_preserves_other_rows_in_both_year_partitions(
    spark, tmp_path
):
    def publish(period, days, value):
        rows = [{"sample_num": day, "value": value} for day in days]
        data_dir = save_tables(tmp_path / f"with-{value}", {"field_results": rows})
        return rows_of(
            results_qualified(spark, data_dir, period, output_dir),
            "sample_num",
            "value",
        )

    output_dir = str(tmp_path / "out")
    fiscal_year = Period(date(2024, 10, 1), date(2025, 9, 30))
    days = ["20240930", "20241001", "20250930", "20251001"]
    assert publish(fiscal_year, days[:2], 0.0) == [("20241001", 0.0)]
    publish(ASSESSMENT_CYCLE, days, 1.0)
    assert publish(fiscal_year, days[:2], 2.0) == [("20241001", 2.0)]
    stored_rows = rows_of(spark.read.parquet(output_dir), "sample_num", "value")
    assert_same_rows(
        stored_rows, [("20240930", 1.0), ("20241001", 2.0), ("20251001", 1.0)]
    )


def test_many_to_many_join_key_is_distributed_across_partitions(spark):
    conflicting_rows = [{"text_value": str(i)} for i in range(1500)]
    sources = tables(
        spark, qc_samples=[{}], qc_results=[{}] * 1500, field_results=conflicting_rows
    )
    merged_df = Chemistry(sources, ASSESSMENT_CYCLE).merged
    partition_sizes = rows_of(
        merged_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(count for (count,) in partition_sizes) == 1500**2 and max(
        partition_sizes
    ) < (1500**2 / 3,)
    assert set(rows_of(merged_df.groupBy("text_field_value").count(), "count")) == {
        (1500,)
    }


def test_unique_results_bypass_deduplication_shuffle(spark, tmp_path):
    unique_rows = [
        {"sample_num": f"20230615-{i}", "text_value": "once"} for i in range(500)
    ]
    duplicate_rows = [
        {"loc_id": None, "text_value": "same", "lab_snum": lab_snum}
        for lab_snum in "BA"
    ]
    conflicting_rows = [
        {"storet_num": None, "text_value": text} for text in ("1", "1", None)
    ]
    data_dir = save_tables(
        tmp_path, {"field_results": unique_rows + duplicate_rows + conflicting_rows}
    )
    deduplicated_df = results_dedup(spark, data_dir)
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(deduplicated_df)
    expected = [("once", None)] * 500 + [
        ("same", "A"),
        ("1", None),
        ("1", None),
        (None, None),
    ]
    assert_same_rows(rows_of(deduplicated_df, "text_value", "lab_snum"), expected)


@pytest.mark.parametrize(("estimate", "fewest_singles"), [(5000, 4500), (0, 0)])
def test_duplicates_are_never_classified_as_unique_regardless_of_estimate(
    spark, estimate, fewest_singles
):
    duplicate_keys = [None, *range(99)] * 2
    keys = [*duplicate_keys, *range(100, 4900)]
    split_dfs = dedup.split_duplicate_candidates(
        make_df(spark, "key int", zip(keys)), ["key"], estimate
    )
    candidate_rows, unique_rows = map(rows_of, split_dfs)
    assert_same_rows(candidate_rows + unique_rows, zip(keys))
    assert len(unique_rows) >= fewest_singles and not set(unique_rows) & set(
        zip(duplicate_keys)
    )
