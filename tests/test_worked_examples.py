"""Test queries against hand-calculated results on small inputs that cover boundary cases."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from limnoqc.catalog import discover_queries
from tests.building import SAMPLE, save_tables, parse_utc
from tests.comparing import assert_same_rows, rows_of

LAB_SHEET = "DUP Chem QC Results"
SEDIMENT_SHEET = "Sediment QC Results"
PIGMENT_TABLE = "Chlorophyll Standards Table"


class Example(NamedTuple):
    """Input tables and expected query output, with an optional projection and filter."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"


def june_date(day: int) -> date:
    return date(2023, 6, day)


def rows(columns: str, *values: tuple, **shared_fields: object) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | shared_fields for row in values
    ]


def make_log_rows(
    sheet: str, first_row: int, *cells: list | None, workbook: str = "crew"
) -> list[dict]:
    return rows(
        "row_no cells", *enumerate(cells, first_row), sheet=sheet, workbook=workbook
    )


def make_taxon_rows(taxa: list | str, counts: list, qc_type: str = "DUP") -> list[dict]:
    return rows(
        "taxacode count", *zip(taxa, counts), sample_type="PQL", qc_type=qc_type
    )


def pair(
    qc_value: float,
    field_value: float,
    day: str = "20230615",
    own: dict | None = None,
    **shared_fields,
) -> dict:
    """Build a QC replicate and its field result; `own` overrides fields on the replicate only."""
    replicate = {**shared_fields, "value": qc_value, **(own or {})}
    return {
        "day": day,
        "field": {**shared_fields, "value": field_value},
        "qc": replicate,
    }


def linked(*pairs: dict) -> dict[str, list[dict]]:
    """Build source tables with one sample per pair and a default quantitation limit of 1."""
    tables = {"qc_results": [], "qc_samples": [], "field_results": []}
    for index, qc_pair in enumerate(pairs):
        ids = dict.fromkeys(
            ("sample_num", "assoc_samp", "qc_sample"), f"{qc_pair['day']}-{index}"
        )
        for name, side in zip(tables, ("qc", "qc", "field")):
            tables[name].append({"pquant": 1.0, **ids, **qc_pair[side]})
    return tables | {"analytes": [{"anl_short": "Zinc"}]}


# A small monitoring programme. The four water duplicates have RPDs of 100 (fail), 0 (pass), 120 (no
# verdict: its code has no analyte name) and 40 (fail). The plankton pairs have Bray-Curtis indexes
# of 0.84 and 0.
PROGRAMME_TABLES = {
    "analytes": rows(
        "storet_num anl_short",
        ("00001", " Zinc"),
        ("00002", "Zinc"),
        ("00400", "pH\xa0"),
        ("00400", "Acidity"),
    ),
    "field_results": rows(
        "loc_id sample_num storet_num value lab_id",
        *[("L1", SAMPLE, "00001", 3.0, "LAB")] * 2,
        ("L1", SAMPLE, "00002", 1.0, "LAB"),
        ("L1", SAMPLE, "00003", 1.0, "LAB"),
        (None, "20240615A", "00001", 2.0, "LAB"),
        ("L3", "UNKNOWN", "00001", None, "LAB"),
        ("L3", "20260101", "00001", None, "LAB"),
        ("L1", "20230608P", "00400", 7.0, "FIELD"),
        ("L1", "20230609P", "00400", 8.0, "FIELD"),
        ("L1", "20230609P", "00299", None, "FIELD"),
        ("L1", "20230610P", "00400", 9.0, "Field"),
    ),
    "qc_samples": rows(
        "loc_id qc_sample qc_type assoc_samp sample_type",
        ("L1", "20230615Q", "DUP", SAMPLE, "W"),
        (None, "20240615Q", "DUP", "20240615A", "W"),
        ("L2", "20230615Q", "SPL", SAMPLE, "S"),
    ),
    "qc_results": rows(
        "loc_id qc_sample qc_type storet_num value",
        ("L1", "20230615Q", "DUP", "00001", 1.0),
        ("L1", "20230615Q", "DUP", "00002", 1.0),
        ("L1", "20230615Q", "DUP", "00003", 4.0),
        (None, "20240615Q", "DUP", "00001", 3.0),
        ("L2", "20230615Q", "SPL", "00001", 1.0),
        ("L1", "20230616Q", "RNS", "00001", 0.1),
        pquant=0.1,
    ),
    "qc_biosamples": rows(
        "qc_sample sample_type assoc_samp",
        ("20230615Q", "PQN", SAMPLE),
        ("20230701Q", "ZQL", "old"),
        ("20230801Q", "BEN", "benthic"),
        ("20260101Q", "PQN", SAMPLE),
    ),
    "qc_bioresults": [
        *rows(
            "taxacode density",
            ("T1", 1.0),
            ("T2", 4.0),
            (None, 4.0),
            ("T4", None),
            ("T5", 2.0),
        ),
        *rows(
            "loc_id qc_sample sample_type density",
            ("L1", "20230701Q", "ZQL", None),
            ("L1", "20230801Q", "PQN", None),
            ("L1", "20230615Q", "BEN", None),
            ("L9", "20230615Q", "PQN", 7.0),
            taxacode="T1",
        ),
    ],
    "bioresults": [
        *rows("taxacode density", ("T1", 9.0), ("T4", 4.0), ("T5", 1.0), ("T6", 50.0)),
        {"loc_id": "L8", "sample_num": "old", "taxacode": "T1", "density": 1.0},
        {"sample_num": "benthic", "taxacode": "T1"},
    ],
    "taxa": [{"taxacode": "T1", "sci_name": "Alga"}],
    "locations": rows(
        "loc_id lat_deg lat_min lat_sec long_deg long_min long_sec",
        ("L1", 38.0, 30.0, 36.0, 85.0, 15.0, 0.0),
        (None, 38.0, 0.0, None, -1.0, 30.0, 0.0),
        *[(station, *[0.0] * 6) for station in ("L2", "L3")],
    ),
    "sampling_plan": rows(
        "loc_id plan_year sample_kind planned",
        *[("L1", 2023, "NORMAL", planned) for planned in (3, 3, None)],
        *[("L4", year, "RNS", 1) for year in (2025, 2026)],
    ),
    "cal_log_rows": [
        *make_log_rows(
            "pH", 5, ["heading", "2023-06-09"], ["AB", "2023-06-01 00:00:00"]
        ),
        *make_log_rows(
            "pH", 7, ["AB", " 2023-06-09"], ["AB", "2023-02-30"], ["AB", "2023-06-20"]
        ),
        *make_log_rows("ph", 6, ["AB", "2023-06-09"]),
    ],
    "sample_crews": rows(
        "sample_num workbook",
        ("20230608P", "other"),
        ("20230608P", "crew"),
        ("20230609P", "crew"),
    ),
}

NITROGEN_PARAMETERS = {
    "K": "Kjeldahl, Tot",
    "N": "\tNO2+NO3, Tot",
    "T": "Nitrogen, Tot",
}
SPLIT_SPREAD = math.exp(1.96 * math.log(4) / math.sqrt(2))

EXAMPLES = {
    "prepare_tables": Example(
        PROGRAMME_TABLES,
        [
            ("qc_results", 6, 2),
            ("qc_samples", 3, 2),
            ("results_dedup", 8, 1),
            ("analytes", 4, None),
            ("chem_merged", 6, 2),
            ("qc_biosamples", 2, 1),
            ("bio_qc_results", 7, 2),
            ("bio_field_results", 5, 2),
            ("taxa", 1, None),
            ("sample_type_codes", 0, None),
            ("bio_merged", 7, 2),
            ("locations_sampled", 2, 1),
        ],
    ),
    "stage_row_counts": Example(
        PROGRAMME_TABLES,
        [
            ("results_dedup", 11, 1, 1, 1, 0, 0, 8),
            ("bio_qc_results", 9, 0, 0, 0, 2, 0, 7),
            ("qc_biosamples", 4, 0, 1, 0, 1, 0, 2),
            ("chem_qc_sheets", 6, 0, 0, 0, 1, 0, 5),
            ("bio_field_results", 6, 0, 0, 0, 1, 0, 5),
            ("locations_sampled", 4, 0, 0, 0, 2, 0, 2),
            ("cal_dates", 6, 0, 0, 0, 4, 0, 2),
        ],
        where="rows_in != rows_out",
    ),
    "closeout_report_run": Example(
        PROGRAMME_TABLES,
        [
            ("chem_qc_sheets", 5, 2),
            ("bray_curtis", 2, 1),
            # Seven instruments over two days. On day two, the pH calibration has expired and the
            # dissolved oxygen calibration is missing.
            ("calibration_status", 14, 2),
            ("samples_collected_vs_projected", 4, 2),
            ("sop_deviations", 7, 7),
        ],
        where="flagged_count IS NOT NULL",
    ),
    "source_store_build": Example(
        {
            "qc_results": [
                *rows("qc_sample", *zip(map(str, range(195)))),
                *rows(
                    "loc_id qc_type",
                    *[("L2", "DUP")] * 2,
                    ("L2", None),
                    *[(None, "DUP")] * 2,
                ),
            ]
        },
        [
            # 2 of 200 rows is exactly 1%, which does not exceed the heavy-key threshold.
            ("qc_results", "station", 200, 2, 3, 3, 2, 195),
            ("qc_results", "sample", 200, 2, 197, 2, 1, 3),
            ("qc_results", "match", 200, 3, 198, 2, 0, 2),
            ("bioresults", "match", 0, 0, 0, 0, 0, 0),
        ],
        where="row_count > 0 OR table_name = 'bioresults' AND key_level = 'match'",
    ),
    "presence_verdicts": Example(
        {
            "qc_biosamples": [
                *rows(
                    "qc_type",
                    *zip(["DUP", "DUP", "SPL", "DDL", None]),
                    sample_type="PQL",
                ),
                {"sample_type": "PQN"},
            ],
            "bioresults": make_taxon_rows([*"aBcdde", None], [1, None, 1, 0, 1, 0, 1]),
            "qc_bioresults": make_taxon_rows("aBccx", [None] * 5)
            + make_taxon_rows("cdea", [2, 2, 2, -1], "SPL"),
        },
        [
            ("DUP", 4, 4, 3, 0.25, "Pass", "d", "x"),
            ("SPL", 4, 3, 2, 3 / 7, "Fail", "B, a", "e"),
            ("DDL", 4, 0, 0, None, "Unchecked", "B, a, c, d", ""),
        ],
        "qc_type og_taxa qc_taxa shared_taxa dissimilarity verdict og_only qc_only",
    ),
    "standard_lot_trace": Example(
        {
            "cal_log_rows": [
                *make_log_rows(
                    "Standards",
                    1,
                    ["Lot", "Strength", "Expires", "Lot"],
                    ["007", "7.00", "2023-06-05", "second"],
                    [None, "4", "soon", "second"],
                    ["blank", "7,0", "2023-01-01"],
                    ["cloudy", "124", "2019-12-31"],
                ),
                *make_log_rows(
                    "pH",
                    6,
                    ["AB", "2023-06-05", *[""] * 3, "7", "", "", "4"],
                    ["AB", "2023-06-10", *[""] * 3, "7", "", "", "7"],
                    ["AB", "2023-06-10", *[""] * 3, "7"],
                    ["AB", "2023-06-20"],
                    ["AB", "n/a", *[""] * 3, "7"],
                ),
                *make_log_rows("Turbidity", 6, ["AB", "2020-01-01"]),
                *make_log_rows(
                    "pH", 6, ["AB", "2023-06-14", *[""] * 3, "7"], workbook="other"
                ),
            ],
            "field_results": [
                {"sample_num": f"202306{day}", "storet_num": code, "lab_id": "FIELD"}
                for day in ("04", "05", "10", "15", "15", "16", "20")
                for code in ("00400", "00076")
            ],
            "sample_crews": [
                {"sample_num": f"202306{day}", "workbook": workbook}
                for day in ("04", "05", "10", "15", "20")
                for workbook in ("crew", "crew", "other")
            ],
        },
        [
            ("007", 7.0, june_date(5), 3, 2, 3, 2),
            ("second", 4.0, None, 1, 0, 1, 0),
            ("blank", None, date(2023, 1, 1), 0, 0, 0, 0),
            ("cloudy", 124.0, date(2019, 12, 31), 1, 1, 5, 5),
        ],
        "lot strength expires calibration_count expired_count reading_count affected_count",
    ),
    "sop_deviations": Example(
        PROGRAMME_TABLES,
        [
            ("L1", june_date(9), "uncalibrated", 1, "DO, pH"),
            ("L1", june_date(15), "replicate_failed", 1, "00001"),
            ("L1", june_date(15), "plankton_failed", 1, "PQN"),
            ("L1", june_date(16), "qc_unlinked", 1, "00001"),
            ("L1", june_date(16), "blank_failed", 1, "00001"),
            ("L2", june_date(15), "qc_unlinked", 1, "00001"),
            (None, date(2024, 6, 15), "replicate_failed", 1, "00001"),
        ],
    ),
    "sop_deviations of other crews": Example(
        {
            "field_results": [
                *rows(
                    "loc_id",
                    ("L1",),
                    ("L2",),
                    (None,),
                    storet_num="00400",
                    lab_id="FIELD",
                ),
                *rows("text_value", ("",), (None,), storet_num=None),
            ],
            "sample_crews": rows(
                "loc_id workbook", ("L1", "Crew "), ("L2", None), (None, "crew")
            ),
            "cal_log_rows": make_log_rows("pH", 6, ["AB", "2023-06-15"]),
        },
        [
            ("L1", june_date(15), "uncalibrated", 1, "pH"),
            ("L1", june_date(15), "result_disputed", 1, ""),
            ("L2", june_date(15), "no_crew", 1, "pH"),
            (None, june_date(15), "no_crew", 1, "pH"),
        ],
    ),
    "locations_sampled": Example(
        PROGRAMME_TABLES, [("L1", None, 38.51, -85.25), (None, None, None, 0.5)]
    ),
    "sheet_stats_by_location": Example(
        PROGRAMME_TABLES,
        [
            (LAB_SHEET, None, 0, 1, 0, 1, 1.0),
            (LAB_SHEET, "L1", 1, 1, 1, 2, 0.5),
            (SEDIMENT_SHEET, "L2", 1, 0, 0, 1, 0.0),
        ],
    ),
    "sheet_stats_by_parameter": Example(
        PROGRAMME_TABLES,
        [
            (LAB_SHEET, "Zinc", 1, 2, 0, 3, 2 / 3),
            (LAB_SHEET, None, 0, 0, 1, 0, None),
            (SEDIMENT_SHEET, "Zinc", 1, 0, 0, 1, 0.0),
        ],
    ),
    "sheet_stats_by_year": Example(
        PROGRAMME_TABLES,
        [
            (LAB_SHEET, "2023", 1, 1, 1, 2, 0.5),
            (LAB_SHEET, "2024", 0, 1, 0, 1, 1.0),
            (SEDIMENT_SHEET, "2023", 1, 0, 0, 1, 0.0),
        ],
    ),
    "sheet_stats_overall": Example(
        PROGRAMME_TABLES,
        [
            (LAB_SHEET, "Pass", 1, 25.0),
            (LAB_SHEET, "Fail", 2, 50.0),
            (LAB_SHEET, None, 1, 25.0),
            (SEDIMENT_SHEET, "Pass", 1, 100.0),
        ],
    ),
    "sheet_rpd_stats": Example(
        PROGRAMME_TABLES, [(LAB_SHEET, 4, 65.0, 70.0), (SEDIMENT_SHEET, 0, None, None)]
    ),
    "fail_rate_subtotals": Example(
        PROGRAMME_TABLES,
        [
            (7, LAB_SHEET, None, None, None, 3, 2, 2 / 3),
            (7, SEDIMENT_SHEET, None, None, None, 1, 0, 0.0),
            (8, None, "LAB", "Zinc", "2023", 3, 1, 1 / 3),
            (8, None, "LAB", "Zinc", "2024", 1, 1, 1.0),
            (15, None, None, None, None, 4, 2, 0.5),
        ],
        where="left_out IN (7, 8, 15)",
    ),
    "samples_collected_vs_projected": Example(
        PROGRAMME_TABLES,
        [
            ("L1", 2023, "NORMAL", 6, 4, 2),
            ("L1", 2023, "DUP", 0, 1, 0),
            ("L2", 2023, "SPL", 0, 1, 0),
            ("L4", 2025, "RNS", 1, 0, 1),
        ],
    ),
    "location_scorecard": Example(PROGRAMME_TABLES, [("L1", 4, 1, 3, 2, 2, 1, 2)]),
    "chem_sediment": Example(
        PROGRAMME_TABLES, [("L2", None, "Pass")], "loc_id rpd qc_failed_overall"
    ),
    "chem_water": Example(
        PROGRAMME_TABLES,
        [
            ("Chem_DUP", 100.0, "Fail"),
            ("Chem_DUP", 0.0, "Pass"),
            ("Chem_DUP", 120.0, None),
            ("Chem_DUP", 40.0, "Fail"),
        ],
        "qc_group rpd qc_failed_overall",
    ),
    "bio_qc_results": Example(
        PROGRAMME_TABLES,
        [
            ("L1", 1.0, june_date(15)),
            ("L1", None, date(2023, 7, 1)),
            ("L9", 7.0, june_date(15)),
        ],
        "loc_id density_qc sample_date",
        "taxacode = 'T1'",
    ),
    "bio_field_results": Example(
        PROGRAMME_TABLES,
        [
            ("L1", "T1", 9.0, june_date(15)),
            ("L1", "T6", 50.0, june_date(15)),
            ("L8", "T1", 1.0, None),
        ],
        "loc_id taxacode density_og sample_date",
        "taxacode IN ('T1', 'T6')",
    ),
    "bio_merged": Example(
        PROGRAMME_TABLES,
        [
            ("L1", SAMPLE, "T1", "Alga", 9.0, 1.0),
            ("L1", SAMPLE, "T2", None, 0.0, 4.0),
            ("L1", SAMPLE, None, None, 0.0, 4.0),
            ("L1", SAMPLE, "T4", None, 4.0, 0.0),
            ("L1", SAMPLE, "T5", None, 1.0, 2.0),
            ("L1", "old", "T1", "Alga", 0.0, 0.0),
            ("L9", None, "T1", "Alga", 0.0, 7.0),
        ],
        "loc_id og_sample taxacode sci_name density_og density_qc",
    ),
    "bio_summary": Example(
        PROGRAMME_TABLES, [("Pass", 1, 50.0, 0.42, 0.42), ("Fail", 1, 50.0, 0.42, 0.42)]
    ),
    "taxa_to_recount": Example(
        PROGRAMME_TABLES,
        [(1, "T1", 8.0, 0.32), (2, "T2", 4.0, 0.16), (3, "T4", 4.0, 0.16)],
        "place taxacode density_gap contribution",
    ),
    "cal_dates": Example(
        PROGRAMME_TABLES,
        [("crew", "pH", 6, june_date(1)), ("crew", "pH", 9, june_date(20))],
    ),
    "trip_days": Example(
        PROGRAMME_TABLES,
        [
            (june_date(8), "Acidity, pH", "00400"),
            (june_date(9), "Acidity, pH", "00299, 00400"),
        ],
    ),
    "uncalibrated_readings": Example(
        PROGRAMME_TABLES,
        [
            (
                "L1",
                "20230609P",
                "00400",
                8.0,
                june_date(9),
                "pH",
                june_date(1),
                june_date(20),
            ),
            ("L1", "20230609P", "00299", None, june_date(9), "DO", None, None),
        ],
    ),
    "qc_link_audit": Example(
        PROGRAMME_TABLES,
        [
            ("LAB", "DUP", "linked", 3),
            ("LAB", "DUP", "no_parameter", 1),
            ("LAB", "SPL", "no_field_result", 1),
            ("LAB", "RNS", "no_qc_sample", 1),
        ],
    ),
    "source_validation": Example(
        PROGRAMME_TABLES,
        [
            ("field_results", "undated", 11, 1),
            ("field_results", "unknown_location", 11, 1),
            ("field_results", "unknown_code", 11, 2),
            ("field_results", "no_measure", 11, 3),
            ("qc_results", "unknown_location", 6, 1),
            ("qc_results", "unknown_code", 6, 1),
            ("bioresults", "undated", 6, 2),
            ("bioresults", "unknown_location", 6, 1),
            ("bioresults", "unknown_code", 6, 3),
            ("bioresults", "no_measure", 6, 1),
            ("qc_bioresults", "unknown_location", 9, 1),
            ("qc_bioresults", "unknown_code", 9, 4),
            ("qc_bioresults", "no_measure", 9, 4),
            ("locations", "null_key", 4, 1),
            ("analytes", "repeated_key", 4, 2),
        ],
        where="rows_failed > 0",
    ),
    "cal_standards_load": Example(
        {
            "cal_log_rows": [
                *make_log_rows(
                    "Standards", 1, ["Lot", None], ["007", "", " x"], [None], None
                ),
                *make_log_rows("Standards", 2, ["8"], workbook="headless"),
            ]
        },
        [
            ("crew", "Standards", 2, 1, "Lot", "007"),
            ("crew", "Standards", 2, 2, None, ""),
            ("crew", "Standards", 2, 3, None, " x"),
            ("headless", "Standards", 2, 1, None, "8"),
        ],
    ),
    "calibration_accuracy": Example(
        {
            "cal_log_rows": [
                *make_log_rows(
                    PIGMENT_TABLE,
                    1,
                    ["PC RFU", "Temp °C", "PC RFU"],
                    ["7,0", "15", "99"],
                ),
                *make_log_rows(
                    PIGMENT_TABLE, 3, ["19", "10"], ["21", "10.0"], ["10", "20"]
                ),
                *make_log_rows(
                    "Phycocyanin",
                    6,
                    *(
                        [*"abcd", temp_c, *"efgh", "8"]
                        for temp_c in ("10", "14", "20", "20.1", "--")
                    ),
                ),
                *make_log_rows(
                    "Phycocyanin",
                    6,
                    [*"abcd", "14", *"efgh", "8"],
                    workbook="without table",
                ),
                *make_log_rows(
                    "DO", 6, *([*"abc", mmhg, *"defg", "99"] for mmhg in ("684", "0"))
                ),
                *make_log_rows(
                    "Turbidity", 6, [*"abcdefgh", "62"], [*"abcdefgh", "n/a"]
                ),
            ]
        },
        [
            ("pc_rfu_calibrated", 20.0, 40.0),
            ("pc_rfu_calibrated", 16.0, 50.0),
            ("pc_rfu_calibrated", 10.0, 80.0),
            *[("pc_rfu_calibrated", None, None)] * 3,
            ("calibrated_do_pct", 90.0, 110.0),
            ("calibrated_do_pct", 0.0, None),
            ("turb_124_calibrated", 124.0, 50.0),
        ],
        "reading_name target recovery",
    ),
    "sensor_drift_fit": Example(
        {
            "cal_log_rows": make_log_rows(
                "Specific Conductance",
                6,
                *(
                    ["AB", f"2023-06-0{day}", None, None, str(100 + drift), None, "100"]
                    for day, drift in ((7, 6), (1, 50), (3, 1), (3, 3))
                ),
            )
        },
        [("Specific Conductance", 3, -2.0, 2.0, math.sqrt(2 / 3))],
    ),
    "result_discrepancies": Example(
        {
            "field_results": rows(
                "sample_num text_value value lab_id",
                *[("undated", "7.1", 7.1, "A")] * 2,
                ("undated", "+7.1", 71.0, "B"),
                *[("blank", text, None, None) for text in ("", None)],
                *[("agrees", None, value, "A") for value in (1.0, 2.0)],
                *[(None, text, None, "A") for text in "12"],
            )
        },
        [
            ("L1", "undated", "00001", 3, 2, "+7.1 | 7.1", 7.1, 71.0, 2),
            ("L1", "blank", "00001", 2, 2, "", None, None, 0),
        ],
    ),
    "text_value_check": Example(
        {
            "field_results": rows(
                "text_value value",
                *[(" >2.5 J ", 2.5), ("ND", None), (None, 1.0)],
                *[("<0.5", 0.5), ("+7", None), ("7.10", 71.0), ("7.", 7.0), ("", None)],
            )
        },
        [
            ("<0.5", 0.5, "value_on_nondetect"),
            ("+7", 7.0, "value_missing"),
            ("7.10", 7.1, "value_differs"),
            ("7.", None, "unreadable"),
            ("", None, "unreadable"),
        ],
        "text_value written_value problem",
    ),
    "unit_conflicts": Example(
        linked(
            *(
                pair(1, 1, own={"units": units})
                for units in ("ug/L", None, "mg/l", "mg/L")
            ),
            pair(1, 1, own={"units": "ug/L"}, loc_id=None),
            pair(1, 1, own={"units": "ug/L", "storet_num": "unmatched"}),
            pair(1, 1, units=None),
        ),
        [
            ("00001", "ug/L", "mg/L", 2, 1, "converted"),
            ("00001", None, "mg/L", 1, 1, "value_lost"),
            ("00001", "mg/l", "mg/L", 1, 1, "unconverted"),
        ],
    ),
    "criteria_as_documented": Example(
        linked(
            *(pair(5, 3), pair(3, 5), pair(5, 2.5), pair(1, 1)),
            pair(2000, 1, own={"units": "ug/L", "pquant": 100.0}),
        ),
        [("DUP", "Zinc", 4, 3, 1, 2)],
    ),
    "rpd_limit_sweep": Example(
        linked(pair(11, 9), pair(5, 3)),
        [(15, 2, 2, 1), (20, 2, 1, 0), (45, 2, 1, 0), (50, 2, 0, 0)],
        "rpd_limit pair_count over_limit fail_count",
        "rpd_limit IN (15, 20, 45, 50)",
    ),
    "nitrogen_balance": Example(
        {
            "analytes": rows(
                "storet_num anl_short",
                *NITROGEN_PARAMETERS.items(),
                ("K", NITROGEN_PARAMETERS["K"]),
            ),
            "field_results": [
                *rows(
                    "storet_num value text_value",
                    ("K", 1, "1"),
                    ("K", 2, "2"),
                    ("T", 3, "3"),
                ),
                {"storet_num": "N", "pquant": 1000.0, "units": "ug/L"},
                *rows("storet_num value", ("K", 1), ("N", -1), ("T", 1), loc_id="L2"),
                *rows(
                    "storet_num",
                    *NITROGEN_PARAMETERS,
                    value=1.0,
                    units="mg/l",
                    loc_id="L3",
                ),
            ],
        },
        [("L1", SAMPLE, 1.5, 0.5, 3.0, 150.0), ("L2", SAMPLE, 1.0, -1.0, 1.0, None)],
    ),
    "historical_outliers": Example(
        {
            "field_results": [
                {"loc_id": station, "sample_num": f"20230615-{index}", "value": value}
                for station, baseline in (
                    ("ten", range(1, 10)),
                    ("nine", range(8)),
                    ("flat", [1] * 9),
                )
                for index, value in enumerate([100, *baseline])
            ]
        },
        [("ten", "20230615-0", "00001", "mg/L", 100.0, 5.5, 2.5, 25.4961)],
    ),
    "blank_affected_results": Example(
        {
            "field_results": rows("sample_num value", (SAMPLE, 5.0), ("20230616", 5.0)),
            "qc_results": rows(
                "qc_sample qc_type value pquant units",
                *[("20230615-1", "FBLK", 200.0, 200.0, "ug/L")] * 2,
                ("20230615-2", "RNS", 0.1, 0.1, "mg/L"),
                ("20230615-3", "RNS", 9.0, 0.1, "ppm"),
                ("20230615-4", "TBLK", 9.0, 0.1, "mg/L"),
                ("20230615-5", "FBLK", None, 0.0, "mg/L"),
            ),
        },
        [("L1", SAMPLE, "00001", "LAB", 5.0, "mg/L", 3, 0.2)],
    ),
    "loq_history": Example(
        {
            "field_results": rows(
                "sample_num pquant",
                *[("20230601", 3), ("20230601", 3), ("20230601", 2)],
                *[("20230605", 3), ("20230605", 4), ("20230620", 0), ("20230701", 3)],
            ),
            "qc_results": rows("qc_sample pquant", ("20230609", 2)),
        },
        [
            (june_date(1), june_date(8), 3.0, 2),
            (june_date(9), june_date(30), 2.0, 1),
            (date(2023, 7, 1), None, 3.0, 1),
        ],
        "valid_from valid_to loq day_count",
    ),
    "nondetect_summary": Example(
        {
            "field_results": rows(
                "sample_num value pquant",
                *[("20230101", 4, 9), ("20230102", None, 2), ("20230103", None, None)],
                ("20240101", 1, 9),
            )
        },
        [
            ("00001", "mg/L", 2023, 2, 1, 2.0, 2.5, 3.0, 2.0),
            ("00001", "mg/L", 2024, 1, 0, 1.0, 1.0, 1.0, None),
        ],
    ),
    "rolling_fail_rate": Example(
        linked(
            pair(90, 10, "20230101"), pair(9, 9, "20240101"), pair(9, 9, "20240102")
        ),
        [
            ("LAB", "00001", date(2023, 1, 1), 1, 1, 1, 1.0),
            ("LAB", "00001", date(2024, 1, 1), 1, 2, 1, 0.5),
            ("LAB", "00001", date(2024, 1, 2), 1, 2, 0, 0.0),
        ],
    ),
    "fail_streaks": Example(
        linked(
            *(pair(90, 10, f"202306{day}") for day in (10, 14, 16, 18, 19, 19)),
            *(pair(9, 9, f"202306{day}") for day in (14, 15, 17)),
        ),
        [
            ("L1", "00001", june_date(10), june_date(14), 2, 2, june_date(15)),
            ("L1", "00001", june_date(18), june_date(19), 2, 3, None),
        ],
    ),
    "lab_turnaround": Example(
        {
            "field_results": [
                {"loaded_at": parse_utc(f"2023-06-{day}T01:00")}
                for day in range(16, 26)
            ]
        },
        [("LAB", 2023, 10, 5, 9, 10, 10)],
    ),
    "lab_split_agreement": Example(
        linked(
            *(pair(qc, 1, own={"lab_id": "B"}, qc_type="SPL") for qc in (1, 4, 0)),
            pair(3, 1, own={"lab_id": "LAB"}, qc_type="SPL", lab_id="B"),
        ),
        [
            ("LAB", "B", "00001", 2, 2.5, 2.0, 2 / SPLIT_SPREAD, 2 * SPLIT_SPREAD),
            ("B", "LAB", "00001", 1, 3.0, 3.0, None, None),
        ],
    ),
    "precision_profile_fit": Example(
        linked(
            *[pair(3, 1)] * 4,
            *[pair(10, 10), pair(12, 8), pair(0.9, 9)] * 3,
            *(pair(value, 1, storet_num="nine pairs") for value in range(1, 10)),
        ),
        [("00001", 10, 0.0, 200.0, 40.0, math.sqrt(240))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, as one query on tiny tables leaves most cores idle."""
    queries = discover_queries()
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        example = EXAMPLES[name]
        result_df = queries[name.split()[0]](
            spark, save_tables(base_dir / name, example.tables)
        )
        return rows_of(result_df.filter(example.where), *example.columns.split())

    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    example_names = [item.callspec.params["name"] for item in test_items]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_example, name) for name in example_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(name, results):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
