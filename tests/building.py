"""Build small source tables for tests. All stations, labs and readings are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from limnoqc.instruments import INSTRUMENT_NAMES, STANDARDS_SHEETS
from limnoqc.sources.schemas import SCHEMAS

SAMPLE = "20230615A"
QC_SAMPLE = "20230615Q"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# Default values for columns that a test doesn't specify.
DEFAULTS = {
    "loc_id": "L1",
    "sample_num": SAMPLE,
    "qc_sample": QC_SAMPLE,
    "assoc_samp": SAMPLE,
    "qc_type": "DUP",
    "storet_num": "00001",
    "units": "mg/L",
    "lab_id": "LAB",
    "loaded_at": parse_utc("2023-07-01"),
    "workbook": "crew",
}


def _to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    defaults = {**DEFAULTS, "sample_type": "W" if name == "qc_samples" else "PQN"}
    return pa.Table.from_pylist(
        [defaults | row for row in rows], to_arrow_schema(SCHEMAS[name])
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Build a source table from partial rows, filling omitted columns with defaults or nulls."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def tables(spark: SparkSession, **rows: Iterable[Mapping]) -> dict[str, DataFrame]:
    """Build all source tables, leaving unspecified ones empty."""
    return {name: table(spark, name, rows.get(name, ())) for name in SCHEMAS}


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def save_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def save_tables(folder: Path, rows: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all source tables to `folder` as Parquet, leaving unspecified ones empty."""
    for name in SCHEMAS:
        save_table(folder / f"{name}.parquet", name, rows.get(name, ()))
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate random low-cardinality data with duplicate keys, nulls and edge-case values."""
    rng = random.Random(seed)
    days = [
        "20220101",
        "20230615",
        "20230615",
        "20230616",
        "20240229",
        "20240615",
        "20251231",
    ]
    invalid_days = [
        "20211231",
        "20260101",
        "20230229",
        " 2023061",
        "2023061T",
        "00000101",
    ]
    sample_ids = [day + suffix for day in days * 3 + invalid_days for suffix in "AB"]
    codes = ["00600", "00625", "00630", "00090", "00299", "00400", "99999"]
    choices = {
        "loc_id": ["L1"] * 6 + ["L2", "l1", ""],
        "sample_num": sample_ids,
        "assoc_samp": sample_ids
        + [sample_id + "Q" for sample_id in sample_ids[:8]]
        + [None] * 8,
        "qc_sample": [sample_id + "Q" for sample_id in sample_ids],
        "storet_num": codes,
        "qc_type": ["DUP", "DUP", "SPL", "SPL", "DDL", "FBLK", "RNS", "TBLK", "dup"],
        "units": ["mg/L"] * 4 + ["ug/L", "ug/L", "mg/l"],
        "lab_id": ["FIELD", "FIELD", "A", "B", "Field"],
        "lab_snum": ["1", "2", "", "é"],
        "value": [0.0, 0.25, 0.5, 1.0, 1.125, 2.0, 2.5, -2.0, 5.0, 1000.0, None],
        "pquant": [0.0, 0.125, 0.5, 0.5, 1.0, 100.0],
        "text_value": ["1"] * 12 + ["", "ND", "<0.5", " >2.5 J ", "1\n", 'a,"b"\\\r\n'],
        "loaded_at": [
            parse_utc(timestamp)
            for timestamp in (
                "2023-06-19T00:00",
                "2023-12-31T23:59",
                "2024-01-01T00:00",
                "2025-09-30T23:59",
                "2026-01-01T03:00",
                "2026-04-01T00:00",
            )
        ],
        "taxacode": ["T1", "T2", "T3", "T4", "t1"],
        "count": [0, 1, 7, 30],
        "density": [0.0, 0.5, 1.0, 4.0, 4.0, 16.0, -1.0],
        "biovolume": [0.0, 2.5],
        "itis_tsn": [1, 2**40],
        "plan_year": [2021, 2022, 2023, 2025],
        "sample_kind": ["NORMAL", "DUP", "RNS"],
        "planned": [0, 1, 9],
        "lat_deg": [38.0, 38.0, 38.0, 91.0],
        "long_deg": [85.0, 85.0, 85.0, -85.0],
        "lat_min": [0.0],
        "long_min": [0.0],
        "lat_sec": [0.0, 2.0, 6.0, 30.0],
        "long_sec": [0.0, 3.0, 40.0],
    }

    def generate_rows(name: str, num_rows: int, **overrides: list) -> list[dict]:
        def pick_value(column: str) -> object:
            if column != "loaded_at" and rng.random() < 0.06:
                return None
            return rng.choice({**choices, **overrides}.get(column, ["x", "y"]))

        rows = [
            {column: pick_value(column) for column in SCHEMAS[name].names}
            for _ in range(num_rows)
        ]
        return rows + rng.choices(rows, k=num_rows // 10) + rows[:1] * 5

    plankton_choices = {
        "sample_type": ["PQN"] * 6 + ["ZQN", "PQL", "BEN"],
        "qc_type": ["DUP", "DUP", "SPL"],
    }
    names = [
        " Nitrogen, Tot",
        "Kjeldahl, Tot\t",
        "NO2+NO3, Tot",
        chr(0xA0) + "ORP",
        "DO",
        None,
    ]
    analytes = [
        *zip(codes, names),
        ("00625", "Kjeldahl, Tot"),
        ("00299", "Ω"),
        (None, "Unnamed"),
    ]
    dates = [
        "2023-06-15",
        "2023-06-08 00:00:00",
        "2023-04-16",
        "2024-02-29",
        "2021-12-25",
    ]
    cells = dates + [
        "2023-02-30",
        "6/14",
        "7,02",
        "1e3",
        "7.",
        "-1.5",
        "+4",
        "12",
        "",
        None,
    ]
    log_rows = [
        {
            "workbook": workbook,
            "sheet": sheet,
            "row_no": row_number,
            "cells": rng.choice(
                [None, [], [None, None]]
                + [
                    [
                        "AB",
                        rng.choice(cells[:7]),
                        *rng.choices(cells, k=rng.randrange(16)),
                    ]
                ]
                * 4
                + [["AB", rng.choice(dates), *rng.choices(cells[-5:-2], k=14)]] * 4
            ),
        }
        for workbook in ("north", "south")
        for sheet in (*INSTRUMENT_NAMES, *STANDARDS_SHEETS, "ph")
        for row_number in rng.sample(range(1, 13), 10)
    ]
    return {
        "field_results": generate_rows("field_results", 700),
        "qc_results": generate_rows("qc_results", 900),
        "qc_samples": generate_rows(
            "qc_samples", 300, sample_type=["W", "W", "W", "S", "s"]
        ),
        "analytes": [
            {"storet_num": code, "anl_short": name} for code, name in analytes
        ],
        "bioresults": generate_rows("bioresults", 400, **plankton_choices),
        "qc_bioresults": generate_rows("qc_bioresults", 400, **plankton_choices),
        "qc_biosamples": generate_rows("qc_biosamples", 80, **plankton_choices),
        "taxa": generate_rows("taxa", 4)[:5],
        "sample_type_codes": generate_rows("sample_type_codes", 3, **plankton_choices)[
            :3
        ],
        "locations": generate_rows(
            "locations", 30, loc_id=["L1", "L2", *"abcdefghijklmnop"]
        ),
        "sampling_plan": generate_rows("sampling_plan", 40),
        "cal_log_rows": log_rows,
        "sample_crews": generate_rows(
            "sample_crews", 60, workbook=["north", "south", "north "]
        ),
    }
