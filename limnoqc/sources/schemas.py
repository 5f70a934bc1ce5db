"""Declared schemas of the source tables. Codes are strings to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = IntegerType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "field_results": make_schema(
        loc_id=TEXT,
        sample_num=TEXT,
        value=NUMBER,
        text_value=TEXT,
        storet_num=TEXT,
        units=TEXT,
        lab_snum=TEXT,
        lab_id=TEXT,
        pquant=NUMBER,
        loaded_at=TimestampType(),
    ),
    "qc_results": make_schema(
        loc_id=TEXT,
        qc_sample=TEXT,
        lab_id=TEXT,
        storet_num=TEXT,
        units=TEXT,
        value=NUMBER,
        text_value=TEXT,
        pquant=NUMBER,
        qc_type=TEXT,
        lab_snum=TEXT,
        loaded_at=TimestampType(),
    ),
    "qc_samples": make_schema(
        loc_id=TEXT, qc_sample=TEXT, qc_type=TEXT, assoc_samp=TEXT, sample_type=TEXT
    ),
    "analytes": make_schema(storet_num=TEXT, anl_short=TEXT),
    "bioresults": make_schema(
        sample_num=TEXT,
        loc_id=TEXT,
        taxacode=TEXT,
        lab_id=TEXT,
        sample_type=TEXT,
        count=INTEGER,
        biovolume=NUMBER,
        density=NUMBER,
        anal_method=TEXT,
        count_units=TEXT,
        density_units=TEXT,
        bv_units=TEXT,
    ),
    "qc_bioresults": make_schema(
        loc_id=TEXT,
        qc_sample=TEXT,
        lab_id=TEXT,
        sample_type=TEXT,
        taxacode=TEXT,
        count=INTEGER,
        biovolume=NUMBER,
        density=NUMBER,
        qc_type=TEXT,
        density_units=TEXT,
        bv_units=TEXT,
        anal_method=TEXT,
    ),
    "qc_biosamples": make_schema(
        loc_id=TEXT, qc_sample=TEXT, sample_type=TEXT, qc_type=TEXT, assoc_samp=TEXT
    ),
    "taxa": make_schema(
        taxacode=TEXT, sci_name=TEXT, com_name=TEXT, itis_tsn=LongType()
    ),
    "sample_type_codes": make_schema(sample_type=TEXT, type_name=TEXT),
    "locations": make_schema(
        loc_id=TEXT,
        lat_deg=NUMBER,
        lat_min=NUMBER,
        lat_sec=NUMBER,
        long_deg=NUMBER,
        long_min=NUMBER,
        long_sec=NUMBER,
        loc_desc=TEXT,
    ),
    "sampling_plan": make_schema(
        loc_id=TEXT, plan_year=INTEGER, sample_kind=TEXT, planned=INTEGER
    ),
    "cal_log_rows": make_schema(
        workbook=TEXT, sheet=TEXT, row_no=INTEGER, cells=ArrayType(TEXT)
    ),
    "sample_crews": make_schema(loc_id=TEXT, sample_num=TEXT, workbook=TEXT),
}

CHEMISTRY_TABLES = ("qc_results", "qc_samples", "field_results", "analytes")
BIOLOGY_TABLES = (
    "qc_biosamples",
    "qc_bioresults",
    "bioresults",
    "taxa",
    "sample_type_codes",
)
DATABASE_TABLES = (*CHEMISTRY_TABLES, *BIOLOGY_TABLES, "locations")
REPORT_TABLES = (*DATABASE_TABLES, "cal_log_rows")
