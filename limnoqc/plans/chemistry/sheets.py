"""Route screened chemistry results to the report sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import FAIL, FIELD_DUPLICATE, PROBE_LAB, SEDIMENT, SPLIT
from limnoqc.functions.criteria import has_verdict
from limnoqc.functions.text import map_code
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.screening import Chemistry
from limnoqc.sources.datasets import write_dataset
from limnoqc.workspace import new_scratch_path

# Names of the report's chemistry sheets.
SEDIMENT_SHEET = "Sediment QC Results"
PROBE_DUPLICATE_SHEET = "DUP Phys QC Results"
LAB_DUPLICATE_SHEET = "DUP Chem QC Results"
SHEET_BY_QC_TYPE = {
    "SPL": "SPL Chem QC Results",
    "RNS": "RNS Chem QC Results",
    "FBLK": "FBLK Chem QC Results",
    "TBLK": "TBLK Chem QC Results",
    "DDL": "DDL Chem QC Results",
}

# Sheets included in the report's RPD statistics.
RPD_SHEETS = (
    SEDIMENT_SHEET,
    PROBE_DUPLICATE_SHEET,
    LAB_DUPLICATE_SHEET,
    SHEET_BY_QC_TYPE[SPLIT],
)

# QC review groups for field duplicates.
PROBE_DUPLICATES = "Phys_DUP"
LAB_DUPLICATES = "Chem_DUP"

_SAFE_FOLDER_NAME_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9_ -]{0,39}\z"


def _when_duplicate_type(probe_label: str, lab_label: str, default: Column) -> Column:
    """Label field duplicates as probe readings or lab analyses, falling back to `default`."""
    is_duplicate = F.col("qc_type") == FIELD_DUPLICATE
    is_probe = F.col("field_lab_id") == PROBE_LAB
    label = F.when(is_duplicate & is_probe, probe_label).when(
        is_duplicate & ~is_probe, lab_label
    )
    return label.otherwise(default)


def _qc_group() -> Column:
    return _when_duplicate_type(PROBE_DUPLICATES, LAB_DUPLICATES, F.col("qc_type"))


def _qc_group_folder() -> Column:
    """Build a path-safe partition value for the QC group.

    QC types are free text, so unsafe or reserved names are sanitized and given a hash suffix to
    avoid collisions.
    """
    qc_type = F.col("qc_type")
    is_safe = qc_type.rlike(_SAFE_FOLDER_NAME_PATTERN) & ~qc_type.isin(
        PROBE_DUPLICATES, LAB_DUPLICATES
    )
    sanitized = F.substring(F.regexp_replace(qc_type, "[^A-Za-z0-9]+", "_"), 1, 24)
    name = F.when(is_safe, qc_type).otherwise(
        F.concat(sanitized, F.lit("~"), F.sha1(qc_type))
    )
    return _when_duplicate_type(PROBE_DUPLICATES, LAB_DUPLICATES, name)


def _sheet_name() -> Column:
    is_sediment = F.col("sample_type") == SEDIMENT
    qc_type_sheet = map_code("qc_type", SHEET_BY_QC_TYPE)
    water_sheet = _when_duplicate_type(
        PROBE_DUPLICATE_SHEET, LAB_DUPLICATE_SHEET, qc_type_sheet
    )
    return F.when(is_sediment, SEDIMENT_SHEET).when(~is_sediment, water_sheet)


def filter_sediment_rows(screened: DataFrame) -> DataFrame:
    """Return the screened rows for sediment samples."""
    return screened.filter(F.col("sample_type") == SEDIMENT)


def filter_water_rows(screened: DataFrame) -> DataFrame:
    """Return screened rows with a non-null, non-sediment medium, adding their `qc_group`."""
    return screened.filter(F.col("sample_type") != SEDIMENT).withColumn(
        "qc_group", _qc_group()
    )


def route_to_sheets(screened: DataFrame) -> DataFrame:
    """Assign rows to sheets, adding empty review columns and a failure flag.

    Rows without a sheet are dropped: those with an unknown medium or QC type, and field duplicates
    with no field lab.
    """
    return _with_review_columns(screened).filter(F.isnotnull("sheet"))


def _with_review_columns(screened: DataFrame) -> DataFrame:
    null_string = F.lit(None).cast("string")
    return screened.select(
        _sheet_name().alias("sheet"),
        "*",
        null_string.alias("notes"),
        null_string.alias("dont_use"),
        has_verdict(FAIL).alias("is_fail"),
    )


def sheet_rows(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Return the rows of all chemistry sheets for a period without writing them."""
    return route_to_sheets(Chemistry.read(spark, data_dir, period).screened)


def write_sheets(screened: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the output with all rows of a known medium and return those assigned to a sheet.

    The `sheets` dataset is partitioned by `medium`, `qc_group` and `sheet`, so each row is written
    once. `medium=water` holds all rows from `filter_water_rows`, with a subdirectory per QC group
    and a leaf partition per sheet.
    """
    is_sediment = F.col("sample_type") == SEDIMENT
    partition_cols = {
        "medium": F.when(is_sediment, "sediment").otherwise("water"),
        "qc_group": F.when(~is_sediment, _qc_group_folder()),
    }
    output_df = _with_review_columns(
        screened.filter(F.isnotnull("sample_type"))
    ).withColumns(partition_cols)
    stored = write_dataset(
        output_df, f"{output_dir}/sheets", split_by=[*partition_cols, "sheet"]
    )
    return stored.filter(F.isnotnull("sheet")).drop(*partition_cols)


def chem_qc_sheets(
    spark: SparkSession,
    data_dir: str,
    period: Period = ASSESSMENT_CYCLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report's chemistry sheets ready for review, and return their rows."""
    screened = Chemistry.read(spark, data_dir, period).screened
    return write_sheets(
        screened, output_dir or new_scratch_path(spark, "chem_qc_sheets")
    )


def chem_sediment(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return the screened chemistry results for sediment samples."""
    return filter_sediment_rows(Chemistry.read(spark, data_dir, period).screened)


def chem_water(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return screened water results with their QC group, including QC types that have no sheet."""
    return filter_water_rows(Chemistry.read(spark, data_dir, period).screened)
