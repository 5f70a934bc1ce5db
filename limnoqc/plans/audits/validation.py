"""Check source tables for rows that a report would silently drop, duplicate or leave unlabeled."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.dates import sample_date
from limnoqc.operators.joins import null_safe_join, union_all
from limnoqc.sources.datasets import write_datasets
from limnoqc.sources.tables import Tables, read_tables
from limnoqc.workspace import new_scratch_path


class _ResultTableSpec(NamedTuple):
    sample_id: str
    code_table: str
    measures: tuple[str, str]


_RESULT_TABLES = {
    "field_results": _ResultTableSpec("sample_num", "analytes", ("value", "pquant")),
    "qc_results": _ResultTableSpec("qc_sample", "analytes", ("value", "pquant")),
    "bioresults": _ResultTableSpec("sample_num", "taxa", ("count", "density")),
    "qc_bioresults": _ResultTableSpec("qc_sample", "taxa", ("count", "density")),
}
_LOOKUP_KEYS = {
    "locations": "loc_id",
    "analytes": "storet_num",
    "taxa": "taxacode",
    "sample_type_codes": "sample_type",
}
VALIDATED_TABLES = (*_RESULT_TABLES, *_LOOKUP_KEYS)

RESULT_CHECKS = ("undated", "unknown_location", "unknown_code", "no_measure")
LOOKUP_CHECKS = ("null_key", "repeated_key")


def find_invalid_rows(tables: Tables, name: str) -> DataFrame:
    """Return a table's rows that fail any check, listing the check names in `failed_checks`."""
    df, fail_conditions = (
        _build_result_checks if name in _RESULT_TABLES else _build_lookup_checks
    )(tables, name)
    failure_labels = (
        F.when(condition, check)
        for check, condition in zip(_get_check_names(name), fail_conditions)
    )
    failed_checks = F.array_compact(F.array(*failure_labels)).alias("failed_checks")
    return df.select(*tables[name].columns, failed_checks).filter(
        F.size("failed_checks") > 0
    )


def _get_check_names(name: str) -> tuple[str, ...]:
    return RESULT_CHECKS if name in _RESULT_TABLES else LOOKUP_CHECKS


def _build_result_checks(tables: Tables, name: str) -> tuple[DataFrame, list[Column]]:
    spec, df = _RESULT_TABLES[name], tables[name]
    for lookup_name, match_flag in (
        ("locations", "_station"),
        (spec.code_table, "_code"),
    ):
        key = _LOOKUP_KEYS[lookup_name]
        valid_keys = (
            tables[lookup_name]
            .select(key)
            .dropna()
            .distinct()
            .withColumn(match_flag, F.lit(True))
        )
        df = null_safe_join(df, valid_keys, [key], "left")
    required_cols = (
        sample_date(spec.sample_id),
        "_station",
        "_code",
        F.coalesce(*spec.measures),
    )
    return df, [F.isnull(column) for column in required_cols]


def _build_lookup_checks(tables: Tables, name: str) -> tuple[DataFrame, list[Column]]:
    key = _LOOKUP_KEYS[name]
    key_counts = tables[name].groupBy(key).agg(F.count(key).alias("_uses"))
    return null_safe_join(tables[name], key_counts, [key], "inner"), [
        F.isnull(key),
        F.col("_uses") > 1,
    ]


def validate_tables(tables: Tables, quarantine_dir: str) -> DataFrame:
    """Write each table's invalid rows to `quarantine_dir` and return failure counts per check."""
    invalid_by_table = {
        name: find_invalid_rows(tables, name) for name in VALIDATED_TABLES
    }
    quarantined = write_datasets(invalid_by_table, quarantine_dir)
    checked_counts = union_all(
        tables[name]
        .agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_checked"))
        .withColumn("check_name", F.explode(F.lit(list(_get_check_names(name)))))
        for name in VALIDATED_TABLES
    )
    failures = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.explode("failed_checks").alias("check_name"),
        )
        for name, df in quarantined.items()
    )
    check_key = ["table_name", "check_name"]
    failure_counts = failures.groupBy(*check_key).agg(F.count("*").alias("rows_failed"))
    return checked_counts.join(failure_counts, check_key, "left").fillna(0)


def source_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the source tables before a run, quarantining and counting invalid rows."""
    tables = read_tables(spark, data_dir, VALIDATED_TABLES)
    return validate_tables(tables, output_dir or new_scratch_path(spark, "quarantine"))
