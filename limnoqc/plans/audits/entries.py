"""Detect data entry errors in field results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.text import NUMBER_PATTERN, concat_distinct
from limnoqc.operators.joins import null_safe_join
from limnoqc.plans.chemistry.field_results import RESULT_KEY
from limnoqc.sources.tables import read_table

# Result formats: 'ND' or '<0.05' for a non-detect; '7.41', '>200' or '0.39 J' for a measurement.
_NON_DETECT_PATTERN = rf"^(?:ND|<{NUMBER_PATTERN})\z"
_MEASUREMENT_PATTERN = rf"^>?{NUMBER_PATTERN}(?: J)?\z"
_QUALIFIERS = "<> J"


def find_discrepancies(field_results: DataFrame) -> DataFrame:
    """Return one summary row per result key whose entries have conflicting text values.

    Counting key hashes first filters out the many results without duplicates. Text values are
    collected only for the remaining keys, and only the distinct values needed for the output.
    """
    entries = field_results.filter(F.isnotnull("sample_num"))
    entries = entries.withColumn("key_hash", F.xxhash64(*RESULT_KEY))
    duplicate_hashes = (
        entries.groupBy("key_hash").count().filter(F.col("count") > 1).drop("count")
    )
    has_null_text = F.bool_or(F.isnull("text_value")).cast("bigint")
    return (
        null_safe_join(entries, duplicate_hashes, ["key_hash"], "left_semi")
        .groupBy(*RESULT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            (F.size(F.collect_set("text_value")) + has_null_text).alias("text_count"),
            concat_distinct("text_value", " | ").alias("texts"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count_distinct("lab_id").alias("lab_count"),
        )
        .filter(F.col("text_count") > 1)
    )


def find_invalid_text_values(field_results: DataFrame) -> DataFrame:
    """Return results whose text is unparseable or contradicts `value`, with a `problem` column."""
    text = F.trim("text_value")
    is_non_detect = text.rlike(_NON_DETECT_PATTERN)
    is_measurement = text.rlike(_MEASUREMENT_PATTERN)
    parsed_value = F.btrim(text, F.lit(_QUALIFIERS)).try_cast("double")
    measurement_problem = F.when(F.isnull("value"), "value_missing").when(
        parsed_value != F.col("value"), "value_differs"
    )
    problem = (
        F.when(is_measurement, measurement_problem)
        .when(is_non_detect, F.when(F.isnotnull("value"), "value_on_nondetect"))
        .otherwise("unreadable")
    )
    return field_results.filter(F.isnotnull("text_value") & problem.isNotNull()).select(
        *RESULT_KEY,
        "lab_id",
        "text_value",
        "value",
        F.when(is_measurement | is_non_detect, parsed_value).alias("written_value"),
        problem.alias("problem"),
    )


def result_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field results that have duplicate entries with conflicting text values."""
    return find_discrepancies(read_table(spark, data_dir, "field_results"))


def text_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field results whose numeric value is inconsistent with their text.

    This matters because duplicates are compared by text, while QC verdicts use the numeric value.
    """
    return find_invalid_text_values(read_table(spark, data_dir, "field_results"))
