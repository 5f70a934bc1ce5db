"""Audit the links from QC results and samples to the field data they check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.criteria import is_replicate
from limnoqc.functions.dates import sample_date
from limnoqc.operators.joins import null_safe_join
from limnoqc.operators.paths import find_nearest_roots
from limnoqc.operators.stations import keys_with_shard
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.pairing import LINK_KEY, PAIR_KEY
from limnoqc.sources.schemas import CHEMISTRY_TABLES
from limnoqc.sources.tables import Tables, read_tables


def classify_link_outcomes(tables: Tables, period: Period) -> DataFrame:
    """Return each distinct QC result with its row `count` and first failed check as `outcome`.

    Duplicates are counted before any join, and every lookup table has one row per join key.
    """
    links = tables["qc_samples"]
    match_flag = F.lit(True)
    link_key, field_sample_key = (
        keys_with_shard(links, key) for key in (LINK_KEY, ["loc_id", "assoc_samp"])
    )
    samples = links.groupBy(*link_key).agg(
        F.bool_or(F.isnotnull("sample_type")).alias("has_type")
    )
    named_analytes = tables["analytes"].filter(F.isnotnull("anl_short"))
    named_codes = named_analytes.select(
        "storet_num", match_flag.alias("has_name")
    ).distinct()

    result_key = [*link_key, "storet_num"]
    field_results = tables["field_results"].filter(period.holds("sample_num"))
    field_results = field_results.withColumnRenamed("sample_num", "assoc_samp")
    field_results = field_results.select(
        *keys_with_shard(field_results, PAIR_KEY)
    ).distinct()
    replicate_links = (
        links.filter(is_replicate()).select(*link_key, "assoc_samp").distinct()
    )
    matched_replicates = (
        null_safe_join(field_results, replicate_links, field_sample_key, "inner")
        .select(*result_key, match_flag.alias("has_field_result"))
        .distinct()
    )

    results = tables["qc_results"].groupBy(*result_key, "lab_id").count()
    results = null_safe_join(results, samples, link_key, "left")
    results = null_safe_join(results, named_codes, ["storet_num"], "left")
    results = null_safe_join(results, matched_replicates, result_key, "left")
    outcome = (
        F.when(sample_date("qc_sample").isNull(), "undated")
        .when(~period.holds("qc_sample"), "out_of_range")
        .when(F.isnull("has_type"), "no_qc_sample")
        .when(~F.col("has_type"), "no_sample_type")
        .when(F.isnull("has_name"), "no_parameter")
        .when(is_replicate() & F.isnull("has_field_result"), "no_field_result")
        .otherwise("linked")
    )
    return results.withColumn("outcome", outcome)


def count_link_outcomes(tables: Tables, period: Period) -> DataFrame:
    """Count all QC results by lab, QC type and outcome (the first failed check, or 'linked')."""
    by_outcome = classify_link_outcomes(tables, period).groupBy(
        "lab_id", "qc_type", "outcome"
    )
    return by_outcome.agg(F.sum("count").alias("row_count"))


def trace_qc_chains(qc_samples: DataFrame, field_results: DataFrame) -> DataFrame:
    """Return each QC sample with the field sample reachable in the fewest links, if any."""
    links = qc_samples.select("loc_id", "qc_sample", "assoc_samp").dropna()
    field_samples = field_results.select("loc_id", "sample_num").dropna()
    roots = find_nearest_roots(
        links.toDF("loc_id", "source", "target"),
        field_samples.toDF("loc_id", "root"),
        ["loc_id"],
    ).toDF("loc_id", "qc_sample", "root_sample", "link_count")
    samples = qc_samples.select("loc_id", "qc_sample").dropna().distinct()
    traced = samples.join(roots, ["loc_id", "qc_sample"], "left")
    return traced.withColumn("link_count", F.col("link_count").cast("int"))


def qc_link_audit(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Count QC results by why they are excluded from the report or pass without a comparison."""
    return count_link_outcomes(read_tables(spark, data_dir, CHEMISTRY_TABLES), period)


def qc_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace QC samples, including those derived from other QC samples, to their field sample."""
    tables = read_tables(spark, data_dir, ["qc_samples", "field_results"])
    return trace_qc_chains(tables["qc_samples"], tables["field_results"])
