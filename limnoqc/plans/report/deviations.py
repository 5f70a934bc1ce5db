"""Report deviations from the standard operating procedure (SOP) by station and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import BLANK_TYPES, FAIL, TRIP_BLANK
from limnoqc.functions.criteria import has_verdict, is_replicate
from limnoqc.functions.dates import sample_date
from limnoqc.functions.text import concat_distinct, map_code
from limnoqc.instruments import CALIBRATION_VALID_DAYS
from limnoqc.operators.joins import union_all
from limnoqc.operators.stations import StationSubset, keys_with_shard
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.audits.links import classify_link_outcomes
from limnoqc.plans.biology.merging import Biology
from limnoqc.plans.biology.screening import screen_pairs
from limnoqc.plans.calibration.logs import extract_calibration_dates
from limnoqc.plans.calibration.tracking import get_probe_readings
from limnoqc.plans.chemistry.field_results import RESULT_KEY
from limnoqc.plans.chemistry.screening import Chemistry
from limnoqc.sources.schemas import BIOLOGY_TABLES, CHEMISTRY_TABLES
from limnoqc.sources.tables import read_tables
from limnoqc.workspace import materialize

DEVIATION_TABLES = (*CHEMISTRY_TABLES, *BIOLOGY_TABLES, "cal_log_rows", "sample_crews")

_SAMPLE_KEY = ["loc_id", "sample_num"]


def join_crew_calibrations(
    crews_df: DataFrame, calibrations_df: DataFrame, period: Period
) -> DataFrame:
    """Return the instruments with a valid calibration (`calibrated`) per sample and workbook.

    Calibrations are first aggregated to one row per workbook and valid day to avoid join fan-out.
    """
    valid_until = F.date_add("cal_date", map_code("instrument", CALIBRATION_VALID_DAYS))
    daily_calibrations_df = (
        calibrations_df.filter(
            (F.col("cal_date") <= period.end) & (valid_until >= period.start)
        )
        .withColumn("sample_date", F.explode(F.sequence("cal_date", valid_until)))
        .groupBy("workbook", "sample_date")
        .agg(F.sort_array(F.collect_set("instrument")).alias("calibrated"))
    )
    return (
        crews_df.filter(period.holds("sample_num"))
        .dropna()
        .withColumn("sample_date", sample_date("sample_num"))
        .join(daily_calibrations_df, ["workbook", "sample_date"], "left")
        .select(*_SAMPLE_KEY, "calibrated")
    )


def _select_findings(
    df: DataFrame, finding: Column | str, sample_id_col: str, subject_col: str
) -> DataFrame:
    findings_df = df.select("loc_id", F.lit(finding), sample_id_col, subject_col)
    return findings_df.toDF("loc_id", "finding", "sample_id", "subject").filter(
        F.isnotnull("finding")
    )


def _find_source_deviations(
    chemistry: Chemistry, workbooks_df: DataFrame, subset: StationSubset
) -> list[DataFrame]:
    """Find deviations in the probe readings, field results and QC links of a station subset."""
    tables = chemistry.tables
    period = chemistry.period
    field_results_df = subset.of(tables["field_results"])
    workbooks_df = subset.of(workbooks_df)
    sample_keys = keys_with_shard(workbooks_df, _SAMPLE_KEY)
    result_keys = keys_with_shard(field_results_df, RESULT_KEY)
    calibrated_instruments = F.array_distinct(
        F.flatten(F.collect_set("calibrated"))
    ).alias("calibrated")
    readings_df = (
        get_probe_readings(field_results_df, period, chemistry.hot_results)
        .select(*sample_keys, "instrument")
        .distinct()
        .join(
            workbooks_df.groupBy(*sample_keys).agg(calibrated_instruments),
            sample_keys,
            "left",
        )
    )
    reading_finding = F.when(F.isnull("calibrated"), "no_crew").when(
        ~F.array_contains("calibrated", F.col("instrument")), "uncalibrated"
    )

    text_values_df = field_results_df.filter(period.holds("sample_num")).select(
        *result_keys, "text_value"
    )
    conflicts_df = (
        text_values_df.distinct()
        .groupBy(*result_keys)
        .count()
        .filter(F.col("count") > 1)
    )
    subset_tables = {
        "qc_results": subset.of(chemistry.qc_results),
        "qc_samples": subset.of(tables["qc_samples"]),
        "field_results": field_results_df,
    }
    outcomes_df = classify_link_outcomes({**tables, **subset_tables}, period)
    unlinked_df = outcomes_df.filter(
        F.col("outcome").isin("no_qc_sample", "no_field_result")
    )
    return [
        _select_findings(readings_df, reading_finding, "sample_num", "instrument"),
        _select_findings(conflicts_df, "result_disputed", "sample_num", "storet_num"),
        _select_findings(unlinked_df, "qc_unlinked", "qc_sample", "storet_num"),
    ]


def find_deviations(
    chemistry: Chemistry, screened_df: DataFrame, plankton_df: DataFrame
) -> DataFrame:
    """Return one row per station, day and finding, with its sample count and affected subjects.

    Findings cover probe readings with no known crew or no valid crew calibration, field results
    with conflicting entries, and QC results that are unlinked or failed.

    Args:
        chemistry: Chemistry pipeline for the period, built on all `DEVIATION_TABLES`.
        screened_df: Screened chemistry pairs, optionally materialized.
        plankton_df: Screened plankton pairs, optionally materialized.
    """
    tables = chemistry.tables
    period = chemistry.period
    calibrations_df = extract_calibration_dates(tables["cal_log_rows"])
    workbooks_df = materialize(
        join_crew_calibrations(tables["sample_crews"], calibrations_df, period)
    )
    subset_findings = (
        _find_source_deviations(chemistry, workbooks_df, subset)
        for subset in chemistry.stations.parts
    )
    is_blank = F.col("qc_type").isin(*BLANK_TYPES, TRIP_BLANK)
    failure_finding = F.when(is_blank, "blank_failed").when(
        is_replicate(), "replicate_failed"
    )
    failed_plankton_df = plankton_df.filter(
        F.col("is_fail") & period.holds("og_sample")
    )
    finding_dfs = [
        *map(union_all, subset_findings),
        _select_findings(
            screened_df.filter(has_verdict(FAIL)),
            failure_finding,
            "qc_sample",
            "storet_num",
        ),
        _select_findings(
            failed_plankton_df, "plankton_failed", "og_sample", "sample_type"
        ),
    ]
    return (
        union_all(finding_dfs)
        .groupBy("loc_id", sample_date("sample_id").alias("sample_date"), "finding")
        .agg(
            F.count_distinct("sample_id").alias("sample_count"),
            concat_distinct("subject").alias("subjects"),
        )
    )


def sop_deviations(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return SOP deviations by station and day, using each sampling crew's own calibrations."""
    tables = read_tables(spark, data_dir, DEVIATION_TABLES)
    chemistry = Chemistry(tables, period)
    plankton_df = screen_pairs(Biology(tables, period).densities)
    return find_deviations(chemistry, chemistry.screened, plankton_df)
