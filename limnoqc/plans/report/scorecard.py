"""Per-station scorecard of chemistry, biology and calibration findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import FAIL
from limnoqc.functions.criteria import VERDICT_COLUMN, has_verdict, is_replicate
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.biology.merging import Biology
from limnoqc.plans.biology.screening import screen_pairs
from limnoqc.plans.calibration.logs import extract_calibration_dates
from limnoqc.plans.calibration.tracking import (
    get_probe_readings,
    find_procedure_deviations,
)
from limnoqc.plans.chemistry.screening import Chemistry
from limnoqc.session import run_concurrently
from limnoqc.sources.schemas import BIOLOGY_TABLES, CHEMISTRY_TABLES
from limnoqc.sources.tables import read_tables


def score_stations(
    field_results: DataFrame,
    screened: DataFrame,
    bio_pairs: DataFrame,
    deviations: DataFrame,
) -> DataFrame:
    """Return one row per station with field results, counting each type of finding.

    Inputs are aggregated to one row per station before the joins.
    """
    checked_sample = F.when(is_replicate(), F.col("assoc_samp")).alias("sample_num")
    chemistry = (
        field_results.select("loc_id", "sample_num", F.lit(True).alias("is_field"))
        .unionByName(
            screened.select(
                "loc_id", checked_sample, F.lit(False).alias("is_field"), VERDICT_COLUMN
            ),
            allowMissingColumns=True,
        )
        .groupBy("loc_id", "sample_num")
        .agg(
            F.bool_or("is_field").alias("is_sampled"),
            F.bool_or(~F.col("is_field")).alias("is_checked"),
            F.count(VERDICT_COLUMN).alias("judged"),
            F.count_if(has_verdict(FAIL)).alias("failed"),
        )
        .groupBy("loc_id")
        .agg(
            F.count_if("is_sampled").alias("sample_count"),
            F.count_if(F.col("is_sampled") & F.col("is_checked")).alias(
                "checked_samples"
            ),
            F.sum("judged").alias("chem_judged"),
            F.sum("failed").alias("chem_failed"),
        )
        .filter(F.isnotnull("loc_id") & (F.col("sample_count") > 0))
    )
    biology = bio_pairs.groupBy("loc_id").agg(
        F.count("*").alias("bio_pairs"), F.count_if("is_fail").alias("bio_failed")
    )
    calibration = deviations.groupBy("loc_id").agg(
        F.count("*").alias("uncalibrated_count")
    )
    return (
        chemistry.join(biology, "loc_id", "left")
        .join(calibration, "loc_id", "left")
        .fillna(0)
    )


def location_scorecard(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Build a quality scorecard for each station sampled in the period."""
    tables = read_tables(
        spark, data_dir, [*CHEMISTRY_TABLES, *BIOLOGY_TABLES, "cal_log_rows"]
    )
    screened, densities, readings = run_concurrently(
        spark,
        [
            lambda: Chemistry(tables, period).screened,
            lambda: Biology(tables, period).densities,
            lambda: get_probe_readings(tables["field_results"], period),
        ],
    )
    return score_stations(
        tables["field_results"].filter(period.holds("sample_num")),
        screened,
        screen_pairs(densities),
        find_procedure_deviations(
            readings, extract_calibration_dates(tables["cal_log_rows"]), period
        ),
    )
