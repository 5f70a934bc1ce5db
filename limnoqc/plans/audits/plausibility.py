"""Plausibility checks that cross-check field results against related measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc import codes
from limnoqc.functions.criteria import is_contaminated_blank
from limnoqc.functions.measures import impute_non_detect, convert_unit
from limnoqc.functions.text import trim_white_space
from limnoqc.operators.group_values import with_group_aggregates
from limnoqc.operators.joins import null_safe_join, prefilter_unmatched
from limnoqc.operators.medians import with_median_proxy
from limnoqc.operators.skew import HotGroups, find_hot_groups
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.field_results import RESULT_KEY, SERIES_KEY, deduplicate
from limnoqc.sources.tables import read_table, read_tables
from limnoqc.workspace import materialize

_NITROGEN_FORMS = {
    "kjeldahl": codes.KJELDAHL,
    "nitrate": codes.NITRATE,
    "total_nitrogen": codes.TOTAL_NITROGEN,
}

# Scale factor and recommended threshold for the Iglewicz-Hoaglin modified z-score.
_MODIFIED_Z_SCALE = 0.6745
OUTLIER_SCORE_THRESHOLD = 3.5
MIN_SERIES_ROWS = 10


def compute_nitrogen_balance(
    field_results: DataFrame, analytes: DataFrame, period: Period
) -> DataFrame:
    """Return each sample's three nitrogen forms in mg/L and its nitrogen recovery.

    `recovery` is total nitrogen as a percentage of Kjeldahl nitrogen plus nitrate.
    """
    nitrogen_analytes = (
        analytes.select("storet_num", trim_white_space("anl_short").alias("parameter"))
        .filter(F.col("parameter").isin(*_NITROGEN_FORMS.values()))
        .distinct()
    )
    nitrogen_results = field_results.filter(F.isnotnull("loc_id")).join(
        nitrogen_analytes, "storet_num", "left_semi"
    )
    concentration = convert_unit(
        impute_non_detect("value", "pquant"), F.col("units"), F.lit(codes.MG_PER_L)
    )
    mean_aggs = [
        F.avg(F.when(F.col("parameter") == parameter, concentration)).alias(col_name)
        for col_name, parameter in _NITROGEN_FORMS.items()
    ]
    component_sum = F.col("kjeldahl") + F.col("nitrate")
    return (
        deduplicate(nitrogen_results, period, together=["loc_id", "sample_num"])
        .join(nitrogen_analytes, "storet_num")
        .groupBy("loc_id", "sample_num")
        .agg(*mean_aggs)
        .dropna()
        .withColumn(
            "recovery",
            F.when(component_sum > 0, 100 * F.col("total_nitrogen") / component_sum),
        )
    )


def find_outliers(field_results: DataFrame, period: Period) -> DataFrame:
    """Return outliers by modified z-score, using each series' exact median and MAD."""
    keyed_results = field_results.dropna(subset=["loc_id", "storet_num"])
    hot = find_hot_groups(keyed_results.filter(period.spans("sample_num")), SERIES_KEY)
    df = deduplicate(keyed_results, period, together=["loc_id", "storet_num"])
    df = df.select(*RESULT_KEY, "units", "value").dropna()

    deviation = F.col("value") - F.col("series_median")
    df = _with_median(df, F.col("value"), "series_median", hot)
    df = _with_median(df, F.abs(deviation), "series_mad", hot, series_rows=F.count("*"))
    return (
        df.withColumn(
            "score", F.try_divide(_MODIFIED_Z_SCALE * deviation, "series_mad")
        )
        .filter(
            (F.col("series_rows") >= MIN_SERIES_ROWS)
            & (F.abs("score") > OUTLIER_SCORE_THRESHOLD)
        )
        .drop("series_rows")
    )


def _with_median(
    df: DataFrame, value: Column, output_col: str, hot: HotGroups, **extra_aggs: Column
) -> DataFrame:
    df = df.withColumn("_value", value)
    df = with_median_proxy(
        materialize(df) if hot else df, SERIES_KEY, "_value", "_mid", hot
    )
    aggs = {output_col: F.median("_mid"), **extra_aggs}
    return with_group_aggregates(df, SERIES_KEY, aggs, hot).drop("_value", "_mid")


def find_blank_affected_results(
    field_results: DataFrame, qc_results: DataFrame, period: Period
) -> DataFrame:
    """Return results with the same station, day and analyte as a contaminated blank.

    Blanks are aggregated per day before the join to avoid duplicating result rows.
    """
    join_keys = ["loc_id", "storet_num", "day"]
    blanks = materialize(
        qc_results.filter(is_contaminated_blank() & period.holds("qc_sample"))
        .withColumn("day", F.substring("qc_sample", 1, 8))
        .select(*join_keys, "qc_sample", "value", "units")
        .dropna(subset=join_keys)
    )
    blank_counts = blanks.groupBy(*join_keys).agg(
        F.count_distinct("qc_sample").alias("blank_count")
    )
    target_units = F.array("units", F.lit(codes.MG_PER_L), F.lit(codes.UG_PER_L))
    max_blank_values = (
        blanks.withColumn("result_units", F.explode(target_units))
        .groupBy(*join_keys, "result_units")
        .agg(
            F.max(convert_unit(*map(F.col, ("value", "units", "result_units")))).alias(
                "blank_value"
            )
        )
        .withColumnRenamed("result_units", "units")
    )
    dated_results = field_results.withColumn("day", F.substring("sample_num", 1, 8))
    results = deduplicate(prefilter_unmatched(dated_results, blanks, join_keys), period)
    affected = null_safe_join(results, blank_counts, join_keys, "inner")
    return null_safe_join(
        affected, max_blank_values, [*join_keys, "units"], "left"
    ).select(*RESULT_KEY, "lab_id", "value", "units", "blank_count", "blank_value")


def nitrogen_balance(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Compare total nitrogen with the sum of its two components for each field sample."""
    tables = read_tables(spark, data_dir, ["field_results", "analytes"])
    return compute_nitrogen_balance(tables["field_results"], tables["analytes"], period)


def historical_outliers(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Find field results that are outliers in their station's history, such as decimal errors."""
    return find_outliers(read_table(spark, data_dir, "field_results"), period)


def blank_affected_results(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Find field results flagged by a contaminated blank from the same station and day."""
    tables = read_tables(spark, data_dir, ["field_results", "qc_results"])
    return find_blank_affected_results(
        tables["field_results"], tables["qc_results"], period
    )
