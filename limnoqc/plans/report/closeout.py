"""Generate the full closeout report for a monitoring period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.operators.joins import union_all
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.calibration.tracking import EXPIRED, MISSING
from limnoqc.plans.report.run import CLOSEOUT_TABLES, read_report, write_report
from limnoqc.sources.tables import Tables, read_tables
from limnoqc.workspace import new_scratch_path


def count_rows_needing_review(datasets: Tables) -> DataFrame:
    """Count total and flagged rows per dataset; `flagged_count` is null if no rule applies."""
    review_rules = {
        "chem_qc_sheets": F.col("is_fail"),
        "bray_curtis": F.col("is_fail"),
        "calibration_status": F.col("status").isin(EXPIRED, MISSING),
        "samples_collected_vs_projected": F.col("shortfall") > 0,
        "sop_deviations": F.lit(True),
    }
    # A zero-count placeholder row keeps empty datasets in the output.
    single_row_df = next(iter(datasets.values())).sparkSession.range(0, 1, 1, 1)

    def build_count_rows(name: str, df: DataFrame) -> DataFrame:
        is_flagged = (
            review_rules[name].eqNullSafe(True) if name in review_rules else F.lit(None)
        )
        placeholder_df = single_row_df.select(
            F.lit(name), F.lit(0), F.lit(0 if name in review_rules else None)
        )
        counts_df = df.select(F.lit(name), F.lit(1), is_flagged.cast("int")).union(
            placeholder_df
        )
        return counts_df.toDF("dataset", "row_count", "flagged_count")

    by_dataset = union_all(
        build_count_rows(name, df) for name, df in datasets.items()
    ).groupBy("dataset")
    return by_dataset.agg(
        *(F.sum(name).alias(name) for name in ("row_count", "flagged_count"))
    )


def summarize_report_version(datasets: Tables) -> DataFrame:
    """Join `count_rows_needing_review` to the `rows_in` recorded for each dataset's stage."""
    input_counts_df = datasets["stage_row_counts"].select(
        F.col("stage").alias("dataset"), "rows_in"
    )
    return count_rows_needing_review(datasets).join(input_counts_df, "dataset", "left")


def closeout_report_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = ASSESSMENT_CYCLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the closeout report and return total and flagged row counts per dataset.

    The report includes calibration verdicts, sampling completeness, deviations and row counts.
    """
    tables = read_tables(spark, data_dir, CLOSEOUT_TABLES)
    output_dir = output_dir or new_scratch_path(spark, "reports")
    report = write_report(tables, output_dir, period.start, period.end, closeout=True)
    return count_rows_needing_review(read_report(spark, report.folder))
