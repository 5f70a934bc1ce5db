"""Bootstrap confidence intervals for fail ratios, resampling whole QC samples."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.criteria import VERDICT_COLUMN
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.sheets import sheet_rows
from limnoqc.sources.keys import QC_SAMPLE_KEY

_GROUP_KEY = ("sheet", "parameter")
_RESAMPLE_BATCH_SIZE = 250


def bootstrap_fail_ratios(
    sheets: DataFrame,
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Compute fail ratios with percentile intervals, per sheet and parameter and per sheet overall.

    Samples with the same row and failure counts are interchangeable. Each group is therefore
    reduced to a histogram of those combinations, and a resample is one multinomial draw over its
    bins. This is equivalent to the ordinary bootstrap, but a task processes only a few bins,
    regardless of the number of samples.
    """

    @F.pandas_udf("lower_ratio double, upper_ratio double")
    def bootstrap_interval(
        rows: pd.Series, fails: pd.Series, samples: pd.Series, group_seeds: pd.Series
    ) -> pd.DataFrame:
        bounds = []
        for bin_rows, bin_fails, bin_samples, group_seed in zip(
            rows, fails, samples, group_seeds
        ):
            rng = np.random.default_rng(group_seed % 2**64)
            sample_count, ratios = bin_samples.sum(), []
            for offset in range(0, num_resamples, _RESAMPLE_BATCH_SIZE):
                batch_size = min(_RESAMPLE_BATCH_SIZE, num_resamples - offset)
                draws = rng.multinomial(
                    sample_count, bin_samples / sample_count, batch_size
                )
                ratios.append((draws @ bin_fails) / (draws @ bin_rows))
            bounds.append(
                np.quantile(
                    np.concatenate(ratios), [(1 - confidence) / 2, (1 + confidence) / 2]
                )
            )
        return pd.DataFrame(bounds, columns=["lower_ratio", "upper_ratio"])

    with_sheet_total = F.explode(F.array("parameter", F.lit(None)))
    histogram = (
        sheets.dropna(subset=[VERDICT_COLUMN, "parameter"])
        .withColumn("parameter", with_sheet_total)
        .groupBy(*_GROUP_KEY, *QC_SAMPLE_KEY)
        .agg(F.count("*").alias("rows"), F.count_if("is_fail").alias("fails"))
        .groupBy(*_GROUP_KEY, "rows", "fails")
        .agg(F.count("*").alias("samples"))
    )
    samples = F.col("samples")
    groups = histogram.groupBy(*_GROUP_KEY).agg(
        F.sum(samples).alias("sample_count"),
        (F.sum(samples * F.col("fails")) / F.sum(samples * F.col("rows"))).alias(
            "fail_ratio"
        ),
        F.sort_array(F.collect_list(F.struct("rows", "fails", "samples"))).alias(
            "kinds"
        ),
    )
    bounds = bootstrap_interval(
        "kinds.rows",
        "kinds.fails",
        "kinds.samples",
        F.xxhash64(F.lit(seed), *_GROUP_KEY),
    )
    return groups.withColumn("limits", bounds).select(
        *_GROUP_KEY, "sample_count", "fail_ratio", "limits.*"
    )


def fail_ratio_intervals(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE, seed: int = 1
) -> DataFrame:
    """Return a 95% confidence interval per fail ratio, allowing for within-sample correlation."""
    return bootstrap_fail_ratios(sheet_rows(spark, data_dir, period), seed=seed)
