"""Estimate inter-laboratory agreement and bias from split samples."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import SPLIT
from limnoqc.operators.medians import with_median_proxy
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.screening import chem_merged
from limnoqc.workspace import materialize

_LAB_PAIR_KEY = ("field_lab_id", "qc_lab_id", "storet_num")

# The Bland-Altman limits of agreement cover 95% of a normal distribution.
_AGREEMENT_Z_SCORE = 1.96

_SOLVER_TOLERANCE = 1e-15


def compute_split_ratios(merged: DataFrame) -> DataFrame:
    """Return the QC-to-field `ratio` for splits with positive values, known labs and equal units."""
    both_positive = (F.col("qc_value") > 0) & (F.col("field_value") > 0)
    same_unit = F.col("units_qc") == F.col("units_field")
    return (
        merged.where((F.col("qc_type") == SPLIT) & both_positive & same_unit)
        .dropna(subset=list(_LAB_PAIR_KEY))
        .select(*_LAB_PAIR_KEY, F.try_divide("qc_value", "field_value").alias("ratio"))
    )


def measure_agreement(merged: DataFrame) -> DataFrame:
    """Summarise the split ratios per ordered lab pair and analyte.

    Returns their count, median, geometric mean and limits of agreement.
    """
    ratios = with_median_proxy(
        materialize(compute_split_ratios(merged)), _LAB_PAIR_KEY, "ratio", "middle"
    )
    mean_log_ratio = F.avg(F.log("ratio"))
    half_width = _AGREEMENT_Z_SCORE * F.stddev_samp(F.log("ratio"))
    return ratios.groupBy(*_LAB_PAIR_KEY).agg(
        F.count("*").alias("pair_count"),
        F.median("middle").alias("median_ratio"),
        F.exp(mean_log_ratio).alias("mean_ratio"),
        F.exp(mean_log_ratio - half_width).alias("lower_ratio"),
        F.exp(mean_log_ratio + half_width).alias("upper_ratio"),
    )


def fit_bias_factors(merged: DataFrame, ridge: float = 1.0) -> DataFrame:
    """Fit a bias factor per analyte and lab, such that their quotients best explain the split ratios.

    This is a ridge regression on log ratios. Spark aggregates the splits to a count and a sum per
    lab pair, which is all the normal equations need. A task then solves each analyte's equations
    by conjugate gradients, so memory scales with the number of lab pairs rather than samples.
    """

    def solve(lab_pairs: pd.DataFrame) -> pd.DataFrame:
        stacked_lab_ids = pd.concat([lab_pairs["qc_lab_id"], lab_pairs["field_lab_id"]])
        lab_indices, labs = pd.factorize(stacked_lab_ids, sort=True)
        qc_lab_idx, field_lab_idx = lab_indices.reshape(2, -1)
        split_counts = lab_pairs["splits"].to_numpy()

        def sum_signed_by_lab(pair_values: np.ndarray) -> np.ndarray:
            return np.bincount(lab_indices, np.concatenate([pair_values, -pair_values]))

        effects = np.zeros(len(labs))
        direction = residual = sum_signed_by_lab(lab_pairs["log_ratios"].to_numpy())
        convergence_threshold = _SOLVER_TOLERANCE**2 * (residual @ residual)
        while (residual_norm_sq := residual @ residual) > convergence_threshold:
            pair_diffs = direction[qc_lab_idx] - direction[field_lab_idx]
            matvec = sum_signed_by_lab(split_counts * pair_diffs) + ridge * direction
            step = residual_norm_sq / (direction @ matvec)
            effects = effects + step * direction
            residual = residual - step * matvec
            direction = residual + (residual @ residual) / residual_norm_sq * direction
        pair_counts = np.bincount(lab_indices, np.tile(split_counts, 2))
        return pd.DataFrame(
            {
                "storet_num": lab_pairs["storet_num"].iloc[0],
                "lab_id": labs,
                "pair_count": pair_counts.astype("int64"),
                "bias_factor": np.exp(effects),
            }
        )

    schema = "storet_num string, lab_id string, pair_count bigint, bias_factor double"
    return (
        compute_split_ratios(merged)
        .where(F.col("qc_lab_id") != F.col("field_lab_id"))
        .groupBy(*_LAB_PAIR_KEY)
        .agg(F.count("*").alias("splits"), F.sum(F.log("ratio")).alias("log_ratios"))
        .groupBy("storet_num")
        .applyInPandas(solve, schema)
    )


def lab_split_agreement(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Measure bias and agreement between each pair of labs, from the split samples both analysed."""
    return measure_agreement(chem_merged(spark, data_dir, period))


def lab_bias_factors(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Estimate each lab's relative bias per analyte, even against labs it shares no samples with."""
    return fit_bias_factors(chem_merged(spark, data_dir, period))
