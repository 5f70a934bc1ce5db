"""Predict which field results would fail a replicate check, to prioritise QC effort."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import FAIL, PROBE_LAB
from limnoqc.functions.criteria import (
    LOW_LEVEL_LOQ_MULTIPLIER,
    has_verdict,
    is_replicate,
)
from limnoqc.functions.dates import sample_year
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.screening import chem_criteria
from limnoqc.workspace import materialize, new_scratch_path

CASE_KEY = ("loc_id", "qc_sample", "storet_num", "qc_type")

# Categorical features and feature crosses. The model learns one weight per value of each term.
_MODEL_TERMS = (
    ("level",),
    ("level", "is_probe", "is_non_detect"),
    ("level", "qc_type"),
    ("is_non_detect", "limit_gap"),
    ("is_disputed",),
    ("storet_num",),
    ("sample_type",),
    ("qc_lab_id",),
    ("qc_lab_id", "field_lab_id"),
    ("qc_lab_id", "units_field"),
)
_FEATURE_COLUMNS = tuple(
    dict.fromkeys(feature for term in _MODEL_TERMS for feature in term)
)

# Number of hash buckets. Every term is hashed, with no minimum frequency.
_NUM_HASH_FEATURES = 2**18
_PRIOR_PRECISION = 4.0

# Training converges when the loss improves by less than the tolerance. Reaching the iteration
# limit raises an error.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 2000


def _log_ratio_bucket(ratio: Column, max_bucket: int) -> Column:
    """Bucket a ratio in log2 steps of 0.5, clamped to [-max_bucket, max_bucket]."""
    bucket = F.floor(2 * F.log2(ratio))
    return F.when(
        ratio > 0, F.greatest(F.lit(-max_bucket), F.least(bucket, F.lit(max_bucket)))
    )


def build_replicate_cases(scored_df: DataFrame) -> DataFrame:
    """Build one row per replicated result, with its features and `failed` label.

    To avoid target leakage, features are limited to what is known before the replicate is
    analysed. None use the QC value, its text or anything derived from them.
    """
    abs_field_value = F.abs("field_value")
    features = F.struct(
        _log_ratio_bucket(
            F.try_divide(abs_field_value, LOW_LEVEL_LOQ_MULTIPLIER * F.col("qc_loq")),
            10,
        ).alias("level"),
        _log_ratio_bucket(F.try_divide("field_loq", "qc_loq"), 2).alias("limit_gap"),
        F.col("text_field_value").rlike("^ *(<|ND)").alias("is_non_detect"),
        (F.col("field_lab_id") == PROBE_LAB).alias("is_probe"),
        "sample_type",
        "qc_lab_id",
        "field_lab_id",
        "units_field",
    )
    return (
        scored_df.filter(is_replicate())
        .dropna(subset=[*CASE_KEY, "rpd"])
        .groupBy(*CASE_KEY)
        .agg(
            F.bool_or(has_verdict(FAIL)).alias("failed"),
            (F.min(abs_field_value) < F.max(abs_field_value)).alias("is_disputed"),
            F.min(features).alias("traits"),
        )
        .select(*CASE_KEY, "failed", "is_disputed", "traits.*")
    )


def _encode_terms() -> Column:
    """Encode model terms as strings like 'level*qc_type{3, SPL}', treating null as a category."""
    terms = (
        F.concat(F.lit("*".join(term)), F.struct(*term).cast("string"))
        for term in _MODEL_TERMS
    )
    return F.array(*terms)


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(df.withColumn("terms", _encode_terms()))


@dataclass(frozen=True)
class FailureModel:
    """Logistic regression model of replicate failure, with an intercept and a weight per term.

    With no training data, `regression` is None and every predicted probability is 0.5.
    """

    regression: LogisticRegressionModel | None

    @classmethod
    def train(
        cls, cases_df: DataFrame, max_training_rows: int = 1_000_000
    ) -> FailureModel:
        """Fit a regularised model on distinct (features, label) rows, weighted by case count.

        Args:
            max_training_rows: Maximum number of weighted rows, sampled by feature hash. Rows are
                summed in a fixed order, so reruns are bit-for-bit reproducible.
        """
        weighted_df = cases_df.groupBy(
            *_FEATURE_COLUMNS, F.col("failed").cast("double").alias("label")
        ).count()
        sort_keys = [F.xxhash64(_encode_terms()), "label"]
        train_df = (
            weighted_df.orderBy(*sort_keys)
            .limit(max_training_rows)
            .coalesce(1)
            .sortWithinPartitions(*sort_keys)
        )
        train_df = materialize(
            _with_features(train_df).select("features", "label", "count")
        )
        case_count = train_df.agg(F.sum("count")).first()[0]
        if not case_count:
            return cls(None)
        model = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=_PRIOR_PRECISION / case_count,
            standardization=False,
            tol=_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        ).fit(train_df)
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise ArithmeticError("the failure model did not converge")
        # Save and reload the model to drop its training summary. The summary references the
        # SparkSession, which can't be serialized to tasks once it has observed a query.
        path = new_scratch_path(cases_df.sparkSession, "failure_model")
        model.save(path)
        return cls(LogisticRegressionModel.load(path))

    def predict(self, cases_df: DataFrame) -> DataFrame:
        """Return each case's key, `failed` label and predicted `fail_probability`."""
        probability = F.lit(0.5)
        if self.regression:
            cases_df = self.regression.transform(_with_features(cases_df))
            probability = vector_to_array(F.col("probability"))[1]
        return cases_df.select(
            *CASE_KEY, "failed", probability.alias("fail_probability")
        )


def forecast_year(scored_df: DataFrame, year: int) -> DataFrame:
    """Train on replicates from before `year` and predict failures for that year."""
    cases_df = materialize(build_replicate_cases(scored_df))
    case_year = sample_year("qc_sample")
    return FailureModel.train(cases_df.filter(case_year < year)).predict(
        cases_df.filter(case_year == year)
    )


def replicate_failure_model(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Predict replicate failure probabilities for the period's last year from its earlier years."""
    return forecast_year(chem_criteria(spark, data_dir, period), period.end.year)
