"""Select QC samples to review against the labs' paperwork."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.operators.sampling import stratified_sample
from limnoqc.sources.tables import read_table
from limnoqc.workspace import materialize

_STRATUM_KEY = ("lab_id", "qc_type")
_QC_SAMPLE_KEY = ("loc_id", "qc_sample")


def draw_review_sample(
    qc_results: DataFrame, one_in_n: int = 20, seed: int = 1
) -> DataFrame:
    """Select one in every `one_in_n` QC samples uniformly at random, per lab and QC type."""
    samples = (
        qc_results.dropna(subset=[*_STRATUM_KEY, *_QC_SAMPLE_KEY])
        .groupBy(*_STRATUM_KEY, *_QC_SAMPLE_KEY)
        .agg(F.count("*").alias("result_count"))
    )
    selected = stratified_sample(
        materialize(samples), _STRATUM_KEY, _QC_SAMPLE_KEY, one_in_n, seed
    )
    return selected.select(
        *_STRATUM_KEY, *_QC_SAMPLE_KEY, "stratum_size", "result_count"
    )


def review_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return a reproducible random 5% of QC samples, stratified by lab and QC type."""
    return draw_review_sample(read_table(spark, data_dir, "qc_results"), seed=seed)
