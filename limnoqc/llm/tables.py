"""Read the tables of a corpus, and split its documents into folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as the file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold`. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Aggregate `quality` labels (1 or 0) into one `is_good` flag per `doc_id`.

    Null labels are ignored, and a document with conflicting labels is treated as unlabelled.
    """
    is_good = F.col("quality") == 1
    aggregated_df = labels.groupBy("doc_id").agg(
        F.bool_and(is_good).alias("is_good"), F.bool_or(is_good).alias("any_good")
    )
    return (
        aggregated_df.filter(F.col("is_good") == F.col("any_good"))
        .drop("any_good")
        .dropna()
    )
