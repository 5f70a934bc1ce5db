"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables.
All but the last preserve the input columns, and an empty input gives an empty result. Each stage's
output is written to Parquet before the next stage reads it, so losing an executor never forces an
earlier stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limnoqc.llm.credentials import redact_secrets
from limnoqc.llm.mixing import mix_sources, materialize_mix, assign_cyclic_weights
from limnoqc.llm.near_duplicates import drop_near_duplicates
from limnoqc.llm.packing import pack_documents
from limnoqc.llm.quality_classifier import filter_by_quality, train_quality_classifier
from limnoqc.llm.tables import read_corpus_table
from limnoqc.session import set_default_arrow_batch_size
from limnoqc.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on the `labels` table.

    Documents with no words are dropped, and a score of exactly 0.5 is kept. Duplicate rows are
    either all kept or all dropped.
    """
    set_default_arrow_batch_size(spark)
    classifier = train_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, classifier)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id in each cluster.

    Clusters link documents whose five-word shingles are at least 80% similar. Documents with no
    words belong to no cluster and are kept.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars` on those rows. Drops no rows."""
    set_default_arrow_batch_size(spark)
    return redact_secrets(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources using cyclic weights of 1, 2 and 3.

    Each row appears up to three times, and rows with no words are dropped. Duplicate rows are
    counted individually, even when a source's budget runs out partway through them.
    """
    set_default_arrow_batch_size(spark)
    return materialize_mix(mix_sources(docs, assign_cyclic_weights(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token `ids` into 4096-token sequences, treating null text as empty.

    Duplicate rows are packed once per occurrence.
    """
    set_default_arrow_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
