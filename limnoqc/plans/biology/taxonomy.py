"""Measure taxonomic agreement between two analysts, including for samples without densities.

Presence-only samples always pass the Bray-Curtis screening, with an index of 0. This module
computes the Sorensen index and the metrics from Stribling et al., "Data quality, performance, and
uncertainty in taxonomic identification for biological assessments", 2008.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.operators.joins import null_safe_join
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.biology.merging import LINK_KEY, Biology
from limnoqc.sources.tables import read_tables

_PAIR_KEY = ("loc_id", "og_sample", "qc_sample", "qc_type", "sample_type")
_ORIGINAL_KEY = ("loc_id", "og_sample", "sample_type")


def compare_taxon_lists(
    qc_samples: DataFrame, qc_bioresults: DataFrame, bioresults: DataFrame
) -> DataFrame:
    """Compare the taxa and counts of each QC sample with its original, where both list taxa.

    `sorensen_index` ranges from 0 (no shared taxa) to 1. `count_difference` is the percent
    difference in enumeration. `taxonomic_disagreement` is the percentage of individuals in the
    larger sample not matched by taxon in the other. Both are null if neither sample has counts.
    """
    pairs = qc_samples.withColumnRenamed("assoc_samp", "og_sample").dropna().distinct()

    def count_by_taxon(
        results: DataFrame, join_key: tuple[str, ...], side: str
    ) -> DataFrame:
        individuals = F.sum(F.greatest("count", F.lit(0))).alias(side)
        taxa = (
            results.filter(F.isnotnull("taxacode"))
            .groupBy(*join_key, "taxacode")
            .agg(individuals)
        )
        return null_safe_join(pairs, taxa, join_key, "inner")

    originals = count_by_taxon(
        bioresults.withColumnRenamed("sample_num", "og_sample"), _ORIGINAL_KEY, "og"
    )
    in_both = F.isnotnull("og") & F.isnotnull("qc")
    og_total, qc_total = (F.coalesce(F.sum(side), F.lit(0)) for side in ("og", "qc"))
    matched = F.sum(F.when(in_both, F.least("og", "qc")).otherwise(0))
    return (
        originals.unionByName(
            count_by_taxon(qc_bioresults, LINK_KEY, "qc"), allowMissingColumns=True
        )
        .groupBy(*_PAIR_KEY, "taxacode")
        .agg(F.sum("og").alias("og"), F.sum("qc").alias("qc"))
        .groupBy(*_PAIR_KEY)
        .agg(
            F.count("og").alias("og_taxa"),
            F.count("qc").alias("qc_taxa"),
            F.count_if(in_both).alias("shared_taxa"),
            (2 * F.count_if(in_both) / (F.count("og") + F.count("qc"))).alias(
                "sorensen_index"
            ),
            F.try_divide(100 * F.abs(og_total - qc_total), og_total + qc_total).alias(
                "count_difference"
            ),
            (100 - F.try_divide(100 * matched, F.greatest(og_total, qc_total))).alias(
                "taxonomic_disagreement"
            ),
        )
        .filter((F.col("og_taxa") > 0) & (F.col("qc_taxa") > 0))
    )


def taxonomic_agreement(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Report agreement in taxa and counts between each plankton QC sample and its original."""
    tables = read_tables(
        spark, data_dir, ["qc_biosamples", "qc_bioresults", "bioresults"]
    )
    qc_counts = tables["qc_bioresults"].filter(period.spans("qc_sample"))
    return compare_taxon_lists(
        Biology(tables, period).qc_samples, qc_counts, tables["bioresults"]
    )
