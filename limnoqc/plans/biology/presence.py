"""Screen presence-only plankton replicates by taxon list, since they always pass on density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import BRAY_CURTIS_LIMIT, FAIL, PASS, PRESENCE_TYPES, UNCHECKED
from limnoqc.functions.measures import bray_curtis_index
from limnoqc.functions.text import concat_distinct
from limnoqc.operators.joins import prefilter_unmatched
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.biology.merging import LINK_KEY
from limnoqc.sources.tables import read_tables

_PAIR_KEY = ("loc_id", "og_sample", "qc_sample", "qc_type", "sample_type")
_ORIGINAL_KEY = ("loc_id", "og_sample", "sample_type")


def screen_presence_pairs(
    qc_samples: DataFrame,
    qc_bioresults: DataFrame,
    bioresults: DataFrame,
    limit: float = BRAY_CURTIS_LIMIT,
) -> DataFrame:
    """Return the verdict and mismatched taxa for each presence-only pair with no null fields.

    A taxon is present if its count is null or positive. `dissimilarity` is the Bray-Curtis index
    with each present taxon weighted as 1. A pair is unchecked if either side has no taxa.
    """
    is_presence_only = F.col("sample_type").isin(*PRESENCE_TYPES)
    is_present = F.isnotnull("taxacode") & (F.isnull("count") | (F.col("count") > 0))
    links = (
        qc_samples.filter(is_presence_only)
        .withColumnRenamed("assoc_samp", "og_sample")
        .dropna()
    )
    pairs = links.select(*_PAIR_KEY).distinct()
    originals = bioresults.withColumnRenamed("sample_num", "og_sample")

    def get_present_taxa(
        counts: DataFrame, join_keys: tuple[str, ...], is_original: bool
    ) -> DataFrame:
        taxa = (
            counts.filter(is_presence_only & is_present)
            .select(*join_keys, "taxacode")
            .distinct()
        )
        return pairs.join(taxa, list(join_keys)).withColumn(
            "is_original", F.lit(is_original)
        )

    in_og = F.col("in_og")
    in_qc = F.col("in_qc")
    taxon = F.col("taxacode")
    pair_stats = (
        get_present_taxa(
            prefilter_unmatched(originals, links, _ORIGINAL_KEY), _ORIGINAL_KEY, True
        )
        .unionByName(get_present_taxa(qc_bioresults, LINK_KEY, False))
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy(*_PAIR_KEY, "taxacode")
        .agg(
            F.max("is_original").alias("in_og"), (~F.min("is_original")).alias("in_qc")
        )
        .groupBy(*_PAIR_KEY)
        .agg(
            F.count_if(in_og).alias("og_taxa"),
            F.count_if(in_qc).alias("qc_taxa"),
            F.count_if(in_og & in_qc).alias("shared_taxa"),
            concat_distinct(F.when(~in_qc, taxon)).alias("og_only"),
            concat_distinct(F.when(~in_og, taxon)).alias("qc_only"),
        )
    )
    count_cols = [F.col(name) for name in ("og_taxa", "qc_taxa", "shared_taxa")]
    bc_index = F.when(F.least(*count_cols[:2]) > 0, bray_curtis_index(*count_cols))
    verdict = (
        F.when(bc_index <= limit, PASS)
        .when(bc_index > limit, FAIL)
        .otherwise(UNCHECKED)
    )
    result_cols = bc_index.alias("dissimilarity"), verdict.alias("verdict")
    return pair_stats.select(
        *_PAIR_KEY, *count_cols, *result_cols, "og_only", "qc_only"
    )


def presence_verdicts(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return a verdict for each presence-only plankton pair by comparing its two taxon lists."""
    tables = read_tables(
        spark, data_dir, ["qc_biosamples", "qc_bioresults", "bioresults"]
    )
    qc_samples = tables["qc_biosamples"].filter(period.holds("qc_sample"))
    qc_counts = tables["qc_bioresults"].filter(period.spans("qc_sample"))
    return screen_presence_pairs(qc_samples, qc_counts, tables["bioresults"])
