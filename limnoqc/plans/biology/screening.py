"""Screen plankton replicates by Bray-Curtis dissimilarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoqc.codes import BRAY_CURTIS_LIMIT, FAIL, PASS
from limnoqc.functions.measures import bray_curtis_index
from limnoqc.operators.joins import null_safe_join, prefilter_unmatched
from limnoqc.operators.medians import with_median_proxy
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.biology.merging import LINK_KEY, Biology
from limnoqc.plans.biology.profiles import build_density_profiles, shared_density
from limnoqc.sources.tables import read_tables
from limnoqc.workspace import materialize

# QC samples with the same original and type are pooled into one comparison.
SAMPLE_PAIR_KEY = ("loc_id", "og_sample", "qc_type", "sample_type")
SUM_COLUMNS = ("sum_a", "sum_b", "sum_c")


def sum_pair_densities(densities: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum `Biology.densities` per sample pair: original, QC, shared and absolute difference."""
    og, qc = F.col("density_og"), F.col("density_qc")
    density_exprs = {
        "sum_a": og,
        "sum_b": qc,
        "sum_c": F.least(og, qc),
        "density_gap": F.abs(og - qc),
    }
    return (
        densities.filter(F.isnotnull("loc_id") & F.isnotnull("og_sample"))
        .groupBy(*SAMPLE_PAIR_KEY, *extra_keys)
        .agg(
            *(
                F.sum(expr * F.col("copies")).alias(name)
                for name, expr in density_exprs.items()
            )
        )
    )


def with_index_and_verdict(
    sums: DataFrame, limit: float = BRAY_CURTIS_LIMIT
) -> DataFrame:
    """Add the Bray-Curtis index computed from `SUM_COLUMNS` and the verdict for `limit`."""
    bc_index = bray_curtis_index(*map(F.col, SUM_COLUMNS))
    verdict = F.when(bc_index > limit, FAIL).otherwise(PASS)
    return sums.withColumns(
        {
            "bray_curtis_index": bc_index,
            "bc_result": verdict,
            "is_fail": bc_index > limit,
        }
    )


def screen_pairs(densities: DataFrame, limit: float = BRAY_CURTIS_LIMIT) -> DataFrame:
    """Return the Bray-Curtis index and verdict for each original/QC sample pair."""
    return with_index_and_verdict(
        sum_pair_densities(densities).select(*SAMPLE_PAIR_KEY, *SUM_COLUMNS), limit
    )


def summarize_verdicts(pairs: DataFrame) -> DataFrame:
    """Return each verdict's count and percentage, with the overall mean and exact median index.

    `pairs` should already be materialized.
    """
    bc_indexes = pairs.select(
        "bray_curtis_index", "is_fail", F.lit("all").alias("scope")
    )
    totals = with_median_proxy(
        bc_indexes, ["scope"], "bray_curtis_index", "middle"
    ).agg(
        F.count_if(~F.col("is_fail")).alias(PASS),
        F.count_if("is_fail").alias(FAIL),
        F.count("*").alias("all_pairs"),
        F.avg("bray_curtis_index").alias("mean_index"),
        F.median("middle").alias("median_index"),
    )
    overall_cols = ["all_pairs", "mean_index", "median_index"]
    percentage = F.try_divide("pair_count", "all_pairs") * 100
    return (
        totals.unpivot(overall_cols, [PASS, FAIL], "bc_result", "pair_count")
        .filter(F.col("pair_count") > 0)
        .withColumn("percentage", percentage)
        .select("bc_result", "pair_count", "percentage", "mean_index", "median_index")
    )


def find_most_divergent_taxa(
    densities: DataFrame, top_n: int = 3, limit: float = BRAY_CURTIS_LIMIT
) -> DataFrame:
    """Return each failed pair's top taxa by density difference, with their index contributions.

    Densities are summed per taxon first, so each window partition has at most one row per taxon.
    """
    pair_window = Window.partitionBy(*SAMPLE_PAIR_KEY)
    rank_window = pair_window.orderBy(
        F.desc("density_gap"), F.asc_nulls_last("taxacode")
    )
    pair_sums = {name: F.sum(name).over(pair_window) for name in SUM_COLUMNS}
    ranked_taxa = sum_pair_densities(densities, "taxacode").withColumns(
        {**pair_sums, "place": F.row_number().over(rank_window)}
    )
    contribution = F.try_divide("density_gap", F.col("sum_a") + F.col("sum_b"))
    return (
        with_index_and_verdict(ranked_taxa, limit)
        .filter(
            F.col("is_fail") & (F.col("place") <= top_n) & (F.col("density_gap") > 0)
        )
        .withColumn("contribution", contribution)
        .select(*SAMPLE_PAIR_KEY, "place", "taxacode", "density_gap", "contribution")
    )


def compare_whole_samples(
    qc_samples: DataFrame,
    qc_bioresults: DataFrame,
    bioresults: DataFrame,
    limit: float = BRAY_CURTIS_LIMIT,
) -> DataFrame:
    """Compute Bray-Curtis for each QC sample and its original over the union of their taxa."""
    pairs = qc_samples.dropna().distinct().withColumnRenamed("assoc_samp", "og_sample")
    original_key = ["loc_id", "og_sample", "sample_type"]
    counts = bioresults.withColumnRenamed("sample_num", "og_sample")
    originals = build_density_profiles(
        prefilter_unmatched(counts, pairs, original_key), original_key
    )
    replicates = build_density_profiles(qc_bioresults, LINK_KEY)
    pairs = null_safe_join(
        pairs, originals.toDF(*original_key, "og", "sum_a"), original_key, "left"
    )
    pairs = null_safe_join(
        pairs, replicates.toDF(*LINK_KEY, "qc", "sum_b"), LINK_KEY, "left"
    )

    og = F.coalesce("og", F.array())
    qc = F.coalesce("qc", F.array())
    comparison_cols = {
        "sum_c": shared_density(og, qc),
        "og_only_taxa": F.size(F.array_except(og.taxacode, qc.taxacode)).cast("bigint"),
        "qc_only_taxa": F.size(F.array_except(qc.taxacode, og.taxacode)).cast("bigint"),
    }
    sums = pairs.dropna("all", subset=["og", "qc"]).fillna(0, ["sum_a", "sum_b"])
    return with_index_and_verdict(sums.withColumns(comparison_cols), limit).select(
        "loc_id",
        "og_sample",
        "qc_sample",
        "qc_type",
        "sample_type",
        *SUM_COLUMNS,
        "bray_curtis_index",
        "bc_result",
        "og_only_taxa",
        "qc_only_taxa",
    )


def bray_curtis(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return the dissimilarity and verdict for each original/QC plankton sample pair."""
    return screen_pairs(Biology.read(spark, data_dir, period).densities)


def bio_summary(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return pass and fail rates for the plankton pairs, with their mean and median index."""
    pairs = bray_curtis(spark, data_dir, period)
    return summarize_verdicts(materialize(pairs.select("bray_curtis_index", "is_fail")))


def taxa_to_recount(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return the three taxa that contribute most to each failed plankton comparison."""
    return find_most_divergent_taxa(Biology.read(spark, data_dir, period).densities)


def bray_curtis_all_taxa(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Compute the standard Bray-Curtis index, including taxa found only in the original."""
    tables = read_tables(
        spark, data_dir, ["qc_biosamples", "qc_bioresults", "bioresults"]
    )
    qc_counts = tables["qc_bioresults"].filter(period.holds("qc_sample"))
    qc_samples = Biology(tables, period).qc_samples
    return compare_whole_samples(qc_samples, qc_counts, tables["bioresults"])
