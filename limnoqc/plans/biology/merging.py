"""Join plankton QC counts to the original sample's counts by taxon."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import PLANKTON_TYPES
from limnoqc.functions.dates import sample_date
from limnoqc.operators.buckets import (
    SLOT_COLUMN,
    bucketed_left_join,
    prefilter_by_sample,
)
from limnoqc.operators.joins import null_safe_join, salted_left_join, union_all
from limnoqc.operators.stations import SHARD_COL, StationSubset, keys_with_shard
from limnoqc.operators.tallies import RowCounter, unwatched
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.sources.hot_keys import HotKeys, hot_keys
from limnoqc.sources.keys import BIOLOGY
from limnoqc.sources.schemas import BIOLOGY_TABLES
from limnoqc.sources.tables import Tables, read_tables
from limnoqc.workspace import materialize

# Join keys from a QC count to its QC sample, and from there to the same taxon's original count.
LINK_KEY = ("loc_id", "qc_sample", "qc_type", "sample_type")
COUNT_KEY = ("loc_id", "og_sample", "taxacode")

# Output columns of the per-taxon comparison, in report order.
MERGED_COLUMNS = (
    "loc_id",
    "og_sample",
    "qc_sample",
    "sample_type",
    "type_name",
    "qc_type",
    "field_lab_id",
    "qc_lab_id",
    "sci_name",
    "common_name",
    "itis_tsn",
    "taxacode",
    "count_og",
    "density_og",
    "density_units_og",
    "biovolume_og",
    "bv_units_og",
    "count_qc",
    "density_qc",
    "density_units_qc",
    "biovolume_qc",
    "bv_units_qc",
    "analysis_method",
)

_MEASURES = ("count", "density", "biovolume")


def _is_plankton() -> Column:
    return F.col("sample_type").isin(*PLANKTON_TYPES)


def _rename_for_side(counts: DataFrame, side: str, **extra_renames: str) -> DataFrame:
    """Suffix the measure and unit columns with `side` (`og` or `qc`) and apply `extra_renames`."""
    renames = {
        name: f"{name}_{side}" for name in (*_MEASURES, "density_units", "bv_units")
    }
    return counts.withColumnsRenamed(
        {**renames, "anal_method": "analysis_method", **extra_renames}
    )


def _rename_as_originals(bioresults: DataFrame) -> DataFrame:
    counts = bioresults.filter(F.isnotnull("sample_num"))
    return _rename_for_side(counts, "og", sample_num="og_sample", lab_id="field_lab_id")


def _join_originals(linked: DataFrame, originals: DataFrame, hot: HotKeys) -> DataFrame:
    """Left join the original counts, salting only hot keys so the rest can use a bucketed join."""
    if not hot.matches:
        return bucketed_left_join(linked, originals, COUNT_KEY, hot.crowded)
    linked, hot_linked = hot.matches.split(linked, COUNT_KEY)
    originals, hot_originals = hot.matches.split(originals, COUNT_KEY)
    hot_inputs = materialize(hot_linked), materialize(hot_originals.drop(SLOT_COLUMN))
    bucket_joined = bucketed_left_join(linked, originals, COUNT_KEY, hot.crowded)
    return bucket_joined.unionByName(salted_left_join(*hot_inputs, COUNT_KEY))


def to_density_rows(merged: DataFrame) -> DataFrame:
    """Convert per-taxon rows to the `Biology.densities` format by setting `copies` to 1."""
    return merged.withColumn("copies", F.lit(1.0))


class Biology:
    """Plankton DataFrames for one period, each built lazily on first access.

    Args:
        row_counter: Observes the `period_qc_bioresults` and `bio_qc_results` rows feeding `merged`.
    """

    def __init__(
        self, tables: Tables, period: Period, row_counter: RowCounter = unwatched
    ) -> None:
        self.tables = tables
        self.period = period
        self._watch = row_counter

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, period: Period) -> Biology:
        """Create an instance from the source tables in `data_dir`."""
        return cls(read_tables(spark, data_dir, BIOLOGY_TABLES), period)

    @cached_property
    def qc_samples(self) -> DataFrame:
        """Plankton QC samples in the period."""
        return self.tables["qc_biosamples"].filter(
            self.period.holds("qc_sample") & _is_plankton()
        )

    @cached_property
    def qc_results(self) -> DataFrame:
        """Plankton QC counts whose sample ID appears in `qc_samples`."""
        return self._qc_counts(unwatched).withColumn(
            "sample_date", sample_date("qc_sample")
        )

    @cached_property
    def field_results(self) -> DataFrame:
        """Original counts whose sample ID is referenced by `qc_samples`, regardless of date."""
        originals = _rename_as_originals(self.tables["bioresults"])
        matched = null_safe_join(
            originals, self._ids("og_sample"), ["og_sample"], "left_semi"
        )
        return matched.withColumn("sample_date", sample_date("og_sample"))

    @cached_property
    def merged(self) -> DataFrame:
        """QC counts left joined to original counts by taxon, with null measures filled with 0.

        Taxa found only in the original sample are excluded.
        """
        hot = self._hot_keys
        originals = self._originals.drop("sample_type")
        originals = originals.withColumnRenamed("analysis_method", "method_og")
        if hot.has_even_links:
            df = union_all(
                self._compared_in(subset, originals) for subset in hot.stations.parts
            )
        else:
            counts = self._qc_counts(self._watch)
            linked = materialize(salted_left_join(counts, self._links, LINK_KEY))
            df = salted_left_join(linked, originals.drop(SLOT_COLUMN), COUNT_KEY)
        taxa = self.tables["taxa"].withColumnRenamed("com_name", "common_name")
        df = null_safe_join(df, taxa, ["taxacode"], "left")
        df = null_safe_join(
            df, self.tables["sample_type_codes"], ["sample_type"], "left"
        )
        return (
            df.withColumn("analysis_method", F.coalesce("analysis_method", "method_og"))
            .select(*MERGED_COLUMNS)
            .fillna(
                0,
                [f"{measure}_{side}" for measure in _MEASURES for side in ("og", "qc")],
            )
        )

    @cached_property
    def densities(self) -> DataFrame:
        """The keys and both density columns of `merged`, with each row weighted by `copies`.

        If a key is hot, either on one side or through join fan-out, duplicate rows are aggregated
        before each join. Duplicates then multiply the weights instead of the number of rows.
        """
        if self._hot_keys.has_even_links and not self._hot_keys.matches:
            return to_density_rows(self.merged)
        tables_by_join_key = {
            LINK_KEY: self._links,
            COUNT_KEY: self._originals.select(*COUNT_KEY, "density_og"),
            ("taxacode",): self.tables["taxa"].select("taxacode"),
            ("sample_type",): self.tables["sample_type_codes"].select("sample_type"),
        }
        grouped = self.qc_results.groupBy(*LINK_KEY, "taxacode", "density_qc")
        df = grouped.agg(F.count("*").cast("double").alias("copies"))
        for join_keys, right_df in tables_by_join_key.items():
            join_inputs = materialize(df), materialize(
                right_df.groupBy(*right_df.columns).count()
            )
            df = salted_left_join(*join_inputs, join_keys)
            weight = F.col("copies") * F.coalesce("count", F.lit(1))
            df = df.withColumn("copies", weight).drop("count")
        return df.fillna(0, ["density_og", "density_qc"])

    def _compared_in(self, subset: StationSubset, originals: DataFrame) -> DataFrame:
        counts = subset.of(self._qc_counts(self._watch, subset.holds))
        originals = subset.of(originals)
        linked = null_safe_join(
            counts, subset.of(self._links), keys_with_shard(counts, LINK_KEY), "left"
        )
        if subset.shares:
            return null_safe_join(
                linked, originals, keys_with_shard(linked, COUNT_KEY), "left"
            ).drop(SHARD_COL)
        return _join_originals(linked, originals, self._hot_keys)

    def _qc_counts(
        self, row_counter: RowCounter, predicate: Column | bool = True
    ) -> DataFrame:
        counts = self.tables["qc_bioresults"].filter(
            self.period.holds("qc_sample") & predicate
        )
        counts = row_counter(counts, period_qc_bioresults=1).filter(_is_plankton())
        matched = null_safe_join(
            counts, self._ids("qc_sample"), ["qc_sample"], "left_semi"
        )
        return _rename_for_side(
            row_counter(matched, bio_qc_results=1), "qc", lab_id="qc_lab_id"
        )

    @cached_property
    def _hot_keys(self) -> HotKeys:
        return hot_keys(self.tables, BIOLOGY, self.period)

    @cached_property
    def _links(self) -> DataFrame:
        return self.qc_samples.withColumnRenamed("assoc_samp", "og_sample")

    @cached_property
    def _originals(self) -> DataFrame:
        """Original counts, prefiltered to drop most rows that no QC sample references."""
        counts = _rename_as_originals(
            self._hot_keys.arranged(self.tables["bioresults"])
        )
        return prefilter_by_sample(
            counts, self._links, ["loc_id", "og_sample"], self._hot_keys.link_rows
        )

    def _ids(self, id_col: str) -> DataFrame:
        return self._links.select(id_col).distinct()


def bio_qc_results(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return the plankton QC counts for the period's QC samples."""
    tables = read_tables(spark, data_dir, ["qc_biosamples", "qc_bioresults"])
    return Biology(tables, period).qc_results


def bio_field_results(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return the original biological counts referenced by the period's plankton QC samples."""
    tables = read_tables(spark, data_dir, ["qc_biosamples", "bioresults"])
    return Biology(tables, period).field_results


def bio_merged(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return the per-taxon comparison of each plankton QC sample with its original."""
    return Biology.read(spark, data_dir, period).merged
