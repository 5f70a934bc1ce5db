"""Incrementally update plankton verdicts as QC counts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from limnoqc.functions.dates import sample_quarter
from limnoqc.operators.joins import prefilter_unmatched
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.biology.merging import LINK_KEY, Biology
from limnoqc.plans.biology.screening import (
    SAMPLE_PAIR_KEY,
    SUM_COLUMNS,
    sum_pair_densities,
    with_index_and_verdict,
)
from limnoqc.sources.schemas import BIOLOGY_TABLES, NUMBER, SCHEMAS, TEXT, make_schema
from limnoqc.sources.tables import Tables, read_tables
from limnoqc.sources.versioned import VersionedTable
from limnoqc.streaming.job import StreamJob
from limnoqc.streaming.replay import replay
from limnoqc.workspace import materialize, new_scratch_path

_PAIR_SUMS_SCHEMA = make_schema(
    **dict.fromkeys(SAMPLE_PAIR_KEY, TEXT), **dict.fromkeys(SUM_COLUMNS, NUMBER)
)
_ORIGINAL_SAMPLE_KEY = ("loc_id", "sample_num")
_INITIAL_BATCH = "opening"


class PlanktonVerdictTracker(StreamJob):
    """Maintains each pair's Bray-Curtis index by merging every batch into three running sums.

    The QC samples and the original counts they reference are written once, partitioned by quarter,
    so each micro-batch reads only the partitions it needs.

    Args:
        tables: The static `qc_biosamples`, `bioresults`, `taxa` and `sample_type_codes` tables.
    """

    sources = ("qc_bioresults",)

    def __init__(
        self, spark: SparkSession, folder: str, tables: Tables, period: Period
    ) -> None:
        super().__init__(spark, folder)
        self._tables = tables
        self._period = period
        link_schema = SCHEMAS["qc_biosamples"]
        quarter = sample_quarter("qc_sample")
        self.links = VersionedTable(
            spark, f"{folder}/links", link_schema, LINK_KEY, quarter
        )
        quarter = sample_quarter("og_sample")
        self.sums = VersionedTable(
            spark, f"{folder}/pairs", _PAIR_SUMS_SCHEMA, SAMPLE_PAIR_KEY, quarter
        )
        result_schema = SCHEMAS["bioresults"]
        quarter = sample_quarter("sample_num")
        self.originals = VersionedTable(
            spark, f"{folder}/originals", result_schema, _ORIGINAL_SAMPLE_KEY, quarter
        )

    def _writers(self, streams: Tables) -> list[DataStreamWriter]:
        self.links.append(
            Biology(self._tables, self._period).qc_samples, _INITIAL_BATCH
        )
        if not self.originals.has_applied(_INITIAL_BATCH):
            keys_df = _select_original_keys(self.links.read())
            referenced_df = prefilter_unmatched(
                self._tables["bioresults"], keys_df, _ORIGINAL_SAMPLE_KEY
            )
            self.originals.append(referenced_df, _INITIAL_BATCH)
        return [self._for_each_batch(streams["qc_bioresults"], self._add)]

    def _add(self, batch_df: DataFrame, batch_name: str) -> None:
        links_df = self.links.read(self.links.partitions_of(batch_df))
        batch_links_df = links_df.join(
            batch_df.select("qc_sample").distinct(), "qc_sample", "left_semi"
        )
        originals_df = self.originals.read(
            self.originals.partitions_of(_select_original_keys(batch_links_df))
        )
        batch_tables = {
            "qc_bioresults": batch_df,
            "qc_biosamples": links_df,
            "bioresults": originals_df,
        }
        densities_df = Biology({**self._tables, **batch_tables}, self._period).densities
        sums_df = materialize(
            sum_pair_densities(densities_df).select(*_PAIR_SUMS_SCHEMA.names)
        )
        self.sums.merge(sums_df, _sum_by_pair, batch_name)

    def result(self) -> DataFrame:
        """Return the current sums, index and verdict for each pair."""
        return with_index_and_verdict(self.sums.read())


def _select_original_keys(links_df: DataFrame) -> DataFrame:
    return links_df.select("loc_id", "assoc_samp").toDF(*_ORIGINAL_SAMPLE_KEY)


def _sum_by_pair(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*SAMPLE_PAIR_KEY).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def stream_bray_curtis(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Stream the plankton QC counts and incrementally update each pair's index and verdict."""
    tables = read_tables(spark, data_dir, BIOLOGY_TABLES)
    job = PlanktonVerdictTracker(
        spark, new_scratch_path(spark, "plankton_verdicts"), tables, period
    )
    return replay(job, tables)
