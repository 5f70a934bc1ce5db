"""Streaming jobs for chemistry QC: scored replicate pairs and verdict counts per QC sample."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, LongType

from limnoqc.codes import TOTAL_NITROGEN
from limnoqc.functions.criteria import (
    is_replicate,
    worst_verdict_or_default,
    verdict_counts,
)
from limnoqc.functions.dates import sample_quarter
from limnoqc.functions.measures import relative_percent_difference
from limnoqc.operators.joins import left_join_by_sample, apply_bloom_filter, union_all
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.pairing import (
    FIELD_RENAMES,
    LINK_KEY,
    PAIR_KEY,
    QC_RENAMES,
    normalize_pair_values,
)
from limnoqc.plans.incremental.current_screening import CurrentScreening
from limnoqc.session import run_concurrently
from limnoqc.sources.keys import QC_SAMPLE_KEY
from limnoqc.sources.schemas import CHEMISTRY_TABLES, NUMBER, TEXT, make_schema
from limnoqc.sources.tables import Tables, read_tables
from limnoqc.sources.versioned import VersionedTable
from limnoqc.streaming.job import StreamJob
from limnoqc.streaming.replay import replay
from limnoqc.workspace import materialize, new_scratch_path

_LINK_SCHEMA = make_schema(**dict.fromkeys((*LINK_KEY, "assoc_samp"), TEXT))
_SAMPLE_SCHEMA = make_schema(loc_id=TEXT, assoc_samp=TEXT)
_REPLICATE_FIELDS = dict.fromkeys(
    ("loc_id", "qc_sample", "qc_type", "assoc_samp", "storet_num"), TEXT
)
_JOIN_SIDE_SCHEMA = make_schema(
    **_REPLICATE_FIELDS, is_qc=BooleanType(), value=NUMBER, units=TEXT, pquant=NUMBER
)
_PAIR_SCHEMA = make_schema(
    **_REPLICATE_FIELDS,
    qc_value=NUMBER,
    units_qc=TEXT,
    field_value=NUMBER,
    units_field=TEXT,
    rpd=NUMBER,
)
_VERDICT_COUNTS_SCHEMA = make_schema(
    loc_id=TEXT,
    qc_sample=TEXT,
    pass_count=LongType(),
    fail_count=LongType(),
    na_count=LongType(),
    nitrogen_verdict=TEXT,
)


class ReplicatePairJoiner(StreamJob):
    """Joins each replicate to its field result and appends the pair once both have arrived.

    Either side can be delayed indefinitely, so both are buffered in a table on shared storage
    instead of stream-stream join state. Field results with no linked replicate are dropped.

    The links are written on the first run, partitioned by the quarter of the QC sample and by that
    of the original sample, so each micro-batch reads only the partitions it needs. Larger batches
    use more join tasks rather than larger ones, and those tasks write the joined rows directly.
    """

    sources = ("qc_results", "field_results")

    def __init__(self, spark: SparkSession, folder: str, qc_samples: DataFrame) -> None:
        super().__init__(spark, folder)
        links_df = qc_samples.filter(is_replicate()).select(*LINK_KEY, "assoc_samp")
        self._links = links_df.dropna().distinct()
        quarter = sample_quarter("assoc_samp")
        self.ledger = VersionedTable(
            spark, f"{folder}/sides", _JOIN_SIDE_SCHEMA, PAIR_KEY, quarter
        )
        self.pairs = VersionedTable(
            spark, f"{folder}/pairs", _PAIR_SCHEMA, PAIR_KEY, quarter
        )
        key_and_partition = LINK_KEY, sample_quarter("qc_sample")
        self.links = VersionedTable(
            spark, f"{folder}/links", _LINK_SCHEMA, *key_and_partition
        )
        self.checked = VersionedTable(
            spark, f"{folder}/checked", _SAMPLE_SCHEMA, _SAMPLE_SCHEMA.names, quarter
        )

    def _writers(self, streams: Tables) -> list[DataStreamWriter]:
        samples_df = self._links.select(*_SAMPLE_SCHEMA.names).distinct()
        self.links.append(self._links, "opening")
        self.checked.append(samples_df, "opening")
        replicates_df = streams["qc_results"].filter(is_replicate())
        originals_df = streams["field_results"].withColumnRenamed(
            "sample_num", "assoc_samp"
        )
        combined_df = replicates_df.withColumn("is_qc", F.lit(True)).unionByName(
            originals_df.withColumn("is_qc", F.lit(False)), allowMissingColumns=True
        )
        joinable_df = combined_df.filter(F.isnotnull("storet_num")).select(
            *_JOIN_SIDE_SCHEMA.names
        )
        return [self._for_each_batch(joinable_df, self._pair_up)]

    def _linked(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's linked replicates and field results, with their original sample ID."""
        replicates_df = batch_df.filter("is_qc").drop("assoc_samp")
        originals_df = batch_df.filter("NOT is_qc")

        def link_replicates() -> DataFrame:
            links_df = self.links.read(self.links.partitions_of(replicates_df))
            return _matched(replicates_df, links_df, LINK_KEY)

        def filter_originals() -> DataFrame:
            samples_df = self.checked.read(self.checked.partitions_of(originals_df))
            join_keys = _SAMPLE_SCHEMA.names
            return _matched(
                apply_bloom_filter(originals_df, samples_df, join_keys),
                samples_df,
                join_keys,
            )

        return union_all(
            run_concurrently(self.spark, [link_replicates, filter_originals])
        )

    def _pair_up(self, batch_df: DataFrame, batch_name: str) -> None:
        self.ledger.append(self._linked(batch_df), batch_name, in_place=True)
        new_df = self.ledger.rows_written_by(batch_name)
        prior_df = self.ledger.read(
            self.ledger.partitions_changed_by(batch_name), before=batch_name
        )
        samples_df = new_df.select(*_SAMPLE_SCHEMA.names).distinct()
        prior_df = materialize(
            apply_bloom_filter(prior_df, samples_df, _SAMPLE_SCHEMA.names)
        )
        jobs = partial(_join_sides, new_df, prior_df.union(new_df)), partial(
            _join_sides, prior_df, new_df
        )
        pairs_df = union_all(run_concurrently(self.spark, jobs))
        rpd = relative_percent_difference("qc_value", "field_value")
        self.pairs.append(
            normalize_pair_values(pairs_df).withColumn("rpd", rpd),
            batch_name,
            in_place=True,
        )

    def result(self) -> DataFrame:
        """Return all pairs matched so far."""
        return self.pairs.read()


def _matched(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join `left_df` to `right_df`, whose join keys must be non-null."""
    right_df = right_df.withColumn("is_matched", F.lit(True))
    return (
        left_join_by_sample(left_df, right_df, join_keys)
        .filter("is_matched")
        .drop("is_matched")
    )


def _join_sides(qc_sides: DataFrame, field_sides: DataFrame) -> DataFrame:
    replicates_df = qc_sides.filter("is_qc").withColumnsRenamed(QC_RENAMES)
    originals_df = field_sides.filter(~F.col("is_qc")).select(
        *PAIR_KEY, "value", "units", "pquant"
    )
    return _matched(
        replicates_df, originals_df.withColumnsRenamed(FIELD_RENAMES), PAIR_KEY
    )


def count_sample_verdicts(screened_df: DataFrame) -> DataFrame:
    """Return the verdict counts and the total nitrogen verdict for each QC sample."""
    nitrogen_verdict = worst_verdict_or_default(
        F.col("parameter") == TOTAL_NITROGEN
    ).alias("nitrogen_verdict")
    return screened_df.groupBy(*QC_SAMPLE_KEY).agg(*verdict_counts(), nitrogen_verdict)


class SampleVerdictTracker(StreamJob):
    """Maintains verdict counts per QC sample, upserting them when a later result changes a verdict.

    Args:
        tables: The static `qc_samples`, `field_results` and `analytes` tables.
    """

    sources = ("qc_results",)

    def __init__(
        self, spark: SparkSession, folder: str, tables: Tables, period: Period
    ) -> None:
        super().__init__(spark, folder)
        self._field_results = tables["field_results"]
        lookups = tables["qc_samples"], tables["analytes"]
        self.screening = CurrentScreening(folder, *lookups, period, with_readings=False)
        quarter = sample_quarter("qc_sample")
        self.tallies = VersionedTable(
            spark, f"{folder}/tallies", _VERDICT_COUNTS_SCHEMA, QC_SAMPLE_KEY, quarter
        )

    @property
    def tables(self) -> list[VersionedTable]:
        return [*self.screening.tables, self.tallies]

    def _writers(self, streams: Tables) -> list[DataStreamWriter]:
        self.screening.start_from(self._field_results)
        return [self._for_each_batch(streams["qc_results"], self._update)]

    def _update(self, batch_df: DataFrame, batch_name: str) -> None:
        self.screening.apply(batch_name, batch_df)
        screened_table = self.screening.screened
        counts_df = count_sample_verdicts(screened_table.rows_written_by(batch_name))
        self.tallies.append(
            counts_df, batch_name, replacing=screened_table.keys_retired_by(batch_name)
        )

    def result(self) -> DataFrame:
        """Return the current verdict counts for each QC sample."""
        return self.tallies.read()


def stream_replicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join and score replicates and field results from two streams, regardless of arrival order."""
    tables = read_tables(spark, data_dir, ["qc_results", "field_results", "qc_samples"])
    job = ReplicatePairJoiner(
        spark, new_scratch_path(spark, "replicate_pairs"), tables["qc_samples"]
    )
    return replay(job, tables)


def stream_sample_verdicts(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Stream the QC results and update each QC sample's verdict counts and nitrogen verdict."""
    tables = read_tables(spark, data_dir, CHEMISTRY_TABLES)
    job = SampleVerdictTracker(
        spark, new_scratch_path(spark, "sample_verdicts"), tables, period
    )
    return replay(job, tables)
