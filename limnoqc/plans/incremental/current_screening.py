"""Incrementally maintain chemistry verdicts that match a full screening as late results arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from limnoqc.functions.criteria import (
    DEFAULT_SCREENING_RULES,
    VERDICT_COLUMN,
    ScreeningRules,
)
from limnoqc.functions.dates import sample_quarter
from limnoqc.operators.joins import (
    null_safe_join,
    apply_bloom_filter,
    union_all,
    prefilter_unmatched,
)
from limnoqc.operators.skew import NO_HOT_GROUPS, find_hot_join_keys
from limnoqc.operators.stations import SHARD_COL, StationSharding
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.pairing import (
    FIELD_RENAMES,
    PAIR_COLUMNS,
    PAIR_KEY,
    QC_RENAMES,
    Pairing,
    link_samples,
)
from limnoqc.plans.chemistry.screening import (
    SCREENED_COLUMNS,
    apply_criteria,
    apply_nitrogen_rule,
)
from limnoqc.plans.incremental.deliveries import Delivery, DeliveryLog
from limnoqc.plans.incremental.revisions import Revision, snapshot_lookups
from limnoqc.session import run_concurrently
from limnoqc.sources.keys import QC_SAMPLE_KEY
from limnoqc.sources.schemas import CHEMISTRY_TABLES, NUMBER, SCHEMAS, TEXT, make_schema
from limnoqc.sources.tables import read_tables
from limnoqc.sources.versioned import VersionedTable
from limnoqc.workspace import materialize, new_scratch_path

QUARTERLY_CUTOFFS = (date(2026, 1, 1), date(2026, 4, 1))

# A row's verdict before the nitrogen rule, stored so that the rule can be reapplied.
_OWN_VERDICT = "own_verdict"
_INITIAL_LOAD = "opening"


def _get_column_types(table_name: str, renames: dict[str, str]) -> dict[str, DataType]:
    return {
        renames.get(field.name, field.name): field.dataType
        for field in SCHEMAS[table_name]
    }


_LINKED_TYPES = _get_column_types("qc_results", QC_RENAMES) | _get_column_types(
    "qc_samples", {}
)
_FIELD_TYPES = _get_column_types("field_results", FIELD_RENAMES)
_PAIR_TYPES = _LINKED_TYPES | _FIELD_TYPES | {"rpd": NUMBER}
_LINKED_SCHEMA = make_schema(**_LINKED_TYPES)
_FIELD_SCHEMA = make_schema(**_FIELD_TYPES)
_SCREENED_SCHEMA = make_schema(
    **{name: _PAIR_TYPES.get(name, TEXT) for name in (*SCREENED_COLUMNS, _OWN_VERDICT)}
)

# Columns copied from a pair's two results that later deliveries don't need to update a verdict.
_READING_COLUMNS = set(PAIR_COLUMNS) - {*PAIR_KEY, *QC_SAMPLE_KEY, "parameter"}
_VERDICT_SCHEMA = StructType(
    [field for field in _SCREENED_SCHEMA if field.name not in _READING_COLUMNS]
)


class CurrentScreening:
    """A period's screened chemistry, stored in a folder alongside the results ingested so far.

    A new result affects only the pairs with the same station, field sample and analyte, and
    through them the nitrogen verdict of their QC samples. Each delivery rescreens and writes only
    those rows, and reads only their quarterly partitions.

    Args:
        with_readings: Whether to store the values, texts, units and labs of each pair's two
            results. If false, only the keys, parameter, RPD and verdicts are stored, at a fraction
            of the size. Readings can't be recovered from a folder written without them.

    Attributes:
        links: The QC samples, if `start_from` has stored them.
        linked: The QC results ingested so far, each linked to the field sample it checks.
        field: The field results ingested so far.
        screened: The screening verdicts.
    """

    def __init__(
        self,
        folder: str,
        qc_samples: DataFrame,
        analytes: DataFrame,
        period: Period,
        rules: ScreeningRules = DEFAULT_SCREENING_RULES,
        with_readings: bool = True,
    ) -> None:
        self._spark = spark = qc_samples.sparkSession
        self._qc_samples = qc_samples.filter(period.spans("qc_sample"))
        self._analytes = analytes
        self._period = period
        self._rules = rules
        self._pair = _SCREENED_SCHEMA if with_readings else _VERDICT_SCHEMA
        quarter = sample_quarter("assoc_samp")
        self.linked = VersionedTable(
            spark, f"{folder}/qc_results", _LINKED_SCHEMA, PAIR_KEY, quarter
        )
        self.field = VersionedTable(
            spark, f"{folder}/field_results", _FIELD_SCHEMA, PAIR_KEY, quarter
        )
        by_qc_sample = QC_SAMPLE_KEY, sample_quarter("qc_sample")
        self.screened = VersionedTable(
            spark, f"{folder}/screened", self._pair, *by_qc_sample
        )
        self.links = VersionedTable(
            spark, f"{folder}/links", SCHEMAS["qc_samples"], *by_qc_sample
        )
        self.tables = (self.links, self.linked, self.field, self.screened)

    def read(self) -> DataFrame:
        """Return the screened rows for all results ingested so far."""
        return self.screened.read().drop(_OWN_VERDICT)

    def start_from(self, field_results: DataFrame) -> None:
        """Run the initial load of already complete field results and QC samples.

        Call before any delivery. The inputs are scanned once; deliveries then read only the
        quarterly partitions they need.
        """
        self.links.append(self._qc_samples, _INITIAL_LOAD)
        if not self.field.has_applied(_INITIAL_LOAD):
            field_df = self._as_partners(field_results)
            join_keys = ["loc_id", "assoc_samp"]
            self.field.append(
                prefilter_unmatched(field_df, self._qc_samples, join_keys),
                _INITIAL_LOAD,
            )

    def apply(
        self, name: str, qc_results: DataFrame, field_results: DataFrame | None = None
    ) -> None:
        """Ingest a delivery and replace the verdicts it affects.

        Verdicts are committed last, so retrying an interrupted call completes the remaining work.
        """
        if not self.screened.has_applied(name):
            self._take_in(name, self._entries(qc_results, field_results))

    def catch_up(
        self, delivery: Delivery, qc_results: DataFrame, field_results: DataFrame
    ) -> None:
        """Ingest a delivery's rows from the full source tables, skipping rows already stored."""
        delivery_dfs = (df.filter(delivery.holds) for df in (qc_results, field_results))
        rows_by_table = self._entries(*delivery_dfs)
        if delivery.overlaps:
            for table, renames in (
                (self.linked, QC_RENAMES),
                (self.field, FIELD_RENAMES),
            ):
                stored = table.read().withColumn(
                    "loaded_at", F.col(renames["loaded_at"])
                )
                stored = stored.filter(delivery.holds).select(
                    *rows_by_table[table].columns
                )
                rows_by_table[table] = rows_by_table[table].exceptAll(stored)
        self._take_in(delivery.name, rows_by_table)
        for table in self.tables:
            table.compact_fragmented()

    def revise(self, revision: Revision, qc_results: DataFrame) -> None:
        """Relink the QC samples whose links have changed, and rescreen the affected pairs.

        Args:
            qc_results: All the QC results delivered so far.
        """
        relinked = null_safe_join(
            qc_results, revision.samples, QC_SAMPLE_KEY, "left_semi"
        )
        relinked = materialize(self._entries(relinked, None)[self.linked])
        keys = materialize(
            revision.pair_keys.union(relinked.select(*PAIR_KEY)).distinct()
        )
        stored = self.linked.rows_with_keys_of(keys)
        unchanged = null_safe_join(stored, revision.samples, QC_SAMPLE_KEY, "left_anti")
        self.linked.append(
            unchanged.unionByName(relinked), revision.name, replacing=keys
        )
        field_df = self.field.read(self.field.partitions_of(keys))
        self._rescreen(
            self.linked.rows_with_keys_of(keys), field_df, keys, revision.name
        )

    def _entries(
        self, qc_results: DataFrame, field_results: DataFrame | None
    ) -> dict[VersionedTable, DataFrame]:
        in_period = qc_results.filter(self._period.holds("qc_sample"))
        rows_by_table = {
            self.linked: link_samples(
                in_period, self._links_for(in_period), by_sample=True
            )
        }
        if field_results is not None:
            rows_by_table[self.field] = self._as_partners(field_results)
        return rows_by_table

    def _links_for(self, qc_results: DataFrame) -> DataFrame:
        if self.links.has_applied(_INITIAL_LOAD):
            return self.links.read(self.links.partitions_of(qc_results))
        return self._qc_samples

    def _take_in(
        self, name: str, rows_by_table: dict[VersionedTable, DataFrame]
    ) -> None:
        append_jobs = [
            partial(table.append, df, name, in_place=table is self.linked)
            for table, df in rows_by_table.items()
        ]
        run_concurrently(self._spark, append_jobs)

        quarters = {
            quarter
            for table in rows_by_table
            for quarter in table.partitions_changed_by(name)
        }
        new_rows = {table: table.rows_written_by(name) for table in rows_by_table}
        keys = union_all(df.select(*PAIR_KEY) for df in new_rows.values())
        linked_df = self.linked.rows_with_keys_of(keys, before=name).union(
            new_rows[self.linked]
        )
        self._rescreen(linked_df, self.field.read(quarters), keys, name)

    def _as_partners(self, field_results: DataFrame) -> DataFrame:
        return field_results.filter(
            self._period.holds("sample_num")
        ).withColumnsRenamed(FIELD_RENAMES)

    def _rescreen(
        self, linked_df: DataFrame, field_df: DataFrame, keys: DataFrame, name: str
    ) -> None:
        """Replace the stored pairs for `keys`. `linked_df` must hold all their QC results."""

        def prefilter_field_results() -> DataFrame:
            return materialize(apply_bloom_filter(field_df, linked_df, PAIR_KEY))

        def read_stored_pairs() -> tuple[DataFrame, DataFrame]:
            stored = self.screened.rows_with_keys_of(linked_df)
            if not (row_count := stored.count()):
                return stored, stored
            stale_keys = apply_bloom_filter(
                keys, stored, PAIR_KEY, row_count
            ).distinct()
            return stored, materialize(
                null_safe_join(stored, stale_keys, PAIR_KEY, "left_anti")
            )

        jobs = [prefilter_field_results, read_stored_pairs]
        candidates, (stored_pairs, unchanged_pairs) = run_concurrently(
            self._spark, jobs
        )
        hot = or_(*find_hot_join_keys(linked_df, candidates, PAIR_KEY))

        def score(linked_df: DataFrame, candidates: DataFrame) -> DataFrame:
            merged = Pairing(linked_df, candidates, self._analytes, hot).merged
            scored = apply_criteria(merged, self._rules).withColumn(
                _OWN_VERDICT, F.col(VERDICT_COLUMN)
            )
            # Sorted by QC sample, the wide rows compress far better in the shuffle before the write.
            return scored.select(*self._pair.names).sortWithinPartitions(*QC_SAMPLE_KEY)

        scored = StationSharding.among(linked_df, candidates, hot_keys=hot).route(
            score, linked_df, candidates
        )
        sample_pairs = unchanged_pairs.withColumn(
            VERDICT_COLUMN, F.col(_OWN_VERDICT)
        ).unionByName(scored)
        sample_pairs = self.screened.at_their_writers(materialize(sample_pairs))
        hot_samples = NO_HOT_GROUPS if SHARD_COL in sample_pairs.columns else None
        rescreened = apply_nitrogen_rule(sample_pairs, hot_samples)
        self.screened.append(rescreened, name, replacing=stored_pairs)


def screened_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = ASSESSMENT_CYCLE,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = QUARTERLY_CUTOFFS,
) -> DataFrame:
    """Store an initial screening, refresh it with each later delivery, and return the final table.

    The first run backfills history. A rerun on the same folder ingests the results added since,
    and applies any changes to the QC samples or analytes.
    """
    tables = read_tables(spark, data_dir, CHEMISTRY_TABLES)
    folder = output_dir or new_scratch_path(spark, "current_screening")
    screening = CurrentScreening(
        folder, tables["qc_samples"], tables["analytes"], period
    )
    delivery_log = DeliveryLog(spark, folder)
    results = [tables["qc_results"], tables["field_results"]]
    revision = snapshot_lookups(
        f"{folder}/lookups", tables, screening.linked, screening.screened
    )
    for name in delivery_log.interrupted():
        # Screen the rows the interrupted delivery already stored. The rest remain pending.
        screening.apply(name, *(df.limit(0) for df in results))
    for delivery in delivery_log.due(results, cutoffs):
        screening.catch_up(delivery, *results)
    if revision:
        screening.revise(revision, tables["qc_results"])
    return screening.read()
