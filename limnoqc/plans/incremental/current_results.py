"""Upsert field results into a table of current values, where corrections overwrite old values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from limnoqc.functions.dates import sample_quarter, utc_date
from limnoqc.operators.stations import keys_with_shard
from limnoqc.plans.chemistry.field_results import RESULT_KEY
from limnoqc.plans.incremental.deliveries import DeliveryLog
from limnoqc.sources.datasets import read_dataset, write_dataset
from limnoqc.sources.files import HadoopFolder
from limnoqc.sources.schemas import SCHEMAS
from limnoqc.sources.tables import read_table
from limnoqc.sources.versioned import VersionedTable
from limnoqc.workspace import materialize, new_scratch_path

YEARLY_CUTOFFS = (date(2024, 1, 1), date(2025, 1, 1), date(2026, 1, 1))

# The entry with the latest `loaded_at` is current; the other columns break ties, highest first.
_PRECEDENCE_COLUMNS = (
    "loaded_at",
    "lab_snum",
    "text_value",
    "lab_id",
    "units",
    "value",
    "pquant",
)
_STORED_SCHEMA = StructType(
    [*SCHEMAS["field_results"], StructField("first_loaded_at", TimestampType())]
)


class CurrentResults:
    """A table with one row per station, sample and analyte, partitioned by sample quarter.

    Merges take a maximum and a minimum per key, so they are idempotent and independent of
    delivery order.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._quarantine = HadoopFolder(spark, f"{base_dir}/quarantine")
        self.table = VersionedTable(
            spark,
            f"{base_dir}/current",
            _STORED_SCHEMA,
            RESULT_KEY,
            sample_quarter("sample_num"),
        )

    def merge(
        self, delivery: DataFrame, delivery_name: str, may_overlap: bool = False
    ) -> None:
        """Upsert a delivery's results and quarantine rows with a null in any key column.

        Only keys in the delivery are written, and only their quarter partitions are read.

        Args:
            may_overlap: Whether the delivery may include previously delivered rows. If so, rows
                already in quarantine are not quarantined again.
        """
        if self.table.has_applied(delivery_name):
            return
        has_key = F.isnotnull(F.concat(*RESULT_KEY))
        rejected = delivery.filter(~has_key)
        if may_overlap and self._quarantine.names():
            quarantined = read_dataset(
                delivery.sparkSession, self._quarantine.path, delivery.schema
            )
            rejected = materialize(rejected.exceptAll(quarantined))
        write_dataset(rejected, f"{self._quarantine.path}/delivery={delivery_name}")
        accepted = delivery.filter(has_key).withColumn(
            "first_loaded_at", F.col("loaded_at")
        )
        self.table.merge(accepted, _latest_per_key, delivery_name)
        self.table.compact_fragmented()

    def read(self) -> DataFrame:
        """Return the current results with their first and last load dates in UTC."""
        dates = {
            "first_loaded": utc_date("first_loaded_at"),
            "last_loaded": utc_date("loaded_at"),
        }
        return self.table.read().withColumns(dates).drop("first_loaded_at", "loaded_at")


def _latest_per_key(entries: DataFrame) -> DataFrame:
    key = keys_with_shard(entries, RESULT_KEY)
    return (
        entries.groupBy(*key)
        .agg(
            F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("latest"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .select(*key, "latest.*", "first_loaded_at")
    )


def results_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = YEARLY_CUTOFFS,
) -> DataFrame:
    """Upsert the field results into a table of current values, one delivery at a time.

    The first run backfills history. Later runs on the same directory merge only new data.
    """
    field_results = read_table(spark, data_dir, "field_results")
    base_dir = output_dir or new_scratch_path(spark, "current_results")
    current = CurrentResults(spark, base_dir)
    for delivery in DeliveryLog(spark, base_dir).due([field_results], cutoffs):
        current.merge(
            field_results.filter(delivery.holds), delivery.name, delivery.overlaps
        )
    return current.read()
