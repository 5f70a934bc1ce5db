"""Streaming jobs for blank contamination: deduplicated alerts and per-lab contamination rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType

from limnoqc.functions.criteria import is_blank, is_contaminated_blank
from limnoqc.functions.dates import sample_quarter, utc_date
from limnoqc.functions.text import trim_white_space
from limnoqc.operators.joins import null_safe_join
from limnoqc.sources.schemas import NUMBER, TEXT, make_schema
from limnoqc.sources.tables import Tables, read_tables
from limnoqc.sources.versioned import VersionedTable
from limnoqc.streaming.job import StreamJob
from limnoqc.streaming.replay import replay
from limnoqc.workspace import materialize, new_scratch_path

_FINDING_COLUMNS = ("loc_id", "qc_sample", "qc_type", "storet_num", "value", "pquant")
_ALERT_SCHEMA = make_schema(
    loc_id=TEXT,
    qc_sample=TEXT,
    qc_type=TEXT,
    storet_num=TEXT,
    value=NUMBER,
    pquant=NUMBER,
    parameter=TEXT,
)

_LAB_PERIOD_KEY = ("lab_id", "period_start")
_RATE_SCHEMA = make_schema(
    lab_id=TEXT, period_start=DateType(), blank_count=LongType(), fail_count=LongType()
)

# Windows are aligned to 1970-01-01 UTC, a Thursday; this offset makes them start on Monday.
_MONDAY_WINDOW_OFFSET = "4 days"


class BlankAlertWriter(StreamJob):
    """Appends one alert per contaminated blank result, ignoring duplicates.

    The alerts table serves as the deduplication state across batches. Within a batch, duplicates
    are combined before the shuffle, which streaming `dropDuplicates` would not do.
    """

    sources = ("qc_results",)

    def __init__(self, spark: SparkSession, folder: str, analytes: DataFrame) -> None:
        super().__init__(spark, folder)
        self._names = analytes.groupBy("storet_num").agg(
            F.min(trim_white_space("anl_short")).alias("parameter")
        )
        self.alerts = VersionedTable(
            spark,
            f"{folder}/alerts",
            _ALERT_SCHEMA,
            _FINDING_COLUMNS,
            sample_quarter("qc_sample"),
        )

    def _writers(self, streams: Tables) -> list[DataStreamWriter]:
        findings_df = (
            streams["qc_results"]
            .filter(is_contaminated_blank())
            .select(*_FINDING_COLUMNS)
        )
        return [self._for_each_batch(findings_df, self._raise_new)]

    def _raise_new(self, batch_df: DataFrame, batch_name: str) -> None:
        findings_df = materialize(batch_df.distinct())
        new_df = null_safe_join(
            findings_df,
            self.alerts.rows_with_keys_of(findings_df),
            _FINDING_COLUMNS,
            "left_anti",
        )
        self.alerts.append(new_df.join(self._names, "storet_num", "left"), batch_name)

    def result(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read()


class LabBlankRateTracker(StreamJob):
    """Tracks each lab's blank contamination rate in four-week sliding windows starting Mondays."""

    sources = ("qc_results",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        year = F.year("period_start")
        self.rates = VersionedTable(
            spark, f"{folder}/rates", _RATE_SCHEMA, _LAB_PERIOD_KEY, year
        )

    def _writers(self, streams: Tables) -> list[DataStreamWriter]:
        counts_df = (
            streams["qc_results"]
            .filter(is_blank() & F.isnotnull("pquant"))
            .groupBy(
                "lab_id",
                F.window("loaded_at", "28 days", "7 days", _MONDAY_WINDOW_OFFSET),
            )
            .agg(
                F.count("*").alias("blank_count"),
                F.count_if(is_contaminated_blank()).alias("fail_count"),
            )
            .withColumn("period_start", utc_date("window.start"))
            .drop("window")
        )
        return [self._for_each_batch(counts_df, self._update).outputMode("update")]

    def _update(self, updates_df: DataFrame, batch_name: str) -> None:
        # Force evaluation even for a replayed batch, or its state would not be committed.
        updates_df = materialize(updates_df)
        self.rates.append(updates_df, batch_name, replacing=updates_df)

    def result(self) -> DataFrame:
        """Return the blank count, failure count and failure ratio per lab and period."""
        ratio = F.col("fail_count") / F.col("blank_count")
        return self.rates.read().withColumn("fail_ratio", ratio)


def stream_blank_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the QC results and raise one alert for each contaminated blank result."""
    tables = read_tables(spark, data_dir, ["qc_results", "analytes"])
    return replay(
        BlankAlertWriter(
            spark, new_scratch_path(spark, "blank_alerts"), tables["analytes"]
        ),
        tables,
    )


def stream_lab_blank_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the QC results and track each lab's blank contamination rate in four-week windows."""
    job = LabBlankRateTracker(spark, new_scratch_path(spark, "lab_blank_rates"))
    return replay(job, read_tables(spark, data_dir, job.sources))
