"""Track sampling days that still lack a valid calibration in the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType

from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.calibration import tracking
from limnoqc.plans.calibration.logs import extract_calibration_dates
from limnoqc.sources.schemas import TEXT, make_schema
from limnoqc.sources.tables import Tables, read_tables
from limnoqc.sources.versioned import VersionedTable
from limnoqc.streaming.job import StreamJob
from limnoqc.streaming.replay import replay
from limnoqc.workspace import new_scratch_path

_INITIAL_BATCH = "opening"
_ENTRY_SCHEMA = make_schema(
    sample_date=DateType(),
    instrument=TEXT,
    status=TEXT,
    last_cal_date=DateType(),
    reading_count=LongType(),
    location_count=LongType(),
)


class CalibrationMonitor(StreamJob):
    """Starts with all instrument-days unresolved and removes each once it has a valid calibration.

    Each entry stores its latest known calibration date, so log rows need not be retained. The
    table has at most seven rows per day and is fully overwritten by each micro-batch.
    """

    sources = ("cal_log_rows",)

    def __init__(
        self, spark: SparkSession, folder: str, field_results: DataFrame, period: Period
    ) -> None:
        super().__init__(spark, folder)
        self._field_results = field_results
        self._period = period
        self.open_days = VersionedTable(
            spark,
            f"{folder}/open",
            _ENTRY_SCHEMA,
            tracking.INSTRUMENT_DAY_KEY,
            F.year("sample_date"),
        )

    def _writers(self, streams: Tables) -> list[DataStreamWriter]:
        if not self.open_days.has_applied(_INITIAL_BATCH):
            self.open_days.append(self._collected_days(), _INITIAL_BATCH)
        return [
            self._for_each_batch(
                extract_calibration_dates(streams["cal_log_rows"]), self._clear
            )
        ]

    def _collected_days(self) -> DataFrame:
        readings_df = tracking.get_probe_readings(self._field_results, self._period)
        return readings_df.groupBy(*tracking.INSTRUMENT_DAY_KEY).agg(
            F.lit(tracking.MISSING).alias("status"),
            F.lit(None).cast("date").alias("last_cal_date"),
            F.count("*").alias("reading_count"),
            F.count_distinct("loc_id").alias("location_count"),
        )

    def _clear(self, calibrations_df: DataFrame, batch_name: str) -> None:
        entries_df = self.open_days.read().withColumnRenamed(
            "last_cal_date", "known_date"
        )
        unresolved_df = (
            tracking.with_calibrations(entries_df, calibrations_df)
            .withColumn("last_cal_date", F.greatest("last_cal_date", "known_date"))
            .withColumn("status", tracking.calibration_status_expr())
            .filter(F.col("status") != tracking.VALID)
        )
        self.open_days.overwrite(unresolved_df, batch_name)

    def result(self) -> DataFrame:
        """Return the instrument-days that still lack a valid calibration."""
        return self.open_days.read()


def stream_calibration_watch(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Stream the calibration logs and return the sampling days without a valid calibration."""
    tables = read_tables(spark, data_dir, ["field_results", "cal_log_rows"])
    folder = new_scratch_path(spark, "calibration_watch")
    return replay(
        CalibrationMonitor(spark, folder, tables["field_results"], period), tables
    )
