"""Build a period's quality-control report from the source tables and publish it to a folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.criteria import DEFAULT_SCREENING_RULES, ScreeningRules
from limnoqc.instruments import INSTRUMENTS
from limnoqc.operators.joins import union_all
from limnoqc.operators.tallies import ObservedMetrics
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.biology.merging import Biology, to_density_rows
from limnoqc.plans.biology.screening import screen_pairs, summarize_verdicts
from limnoqc.plans.calibration import logs, tracking
from limnoqc.plans.chemistry.screening import Chemistry
from limnoqc.plans.chemistry.sheets import (
    route_to_sheets,
    filter_sediment_rows,
    filter_water_rows,
)
from limnoqc.plans.report.completeness import compare_collected_to_plan
from limnoqc.plans.report.deviations import find_deviations
from limnoqc.plans.report.notes import format_criteria_notes
from limnoqc.plans.report.preparation import build_prepared_tables
from limnoqc.plans.report.row_counts import ReportPipelines
from limnoqc.plans.report.statistics import SheetSummary, get_sheet_summaries
from limnoqc.session import run_concurrently
from limnoqc.sources.datasets import write_dataset
from limnoqc.sources.issues import VersionedFolder, publish
from limnoqc.sources.schemas import REPORT_TABLES
from limnoqc.sources.tables import Tables, read_tables
from limnoqc.workspace import materialize, new_scratch_path

# Optional tables, used by a close-out report if the programme maintains them.
PLANNING_TABLES = ("sampling_plan", "sample_crews")
CLOSEOUT_TABLES = (*REPORT_TABLES, *PLANNING_TABLES)


class ReportAnalysis:
    """All tables underlying a period's report, keyed by name. Query plans are built lazily."""

    def __init__(
        self,
        tables: Tables,
        period: Period,
        rules: ScreeningRules = DEFAULT_SCREENING_RULES,
    ) -> None:
        self.tables = tables
        self.period = period
        self.chemistry = Chemistry(tables, period, rules)
        self.biology = Biology(tables, period)

    @cached_property
    def prepared(self) -> dict[str, DataFrame]:
        """The twelve input tables for screening."""
        return build_prepared_tables(
            self.chemistry, self.biology, self.tables["locations"]
        )

    @cached_property
    def screened(self) -> dict[str, DataFrame]:
        """Chemistry and biology results with their screening verdicts."""
        screened = self.chemistry.screened
        return {
            "chem_screened": screened,
            "chem_water": filter_water_rows(screened),
            "chem_sediment": filter_sediment_rows(screened),
            "chem_qc_sheets": route_to_sheets(screened),
            "bray_curtis": screen_pairs(self.biology.densities),
        }

    @cached_property
    def calibration(self) -> dict[str, DataFrame]:
        """Calibration dates and standards, sampling days, tracking sheets and instrument status."""
        analytes = self.tables["analytes"]
        log_rows = self.tables["cal_log_rows"]
        hot_results = self.chemistry.hot_results
        readings = tracking.get_probe_readings(
            self.tables["field_results"], self.period, hot_results
        )
        dates = logs.extract_calibration_dates(log_rows)
        return {
            "cal_dates": dates,
            "cal_standards": logs.extract_standards_cells(log_rows),
            "trip_days": tracking.summarize_sampling_days(readings, analytes),
            "calibration_status": tracking.build_instrument_status(readings, dates),
            **tracking.split_off_lake_profiles(
                tracking.build_tracking_sheet(readings, analytes, dates)
            ),
        }

    @cached_property
    def calibration_logs(self) -> dict[str, DataFrame]:
        """Calibration logs parsed into typed columns, keyed by instrument name."""
        log_rows = self.tables["cal_log_rows"]
        return {
            instrument.name: logs.parse_instrument_log(log_rows, instrument)
            for instrument in INSTRUMENTS
        }


@dataclass(frozen=True)
class Report:
    """A published report: its root folder, version path (`issue`), stored datasets and analysis."""

    folder: str
    issue: str
    datasets: dict[str, DataFrame]
    analysis: ReportAnalysis

    def contents(self) -> DataFrame:
        """Return row and failure counts for each stored dataset, per sheet where applicable."""
        return union_all(
            _summarize_dataset(name, df) for name, df in self.datasets.items()
        )


def _summarize_dataset(name: str, df: DataFrame) -> DataFrame:
    fail_count = (
        F.count_if("is_fail") if "is_fail" in df.columns else F.lit(None).cast("bigint")
    )
    count_aggs = [F.count("*").alias("row_count"), fail_count.alias("fail_count")]
    if "sheet" in df.columns:
        counts = df.groupBy("sheet").agg(*count_aggs)
    else:
        counts = df.agg(F.lit(None).cast("string").alias("sheet"), *count_aggs)
    return counts.select(F.lit(name).alias("dataset"), "*")


class ReportDraft:
    """An in-progress report version, invisible to readers until `finish` publishes it.

    Sections are independent of each other and compute their summaries from the data they wrote.
    See `write_report` for the arguments.
    """

    def __init__(
        self,
        tables: Tables,
        output_dir: str,
        period: Period,
        rules: ScreeningRules = DEFAULT_SCREENING_RULES,
        file_format: str = "parquet",
        brief: bool = False,
        closeout: bool = False,
    ) -> None:
        self._spark = tables["field_results"].sparkSession
        self._tables = tables
        self._period = period
        self._file_format = file_format
        self._is_brief = brief
        self._is_closeout = closeout
        self._issues = VersionedFolder(
            self._spark, f"{output_dir}/{period.report_name}"
        )
        self._issue = self._issues.begin()
        self._due = [self.stations, self.chemistry, self.calibration, self.biology]
        self._stored: dict[str, DataFrame] = {}
        self._analysis = ReportAnalysis(tables, period, rules)
        self.flows = ReportPipelines(
            tables, period, rules, None if brief else ObservedMetrics()
        )

    def write(self, *sections: Callable[[], Tables]) -> None:
        """Write the given sections concurrently."""
        for datasets in run_concurrently(self._spark, sections):
            self._stored.update(datasets)
        self._due = [section for section in self._due if section not in sections]

    def finish(self) -> Report:
        """Write the remaining sections and publish this version."""
        if self._is_brief:
            self.write(*self._due)
        else:
            write_remaining = partial(self.write, *self._due)
            run_concurrently(
                self._spark, [write_remaining, lambda: self.flows.unseen_counts]
            )
            self._stored |= self._write(
                "stage_row_counts", self.flows.row_counts().coalesce(1)
            )
        if self._is_closeout:
            sections = zip(PLANNING_TABLES, (self._plan, self._deviations))
            self.write(
                *(section for table, section in sections if table in self._tables)
            )
        notes = format_criteria_notes(self._period, self._analysis.chemistry.rules)
        self._issue.write_text("CRITERIA.txt", notes)
        publish(self._issue, self._stored, self._file_format)
        return Report(self._issues.path, self._issue.path, self._stored, self._analysis)

    def stations(self) -> Tables:
        """Write the sampled stations."""
        return self._write("locations_sampled", self.flows.stations())

    def chemistry(self) -> Tables:
        """Write the chemistry sheets and their summary statistics."""
        sheets = self.flows.sheets(self._screened)
        written = self._write("chem_qc_sheets", sheets, split_by=["sheet"])

        def write_summary(name: str, summary: SheetSummary) -> Tables:
            summary_df = summary.of(written["chem_qc_sheets"])
            return self._write(
                name, summary_df, split_by=["sheet"], order_by=summary.order
            )

        jobs = [partial(write_summary, *item) for item in get_sheet_summaries().items()]
        return reduce(or_, run_concurrently(self._spark, jobs), written)

    def calibration(self) -> Tables:
        """Write the calibration tracking sheet and, unless `brief` is set, instrument status."""
        readings = tracking.get_probe_readings(
            self._tables["field_results"], self._period
        )
        readings = readings.select(
            *tracking.INSTRUMENT_DAY_KEY, "storet_num"
        ).distinct()
        dates = self.flows.calibrations().select("instrument", "cal_date").distinct()
        # Materialize both: their size is bounded by the number of days, and each is reused below.
        jobs = [partial(materialize, df) for df in (readings, dates)]
        readings, dates = (df.coalesce(1) for df in run_concurrently(self._spark, jobs))
        tracking_sheet = tracking.build_tracking_sheet(
            readings, self._tables["analytes"], dates
        )
        outputs = {
            "calibration_sheet": tracking.split_off_lake_profiles(tracking_sheet)[
                "calibration_sheet"
            ]
        }
        if not self._is_brief:
            outputs["calibration_status"] = tracking.build_instrument_status(
                readings, dates
            )
        jobs = [
            partial(self._write, *item, order_by=["sample_date"])
            for item in outputs.items()
        ]
        return reduce(or_, run_concurrently(self._spark, jobs))

    def biology(self) -> Tables:
        """Write the plankton comparison per taxon, per sample pair and overall."""
        written = self._write("bio_merged", self.flows.plankton())
        written |= self._write(
            "bray_curtis", screen_pairs(to_density_rows(written["bio_merged"]))
        )
        return written | self._write(
            "bio_summary", summarize_verdicts(written["bray_curtis"])
        )

    def _plan(self) -> Tables:
        comparison = compare_collected_to_plan(self._tables, self._period)
        return self._write("samples_collected_vs_projected", comparison)

    def _deviations(self) -> Tables:
        deviations = find_deviations(
            self.flows.chemistry, self._screened, self._stored["bray_curtis"]
        )
        return self._write("sop_deviations", deviations)

    @cached_property
    def _screened(self) -> DataFrame:
        screened = self.flows.chemistry.screened
        return materialize(screened) if self._is_closeout else screened

    def _write(
        self, name: str, df: DataFrame, **write_options: object
    ) -> dict[str, DataFrame]:
        path = f"{self._issue.path}/{name}"
        return {
            name: write_dataset(
                df, path, file_format=self._file_format, **write_options
            )
        }


def write_report(
    tables: Tables,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
    *,
    rules: ScreeningRules = DEFAULT_SCREENING_RULES,
    file_format: str = "parquet",
    brief: bool = False,
    closeout: bool = False,
) -> Report:
    """Publish the report for a date range to `<output_dir>/QC_Report_<start>_to_<end>`.

    The range defaults to the last 365 days. Chemistry, biology and calibration are independent,
    and any of them may be empty. The new version atomically replaces the previous one for the same
    dates once its last dataset is written. Until then, or if the run is interrupted, `read_report`
    returns the previous version.

    Args:
        tables: The `REPORT_TABLES`, for instance from `read_tables`.
        brief: Omit `calibration_status` and the run's `stage_row_counts`.
        closeout: Add `samples_collected_vs_projected` and `sop_deviations`. Each is written only
            if the table it requires from `PLANNING_TABLES` is provided.
    """
    period = Period.of(start, end)
    return ReportDraft(
        tables, output_dir, period, rules, file_format, brief, closeout
    ).finish()


def read_report(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the datasets of the latest published version in a report folder.

    Raises:
        NoPublishedVersionError: If no version has been published.
    """
    return VersionedFolder(spark, path).read()


def qc_report_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = ASSESSMENT_CYCLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the QC report's sheets and statistics, and return their row and failure counts."""
    tables = read_tables(spark, data_dir, REPORT_TABLES)
    output_dir = output_dir or new_scratch_path(spark, "reports")
    return write_report(
        tables, output_dir, period.start, period.end, brief=True
    ).contents()
