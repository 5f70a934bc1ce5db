"""Per-stage row count reconciliation, using metrics observed during a report run."""

from __future__ import annotations

from collections import Counter
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.criteria import DEFAULT_SCREENING_RULES, ScreeningRules
from limnoqc.functions.dates import sample_date
from limnoqc.operators.joins import union_all
from limnoqc.operators.tallies import ObservedMetrics, unwatched
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.biology.merging import Biology
from limnoqc.plans.calibration.logs import extract_calibration_dates
from limnoqc.plans.chemistry.field_results import count_entries_per_result
from limnoqc.plans.chemistry.screening import Chemistry
from limnoqc.plans.chemistry.sheets import route_to_sheets
from limnoqc.plans.stations.locations import (
    get_sampled_stations,
    get_referenced_stations,
)
from limnoqc.session import run_concurrently
from limnoqc.sources.schemas import REPORT_TABLES
from limnoqc.sources.tables import Tables, read_tables

REPEATED = "repeated"
UNSELECTED = "unselected"
ADDED = "added"


class _Stage(NamedTuple):
    """A stage's input, the reason its row count changes, and the ID column of its period filter."""

    reads: str
    change: str = UNSELECTED
    sample_id: str | None = None
    output: str | None = None


# Each stage is named after its output, unless a source table with different rows has that name.
_STAGES = {
    "results_dedup": _Stage("field_results", REPEATED, "sample_num"),
    "chem_pairs": _Stage("qc_results", ADDED, "qc_sample"),
    "bio_qc_results": _Stage("qc_bioresults", UNSELECTED, "qc_sample"),
    "qc_biosamples": _Stage(
        "qc_biosamples", UNSELECTED, "qc_sample", "plankton_samples"
    ),
    "chem_merged": _Stage("chem_pairs", REPEATED),
    # Screening runs between these two stages and preserves every row.
    "chem_qc_sheets": _Stage("chem_merged"),
    "bio_field_results": _Stage("bioresults"),
    "bio_merged": _Stage("bio_qc_results", ADDED),
    "locations_sampled": _Stage("locations"),
    "cal_dates": _Stage("cal_log_rows"),
    **{
        name: _Stage(name)
        for name in ("qc_samples", "analytes", "taxa", "sample_type_codes")
    },
}


class ReportPipelines:
    """The four pipelines that produce a report, instrumented with row count metrics.

    Args:
        tallies: The metrics collector. If omitted, the pipelines are not instrumented.
    """

    def __init__(
        self,
        tables: Tables,
        period: Period,
        rules: ScreeningRules = DEFAULT_SCREENING_RULES,
        tallies: ObservedMetrics | None = None,
    ) -> None:
        self.tallies = tallies
        self._tables = tables
        self._period = period
        self._watch = tallies.watch if tallies else unwatched
        self.chemistry = Chemistry(tables, period, rules, self._watch)
        self._biology = Biology(tables, period, self._watch)

    def sheets(self, screened: DataFrame | None = None) -> DataFrame:
        """Build the chemistry sheets from `chemistry.screened` or a materialized copy of it."""
        screened = self.chemistry.screened if screened is None else screened
        return self._watch(
            route_to_sheets(self._watch(screened, chem_merged=1)), chem_qc_sheets=1
        )

    def plankton(self) -> DataFrame:
        """Return the per-taxon plankton comparison."""
        return self._watch(self._biology.merged, bio_merged=1)

    def calibrations(self) -> DataFrame:
        """Return the calibration dates."""
        return self._watch(
            extract_calibration_dates(self._tables["cal_log_rows"]), cal_dates=1
        )

    def stations(self) -> DataFrame:
        """Return the sampled stations.

        This is the only pipeline that scans all field results, so it also counts the duplicates.
        """
        locations = self._tables["locations"]
        field_results = self._tables["field_results"]
        if not self.tallies:
            return get_sampled_stations(locations, field_results, self._period)
        entry_counts = self._watch(
            count_entries_per_result(field_results, self._period),
            period_field_results=F.col("entries"),
            results_dedup=F.col("kept"),
        )
        return self._watch(
            get_referenced_stations(locations, entry_counts), locations_sampled=1
        )

    @cached_property
    def unseen_counts(self) -> dict[str, int]:
        """Counts involving rows the pipelines skip, computed in one job that can run at any time.

        Table row counts read no columns, and the other counts read little more than sample IDs.
        """
        dfs = {name: self._tables[name] for name in REPORT_TABLES}
        for table, _, sample_id_col, _ in _STAGES.values():
            if sample_id_col:
                is_out_of_range = (
                    ~self._period.spans(sample_id_col)
                    & sample_date(sample_id_col).isNotNull()
                )
                dfs[f"outside_{table}"] = dfs[table].filter(is_out_of_range)
        dfs |= {
            "period_qc_biosamples": dfs["qc_biosamples"].filter(
                self._period.holds("qc_sample")
            ),
            "plankton_samples": self._biology.qc_samples,
            "bio_field_results": self._biology.field_results,
        }
        row_labels = union_all(
            df.select(F.lit(name).alias("name")) for name, df in dfs.items()
        )
        return dict(row_labels.groupBy("name").count().collect())

    def row_counts(self) -> DataFrame:
        """Return each stage's input and output row counts, with a breakdown of the difference.

        Call this only after every pipeline has run.
        """
        counts = Counter(self.unseen_counts | self.tallies.totals())
        rows = []
        for name, stage in _STAGES.items():
            rows_in = counts[stage.reads]
            rows_out = counts[stage.output or name]
            in_range = counts[f"period_{stage.reads}"] if stage.sample_id else rows_in
            out_of_range = counts[f"outside_{stage.reads}"]
            dropped_by_date = {
                "undated": rows_in - in_range - out_of_range,
                "out_of_range": out_of_range,
            }
            other_changes = {
                REPEATED: 0,
                UNSELECTED: 0,
                ADDED: 0,
                stage.change: abs(in_range - rows_out),
            }
            rows.append(
                dict(
                    stage=name,
                    rows_in=rows_in,
                    **dropped_by_date,
                    **other_changes,
                    rows_out=rows_out,
                )
            )
        return self._tables["locations"].sparkSession.createDataFrame(
            pa.Table.from_pylist(rows)
        )


def stage_row_counts(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Count the rows that each report stage reads, drops, adds and outputs."""
    pipelines = ReportPipelines(
        read_tables(spark, data_dir, REPORT_TABLES), period, tallies=ObservedMetrics()
    )
    plans = (
        pipelines.sheets,
        pipelines.plankton,
        pipelines.calibrations,
        pipelines.stations,
    )
    jobs = [lambda plan=plan: plan().count() for plan in plans]
    run_concurrently(spark, [*jobs, lambda: pipelines.unseen_counts])
    return pipelines.row_counts()
