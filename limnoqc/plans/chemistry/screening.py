"""Screen the chemistry source tables and assign a verdict to every QC pair."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.codes import FAIL, KJELDAHL, NITRATE, PASS, TOTAL_NITROGEN
from limnoqc.functions.criteria import (
    DEFAULT_SCREENING_RULES,
    VERDICT_COLUMN,
    ScreeningRules,
    first_criterion,
    overall_verdict,
    second_criterion,
)
from limnoqc.functions.measures import relative_percent_difference
from limnoqc.functions.text import trim_white_space
from limnoqc.operators.buckets import prefilter_by_sample
from limnoqc.operators.group_values import with_group_aggregates
from limnoqc.operators.joins import union_all
from limnoqc.operators.skew import NO_HOT_GROUPS, HotGroups
from limnoqc.operators.stations import (
    SHARD_COL,
    StationSubset,
    StationSharding,
    keys_with_shard,
)
from limnoqc.operators.tallies import RowCounter, unwatched
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.plans.chemistry.field_results import SAMPLE_KEY, deduplicate
from limnoqc.plans.chemistry.pairing import (
    FIELD_RENAMES,
    PAIR_COLUMNS,
    Pairing,
    link_samples,
)
from limnoqc.sources.hot_keys import HotKeys, hot_keys
from limnoqc.sources.keys import CHEMISTRY, QC_SAMPLE_KEY
from limnoqc.sources.schemas import CHEMISTRY_TABLES
from limnoqc.sources.tables import Tables, read_tables
from limnoqc.workspace import materialize

FIRST_CRITERION = "qc_failed_criteria1"
SECOND_CRITERION = "qc_failed_criteria2"
SCREENED_COLUMNS = (
    *PAIR_COLUMNS,
    "rpd",
    FIRST_CRITERION,
    SECOND_CRITERION,
    VERDICT_COLUMN,
)

# Nitrogen component statuses, ranked from worst to best.
_NOT_PASSED, _UNKNOWN, _PASSED = range(3)


def apply_criteria(
    pairs: DataFrame, rules: ScreeningRules = DEFAULT_SCREENING_RULES
) -> DataFrame:
    """Add the relative percent difference, both criteria and a row-level verdict to each pair."""
    derived_cols = {
        "parameter": trim_white_space("parameter"),
        "rpd": relative_percent_difference("qc_value", "field_value"),
    }
    first_result = F.col(FIRST_CRITERION)
    return (
        pairs.withColumns(derived_cols)
        .withColumn(FIRST_CRITERION, first_criterion(rules))
        .withColumn(VERDICT_COLUMN, overall_verdict(first_result, rules))
        .withColumn(
            SECOND_CRITERION, second_criterion(first_result, F.col(VERDICT_COLUMN))
        )
    )


def apply_nitrogen_rule(scored: DataFrame, hot: HotGroups | None = None) -> DataFrame:
    """Derive the total nitrogen verdict from its two components instead of its own RPD.

    It passes if both components passed in the same QC sample, fails if either failed or is
    missing, and is null otherwise. A row with a null parameter could be any of the three, so its
    own verdicts are set to null and, unless it failed, a missing component counts as unknown.

    Args:
        hot: Precomputed hot QC sample keys of `scored`, if available.
    """
    status_aggs = {
        "_kjeldahl": _component_status_agg(KJELDAHL),
        "_nitrate": _component_status_agg(NITRATE),
    }
    worst_status = F.least(*status_aggs)
    total_verdict = F.when(worst_status == _PASSED, PASS).when(
        worst_status == _NOT_PASSED, FAIL
    )
    is_total = F.col("parameter") == TOTAL_NITROGEN
    verdicts = {
        FIRST_CRITERION: F.when(~is_total, F.col(FIRST_CRITERION)),
        SECOND_CRITERION: F.when(~is_total, F.col(SECOND_CRITERION)),
        VERDICT_COLUMN: F.when(~is_total, F.col(VERDICT_COLUMN)).when(
            is_total, total_verdict
        ),
    }
    with_status = with_group_aggregates(
        scored, keys_with_shard(scored, QC_SAMPLE_KEY), status_aggs, hot
    )
    return with_status.withColumns(verdicts).drop(*status_aggs)


def _component_status_agg(component: str) -> Column:
    passed = (F.col("parameter") == component) & (F.col(VERDICT_COLUMN) == PASS)
    return F.max(F.when(passed, _PASSED).when(~passed, _NOT_PASSED).otherwise(_UNKNOWN))


class Chemistry:
    """Chemistry DataFrames for one period, each built lazily on first access.

    Args:
        row_counter: Hook that counts `period_qc_results` and `chem_pairs` as they enter screening.
    """

    def __init__(
        self,
        tables: Tables,
        period: Period,
        rules: ScreeningRules = DEFAULT_SCREENING_RULES,
        row_counter: RowCounter = unwatched,
    ) -> None:
        self.tables = tables
        self.period = period
        self.rules = rules
        self._watch = row_counter

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, period: Period) -> Chemistry:
        """Create an instance from the source tables in `data_dir`, using the default rules."""
        return cls(read_tables(spark, data_dir, CHEMISTRY_TABLES), period)

    @cached_property
    def qc_results(self) -> DataFrame:
        """The period's QC results."""
        return self.tables["qc_results"].filter(self.period.holds("qc_sample"))

    @cached_property
    def field_results(self) -> DataFrame:
        """The period's deduplicated field results."""
        entries = self.tables["field_results"]
        return deduplicate(
            entries, self.period, together=SAMPLE_KEY, leave_singles=True
        )

    @cached_property
    def pairing(self) -> Pairing:
        """The `Pairing` for all stations, including the match and unit details used in audits."""
        return self._pairing_of(StationSubset(F.lit(True)))

    @property
    def stations(self) -> StationSharding:
        """The station sharding used for screening, reusable by other jobs on the same tables."""
        return self._hot_keys.stations

    @property
    def hot_results(self) -> HotGroups:
        """The period's hot field result keys, reusable by other jobs that deduplicate."""
        return self._hot_keys.originals

    @cached_property
    def pairs(self) -> DataFrame:
        """QC results joined to their associated field results, in comparable units."""
        return self.pairing.pairs.select(*PAIR_COLUMNS)

    @cached_property
    def merged(self) -> DataFrame:
        """The deduplicated pairs."""
        subset_pairs = (
            self._pairing_of(subset).merged for subset in self.stations.parts
        )
        return union_all(pairs.select(*PAIR_COLUMNS) for pairs in subset_pairs)

    @cached_property
    def scored(self) -> DataFrame:
        """The deduplicated pairs with row-level verdicts, before the nitrogen rule."""
        return union_all(
            self._scored(self._pairing_of(s)).drop(SHARD_COL)
            for s in self.stations.parts
        )

    @cached_property
    def screened(self) -> DataFrame:
        """The deduplicated pairs with their final verdicts.

        Without hot keys, screening runs as a single plan with no intermediate materialization.
        """
        return union_all(
            self.screened_in(subset).drop(SHARD_COL) for subset in self.stations.parts
        )

    def screened_in(self, subset: StationSubset) -> DataFrame:
        """Return the `screened` pairs for one subset of `stations`, preserving their sharding."""
        pairing = self._pairing_of(subset)
        if pairing.crowds(QC_SAMPLE_KEY) or not self._hot_keys.has_even_links:
            return apply_nitrogen_rule(materialize(self._scored(pairing)))
        return apply_nitrogen_rule(self._scored(pairing), NO_HOT_GROUPS)

    def _scored(self, pairing: Pairing) -> DataFrame:
        scored = apply_criteria(pairing.merged, self.rules)
        return scored.select(*keys_with_shard(scored, SCREENED_COLUMNS))

    def _pairing_of(self, subset: StationSubset) -> Pairing:
        hot, period = self._hot_keys, self.period
        qc, links, field = (hot.arranged(self.tables[name]) for name in CHEMISTRY)
        qc = self._watch(
            subset.of(qc.filter(period.holds("qc_sample"))), period_qc_results=1
        )
        links = links.filter(period.spans("qc_sample"))
        field = field.filter(period.holds("sample_num")).withColumnsRenamed(
            FIELD_RENAMES
        )
        field = subset.of(
            prefilter_by_sample(field, links, ["loc_id", "assoc_samp"], hot.link_rows)
        )
        linked = link_samples(qc, subset.of(links), hot.has_even_links, hot.crowded)
        hot_join_keys = hot.matches
        if not hot.has_even_links:
            # The link join can fan out in ways that sampling the input results doesn't detect.
            linked, hot_join_keys = materialize(linked), None
        pair_counter = partial(self._watch, chem_pairs=1)
        return Pairing(
            linked,
            field,
            self.tables["analytes"],
            hot_join_keys,
            hot.crowded,
            pair_counter,
        )

    @cached_property
    def _hot_keys(self) -> HotKeys:
        return hot_keys(self.tables, CHEMISTRY, self.period)


def chem_pairs(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Join QC results to field results and analytes, imputing non-detects and aligning units."""
    return Chemistry.read(spark, data_dir, period).pairs


def chem_merged(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return QC and field result pairs with duplicates removed and conflicting entries kept."""
    return Chemistry.read(spark, data_dir, period).merged


def chem_criteria(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return all pairs scored by relative percent difference and the two criteria."""
    return Chemistry.read(spark, data_dir, period).scored


def chem_screened(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return all pairs with final verdicts, evaluating total nitrogen by its components."""
    return Chemistry.read(spark, data_dir, period).screened
