"""Collect row counts as observed metrics of a job that already processes the rows."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# `monotonically_increasing_id` starts each partition at a multiple of this.
_ROW_NUMBERS_PER_PARTITION = 2**33


class RowCounter(Protocol):
    """Passes rows through unchanged, adding each row's amount (usually 1) to the named total."""

    def __call__(self, rows: DataFrame, /, **amounts: Column | int) -> DataFrame: ...


def unwatched(rows: DataFrame, /, **amounts: Column | int) -> DataFrame:
    """Return the rows without counting them (a no-op `RowCounter`)."""
    return rows


class _ObservedCounts(NamedTuple):
    rows: DataFrame
    sums: list[Column]
    observation: Observation


class ObservedMetrics:
    """Exact named totals, collected from observations of running jobs.

    An observation double-counts a partition that is recomputed after an executor is lost, and it
    is empty if Spark optimizes away the observed rows. Both cases are detected, and only then are
    the rows recounted in a separate job.

    Attributes:
        recounted: The names of the totals that needed a separate job.
    """

    def __init__(self) -> None:
        self._watched: list[_ObservedCounts] = []
        self.recounted: set[str] = set()

    def watch(self, rows: DataFrame, /, **amounts: Column | int) -> DataFrame:
        """Attach an observation that sums `amounts`. Implements `RowCounter`.

        This blocks pushdown of later filters to the scan, so filter first.
        """
        sums = [
            F.zeroifnull(F.sum(F.lit(amount))).alias(name)
            for name, amount in amounts.items()
        ]
        counts = _ObservedCounts(rows, sums, Observation())
        row_id = F.col("_number")
        self._watched.append(counts)
        first_row_ids = F.collect_list(
            F.when(row_id % _ROW_NUMBERS_PER_PARTITION == 0, row_id)
        )
        is_exact = (
            F.size(first_row_ids) == F.size(F.array_distinct(first_row_ids))
        ).alias("_is_exact")
        numbered = rows.withColumn("_number", F.monotonically_increasing_id())
        return numbered.observe(counts.observation, is_exact, *sums).drop("_number")

    def totals(self) -> dict[str, int]:
        """Return the totals, blocking until a job has completed on every observed DataFrame."""
        totals = Counter()
        for rows, sums, observation in self._watched:
            # PySpark can't convert the empty row of an observation that was optimized away.
            metrics = observation.get if observation._jo.getRow().length() else {}
            if not metrics.pop("_is_exact", False):
                metrics = rows.agg(*sums).first().asDict()
                self.recounted.update(metrics)
            totals.update(metrics)
        return dict(totals)
