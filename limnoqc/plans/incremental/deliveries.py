"""Track which rows of growing source tables have not been ingested yet."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from limnoqc.functions.dates import is_loaded_between, utc_date
from limnoqc.operators.joins import union_all
from limnoqc.sources.files import HadoopFolder

_BEGUN, _DONE = ".begun", ".done"


class Delivery(NamedTuple):
    """An incremental batch of source rows.

    Attributes:
        name: A unique name that is never reused.
        holds: The predicate that selects the batch's rows.
        overlaps: Whether some of the rows may already be stored.
    """

    name: str
    holds: Column
    overlaps: bool


class DeliveryLog:
    """Records the row count of each load date at the time it was delivered.

    A date is pending whenever its count differs from the recorded one. A rerun therefore detects
    both new rows and late-arriving rows with a past load time, at the cost of scanning one column.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = HadoopFolder(spark, f"{folder}/deliveries")

    def interrupted(self) -> list[str]:
        """Return the names of deliveries that started but did not complete, in order."""
        completed = set(self._names(_DONE))
        return [name for name in self._names(_BEGUN) if name not in completed]

    def due(
        self, tables: Iterable[DataFrame], cutoffs: Sequence[date]
    ) -> Iterator[Delivery]:
        """Yield one delivery for each interval between `cutoffs` that has pending dates, in order.

        A delivery is marked complete when the caller requests the next, so a failed one stays
        pending.
        """
        started = {
            name: json.loads(self._folder.read_text(name + _BEGUN))
            for name in self._names(_BEGUN)
        }
        attempted_days = {
            date.fromisoformat(day) for days in started.values() for day in days
        }
        delivered = {
            day: count
            for name in self._names(_DONE)
            for day, count in started[name].items()
        }
        load_days = union_all(
            df.select(utc_date("loaded_at").alias("day")) for df in tables
        )
        counts = dict(load_days.groupBy("day").count().collect())
        pending_days = sorted(
            day for day, count in counts.items() if count != delivered.get(str(day))
        )

        batches = groupby(pending_days, lambda day: bisect_right(sorted(cutoffs), day))
        for batch_number, (_, batch_days) in enumerate(batches, len(started) + 1):
            days = list(batch_days)
            first, last = days[0], days[-1]
            name = f"{batch_number:06d}_{first}_to_{last}"
            batch_counts = {str(day): counts[day] for day in days}
            self._folder.publish_text(name + _BEGUN, json.dumps(batch_counts))
            predicate = is_loaded_between(
                first, last + timedelta(days=1) if last < date.max else None
            )
            yield Delivery(
                name, predicate, any(first <= day <= last for day in attempted_days)
            )
            self._folder.publish_text(name + _DONE, "")

    def _names(self, suffix: str) -> list[str]:
        return [
            name.removesuffix(suffix)
            for name in self._folder.names()
            if name.endswith(suffix)
        ]
