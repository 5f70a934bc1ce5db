"""As-of joins that match each day to the previous and next event dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _build_timeline(
    days_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    day: str,
    event_day: str,
) -> DataFrame:
    dates_df = (
        events_df.select(*keys, F.col(event_day).alias(day))
        .dropna(subset=[day])
        .distinct()
    )
    return days_df.unionByName(
        dates_df.withColumn("_event", F.col(day)), allowMissingColumns=True
    )


def _cumulative_window(keys: Sequence[str], *order_by: Column) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _previous_event_date(keys: Sequence[str], day: str) -> Column:
    return F.max("_event").over(
        _cumulative_window(keys, F.asc_nulls_first(day), F.asc_nulls_last("_event"))
    )


def with_nearest_dates(
    days_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    day: str,
    event_day: str,
    previous: str,
    following: str,
) -> DataFrame:
    """Add the latest event date on or before each day, and the earliest after it; null if none.

    Days and events are unioned into one timeline per key to avoid a range join. `days_df` must
    have a bounded number of rows per key and date. Events are deduplicated by date, so the size of
    a window partition is bounded by the date range regardless of the number of events.
    """
    desc_window = _cumulative_window(
        keys, F.desc_nulls_first(day), F.asc_nulls_first("_event")
    )
    nearest_dates = {
        previous: _previous_event_date(keys, day),
        following: F.min("_event").over(desc_window),
    }
    timeline_df = _build_timeline(days_df, events_df, keys, day, event_day)
    return (
        timeline_df.withColumns(nearest_dates).filter(F.isnull("_event")).drop("_event")
    )


def with_previous_date(
    days_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    day: str,
    event_day: str,
    previous: str,
) -> DataFrame:
    """Like `with_nearest_dates`, but add only the latest event date on or before each day."""
    timeline_df = _build_timeline(days_df, events_df, keys, day, event_day)
    filled_df = timeline_df.withColumn(previous, _previous_event_date(keys, day))
    return filled_df.filter(F.isnull("_event")).drop("_event")
