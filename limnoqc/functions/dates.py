"""Date parsing for sample ids and log cells, and UTC handling for load timestamps."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"

_SECONDS_PER_DAY = 86_400


def sample_date(sample_id: str) -> Column:
    """Parse the yyyymmdd prefix of a sample id, returning null if it is not a valid date."""
    year, month, day = (
        F.substring(sample_id, pos, size) for pos, size in ((1, 4), (5, 2), (7, 2))
    )
    # The cast would also accept year 0 and a one-digit day. This runs on nearly every row of a
    # job, and these two checks are much cheaper than a regular expression.
    is_complete = (F.col(sample_id) >= "0001") & F.substring(sample_id, 8, 1).between(
        "0", "9"
    )
    return F.when(is_complete, F.concat_ws("-", year, month, day).try_cast("date"))


def sample_year(sample_id: str) -> Column:
    """Return the year of a sample id's date, or null if it is undated."""
    return F.year(sample_date(sample_id))


def sample_quarter(sample_id: str) -> Column:
    """Return a sample id's quarter as a non-null partition value, e.g. '2024Q3' or 'undated'."""
    day = sample_date(sample_id)
    return F.coalesce(F.concat(F.year(day), F.lit("Q"), F.quarter(day)), F.lit(UNDATED))


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading yyyy-mm-dd date, ignoring trailing text. Returns null if there is none."""
    has_date_prefix = text.rlike("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.when(has_date_prefix, F.substring(text, 1, 10).try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def is_loaded_between(start: date | None, end_exclusive: date | None) -> Column:
    """Check whether the UTC date of `loaded_at` is in [start, end_exclusive). None is unbounded."""
    condition = F.lit(True)
    if start:
        condition &= F.col("loaded_at") >= datetime.combine(start, time(), timezone.utc)
    if end_exclusive:
        condition &= F.col("loaded_at") < datetime.combine(
            end_exclusive, time(), timezone.utc
        )
    return condition
