"""The date range that a report covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from limnoqc.functions.dates import sample_date

LOOK_BACK_DAYS = 365


@dataclass(frozen=True)
class Period:
    """An inclusive range of sample dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def of(cls, start: date | None = None, end: date | None = None) -> Period:
        """Create a period. `start` defaults to 365 days ago and `end` to today."""
        today = date.today()
        return cls(start or today - timedelta(days=LOOK_BACK_DAYS), end or today)

    @classmethod
    def calendar_year(cls, year: int) -> Period:
        """Create a period covering one calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def years(self) -> range:
        """The calendar years that overlap the period."""
        return range(self.start.year, self.end.year + 1)

    @property
    def whole_years(self) -> Period:
        """The period extended to full calendar years."""
        return Period(date(self.start.year, 1, 1), date(self.end.year, 12, 31))

    @property
    def day_count(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    @property
    def report_name(self) -> str:
        """The name of the period's report folder."""
        return f"QC_Report_{self.start}_to_{self.end}"

    @property
    def id_range(self) -> tuple[str, str]:
        """The inclusive lower and exclusive upper string bounds of the period's sample ids."""
        return f"{_to_yyyymmdd(self.start):08d}", f"{_to_yyyymmdd(self.end) + 1:08d}"

    def spans(self, sample_id_col: str) -> Column:
        """Return whether each sample id sorts within `id_range`, without validating its date."""
        lower_bound, upper_bound = self.id_range
        return (F.col(sample_id_col) >= lower_bound) & (
            F.col(sample_id_col) < upper_bound
        )

    def holds(self, sample_id_col: str) -> Column:
        """Return whether each sample id has a valid date within the period; never null.

        Dated ids sort in date order, so the range filter is applied to the id itself. Parquet, ORC
        and databases can push down such a predicate to skip data, but not one on a parsed date.
        """
        return self.spans(sample_id_col) & sample_date(sample_id_col).isNotNull()


def _to_yyyymmdd(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


# The programme's current four-year assessment cycle, the default period for every named query.
ASSESSMENT_CYCLE = Period(date(2022, 1, 1), date(2025, 12, 31))
