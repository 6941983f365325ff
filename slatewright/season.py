"""The season calendar and the date ranges that jobs process."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default dates of the 2020-21 season. Every job that uses one also takes it as an argument.
SEASON_START = date(2020, 12, 22)
ARCHIVE_START = date(2020, 12, 11)
ARCHIVE_END = date(2020, 12, 20)
ARCHETYPE_FIT_END = date(2021, 1, 15)
FIRST_PREDICTED_DAY = date(2021, 1, 20)
ROSTER_DATE = date(2021, 2, 3)
RUN_DATE = date(2021, 2, 7)

# A rating window covers the as-of date and this many preceding days.
RATING_LOOKBACK_DAYS = 15
# A roster window covers this many days, ending the day before the as-of date.
ROSTER_LOOKBACK_DAYS = 28
# Replaying a contest day uses only results that arrived before this time (UTC) on that day.
CUTOFF = time(12)


@dataclass(frozen=True)
class Days:
    """An inclusive date range from `first` to `last`. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def of(cls, days: Days | date) -> Days:
        """Convert a single date to a one-day range, or return an existing range unchanged."""
        return days if isinstance(days, Days) else cls(days, days)

    @classmethod
    def window(
        cls, day: date, lookback: int, season_start: date = SEASON_START
    ) -> Days:
        """Return the range of `day` and the previous `lookback` days, clamped to `season_start`."""
        return cls(max(day - timedelta(lookback), season_start), day)

    def shifted(self, first_offset: int, last_offset: int) -> Days:
        """Shift each bound by its offset in days, leaving unbounded ends unchanged."""
        return Days(
            self.first and self.first + timedelta(first_offset),
            self.last and self.last + timedelta(last_offset),
        )

    def holds(self, column: str = "game_date") -> Column:
        """Build a range predicate on a date column that Spark can push down to the scan."""
        bounds = ((">=", self.first), ("<=", self.last))
        predicates = [f"{column} {op} DATE '{bound}'" for op, bound in bounds if bound]
        return F.expr(" AND ".join(predicates) or "true")

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)


ALL_DAYS = Days()
