"""Half-open wall-clock time intervals, which define the range of every incremental run."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Literal, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.times import timestamp_literal

Grain = Literal["day", "week", "month", "year"]


def period_start(day: date, grain: Grain) -> date:
    """Truncate ``day`` to the start of its day, week, month or year. Weeks start on Monday."""
    if grain == "week":
        return period_start(day - timedelta(days=day.weekday()), "day")
    return date(
        day.year, 1 if grain == "year" else day.month, day.day if grain == "day" else 1
    )


def next_period_start(day: date, grain: Grain) -> date:
    """Return the first day after the day, week, month or year that contains ``day``."""
    max_days = {"day": 1, "week": 7, "month": 31, "year": 366}[grain]
    return period_start(period_start(day, grain) + timedelta(days=max_days), grain)


@dataclass(frozen=True)
class Period:
    """The interval from ``start`` (inclusive) to ``end`` (exclusive). It is empty unless ``start < end``."""

    start: datetime
    end: datetime

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"

    @classmethod
    def between(cls, start: str | date, end: str | date) -> Self:
        """Build a period from ISO 8601 strings, dates or datetimes. A date is interpreted as midnight."""
        return cls(datetime.fromisoformat(str(start)), datetime.fromisoformat(str(end)))

    @classmethod
    def spanning(cls, first_day: date, last_day: date, grain: Grain) -> Self:
        """Build a period that includes ``first_day`` through ``last_day``, aligned to whole calendar units."""
        return cls.between(
            period_start(first_day, grain), next_period_start(last_day, grain)
        )

    @classmethod
    def since(cls, start: date) -> Self:
        """Build an open-ended period that begins at ``start``."""
        return cls.between(start, datetime.max)

    @classmethod
    def year(cls, year: int) -> Self:
        """Build a period for one calendar year."""
        return cls.between(date(year, 1, 1), date(year + 1, 1, 1))

    def holds(self, column: str | Column) -> Column:
        """Return a filter for timestamps or dates within the period, in a form that allows predicate pushdown."""
        column = F.col(column) if isinstance(column, str) else column
        return (column >= timestamp_literal(self.start)) & (
            column < timestamp_literal(self.end)
        )

    def touches(self, unit_start: date, grain: Grain) -> bool:
        """Return whether the period overlaps the calendar unit that begins on ``unit_start``."""
        return (
            unit_start >= period_start(self.start, grain)
            and max(datetime.combine(unit_start, time()), self.start) < self.end
        )

    def covers(self, other: Self) -> bool:
        """Return whether this period fully contains ``other``."""
        return self.start <= other.start and other.end <= self.end

    def widened(self, grain: Grain) -> Self:
        """Extend both ends to ``grain`` boundaries. An empty period stays empty."""
        if self.start >= self.end:
            return self
        return self.spanning(self.start, self.end - timedelta.resolution, grain)

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the period, including partial months."""
        months = []
        month = period_start(self.start, "month")
        while self.touches(month, "month"):
            months.append(month)
            month = next_period_start(month, "month")
        return months
