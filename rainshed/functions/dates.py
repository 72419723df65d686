"""Date and time helpers, all independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The period starts on {self.first}, after its end on {self.last}."
            )

    @classmethod
    def years(cls, first: int, last: int) -> Period:
        """Create a period covering the calendar years ``first`` through ``last``."""
        return cls(date(first, 1, 1), date(last, 12, 31))

    def spanning(self, *others: Period) -> Period:
        """Return the shortest period that covers this one and ``others``."""
        periods = (self, *others)
        return Period(
            min(period.first for period in periods),
            max(period.last for period in periods),
        )

    def whole_months(self) -> Period:
        """Return the period expanded to month boundaries."""
        return Period(
            self.first.replace(day=1),
            self.last.replace(day=monthrange(self.last.year, self.last.month)[1]),
        )

    def holds(self, date_col: str) -> Column:
        """Check whether a date column falls within the period."""
        return F.col(date_col).between(
            *(
                F.lit(bound.isoformat()).cast("date")
                for bound in (self.first, self.last)
            )
        )

    def holds_instant(self, timestamp_col: str) -> Column:
        """Check whether a timestamp's UTC date falls within the period. Supports Parquet predicate pushdown."""
        bounds = f"{self.first} 00:00:00Z", f"{self.last} 23:59:59.999999Z"
        return F.col(timestamp_col).between(
            *(F.lit(bound).cast("timestamp") for bound in bounds)
        )

    def meets_month(self, month_start_col: str) -> Column:
        """Check whether the month starting on ``month_start_col`` overlaps the period."""
        return self.whole_months().holds(month_start_col)


def time_slot(timestamp: Column, seconds: int) -> Column:
    """Return the index of a timestamp's fixed-length time bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(
        time_slot(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def month_index(day: Column) -> Column:
    """Return a sequential index for a date's month, increasing by one each month."""
    return F.year(day) * 12 + F.month(day)


def iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
