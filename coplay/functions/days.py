"""Date and time helpers. Naive datetimes are treated as UTC, regardless of the session or system time zone."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, date_from_unix_date, floor, lit, when

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class DayWindow:
    """An inclusive date range from ``first`` to ``last``. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def lookback(cls, day: date, days: int) -> DayWindow:
        """Return a window starting ``days`` days before ``day``, with no upper bound to allow for device clock skew."""
        return cls(first=day - timedelta(days))

    @classmethod
    def before(cls, day: date, days: int | None = None) -> DayWindow:
        """Return a window of the ``days`` days before ``day``, or of all earlier days if ``days`` is None."""
        return cls(None if days is None else day - timedelta(days), day - timedelta(1))

    def contains(self, day: Column | str = "day") -> Column:
        day = col(day) if isinstance(day, str) else day
        in_window = day.isNotNull()
        if self.first is not None:
            in_window &= day >= day_literal(self.first)
        if self.last is not None:
            in_window &= day <= day_literal(self.last)
        return in_window


ALL_DAYS = DayWindow()


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd or yyyyMMdd format. Return null for other formats and invalid dates."""
    hyphenated = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    iso = when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text).when(
        text.rlike(r"\A[0-9]{8}\z"), hyphenated
    )
    return iso.try_cast("date")


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def day_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def time_literal(timestamp: datetime) -> Column:
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    )


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def epoch_seconds(timestamp: datetime) -> int:
    return calendar.timegm(timestamp.utctimetuple())
