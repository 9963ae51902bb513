"""Compact ``yyyyMMdd`` dates, report windows and the disclosure lag.

Nothing here depends on the session's time zone or on its ANSI mode.
"""

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.errors import InvalidDateError

# The source has no records before this date, so earlier dates are data entry errors.
HISTORY_START = date(2004, 1, 1)
# Number of report dates a daily fetch requests, to catch late-arriving records.
LOOKBACK_DAYS = 14

SECONDS_PER_DAY = 86_400
_COMPACT_DATE_PATTERN = "(?!0000)[0-9]{8}"


def to_day(text: Column) -> Column:
    """Parse exactly eight ASCII digits as ``yyyyMMdd``, else null. Does not trim or fix input."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(
        text.rlike(rf"\A{_COMPACT_DATE_PATTERN}\z"), iso_date.try_cast("date")
    )


def to_day_or_fail(text: Column) -> Column:
    """Parse like ``to_day``, but fail the query on an invalid date. Nulls pass through."""
    parse_error = F.raise_error(
        F.format_string("Unreadable date '%s': expected yyyyMMdd", text)
    )
    return F.coalesce(to_day(text), F.when(text.isNotNull(), parse_error))


def format_compact_date(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.translate(day.cast("string"), "-", "")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour_minute(timestamp: Column) -> Column:
    """Format the UTC time of a timestamp as ``HHmm``."""
    minutes = F.floor(F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / 60)
    return F.format_string("%02d%02d", F.floor(minutes / 60), minutes % 60)


def is_plausible_date(column: str, today: date) -> Column:
    """Check whether a date is between ``HISTORY_START`` and ``today``, inclusive."""
    return F.col(column).between(HISTORY_START, today)


def has_lag(today: date) -> Column:
    """Check whether a parsed recall has a report date and a plausible initiation date."""
    return F.col("report_date").isNotNull() & is_plausible_date(
        "recall_initiation_date", today
    )


def lag_days(today: date) -> Column:
    """Return the days from a parsed recall's initiation to its report; null unless ``has_lag``."""
    return F.when(has_lag(today), F.datediff("report_date", "recall_initiation_date"))


def parse_day(text: str) -> date:
    """Parse a date argument by the rules of ``to_day``; raise ``InvalidDateError`` if invalid."""
    message = f"{text!r} is not a date: expected a real day written as yyyyMMdd"
    if not re.fullmatch(_COMPACT_DATE_PATTERN, text):
        raise InvalidDateError(message)
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError as error:
        raise InvalidDateError(message) from error


def resolve_utc_now(now: datetime | None = None) -> datetime:
    """Return ``now`` in UTC, defaulting to the current time. Naive values are treated as UTC."""
    if now is None:
        return datetime.now(timezone.utc)
    return (
        now.astimezone(timezone.utc) if now.tzinfo else now.replace(tzinfo=timezone.utc)
    )


@dataclass(frozen=True)
class ReportWindow:
    """An inclusive range of report dates."""

    start: date
    end: date

    @classmethod
    def lookback(cls, today: date, days: int = LOOKBACK_DAYS) -> "ReportWindow":
        """Create a window of the given number of days, ending yesterday."""
        return cls(today - timedelta(days), today - timedelta(1))

    @classmethod
    def single_day(cls, text: str) -> "ReportWindow":
        """Create a one-day window from a ``yyyyMMdd`` string."""
        day = parse_day(text)
        return cls(day, day)

    @classmethod
    def years(cls, start_year: int, end_year: int) -> "ReportWindow":
        """Create a window spanning an inclusive range of calendar years."""
        return cls(date(start_year, 1, 1), date(end_year, 12, 31))

    @property
    def bounds(self) -> tuple[str, str]:
        """The start and end dates as ``yyyyMMdd`` strings."""
        return self.start.isoformat().replace("-", ""), self.end.isoformat().replace(
            "-", ""
        )

    def halves(self) -> tuple["ReportWindow", "ReportWindow"]:
        """Split a multi-day window in two. Any extra day goes to the first half."""
        midpoint = self.start + timedelta((self.end - self.start).days // 2)
        return ReportWindow(self.start, midpoint), ReportWindow(
            midpoint + timedelta(1), self.end
        )

    def matches(self, column: str = "report_date") -> Column:
        """Check whether a raw date string is a valid date within the window.

        The range filter uses the raw string, so predicate pushdown can skip whole row groups.
        """
        text = F.col(column)
        return text.between(*self.bounds) & to_day(text).isNotNull()
