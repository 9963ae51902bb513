"""Derive a logged fetch run's request details from its ``job``, ``argument`` and ``started_at``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.batch_keys import daily_label, year_label
from larder.functions.dates import (
    HISTORY_START,
    LOOKBACK_DAYS,
    to_day,
    utc_day,
    utc_hour_minute,
)


def run_window() -> tuple[Column, Column]:
    """Return a run's start and end report dates; both null if it requested no valid window."""
    daily_start, daily_end = _daily_window()
    year = _backfill_argument().cast("int")
    valid_year = F.when(year.between(HISTORY_START.year, F.year(run_day())), year)
    return (
        F.coalesce(daily_start, F.make_date(valid_year, F.lit(1), F.lit(1))),
        F.coalesce(daily_end, F.make_date(valid_year, F.lit(12), F.lit(31))),
    )


def run_label() -> Column:
    """Return a run's batch label, or null if the argument is invalid for its job."""
    return (
        F.when(F.col("job") == "daily", daily_label(*_daily_window()))
        .when(F.col("job") == "backfill", year_label(_backfill_argument()))
        .otherwise(run_time())
    )


def run_day() -> Column:
    """Return a run's UTC start date."""
    return utc_day(F.col("started_at"))


def run_time() -> Column:
    """Return a run's UTC start time as ``HHmm``."""
    return utc_hour_minute(F.col("started_at"))


def _daily_window() -> tuple[Column, Column]:
    argument = F.col("argument")

    def resolve_bound(days_back: int) -> Column:
        default = F.when(
            argument.isNull() | (argument == ""), F.date_sub(run_day(), days_back)
        )
        return F.when(F.col("job") == "daily", default.otherwise(to_day(argument)))

    return resolve_bound(LOOKBACK_DAYS), resolve_bound(1)


def _backfill_argument() -> Column:
    argument = F.col("argument")
    return F.when(
        (F.col("job") == "backfill") & argument.rlike(r"\A[0-9]{4}\z"), argument
    )
