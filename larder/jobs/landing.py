"""Landing source records in the bronze folder: daily windows, single days and whole years.

The ``feed`` is what the source serves: raw text fields, and a unique ``feed_id`` that orders them.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.analytics.coverage import get_loaded_years, build_year_windows
from larder.errors import InvalidDateError
from larder.functions.batch_keys import daily_label, year_label
from larder.functions.dates import HISTORY_START, ReportWindow, resolve_utc_now
from larder.runtime import staged
from larder.sources.bronze import BronzeFolder, LandedBatch

log = logging.getLogger(__name__)

# A backfill groups years into one step until it reaches this many records. This bounds the work
# lost to an interruption, apart from the year in progress.
RECORDS_PER_STEP = 10_000_000


def resolve_daily_window(
    now: datetime | None = None, report_date: str | None = None
) -> ReportWindow:
    """Return the one-day window for ``report_date``, or the lookback window if unset or empty."""
    if report_date:
        return ReportWindow.single_day(report_date)
    return ReportWindow.lookback(resolve_utc_now(now).date())


def land_daily(
    feed: DataFrame,
    bronze: BronzeFolder,
    now: datetime | None = None,
    report_date: str | None = None,
    meta: Mapping | None = None,
) -> list[LandedBatch]:
    """Land the records in the ``resolve_daily_window`` window, if any, as one batch.

    Windows overlap so that a later run picks up late-arriving records; the load deduplicates to
    the latest version. A malformed date is rejected before any I/O.
    ``meta`` is the source's response metadata and is stored unchanged with the batch.
    """
    now = resolve_utc_now(now)
    window = resolve_daily_window(now, report_date)
    label = daily_label(F.lit(window.start), F.lit(window.end))
    return bronze.land(
        _drop_published_at(feed).filter(window.matches()),
        "feed_id",
        label,
        now.date(),
        meta,
    )


def land_requested_days(
    feed: DataFrame,
    bronze: BronzeFolder,
    report_dates: Iterable[str],
    now: datetime | None = None,
) -> list[str]:
    """Run ``land_daily`` for each date in order and return the dates rejected as invalid."""
    rejected_dates = []
    for report_date in report_dates:
        try:
            land_daily(feed, bronze, now, report_date)
        except InvalidDateError as error:
            log.warning("Request refused: %s", error)
            rejected_dates.append(report_date)
    return rejected_dates


def land_manual_batch(
    feed: DataFrame,
    bronze: BronzeFolder,
    now: datetime | None = None,
    label: str | None = None,
    meta: Mapping | None = None,
) -> list[LandedBatch]:
    """Land all given records as one batch. ``label`` defaults to the UTC time as ``HHmm``."""
    now = resolve_utc_now(now)
    return bronze.land(
        _drop_published_at(feed),
        "feed_id",
        F.lit(label or f"{now:%H%M}"),
        now.date(),
        meta,
    )


def backfill(
    feed: DataFrame,
    bronze: BronzeFolder,
    now: datetime | None = None,
    force: bool = False,
    records_per_step: int = RECORDS_PER_STEP,
) -> list[LandedBatch]:
    """Land historical records as one batch per report year, skipping years already in bronze.

    The folder is the only state. A year counts as loaded once its batch is published, so a rerun
    after an interruption restarts only the unfinished years. ``force`` lands every year again.
    """
    today = resolve_utc_now(now).date()
    is_pending = F.col("year").isin(get_pending_years(bronze, today, force))
    plan = build_year_windows(feed, today).filter(
        is_pending & (F.col("source_records") > 0)
    )
    year_counts = dict(plan.select("year", "source_records").collect())
    steps = list(_chunk_years(year_counts, records_per_step))

    with ExitStack() as stack:
        if len(steps) > 2:
            # Stage the feed partitioned by year to avoid a full scan at every step.
            by_year = _filter_by_years(feed, list(year_counts)).withColumn(
                "report_year", _report_year()
            )
            feed = stack.enter_context(staged(by_year, "report_year")).drop(
                "report_year"
            )
        return [
            batch for years in steps for batch in land_years(feed, bronze, years, today)
        ]


def get_pending_years(
    bronze: BronzeFolder, today: date, force: bool = False
) -> list[int]:
    """Return the years with no backfill batch in bronze, or all years if ``force`` is set."""
    loaded_years = (
        set()
        if force
        else {row.year for row in get_loaded_years(bronze.listing()).collect()}
    )
    return [
        year
        for year in range(HISTORY_START.year, today.year + 1)
        if year not in loaded_years
    ]


def land_years(
    feed: DataFrame, bronze: BronzeFolder, years: Sequence[int], today: date
) -> list[LandedBatch]:
    """Land one batch for each of the given report years that has records."""
    label = year_label(_report_year())
    return bronze.land(
        _filter_by_years(_drop_published_at(feed), years), "feed_id", label, today
    )


def _report_year() -> Column:
    return F.substring("report_date", 1, 4)


def _filter_by_years(feed: DataFrame, years: Sequence[int]) -> DataFrame:
    window = ReportWindow.years(min(years), max(years))
    return feed.filter(window.matches() & _report_year().isin(*map(str, years)))


def _chunk_years(
    year_counts: Mapping[int, int], records_per_step: int
) -> Iterator[list[int]]:
    years, record_count = [], 0
    for year in sorted(year_counts):
        years.append(year)
        record_count += year_counts[year]
        if record_count >= records_per_step:
            yield years
            years, record_count = [], 0
    if years:
        yield years


def _drop_published_at(feed: DataFrame) -> DataFrame:
    # The publication time is feed metadata, not a field of the record.
    return feed.drop("published_at")
