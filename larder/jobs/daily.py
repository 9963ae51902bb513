"""End-to-end pipelines. Each stage starts only after the previous one succeeds."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from larder.functions.dates import resolve_utc_now
from larder.jobs.gold import publish
from larder.jobs.landing import land_daily
from larder.jobs.silver import LoadReport, load_new_batches, refresh
from larder.sources.bronze import BronzeFolder, LandedBatch
from larder.sources.warehouse import Warehouse


def bronze_to_gold(
    bronze: BronzeFolder, warehouse: Warehouse, today: date, strict: bool = False
) -> LoadReport:
    """Refresh silver from all raw batches, then rebuild gold from the stored silver table."""
    report = refresh(bronze, warehouse, strict)
    publish(warehouse.stored_silver(), warehouse, today)
    return report


def run_daily(
    feed: DataFrame,
    bronze: BronzeFolder,
    warehouse: Warehouse,
    now: datetime | None = None,
    report_date: str | None = None,
    strict: bool = False,
) -> LoadReport:
    """Run the daily job: land the lookback window or one report date, then load silver and gold."""
    now = resolve_utc_now(now)
    land_daily(feed, bronze, now, report_date)
    # An empty first window lands nothing, so create the folder to let the run continue.
    bronze.root.create()
    return bronze_to_gold(bronze, warehouse, now.date(), strict)


def run_increment(
    feed: DataFrame,
    bronze: BronzeFolder,
    warehouse: Warehouse,
    now: datetime | None = None,
    report_date: str | None = None,
    strict: bool = False,
) -> list[LandedBatch]:
    """``run_daily`` for a large bronze folder: it reads only what was landed since the last load.

    The tables come out the same. Files that other programs deliver are left to the stream.
    """
    now = resolve_utc_now(now)
    land_daily(feed, bronze, now, report_date)
    loaded_batches = load_new_batches(bronze, warehouse, strict)
    publish(warehouse.stored_silver(), warehouse, now.date())
    return loaded_batches
