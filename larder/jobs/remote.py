"""Ingest from the source's HTTP API instead of a feed table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.analytics.fetches import with_run_outcomes
from larder.functions.dates import ReportWindow, resolve_utc_now
from larder.jobs.captured import validate_outcomes
from larder.jobs.landing import land_years, get_pending_years
from larder.operators.pages import pages_with_offsets
from larder.sources.bronze import BronzeFolder, LandedBatch
from larder.sources.paged_api import PagedApi


def fetch_feed(spark: SparkSession, api: PagedApi, window: ReportWindow) -> DataFrame:
    """Fetch one window's records as a feed for the landing jobs; empty if nothing matches.

    A window over the pagination limit is split in half recursively. Raises ``FetchError`` if a
    single day exceeds the limit or a fetch is incomplete. The run ID is the window's start date.
    """
    run = spark.range(1, numPartitions=1).select(
        F.lit(window.bounds[0]).cast("bigint").alias("run_id"),
        F.lit(window.start).alias("window_start"),
        F.lit(window.end).alias("window_end"),
        F.lit(None).cast("string").alias("bucket"),
    )
    pages = api.capture(run)
    report = with_run_outcomes(run, pages)
    if window.start < window.end and report.first().outcome == "oversize":
        first_half, second_half = (
            fetch_feed(spark, api, half) for half in window.halves()
        )
        return first_half.unionByName(second_half, allowMissingColumns=True)

    validate_outcomes(report, strict=True)
    feed_id = F.shiftleft("run_id", 32) + F.col("offset") + F.col("index")
    return (
        pages_with_offsets(pages, run.select("run_id"))
        .select("*", F.posexplode("results").alias("index", "record"))
        .select(feed_id.alias("feed_id"), "record.*")
    )


def backfill_from_api(
    api: PagedApi,
    bronze: BronzeFolder,
    now: datetime | None = None,
    force: bool = False,
) -> list[LandedBatch]:
    """Run a resumable backfill that fetches only pending years and lands each one immediately."""
    today = resolve_utc_now(now).date()
    landed_batches = []
    for year in get_pending_years(bronze, today, force):
        feed = fetch_feed(bronze.spark, api, ReportWindow.years(year, year))
        landed_batches += land_years(feed, bronze, [year], today)
    return landed_batches
