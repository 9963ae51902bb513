"""Streaming monitors for recalls, batches and fetches.

Each monitor is a streaming aggregate built from order-independent operations, such as a minimum
over the lineage columns. Spark partially aggregates these in each input task before the shuffle,
so a hot key sends no more rows to the state store than any other key.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import LOOKBACK_DAYS, utc_day
from larder.functions.hazard import with_hazard
from larder.operators.cleaning import parse_dates
from larder.operators.latest import drop_null_keys
from larder.operators.pages import HTTP_OK, page_size
from larder.operators.tallies import count_bitmap_positions, build_position_bitmaps
from larder.schema import CLASS_ONE, KEY, LINEAGE, PLACEHOLDER_KEY, TERMINATED
from larder.streaming.live import (
    StreamingTable,
    materialize_aggregate,
    materialize_rollup,
)


def class_one_alerts(copies: DataFrame, folder: str) -> StreamingTable:
    """Maintain one alert per recall ever seen as Class I, based on its earliest Class I version.

    Later versions raise no duplicate alert. A late-arriving earlier version corrects the alert.
    """
    detail_cols = ("recalling_firm", "state", "report_date", "hazard_category")
    alerts_df = (
        with_hazard(drop_null_keys(copies).filter(F.col("classification") == CLASS_ONE))
        .groupBy(KEY)
        .agg(F.min(F.struct(*LINEAGE, *detail_cols)).alias("first"))
        .select(KEY, "first.*")
        .drop("pos")
    )
    return materialize_aggregate(alerts_df, [KEY], folder)


def recall_lifecycles(copies: DataFrame, folder: str) -> StreamingTable:
    """Track when each recall was first seen, last seen and terminated, and whether it reopened."""
    status_event = F.struct(*LINEAGE, "status")
    first = F.min(status_event)
    last = F.max(status_event)
    terminated_batch = F.min(F.when(F.col("status") == TERMINATED, F.col("batch_key")))
    lifecycles_df = (
        drop_null_keys(copies)
        .groupBy(KEY)
        .agg(
            first["batch_key"].alias("first_batch"),
            last["batch_key"].alias("last_batch"),
            first["status"].alias("first_status"),
            last["status"].alias("status"),
            terminated_batch.alias("terminated_batch"),
            (
                terminated_batch.isNotNull() & ~last["status"].eqNullSafe(TERMINATED)
            ).alias("reopened"),
        )
    )
    return materialize_aggregate(lifecycles_df, [KEY], folder)


def rolling_volume(
    feed: DataFrame, folder: str, days: int = LOOKBACK_DAYS
) -> StreamingTable:
    """Count published records per hazard in sliding windows that start at each UTC midnight."""
    volumes_df = (
        with_hazard(feed)
        .groupBy(F.window("published_at", f"{days} days", "1 day"), "hazard_category")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("classification") == CLASS_ONE).alias("class_one"),
        )
        .select(utc_day(F.col("window.start")).alias("window_start"), "*")
        .drop("window")
    )
    return materialize_aggregate(
        volumes_df, ["window_start", "hazard_category"], folder
    )


def batch_quality(copies: DataFrame, folder: str) -> StreamingTable:
    """Track key, date and freshness metrics per source batch, even if it spans micro-batches."""
    metrics = {
        "records": F.lit(True),
        "keyless": F.isnull(KEY),
        "na_recall_numbers": F.col(KEY) == PLACEHOLDER_KEY,
        "null_report_date": F.isnull("report_date"),
        "null_initiation_date": F.isnull("recall_initiation_date"),
    }
    max_report_date = F.max("report_date").alias("report_date")
    bitmaps_df = build_position_bitmaps(parse_dates(copies), metrics, max_report_date)

    def aggregate_by_batch(df: DataFrame) -> DataFrame:
        return count_bitmap_positions(
            df, metrics, max_report_date.alias("latest_report")
        )

    return materialize_rollup(
        bitmaps_df, "batch_key", "block", aggregate_by_batch, folder
    )


def completed_fetches(runs: DataFrame, pages: DataFrame, folder: str) -> StreamingTable:
    """Track runs that have received their declared total; runs and pages may arrive in any order.

    The streams are unioned and aggregated instead of joined, with a null offset marking the run's
    own row. A refetched page can make its run incomplete again, removing it from the result.
    """
    page_struct = F.struct(
        "page_id", page_size().alias("size"), "meta.results.total", "received_at"
    )
    partials_df = (
        pages.filter(F.col("http_status") == HTTP_OK)
        .select("run_id", "skip", page_struct.alias("page"))
        .unionByName(runs.select("run_id", "job"), allowMissingColumns=True)
        .groupBy("run_id", "skip")
        .agg(F.max("page").alias("page"), F.max("job").alias("job"))
    )

    def aggregate_by_run(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id").agg(
            F.max("job").alias("job"),
            F.max(F.when(F.col("skip") == 0, F.col("page.total"))).alias("declared"),
            F.sum("page.size").alias("received"),
            F.max("page.received_at").alias("last_page_at"),
        )

    progress = materialize_rollup(
        partials_df, "run_id", "skip", aggregate_by_run, folder
    )
    is_complete = F.col("job").isNotNull() & (F.col("declared") <= F.col("received"))
    return replace(progress, read=lambda: progress.read().filter(is_complete))
