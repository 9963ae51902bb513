"""Streaming ingestion into the silver table and its yearly counts.

Each job keeps a narrow state table that tracks the current version of every recall. Each
micro-batch is compared with that state, and only changed recalls are written. The state is updated
last, so an interrupted micro-batch is reprocessed on retry.
"""

from pyspark.sql import DataFrame

from larder.jobs.gold import (
    GROUP_SCHEMA,
    GroupCounts,
    compute_group_deltas,
    get_group_memberships,
)
from larder.jobs.silver import merge_incremental
from larder.operators.cleaning import clean_records, select_record_fields
from larder.operators.latest import get_latest_records
from larder.operators.merge import prefilter_by_keys, filter_newer_versions
from larder.runtime import staged, staged_scan
from larder.schema import KEY, LINEAGE, REASON
from larder.sources.announcements import ObjectNotificationLog
from larder.sources.bronze import BronzeFolder
from larder.sources.versioned import KeyedTable
from larder.sources.warehouse import Warehouse
from larder.streaming.live import StreamingTable


def stream_to_silver(bronze: BronzeFolder, warehouse: Warehouse) -> StreamingTable:
    """Merge each new raw file into the silver table and quarantine invalid records.

    A late-arriving file never overwrites newer data. Removing records, by overwriting a file or
    re-landing a batch without them, requires a full refresh, which can run between stream runs.
    Empty and hidden files may be incomplete, so each ``sweep`` of the table rescans them.
    """
    bronze.require_root()
    folder = f"{warehouse.root}/stream"
    notifications = ObjectNotificationLog(bronze.spark, f"{folder}/announced")

    def discover_files() -> None:
        notifications.add(bronze.arrivals())

    def write_batch(notifications_df: DataFrame, _: int | None = None) -> None:
        with staged_scan(bronze.scan_announced(notifications_df)) as records_df:
            merge_incremental(records_df, warehouse)

    def rescan_files() -> None:
        with staged_scan(bronze.scan_arrived(bronze.unannounced())) as records_df:
            if not records_df.isEmpty():
                merge_incremental(records_df, warehouse)

    stream_df = notifications.stream()
    checkpoint = f"{folder}/checkpoint"
    return StreamingTable(
        stream_df,
        write_batch,
        warehouse.silver.read,
        checkpoint,
        rescan_files,
        discover_files,
    )


def live_group_counts(copies: DataFrame, folder: str) -> StreamingTable:
    """Count recalls by report year, class and hazard; an updated recall moves to its new group."""
    spark = copies.sparkSession
    counts = GroupCounts(spark, f"{folder}/table")
    memberships = KeyedTable(
        spark,
        f"{folder}/members",
        f"{KEY} string, {GROUP_SCHEMA}, batch_key string, pos bigint",
        [KEY],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        recalls_df = clean_records(
            select_record_fields(get_latest_records(batch_df), keep=LINEAGE)
        )
        with staged(get_group_memberships(recalls_df, *LINEAGE)) as latest_df:
            existing_df = prefilter_by_keys(
                memberships.read_around(latest_df), latest_df, KEY
            )
            with staged(
                filter_newer_versions(latest_df, existing_df, KEY, LINEAGE)
            ) as updates_df:
                # Commit the counts first: a replay skips them but still upserts the memberships.
                counts.apply(
                    compute_group_deltas(existing_df, updates_df),
                    merge_id=str(batch_id),
                )
                memberships.upsert(updates_df)

    # Spark does not prune columns across foreachBatch, so select the required ones up front.
    projected_df = copies.select(KEY, *LINEAGE, "report_date", "classification", REASON)
    return StreamingTable(
        projected_df, write_batch, counts.read, f"{folder}/checkpoint"
    )
