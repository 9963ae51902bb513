"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from larder.plans import sql
from larder.plans.snapshot import create_scratch_warehouse, restored_bronze
from larder.runtime import scratch_folder
from larder.sources.tables import stream_table
from larder.streaming import ingest, monitors


def _create_stream_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream").path


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw JSON files into the silver table, handling out-of-order arrivals."""
    return ingest.stream_to_silver(
        restored_bronze(spark, data_dir), create_scratch_warehouse(spark)
    ).catch_up()


STREAM_INGEST_SQL = f"FROM {sql.with_hazard_category(sql.with_parsed_dates(sql.latest_records(sql.SCANNED_RECORDS)))}"


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts by year, class and hazard, moving updated recalls to their new group."""
    bronze_df = stream_table(spark, data_dir, "bronze_records")
    return ingest.live_group_counts(bronze_df, _create_stream_folder(spark)).catch_up()


STREAM_GOLD_COUNTS_SQL = f"""
    SELECT year(report_date)::INT AS year, classification, hazard_category, count(*) AS recall_count
    FROM {sql.with_hazard_category(sql.with_parsed_dates(sql.LATEST_RECORDS))}
    WHERE year IS NOT NULL GROUP BY ALL"""


def stream_class_one_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per Class I recall, deduplicated across batches."""
    bronze_df = stream_table(spark, data_dir, "bronze_records")
    return monitors.class_one_alerts(bronze_df, _create_stream_folder(spark)).catch_up()


STREAM_CLASS_ONE_ALERTS_SQL = f"""
    WITH gravest AS (FROM bronze_records WHERE classification = 'Class I')
    SELECT recall_number, batch_key, recalling_firm, state, report_date, hazard_category
    FROM {sql.with_hazard_category(sql.latest_records("gravest", "batch_key, pos"))}"""


def stream_recall_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each recall was first seen, last seen and terminated, and whether it reopened."""
    bronze_df = stream_table(spark, data_dir, "bronze_records")
    return monitors.recall_lifecycles(
        bronze_df, _create_stream_folder(spark)
    ).catch_up()


STREAM_RECALL_LIFECYCLE_SQL = f"""
    SELECT recall_number, min(batch_key) AS first_batch, max(batch_key) AS last_batch,
        first(status ORDER BY batch_key, pos) AS first_status,
        last(status ORDER BY batch_key, pos) AS status,
        min(batch_key) FILTER (status = 'Terminated') AS terminated_batch,
        terminated_batch IS NOT NULL
            AND last(status ORDER BY batch_key, pos) IS DISTINCT FROM 'Terminated' AS reopened
    FROM {sql.DISTINCT_RECORDS} GROUP BY recall_number"""


def stream_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run key, date and freshness checks on each batch as it arrives."""
    bronze_df = stream_table(spark, data_dir, "bronze_records")
    return monitors.batch_quality(bronze_df, _create_stream_folder(spark)).catch_up()


STREAM_BATCH_QUALITY_SQL = f"""
    SELECT batch_key, count(*) AS records, count(*) - count(recall_number) AS keyless,
        count(*) FILTER (recall_number = 'N/A') AS na_recall_numbers,
        count(*) - count({sql.parse_date("report_date")}) AS null_report_date,
        count(*) - count({sql.parse_date("recall_initiation_date")}) AS null_initiation_date,
        max({sql.parse_date("report_date")}) AS latest_report
    FROM (SELECT DISTINCT * FROM bronze_records) GROUP BY ALL"""


def stream_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source records over 14-day sliding windows of publication time."""
    feed_df = stream_table(spark, data_dir, "recall_feed")
    return monitors.rolling_volume(feed_df, _create_stream_folder(spark)).catch_up()


STREAM_ROLLING_VOLUME_SQL = f"""
    SELECT make_timestamp(epoch_us(published_at))::DATE - days_back::INT AS window_start,
        hazard_category, count(*) AS records,
        count(*) FILTER (classification = 'Class I') AS class_one
    FROM (SELECT *, unnest(range(14)) AS days_back FROM {sql.with_hazard_category("recall_feed")}) GROUP BY ALL
    """


def stream_fetch_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit fetch runs once their incoming pages reach the declared record total."""
    runs_df, pages_df = (
        stream_table(spark, data_dir, name) for name in ("fetch_runs", "fetch_pages")
    )
    return monitors.completed_fetches(
        runs_df, pages_df, _create_stream_folder(spark)
    ).catch_up()


STREAM_FETCH_COMPLETION_SQL = f"""
    SELECT run_id, job, declared, received, make_timestamp(epoch_us(last_page_at)) AS last_page_at
    FROM fetch_runs JOIN {sql.RUN_TOTALS} USING (run_id) WHERE declared <= received"""
