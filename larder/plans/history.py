"""Query plans that derive change history from overlapping bronze batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import history
from larder.plans import sql
from larder.sources.tables import read_table

QUARTER_STARTS = tuple(
    date(year, month, 1) for year in (2025, 2026) for month in (1, 4, 7, 10)
)

_SEQUENCED_SQL = f"""(
    SELECT *, row_number() OVER delivery AS copy, lead(pos) OVER delivery IS NULL AS is_last,
        [{sql.VALUE_COLUMNS}] IS DISTINCT FROM lag([{sql.VALUE_COLUMNS}]) OVER delivery AS is_news
    FROM {sql.DISTINCT_RECORDS} WINDOW delivery AS (PARTITION BY recall_number ORDER BY batch_key, pos))"""


def recall_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each recall's version history from the overlapping batches."""
    return history.build_version_history(read_table(spark, data_dir, "bronze_records"))


RECALL_VERSION_HISTORY_SQL = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (is_news) OVER (PARTITION BY recall_number ORDER BY copy)
            AS version
        FROM {_SEQUENCED_SQL}),
    versions AS (
        SELECT recall_number, version, {sql.VALUE_COLUMNS}, count(*) AS copies,
            min(batch_key) AS from_batch
        FROM numbered GROUP BY ALL)
    SELECT *, lead(from_batch) OVER (PARTITION BY recall_number ORDER BY version) AS to_batch
    FROM versions"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status and classification transitions between consecutive records of a recall."""
    return history.count_field_transitions(
        read_table(spark, data_dir, "bronze_records")
    )


STATUS_TRANSITIONS_SQL = f"""
    WITH steps AS (
        SELECT recall_number, field, lag(to_value) OVER delivery AS from_value, to_value
        FROM {sql.DISTINCT_RECORDS} UNPIVOT INCLUDE NULLS (to_value FOR field IN (status, classification))
        WINDOW delivery AS (PARTITION BY recall_number, field ORDER BY batch_key, pos)
        QUALIFY row_number() OVER delivery > 1)
    SELECT field, from_value, to_value, count(*) AS transitions,
        count(DISTINCT recall_number) AS recalls
    FROM steps WHERE from_value IS DISTINCT FROM to_value GROUP BY ALL"""


def batch_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed, unchanged and latest records per batch to identify redundant batches."""
    return history.summarize_batch_changes(
        read_table(spark, data_dir, "bronze_records")
    )


BATCH_REDUNDANCY_SQL = f"""
    SELECT batch_key, count(*) AS records, count(*) FILTER (copy IS NULL) AS keyless,
        count(*) FILTER (copy = 1) AS first_seen, count(*) FILTER (copy > 1 AND is_news) AS changed,
        count(*) FILTER (NOT is_news) AS unchanged, count(*) FILTER (is_last) AS winners
    FROM (SELECT DISTINCT batch_key, pos FROM bronze_records)
    LEFT JOIN {_SEQUENCED_SQL} USING (batch_key, pos) GROUP BY ALL"""


def silver_snapshots(
    spark: SparkSession, data_dir: str, days: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Compute point-in-time silver counts from the batches landed before each given day."""
    return history.build_daily_snapshots(
        read_table(spark, data_dir, "bronze_records"), days
    )


SILVER_SNAPSHOTS_SQL = f"""
    WITH quarters AS (
        SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-10-01', INTERVAL 3 MONTH))::DATE
            AS as_of),
    shown AS (
        FROM quarters JOIN {sql.DISTINCT_RECORDS} ON batch_key < strftime(as_of, 'bronze/food/%Y/%m/%d')
        QUALIFY row_number() OVER (
            PARTITION BY as_of, recall_number ORDER BY batch_key DESC, pos DESC) = 1)
    SELECT as_of, classification, status, count(*) AS recall_count FROM shown GROUP BY ALL"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report date, how long its recalls took to first reach the bronze folder."""
    return history.compute_arrival_delays(read_table(spark, data_dir, "bronze_records"))


LATE_ARRIVALS_SQL = f"""
    WITH delays AS (
        SELECT {sql.parse_date("report_date")} AS reported,
            ({sql.ingest_day("batch_key")} - reported)::INT AS delay
        FROM {sql.latest_records("bronze_records", "batch_key, pos")})
    SELECT reported AS report_date, count(*) AS recalls, min(delay) AS min_delay,
        avg(delay) AS avg_delay, max(delay) AS max_delay,
        count(*) FILTER (delay > 14) AS beyond_lookback
    FROM delays WHERE delay IS NOT NULL GROUP BY ALL"""


def placeholder_key_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover distinct recalls that deduplication merges because they share the placeholder key."""
    return history.resolve_placeholder_recalls(
        read_table(spark, data_dir, "bronze_records")
    )
