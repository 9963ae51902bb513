"""Query plans for report-date filtering, bronze batch landing and ingestion planning."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.analytics import coverage
from larder.functions.batch_keys import extract_backfill_year
from larder.functions.dates import ReportWindow, resolve_utc_now
from larder.jobs.landing import (
    backfill,
    land_manual_batch,
    land_daily,
    land_requested_days,
)
from larder.operators.pages import PAGING_LIMIT
from larder.plans import sql
from larder.plans.snapshot import NOW, TODAY, create_scratch_bronze, restored_bronze
from larder.schema import KEY, RECORD_FIELDS
from larder.sources.tables import read_table, read_tables

REPORT_PERIOD = ReportWindow(date(2026, 1, 1), date(2026, 9, 9))
# Simulates user input, including one malformed date and one duplicate.
REQUESTED_DAYS = ("20260923", "20260930", "2026-09-23", "20260923")


def report_window(
    spark: SparkSession, data_dir: str, window: ReportWindow = REPORT_PERIOD
) -> DataFrame:
    """Filter source records to a report-date window, as every fetch does."""
    feed = read_table(spark, data_dir, "recall_feed")
    return feed.filter(window.matches()).select("feed_id", *RECORD_FIELDS)


REPORT_WINDOW_SQL = f"""
    SELECT feed_id, {sql.RECORD_COLUMNS} FROM {sql.DATED_FEED}
    WHERE reported BETWEEN DATE '2026-01-01' AND DATE '2026-09-09'"""


def lookback_window(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Dry-run the daily fetch, returning records reported from 14 days ago through yesterday."""
    return report_window(spark, data_dir, ReportWindow.lookback(today))


LOOKBACK_WINDOW_SQL = f"""
    SELECT feed_id, {sql.RECORD_COLUMNS} FROM {sql.DATED_FEED}
    WHERE {sql.TODAY} - reported BETWEEN 1 AND 14"""


def single_day_window(
    spark: SparkSession, data_dir: str, day: str = "20260923"
) -> DataFrame:
    """Dry-run a fetch for one report date, rejecting a malformed date before reading any data."""
    return report_window(spark, data_dir, ReportWindow.single_day(day))


SINGLE_DAY_WINDOW_SQL = f"""
    SELECT feed_id, {sql.RECORD_COLUMNS} FROM recall_feed WHERE report_date = '20260923'"""


def _landed_sql(label: str, condition: str, columns: str = sql.SOURCE_COLUMNS) -> str:
    return f"""
    SELECT 'bronze/food/2026/10/08/recalls_' || {label} || '.json' AS batch_key,
        row_number() OVER (PARTITION BY batch_key ORDER BY feed_id) - 1 AS pos, {columns}
    FROM {sql.DATED_FEED} WHERE {condition}"""


def daily_landing(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Land the last 14 days of records unmodified as one raw batch, and read it back."""
    bronze = create_scratch_bronze(spark)
    return bronze.read_landed(
        land_daily(read_table(spark, data_dir, "recall_feed"), bronze, now)
    )


DAILY_LANDING_SQL = _landed_sql(
    "'daily_20260924_20261007'", f"{sql.TODAY} - reported BETWEEN 1 AND 14"
)


def single_day_landing(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = REQUESTED_DAYS,
    now: datetime = NOW,
) -> DataFrame:
    """Land one batch per requested report date, and read the batches back."""
    bronze = create_scratch_bronze(spark)
    land_requested_days(read_table(spark, data_dir, "recall_feed"), bronze, days, now)
    return bronze.read_landed(bronze.landed_batches(), RECORD_FIELDS)


SINGLE_DAY_LANDING_SQL = _landed_sql(
    "'daily_' || report_date || '_' || report_date",
    "report_date IN ('20260923', '20260930')",
    sql.RECORD_COLUMNS,
)


def bronze_land(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Land the full source as one batch, including records outside any window, and read it back."""
    bronze = create_scratch_bronze(spark)
    return bronze.read_landed(
        land_manual_batch(read_table(spark, data_dir, "recall_feed"), bronze, now)
    )


BRONZE_LAND_SQL = _landed_sql("'1200'", "true")


def backfill_year_windows(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return one backfill window per calendar year, with its source record count."""
    return coverage.build_year_windows(
        read_table(spark, data_dir, "recall_feed"), today
    )


BACKFILL_YEAR_WINDOWS_SQL = f"""
    SELECT y::INT AS year, y || '0101' AS window_start, y || '1231' AS window_end,
        count(reported) AS source_records
    FROM generate_series(2004, 2026) AS years(y) LEFT JOIN {sql.DATED_FEED} ON year(reported) = y
    GROUP BY y"""


def backfill_year_plan(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Dry-run a backfill, returning each year's record count and whether it is still pending."""
    feed, objects = read_tables(spark, data_dir, "recall_feed", "bronze_objects")
    return coverage.build_backfill_plan(feed, objects, today)


BACKFILL_YEAR_PLAN_SQL = f"""
    SELECT *, NOT EXISTS (
        FROM bronze_objects
        WHERE {sql.IS_BATCH} AND ends_with(object_key, '/recalls_' || year || '_full.json')
    ) AS pending
    FROM ({BACKFILL_YEAR_WINDOWS_SQL})"""


def backfill_pending_years(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the years that still need to be backfilled."""
    return backfill_year_plan(spark, data_dir, today).filter("pending").drop("pending")


BACKFILL_PENDING_YEARS_SQL = f"""
    SELECT * EXCLUDE (pending) FROM ({BACKFILL_YEAR_PLAN_SQL}) WHERE pending"""


def backfill_load(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Land one batch for each year that the bronze folder lacks, and read the new batches back."""
    bronze = restored_bronze(spark, data_dir)
    return bronze.read_landed(
        backfill(read_table(spark, data_dir, "recall_feed"), bronze, now)
    )


BACKFILL_LOAD_SQL = _landed_sql(
    "year(reported) || '_full'",
    f"year(reported) IN (SELECT year FROM ({BACKFILL_PENDING_YEARS_SQL}))",
)


def backfill_force(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Backfill every year, even if already loaded, and report each new batch's record count."""
    bronze = restored_bronze(spark, data_dir)
    batches = backfill(
        read_table(spark, data_dir, "recall_feed"), bronze, now, force=True
    )
    batch_counts = bronze.read_landed(batches, [KEY]).groupBy("batch_key").count()
    return (
        backfill_year_plan(spark, data_dir, resolve_utc_now(now).date())
        .join(
            batch_counts.withColumn("year", extract_backfill_year(F.col("batch_key"))),
            "year",
            "left",
        )
        .select(
            "year",
            (~F.col("pending")).alias("was_loaded"),
            "batch_key",
            F.coalesce("count", F.lit(0)).alias("records"),
        )
    )


BACKFILL_FORCE_SQL = f"""
    SELECT year, NOT pending AS was_loaded,
        CASE WHEN source_records > 0 THEN 'bronze/food/2026/10/08/recalls_' || year || '_full.json'
            END AS batch_key,
        source_records AS records
    FROM ({BACKFILL_YEAR_PLAN_SQL})"""


def window_split_plan(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = (PAGING_LIMIT, 25),
    today: date = TODAY,
) -> DataFrame:
    """Split the backfill years into date ranges that stay within a pagination limit."""
    return coverage.split_windows(
        read_table(spark, data_dir, "recall_feed"), today, caps
    )


WINDOW_SPLIT_PLAN_SQL = f"""
    WITH RECURSIVE days AS (SELECT reported, count(*) AS n FROM {sql.DATED_FEED} GROUP BY ALL),
    windows(cap, first, last) AS (
        SELECT unnest([25000, 25]), make_date(y, 1, 1), make_date(y, 12, 31)
        FROM generate_series(2004, 2026) AS years(y)
        UNION ALL
        SELECT cap, unnest([first, cut]), unnest([cut - 1, last])
        FROM (SELECT *, first + ceil((last - first + 1) / 2)::INT AS cut FROM windows)
        WHERE first < last
            AND cap < (SELECT sum(n) FROM days WHERE reported BETWEEN first AND last))
    SELECT cap, first AS window_start, last AS window_end, sum(n)::BIGINT AS records,
        records > cap AS oversize
    FROM windows JOIN days ON reported BETWEEN first AND last
    GROUP BY cap, first, last HAVING records <= cap OR first = last"""


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving records that each lookback length captures, misses and refetches."""
    return coverage.compute_lookback_coverage(
        read_table(spark, data_dir, "recall_feed")
    )


LOOKBACK_COVERAGE_SQL = f"""
    WITH lengths AS (SELECT unnest([1, 7, 14, 30, 60]) AS lookback_days),
    fetches AS (
        SELECT lookback_days, len([
            d FOR d IN generate_series(1, lookback_days)
            IF epoch_us(published_at) <= epoch_us(reported + d::INT + INTERVAL 12 HOUR)]) AS n
        FROM {sql.DATED_FEED} JOIN lengths ON reported IS NOT NULL)
    SELECT lookback_days, count(*) FILTER (n > 0) AS caught, count(*) FILTER (n = 0) AS missed,
        coalesce(sum(n), 0)::BIGINT AS deliveries
    FROM lengths LEFT JOIN fetches USING (lookback_days) GROUP BY ALL"""


def uncovered_report_days(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find report-date gaps in daily batch coverage and count the source records in each."""
    bronze_records, feed = read_tables(spark, data_dir, "bronze_records", "recall_feed")
    return coverage.find_coverage_gaps(bronze_records, feed, today)


UNCOVERED_REPORT_DAYS_SQL = f"""
    WITH labels AS (
        SELECT DISTINCT unnest(regexp_extract(
            batch_key, '/recalls_daily_([0-9]+)_([0-9]+)[.]json$', ['head', 'tail']))
        FROM bronze_records),
    spans AS (
        SELECT {sql.parse_date("head")} AS first, {sql.parse_date("tail")} AS last FROM labels
        WHERE first <= last),
    days AS (
        SELECT unnest(generate_series(min(first), {sql.TODAY} - 1, INTERVAL 1 DAY))::DATE AS day
        FROM spans),
    missed AS (
        SELECT day, day - (row_number() OVER (ORDER BY day))::INT AS stretch
        FROM days ANTI JOIN spans ON day BETWEEN first AND last)
    SELECT min(day) AS gap_start, max(day) AS gap_end, count(DISTINCT day)::INT AS days,
        count(reported) AS source_records
    FROM missed LEFT JOIN {sql.DATED_FEED} ON reported = day GROUP BY stretch"""
