"""Data quality checks and reconciliations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import history, quality, reconciliation, summaries
from larder.jobs.checks import run_checks
from larder.plans import sql
from larder.plans.snapshot import TODAY
from larder.schema import VALUE_FIELDS
from larder.sources.tables import read_silver, read_table, read_tables


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table's row count and latest report date."""
    return quality.check_freshness(read_table(spark, data_dir, "silver_recalls"))


DQ_FRESHNESS_SQL = """
    FROM silver_recalls SELECT count(recall_number) AS total_rows, max(report_date) AS latest_report
    """


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate recall numbers in bronze, which must be deduplicated before a merge."""
    return history.find_redelivered_keys(read_table(spark, data_dir, "bronze_records"))


DQ_DUPLICATE_KEYS_SQL = """
    SELECT recall_number, count(recall_number) AS copies, count(DISTINCT batch_key) AS batches
    FROM bronze_records GROUP BY ALL HAVING copies > 1"""


def dq_placeholder_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows with a placeholder recall number."""
    return quality.count_placeholder_keys(read_table(spark, data_dir, "silver_recalls"))


DQ_PLACEHOLDER_KEYS_SQL = """
    SELECT count(*) FILTER (recall_number = 'N/A') AS na_recall_numbers FROM silver_recalls"""


def dq_hazard_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver recalls by hazard category, sorted by descending count."""
    return summaries.count_by_hazard(read_silver(spark, data_dir))


DQ_HAZARD_SPLIT_SQL = (
    f"SELECT hazard_category, count(*) AS recalls FROM {sql.SILVER} GROUP BY ALL"
)


def dq_null_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null report dates and null initiation dates in silver."""
    return quality.count_null_dates(read_table(spark, data_dir, "silver_recalls"))


DQ_NULL_DATES_SQL = """
    SELECT nullif(count(*), 0) - count(report_date) AS null_report_date,
        nullif(count(*), 0) - count(recall_initiation_date) AS null_initiation_date
    FROM silver_recalls"""


def dq_lag_stats(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute the minimum, mean and maximum disclosure lag."""
    return quality.compute_lag_stats(
        read_table(spark, data_dir, "silver_recalls"), today
    )


DQ_LAG_STATS_SQL = f"""
    SELECT min(lag_days) AS min_lag, avg(lag_days) AS avg_lag, max(lag_days) AS max_lag,
        count(*) AS rows_in_table
    FROM {sql.LAGS}"""


def dq_longest_lags(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the five longest disclosure lags with their firm and dates."""
    return quality.find_longest_lags(
        read_table(spark, data_dir, "silver_recalls"), today
    )


DQ_LONGEST_LAGS_SQL = f"""
    SELECT recall_number, recalling_firm, recall_initiation_date, report_date, lag_days
    FROM {sql.LAGS} QUALIFY row_number() OVER (ORDER BY lag_days DESC, recall_number) <= 5"""


def quality_check_suite(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run all seven checks and return a combined report. A duplicate key fails the run."""
    return run_checks(read_silver(spark, data_dir), today)


QUALITY_CHECK_SUITE_SQL = f"""
    SELECT 1 AS check_no, 'total_rows' AS metric, NULL::VARCHAR AS item,
        total_rows::DOUBLE AS value, NULL::DATE AS day
    FROM ({DQ_FRESHNESS_SQL})
    UNION ALL SELECT 1, 'latest_report', NULL, NULL, latest_report FROM ({DQ_FRESHNESS_SQL})
    UNION ALL SELECT 2, 'duplicate_keys', NULL, count(DISTINCT recall_number), NULL
    FROM (FROM silver_recalls QUALIFY count(*) OVER (PARTITION BY recall_number) > 1)
    UNION ALL SELECT 3, 'na_recall_numbers', NULL, *, NULL FROM ({DQ_PLACEHOLDER_KEYS_SQL})
    UNION ALL SELECT 4, 'recalls', *, NULL FROM ({DQ_HAZARD_SPLIT_SQL})
    UNION ALL SELECT 5, metric, NULL, value, NULL
    FROM ({DQ_NULL_DATES_SQL}) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
    UNION ALL SELECT 6, metric, NULL, value, NULL
    FROM ({DQ_LAG_STATS_SQL}) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
    UNION ALL SELECT 7, 'lag_days', recall_number, lag_days, NULL FROM ({DQ_LONGEST_LAGS_SQL})"""


def dq_date_faults(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find silver recalls with missing, out-of-range or out-of-order dates."""
    return quality.find_date_violations(
        read_table(spark, data_dir, "silver_recalls"), today
    )


DQ_DATE_FAULTS_SQL = " UNION ALL ".join(
    f"""SELECT recall_number, '{violation}' AS fault, recall_initiation_date, report_date,
        termination_date FROM silver_recalls WHERE {condition}"""
    for violation, condition in {
        "no_report_date": "report_date IS NULL",
        "no_initiation_date": "recall_initiation_date IS NULL",
        "initiation_too_early": "year(recall_initiation_date) < 2004",
        "initiation_in_future": f"recall_initiation_date > {sql.TODAY}",
        "report_in_future": f"report_date > {sql.TODAY}",
        "report_before_initiation": "report_date < recall_initiation_date",
        "termination_before_initiation": "termination_date < recall_initiation_date",
    }.items()
)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each load stage, from bronze records to the merged silver table."""
    bronze_df, silver_df = read_tables(
        spark, data_dir, "bronze_records", "silver_recalls"
    )
    return reconciliation.count_rows_per_stage(bronze_df, silver_df)


LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS row_count FROM {relation}"
    for stage, relation in {
        "delivered": "bronze_records",
        "keyless": "bronze_records WHERE recall_number IS NULL",
        "unique_recalls": f"(SELECT DISTINCT recall_number FROM {sql.DISTINCT_RECORDS})",
        "cleaned": sql.LATEST_RECORDS,
        "silver_before": "silver_recalls",
        "inserted": f"{sql.LATEST_RECORDS} ANTI JOIN silver_recalls USING (recall_number)",
        "silver_after": sql.merge_into_silver("bronze_records"),
    }.items()
)


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the next merge will apply to existing recalls."""
    bronze_df, silver_df = read_tables(
        spark, data_dir, "bronze_records", "silver_recalls"
    )
    return reconciliation.find_field_changes(bronze_df, silver_df)


MERGE_CHANGE_FEED_SQL = f"""
    WITH old AS (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_recalls)
        UNPIVOT INCLUDE NULLS (old_value FOR field IN ({sql.VALUE_COLUMNS}))),
    new AS (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {sql.with_parsed_dates(sql.LATEST_RECORDS)})
        UNPIVOT INCLUDE NULLS (new_value FOR field IN ({sql.VALUE_COLUMNS})))
    SELECT recall_number, field, old_value, new_value
    FROM old JOIN new USING (recall_number, field) WHERE old_value IS DISTINCT FROM new_value"""


def source_reconciliation(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find missing, stale and withdrawn recalls, including those outside the daily lookback."""
    feed_df, silver_df = read_tables(spark, data_dir, "recall_feed", "silver_recalls")
    return reconciliation.reconcile_with_source(feed_df, silver_df, today)


_DIFFERS = " OR ".join(
    f"stored.{name} IS DISTINCT FROM served.{name}" for name in VALUE_FIELDS
)
SOURCE_RECONCILIATION_SQL = f"""
    SELECT recall_number,
        CASE WHEN stored.recall_number IS NULL THEN 'missing'
            WHEN served.recall_number IS NULL THEN 'withdrawn'
            WHEN {_DIFFERS} THEN 'stale' END AS finding,
        stored.status AS stored_status, served.status AS source_status,
        coalesce({sql.TODAY} - served.report_date BETWEEN 1 AND 14, false) AS in_lookback
    FROM silver_recalls AS stored
    FULL JOIN {sql.with_parsed_dates(sql.latest_records("recall_feed", "feed_id DESC"))} AS served USING (recall_number)
    WHERE finding IS NOT NULL"""
