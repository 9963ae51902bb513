"""Query plans for the gold tables and the jobs that publish them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import summaries
from larder.jobs.daily import bronze_to_gold, run_daily
from larder.jobs.gold import (
    GroupCounts,
    compute_group_deltas,
    get_group_memberships,
    build_delta_report,
    publish,
)
from larder.operators.cleaning import build_silver_recalls
from larder.plans import sql
from larder.plans.landing import DAILY_LANDING_SQL
from larder.plans.snapshot import (
    NOW,
    TODAY,
    create_scratch_warehouse,
    restored_bronze,
    restore_stores,
)
from larder.runtime import materialize, scratch_folder
from larder.sources.tables import read_silver, read_table


def recalls_by_year_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by report year and classification."""
    return summaries.count_by_year_and_class(
        read_table(spark, data_dir, "silver_recalls")
    )


RECALLS_BY_YEAR_CLASS_SQL = """
    SELECT year(report_date)::INT AS year, classification, count(*) AS recall_count
    FROM silver_recalls WHERE year IS NOT NULL GROUP BY ALL"""


def recalls_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by the recalling firm's state, for the map."""
    return summaries.count_by_state(read_table(spark, data_dir, "silver_recalls"))


RECALLS_BY_STATE_SQL = """
    SELECT state, count(state) AS recall_count FROM silver_recalls
    GROUP BY ALL HAVING recall_count > 0"""


def recalls_by_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 firms by recall count."""
    return summaries.top_firms(read_table(spark, data_dir, "silver_recalls"))


RECALLS_BY_FIRM_SQL = """
    SELECT recalling_firm, count(recalling_firm) AS recall_count FROM silver_recalls
    GROUP BY ALL HAVING recall_count > 0 ORDER BY recall_count DESC, recalling_firm LIMIT 20"""


def recalls_by_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by report year and hazard category."""
    return summaries.count_by_year_and_hazard(read_silver(spark, data_dir))


RECALLS_BY_HAZARD_SQL = f"""
    SELECT year(report_date)::INT AS year, hazard_category, count(*) AS recall_count
    FROM {sql.SILVER} WHERE year IS NOT NULL GROUP BY ALL"""


def disclosure_lag(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the days between each recall's initiation date and report date."""
    return summaries.compute_disclosure_lags(
        read_table(spark, data_dir, "silver_recalls"), today
    )


DISCLOSURE_LAG_SQL = f"""
    SELECT recall_number, recalling_firm, classification, recall_initiation_date, report_date,
        lag_days
    FROM {sql.LAGS}"""


def latest_class_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most recently reported Class I (most severe) recalls."""
    return summaries.latest_class_one(read_silver(spark, data_dir))


LATEST_CLASS_ONE_SQL = f"""
    SELECT recall_number, recalling_firm, state, product_description, reason_for_recall,
        hazard_category, report_date, status
    FROM {sql.SILVER} WHERE classification = 'Class I'
    QUALIFY row_number() OVER (ORDER BY report_date DESC NULLS LAST, recall_number) <= 25"""


def hazard_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hazard category's share of all recalls, including those matching no rule."""
    return summaries.compute_hazard_shares(read_silver(spark, data_dir))


HAZARD_SHARE_SQL = f"""
    SELECT hazard_category, count(*) AS recalls,
        100 * count(*) / (SELECT count(*) FROM silver_recalls) AS pct
    FROM {sql.SILVER} GROUP BY hazard_category"""


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to ten rows from each of the five small gold tables."""
    return summaries.preview_gold_tables(
        summaries.build_gold_tables(read_silver(spark, data_dir), TODAY)
    )


GOLD_PREVIEW_SQL = f"""
    WITH stacked AS (
        SELECT 'recalls_by_year_class' AS gold_table, year, classification AS item, recall_count
        FROM ({RECALLS_BY_YEAR_CLASS_SQL})
        UNION ALL SELECT 'recalls_by_hazard', * FROM ({RECALLS_BY_HAZARD_SQL})
        UNION ALL SELECT 'recalls_by_state', NULL, * FROM ({RECALLS_BY_STATE_SQL})
        UNION ALL SELECT 'recalls_by_firm', NULL, * FROM ({RECALLS_BY_FIRM_SQL})
        UNION ALL BY NAME SELECT 'latest_class_one' AS gold_table, recall_number AS item, *
        FROM ({LATEST_CLASS_ONE_SQL}))
    SELECT gold_table,
        row_number() OVER (PARTITION BY gold_table ORDER BY coalesce(year, recall_count) DESC,
            report_date DESC NULLS LAST, item NULLS FIRST)::INT AS place,
        year, item, recall_count, recalling_firm, state, report_date, status
    FROM stacked QUALIFY place <= 10"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of recall and firm counts over year, classification, hazard and state."""
    return summaries.build_dashboard_cube(read_silver(spark, data_dir))


DASHBOARD_CUBE_SQL = f"""
    SELECT grouping(year, classification, hazard_category, state)::INT AS rolled_up,
        year, classification, hazard_category, state,
        count(*) AS recall_count, count(DISTINCT recalling_firm) AS firms
    FROM (SELECT *, year(report_date)::INT AS year FROM {sql.SILVER}) WHERE year IS NOT NULL
    GROUP BY CUBE (year, classification, hazard_category, state) HAVING recall_count > 0"""


def gold_publish(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Publish all six gold tables from silver and return their stored rows."""
    warehouse = create_scratch_warehouse(spark)
    publish(read_silver(spark, data_dir), warehouse, today)
    return summaries.gold_rows(warehouse.gold())


def _gold_rows_sql(recalls_sql: str) -> str:
    return f"""
    WITH silver AS (SELECT *, year(report_date)::INT AS year FROM {sql.with_hazard_category(recalls_sql)})
    SELECT 'recalls_by_year_class' AS gold_table, year, classification AS item, count(*) AS amount
    FROM silver WHERE year IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'recalls_by_hazard', year, hazard_category, count(*)
    FROM silver WHERE year IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'recalls_by_state', NULL, state, count(*)
    FROM silver WHERE state IS NOT NULL GROUP BY state
    UNION ALL (SELECT 'recalls_by_firm', NULL, recalling_firm, count(*)
        FROM silver WHERE recalling_firm IS NOT NULL GROUP BY 3 ORDER BY 4 DESC, 3 LIMIT 20)
    UNION ALL SELECT 'disclosure_lag', NULL, recall_number, lag_days FROM {sql.with_lag_days("silver")}
    UNION ALL SELECT 'latest_class_one', NULL, recall_number,
        row_number() OVER (ORDER BY report_date DESC NULLS LAST, recall_number) AS place
    FROM silver WHERE classification = 'Class I' QUALIFY place <= 25"""


GOLD_PUBLISH_SQL = _gold_rows_sql("silver_recalls")


def bronze_to_gold_run(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run an initial load from bronze JSON files to the gold tables and return their rows."""
    warehouse = create_scratch_warehouse(spark)
    bronze_to_gold(restored_bronze(spark, data_dir), warehouse, today)
    return summaries.gold_rows(warehouse.gold())


BRONZE_TO_GOLD_RUN_SQL = _gold_rows_sql(
    sql.with_parsed_dates(sql.latest_records(sql.SCANNED_RECORDS))
)


def daily_run(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the daily job: land the lookback window, refresh silver and republish gold."""
    bronze, warehouse = restore_stores(spark, data_dir)
    run_daily(read_table(spark, data_dir, "recall_feed"), bronze, warehouse, now)
    return summaries.gold_rows(warehouse.gold())


DAILY_RUN_SQL = _gold_rows_sql(
    sql.merge_into_silver(
        f"""(
        WITH landed AS (SELECT batch_key, pos, {sql.RECORD_COLUMNS} FROM ({DAILY_LANDING_SQL}))
        SELECT * FROM landed
        UNION ALL SELECT * FROM {sql.SCANNED_RECORDS} ANTI JOIN landed USING (batch_key))"""
    )
)


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a merge's deltas to the stored yearly counts and report the change per group."""
    existing = get_group_memberships(read_silver(spark, data_dir))
    incoming = get_group_memberships(
        build_silver_recalls(read_table(spark, data_dir, "bronze_records"))
    )
    deltas = materialize(compute_group_deltas(existing, incoming))

    counts = GroupCounts(spark, scratch_folder(spark, "counts").path)
    counts.rebuild(existing)
    counts_before = counts.read()
    counts.apply(deltas, merge_id="bronze_records")
    return build_delta_report(counts_before, deltas, counts.read())


GOLD_INCREMENTAL_UPDATE_SQL = f"""
    WITH sides AS (
        SELECT true AS old, * FROM {sql.SILVER}
        UNION ALL SELECT false, * FROM {sql.with_hazard_category(sql.merge_into_silver("bronze_records"))}),
    members AS (
        SELECT recall_number, year(report_date)::INT AS year, classification, hazard_category,
            bool_or(old) AS was_in, bool_or(NOT old) AS is_in
        FROM sides WHERE report_date IS NOT NULL GROUP BY ALL)
    SELECT year, classification, hazard_category, count(*) FILTER (was_in) AS count_before,
        count(*) FILTER (NOT was_in) AS entered, count(*) FILTER (NOT is_in) AS exited,
        count(*) FILTER (is_in) AS count_after
    FROM members GROUP BY ALL"""
