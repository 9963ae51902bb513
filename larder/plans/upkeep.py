"""Maintenance queries: audits, compaction, rechecks and retractions."""

import uuid
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.analytics.batches import raw_elements
from larder.jobs import audit
from larder.jobs.compaction import compact
from larder.jobs.recheck import recheck_open_recalls
from larder.jobs.retraction import retract
from larder.jobs.silver import load_records, merge_recalls
from larder.plans import sql
from larder.plans.gold import GOLD_PUBLISH_SQL
from larder.plans.quality import QUALITY_CHECK_SUITE_SQL
from larder.plans.snapshot import (
    NOW,
    TODAY,
    create_scratch_bronze,
    create_scratch_warehouse,
    restored_bronze,
    restored_warehouse,
)
from larder.schema import GOLD_SCHEMAS
from larder.sources.envelopes import as_unpacked
from larder.sources.tables import read_silver, read_table

FAULTY_DELIVERY = "bronze/food/2026/09/24/"


def audited_load(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Load the silver snapshot, merge the bronze records and return both loads' audit history."""
    warehouse = create_scratch_warehouse(spark, database=f"larder_{uuid.uuid4().hex}")
    initial_load = partial(merge_recalls, read_silver(spark, data_dir))
    incremental_load = partial(
        load_records, read_table(spark, data_dir, "bronze_records")
    )
    for load in (initial_load, incremental_load):
        audit.run_audited_load(load, warehouse, today)
    return warehouse.audit_history.read()


_MEASURES_SQL = f"""
    {QUALITY_CHECK_SUITE_SQL}
    UNION ALL SELECT 0, 'gold_rows', name, count(gold_table), NULL
    FROM unnest({list(GOLD_SCHEMAS)}) AS names(name)
    LEFT JOIN ({GOLD_PUBLISH_SQL}) ON gold_table = name GROUP BY name"""

AUDITED_LOAD_SQL = f"""
    WITH merged AS MATERIALIZED {sql.merge_into_silver("bronze_records")},
    measures AS (
        SELECT 1 AS load_no, * FROM ({_MEASURES_SQL})
        UNION ALL SELECT 2, * FROM (WITH silver_recalls AS (FROM merged) {_MEASURES_SQL})),
    shares AS (
        SELECT *, value / max(value) FILTER (metric = 'total_rows') OVER (PARTITION BY load_no)
            AS share
        FROM measures)
    SELECT * EXCLUDE share, coalesce(CASE
        WHEN metric = 'duplicate_keys' THEN value > 0
        WHEN metric = 'min_lag' THEN value < 0
        WHEN metric = 'latest_report' THEN day IS NULL OR day < {sql.TODAY} - 14
        WHEN check_no = 5 THEN share > lag(share) OVER (PARTITION BY metric ORDER BY load_no)
        END, false) AS alert
    FROM shares"""


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all readable raw batches into a new folder and return every element in it."""
    compacted_bronze = create_scratch_bronze(spark)
    compact(restored_bronze(spark, data_dir), compacted_bronze)
    return raw_elements(compacted_bronze.bodies())


def open_recall_recheck(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Refetch open recalls older than the lookback window and return the outcome for each."""
    bronze = create_scratch_bronze(spark)
    warehouse = restored_warehouse(spark, data_dir)
    return recheck_open_recalls(
        read_table(spark, data_dir, "recall_feed"), bronze, warehouse, now
    )


OPEN_RECALL_RECHECK_SQL = f"""
    WITH due AS (
        SELECT {sql.RECORD_COLUMNS} FROM silver_recalls
        WHERE status IS DISTINCT FROM 'Terminated'
            AND coalesce(report_date < {sql.TODAY} - 14, true)),
    fetched AS (
        FROM {sql.with_parsed_dates(sql.latest_records("recall_feed", "feed_id DESC"))}
        SEMI JOIN due USING (recall_number)),
    outcomes AS (
        SELECT *, 'withdrawn' AS outcome FROM due ANTI JOIN fetched USING (recall_number)
        UNION ALL SELECT *, 'changed' FROM (FROM fetched EXCEPT FROM due)
        UNION ALL SELECT *, 'unchanged' FROM (FROM fetched INTERSECT FROM due))
    SELECT * EXCLUDE outcome, outcome FROM {sql.with_hazard_category("outcomes")}"""


def batch_retraction(
    spark: SparkSession,
    data_dir: str,
    prefix: str = FAULTY_DELIVERY,
    today: date = TODAY,
) -> DataFrame:
    """Load all bronze records, retract batches under ``prefix`` and return affected recalls."""
    bronze_df = read_table(spark, data_dir, "bronze_records")
    warehouse = create_scratch_warehouse(spark)
    load_records(bronze_df, warehouse)
    faulty_df = bronze_df.filter(F.col("batch_key").startswith(prefix))
    return retract(faulty_df, as_unpacked(bronze_df), warehouse, today)


BATCH_RETRACTION_SQL = f"""
    WITH remaining AS (FROM bronze_records WHERE NOT starts_with(batch_key, '{FAULTY_DELIVERY}')),
    fallback AS {sql.latest_records("remaining")}
    SELECT old.recall_number, restored.* EXCLUDE recall_number,
        if(fallback.batch_key IS NULL, 'removed', 'restored') AS action,
        old.batch_key AS withdrawn_batch, fallback.batch_key AS restored_batch
    FROM {sql.LATEST_RECORDS} AS old
    LEFT JOIN fallback USING (recall_number)
    LEFT JOIN {sql.with_hazard_category(sql.with_parsed_dates("fallback"))} AS restored USING (recall_number)
    WHERE starts_with(old.batch_key, '{FAULTY_DELIVERY}')"""
