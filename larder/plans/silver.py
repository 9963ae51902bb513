"""Bronze-to-silver queries, covering individual transformations and end-to-end loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.daily import run_increment
from larder.jobs.silver import load_records, merge_recalls, refresh
from larder.operators.cleaning import (
    build_silver_recalls,
    select_record_fields,
    parse_dates_with_error_count,
)
from larder.operators.latest import drop_null_keys, latest_with_delivery_count
from larder.operators.merge import classify_merge_actions
from larder.plans import sql
from larder.plans.landing import DAILY_LANDING_SQL
from larder.plans.snapshot import (
    NOW,
    create_scratch_bronze,
    create_scratch_warehouse,
    restore_stores,
    restored_warehouse,
)
from larder.runtime import materialize
from larder.schema import DATE_FIELDS, KEY, LINEAGE, RECORD_FIELDS
from larder.sources.tables import read_table
from larder.sources.warehouse import SILVER


def schema_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the silver fields from the source records and drop rows with null keys."""
    return drop_null_keys(
        select_record_fields(
            read_table(spark, data_dir, "recall_feed"), keep=["feed_id"]
        )
    )


SCHEMA_PROJECTION_SQL = f"""
    SELECT feed_id, {sql.RECORD_COLUMNS} FROM recall_feed WHERE recall_number IS NOT NULL"""


def parse_dates(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse the four date columns and count parse failures for each source record."""
    feed_df = read_table(spark, data_dir, "recall_feed")
    return parse_dates_with_error_count(feed_df.select("feed_id", *DATE_FIELDS), strict)


_PARSED = ", ".join(
    f"{sql.parse_date(f'raw.{name}')} AS {name}" for name in DATE_FIELDS
)
_LOST = " + ".join(
    f"(raw.{name} IS NOT NULL AND {sql.parse_date(f'raw.{name}')} IS NULL)::INT"
    for name in DATE_FIELDS
)
PARSE_DATES_SQL = (
    f"SELECT feed_id, {_PARSED}, {_LOST} AS unreadable FROM recall_feed AS raw"
)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recall's latest bronze record with its source batch and delivery count."""
    bronze_df = drop_null_keys(read_table(spark, data_dir, "bronze_records"))
    return latest_with_delivery_count(bronze_df, KEY).select(
        *RECORD_FIELDS, *LINEAGE, "copies"
    )


LATEST_PER_KEY_SQL = f"""
    SELECT {sql.RECORD_COLUMNS}, batch_key, pos, count(*) OVER (PARTITION BY recall_number) AS copies
    FROM {sql.DISTINCT_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY batch_key, pos) = copies"""


def silver_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the silver table directly from the source feed and read it by name."""
    feed_df = read_table(spark, data_dir, "recall_feed")
    merge_recalls(
        build_silver_recalls(feed_df, order=["feed_id"]),
        create_scratch_warehouse(spark),
    )
    return spark.table(SILVER)


SILVER_CREATE_SQL = f"FROM {sql.with_hazard_category(sql.with_parsed_dates(sql.latest_records('recall_feed', 'feed_id DESC')))}"


def silver_first_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Create the silver table from all bronze records and return it."""
    warehouse = create_scratch_warehouse(spark)
    load_records(read_table(spark, data_dir, "bronze_records"), warehouse, strict)
    return warehouse.stored_silver()


SILVER_FIRST_LOAD_SQL = (
    f"FROM {sql.with_hazard_category(sql.with_parsed_dates(sql.LATEST_RECORDS))}"
)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest bronze records into silver and return each row with its merge action."""
    warehouse = restored_warehouse(spark, data_dir)
    bronze_df = drop_null_keys(read_table(spark, data_dir, "bronze_records"))
    source_df = materialize(build_silver_recalls(bronze_df))
    actions_df = classify_merge_actions(warehouse.stored_silver(), source_df, KEY)
    merge_recalls(source_df, warehouse)
    return (
        warehouse.stored_silver().join(actions_df, KEY, "left").fillna("kept", "action")
    )


SILVER_UPSERT_SQL = f"""
    SELECT *, CASE
        WHEN recall_number NOT IN (SELECT recall_number FROM silver_recalls) THEN 'inserted'
        WHEN recall_number IN (SELECT recall_number FROM bronze_records) THEN 'updated'
        ELSE 'kept' END AS action
    FROM {sql.with_hazard_category(sql.merge_into_silver("bronze_records"))}"""


def silver_refresh(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the main load: merge all raw JSON batches into the silver table and return it."""
    bronze, warehouse = restore_stores(spark, data_dir)
    refresh(bronze, warehouse, strict)
    return warehouse.stored_silver()


SILVER_REFRESH_SQL = (
    f"FROM {sql.with_hazard_category(sql.merge_into_silver(sql.SCANNED_RECORDS))}"
)


def daily_increment(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest the lookback window, merge only that batch, republish gold and return silver."""
    bronze = create_scratch_bronze(spark)
    warehouse = restored_warehouse(spark, data_dir)
    run_increment(read_table(spark, data_dir, "recall_feed"), bronze, warehouse, now)
    return warehouse.stored_silver()


DAILY_INCREMENT_SQL = (
    f"FROM {sql.with_hazard_category(sql.merge_into_silver(f'({DAILY_LANDING_SQL})'))}"
)
