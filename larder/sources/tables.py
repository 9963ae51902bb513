"""Readers for the input tables, each a ``<name>.parquet`` file or folder in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from larder.functions.hazard import with_hazard
from larder.schema import (
    DATE_FIELDS,
    KEY,
    RECORD_FIELDS,
    SOURCE_FIELDS,
    TEXT_FIELDS,
    columns_ddl,
    record_type,
)

SCHEMAS = {
    "recall_feed": f"feed_id bigint, published_at timestamp, {columns_ddl('string', SOURCE_FIELDS)}",
    "fetch_runs": "run_id bigint, started_at timestamp, job string, argument string, bucket string",
    "fetch_pages": (
        "page_id bigint, run_id bigint, skip bigint, attempt int, received_at timestamp, "
        "http_status int, meta struct<results struct<total bigint>, last_updated string>, "
        f"results array<{record_type()}>"
    ),
    "bronze_objects": "object_key string, modified_at timestamp, body string",
    "bronze_records": f"batch_key string, pos bigint, {columns_ddl('string', RECORD_FIELDS)}",
    "silver_recalls": (
        f"{columns_ddl('string', (KEY, *TEXT_FIELDS))}, {columns_ddl('date', DATE_FIELDS)}"
    ),
    "hazard_reviews": "review_id bigint, reason_for_recall string, reviewed_label string",
    "hazard_rules": (
        "rule_id bigint, rule_set string, priority int, category string, keyword string"
    ),
}

# A stream processes a backlog in micro-batches of at most this many input bytes.
BYTES_PER_ARRIVAL = 256 * 1024**3
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``silver_recalls`` and add the hazard label, which the input table does not store."""
    return with_hazard(read_table(spark, data_dir, "silver_recalls"))


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader with bounded micro-batches and no effective file age limit."""
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_ARRIVAL, maxFileAge=MAX_FILE_AGE
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up each new file."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    return (
        file_stream(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
