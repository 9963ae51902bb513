"""Change history rebuilt from overlapping deliveries; the silver table keeps only the latest state.

Every function takes ``deliveries``: one row per delivered record, with its ``batch_key`` and ``pos``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.batch_keys import day_prefix, extract_ingest_day
from larder.functions.dates import LOOKBACK_DAYS, to_day
from larder.functions.values import hash_columns
from larder.operators.latest import (
    get_earliest_records,
    drop_null_keys,
    latest_per_key,
    latest_with_delivery_count,
)
from larder.operators.runs import value_runs
from larder.operators.tallies import count_bitmap_positions, build_position_bitmaps
from larder.schema import KEY, LINEAGE, PLACEHOLDER_KEY, VALUE_FIELDS

# Natural key for recalls that have no recall number of their own.
IDENTIFYING_FIELDS = ("recalling_firm", "product_description", "recall_initiation_date")


def find_redelivered_keys(deliveries: DataFrame) -> DataFrame:
    """Return the recall numbers delivered more than once, with their row and batch counts."""
    by_key = drop_null_keys(deliveries).groupBy(KEY)
    return by_key.agg(
        F.count("*").alias("copies"), F.count_distinct("batch_key").alias("batches")
    ).filter(F.col("copies") > 1)


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Build each recall's SCD Type 2 history, with versions valid from ``from_batch`` to ``to_batch``."""
    return value_runs(deliveries, F.struct(*VALUE_FIELDS)).select(
        KEY,
        F.col("run").alias("version"),
        "value.*",
        "copies",
        "from_batch",
        "to_batch",
    )


def count_field_transitions(
    deliveries: DataFrame, fields: Sequence[str] = ("status", "classification")
) -> DataFrame:
    """Count each field's value transitions between consecutive deliveries of a recall."""
    transitions = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("previous")[name].alias("from_value"),
            F.col("value")[name].alias("to_value"),
        )
        for name in fields
    ]
    return (
        value_runs(deliveries, F.struct(*fields))
        .filter(F.col("run") > 1)
        .select(KEY, F.inline(F.array(*transitions)))
        .filter(~F.col("from_value").eqNullSafe(F.col("to_value")))
        .groupBy("field", "from_value", "to_value")
        .agg(F.count("*").alias("transitions"), F.count_distinct(KEY).alias("recalls"))
    )


def summarize_batch_changes(deliveries: DataFrame) -> DataFrame:
    """Count each batch's new, changed and unchanged records, and how many are still the latest."""
    predicates = {"records": F.lit(True), "keyless": F.isnull(KEY)}
    batch_counts = count_bitmap_positions(
        build_position_bitmaps(deliveries, predicates), predicates
    )

    change_type = F.when(F.col("run") == 1, "first_seen").otherwise("changed")
    events = F.stack(
        F.lit(2), "from_batch", change_type, "last_batch", F.lit("winners")
    )
    event_types = ("first_seen", "changed", "winners")
    event_counts = (
        value_runs(deliveries, hash_columns(*VALUE_FIELDS))
        .select(events.alias("batch_key", "kind"))
        .groupBy("batch_key")
        .agg(
            *(
                F.count_if(F.col("kind") == event_type).alias(event_type)
                for event_type in event_types
            )
        )
    )
    unchanged = (
        F.col("records") - F.col("keyless") - F.col("first_seen") - F.col("changed")
    )
    return (
        batch_counts.join(event_counts, "batch_key", "left")
        .fillna(0)
        .select(
            *batch_counts.columns,
            "first_seen",
            "changed",
            unchanged.alias("unchanged"),
            "winners"
        )
    )


def build_daily_snapshots(
    deliveries: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Count silver table recalls by classification and status as of the start of each date.

    All snapshots are built in one pass. Each recall is deduplicated to its latest record per interval
    between snapshot dates, and that record stays valid until the next interval with a redelivery.
    """
    as_of_dates = sorted(as_of_dates)
    start_index = F.coalesce(
        *(
            F.when(F.col("batch_key") < day_prefix(F.lit(day)), i)
            for i, day in enumerate(as_of_dates)
        )
    )
    visible_records = (
        drop_null_keys(deliveries)
        .filter(F.col("batch_key") < day_prefix(F.lit(as_of_dates[-1])))
        .select(KEY, *LINEAGE, "classification", "status", start_index.alias("first"))
    )
    end_index = F.lead("first", default=len(as_of_dates)).over(
        Window.partitionBy(KEY).orderBy("first")
    )
    as_of = F.explode(
        F.slice(F.lit(as_of_dates), F.col("first") + 1, F.col("end") - F.col("first"))
    )
    return (
        latest_per_key(visible_records, [KEY, "first"], LINEAGE)
        .withColumn("end", end_index)
        .withColumn("as_of", as_of)
        .groupBy("as_of", "classification", "status")
        .agg(F.count("*").alias("recall_count"))
    )


def compute_arrival_delays(
    deliveries: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize the delay in days between report and first delivery, per report date."""
    report_date = to_day(F.col("report_date"))
    delays = get_earliest_records(deliveries).select(
        report_date.alias("report_date"),
        F.datediff(extract_ingest_day(F.col("batch_key")), report_date).alias("delay"),
    )
    return (
        delays.groupBy("report_date")
        .agg(
            F.count("delay").alias("recalls"),
            F.min("delay").alias("min_delay"),
            F.avg("delay").alias("avg_delay"),
            F.max("delay").alias("max_delay"),
            F.count_if(F.col("delay") > lookback_days).alias("beyond_lookback"),
        )
        .filter(F.col("recalls") > 0)
    )


def resolve_placeholder_recalls(deliveries: DataFrame) -> DataFrame:
    """Return the distinct recalls that share the placeholder key, each with a stable surrogate key."""
    placeholder_records = deliveries.filter(F.col(KEY) == PLACEHOLDER_KEY).withColumn(
        "surrogate_key", F.hex(hash_columns(*IDENTIFYING_FIELDS))
    )
    return latest_with_delivery_count(placeholder_records, "surrogate_key").select(
        *IDENTIFYING_FIELDS,
        "surrogate_key",
        "status",
        "classification",
        "report_date",
        "copies"
    )
