"""Reconcile the silver table against the bronze records and the source feed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import ReportWindow
from larder.functions.values import hash_columns
from larder.operators.cleaning import build_silver_recalls, parse_dates
from larder.operators.latest import (
    drop_null_keys,
    latest_batch_per_key,
    get_latest_records,
    prune_superseded_batches,
)
from larder.operators.merge import classify_merge_actions, anti_join_on_key
from larder.schema import KEY, VALUE_FIELDS


def count_rows_per_stage(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the rows at each stage of a load, from bronze records to the merged silver table."""
    raw = bronze.agg(
        F.count("*").alias("delivered"),
        F.count_if(F.isnull(KEY)).alias("keyless"),
        F.count_distinct(KEY).alias("unique_recalls"),
    )
    action = F.col("action")
    source = build_silver_recalls(bronze)
    target_only = anti_join_on_key(silver, source, [KEY]).select(
        KEY, F.lit("kept").alias("action")
    )
    merged = target_only.unionByName(classify_merge_actions(silver, source, KEY)).agg(
        F.count_if(action != "kept").alias("cleaned"),
        F.count_if(action != "inserted").alias("silver_before"),
        F.count_if(action == "inserted").alias("inserted"),
        F.count("*").alias("silver_after"),
    )
    raw_counts, merge_counts = (
        df.unpivot([], df.columns, "stage", "row_count") for df in (raw, merged)
    )
    return raw_counts.unionByName(merge_counts)


def find_field_changes(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the old and new value of each silver field that merging ``bronze`` would change."""
    candidates = prune_superseded_batches(
        bronze, latest_batch_per_key(drop_null_keys(bronze), KEY)
    )
    joined = silver.alias("old").join(
        parse_dates(get_latest_records(candidates)).alias("new"), KEY
    )

    def diff_field(name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        values = old.cast("string").alias("old_value"), new.cast("string").alias(
            "new_value"
        )
        return F.when(
            ~old.eqNullSafe(new), F.struct(F.lit(name).alias("field"), *values)
        )

    changes = joined.select(KEY, F.inline(F.array(*map(diff_field, VALUE_FIELDS))))
    return changes.filter(F.col("field").isNotNull())


def reconcile_with_source(feed: DataFrame, silver: DataFrame, today: date) -> DataFrame:
    """Find recalls that are ``missing`` or ``stale`` in silver, or ``withdrawn`` from the source.

    ``in_lookback`` flags the rows that today's fetch would repair automatically.
    """

    def select_for_comparison(
        recalls: DataFrame, alias: str, *extra_columns: str
    ) -> DataFrame:
        summary = F.struct(
            "status", "report_date", hash_columns(*VALUE_FIELDS).alias("content")
        )
        return recalls.select(KEY, summary.alias(alias), *extra_columns)

    source = get_latest_records(
        select_for_comparison(parse_dates(feed), "source", "feed_id"), ["feed_id"]
    )
    finding = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("source"), "withdrawn")
        .when(F.col("stored.content") != F.col("source.content"), "stale")
    )
    window = ReportWindow.lookback(today)
    in_lookback = (
        F.col("source.report_date").between(window.start, window.end).eqNullSafe(True)
    )
    return (
        source.join(select_for_comparison(silver, "stored"), KEY, "full")
        .select(
            KEY,
            finding.alias("finding"),
            F.col("stored.status").alias("stored_status"),
            F.col("source.status").alias("source_status"),
            in_lookback.alias("in_lookback"),
        )
        .filter(F.col("finding").isNotNull())
    )
