"""Deduplicate records to one row per key.

"Latest" always refers to delivery order (batch key, then position), never a date in the record.
The entire row is selected, so a null in it overwrites an older value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.runtime import materialize
from larder.schema import KEY, LINEAGE

# Maximum number of batch keys in an IN filter (about a megabyte of keys).
MAX_NAMED_BATCHES = 10_000


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies a row number filter both before and after the shuffle, so each input task emits
    at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by the ``order`` columns."""
    return top_per_group(df, key, [F.desc(name) for name in order], 1).drop("place")


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop records with a null recall number. Placeholder and empty values are kept."""
    return df.filter(F.col(KEY).isNotNull())


def get_latest_records(df: DataFrame, order: Sequence[str] = LINEAGE) -> DataFrame:
    """Return the latest delivered record for each recall."""
    return latest_per_key(drop_null_keys(df), [KEY], order)


def get_earliest_records(df: DataFrame) -> DataFrame:
    """Return the earliest delivered record for each recall."""
    return top_per_group(drop_null_keys(df), [KEY], LINEAGE, 1).drop("place")


def latest_batch_per_key(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return the latest ``batch_key`` for each ``key``, plus any extra aggregates."""
    return df.groupBy(key).agg(F.max("batch_key").alias("batch_key"), *extra_aggs)


def prune_superseded_batches(df: DataFrame, latest_batches: DataFrame) -> DataFrame:
    """Prefilter to the batches from ``latest_batch_per_key`` when only latest records are needed.

    Deliveries overlap, so later batches often supersede every record of an earlier one. Such a
    batch is dropped at scan time, so its text is never sorted or shuffled. Pruning is skipped if
    the required batch keys cannot form an IN filter: there are too many, or one is null or
    contains a Unicode replacement character.
    """
    batch_keys = [
        key
        for (key,) in latest_batches.select("batch_key")
        .distinct()
        .take(MAX_NAMED_BATCHES + 1)
    ]
    if len(batch_keys) > MAX_NAMED_BATCHES or any(
        key is None or "\ufffd" in key for key in batch_keys
    ):
        return df
    return df.filter(F.col("batch_key").isin(batch_keys))


def latest_with_delivery_count(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record per non-null ``key`` and its distinct delivery count, ``copies``."""
    latest_batches = materialize(
        latest_batch_per_key(df, key, F.count_distinct(*LINEAGE).alias("copies"))
    )
    # Prevent a broadcast join: the counts grow with key cardinality but look small in Parquet.
    counts = latest_batches.select(key, "copies").hint("merge")
    return latest_per_key(
        prune_superseded_batches(df, latest_batches), [key], LINEAGE
    ).join(counts, key)
