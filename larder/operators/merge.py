"""Upserts between tables that hold one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.runtime import is_broadcastable


def merge(target: DataFrame, source: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing entire rows. Key matching is null-safe.

    If Spark can broadcast the source keys, the target is scanned without a shuffle. The source
    is read twice, so it should be a stored table, which also gives Spark its size statistics.
    """
    return anti_join_on_key(target, source, key_cols).unionByName(
        source.select(target.columns)
    )


def anti_join_on_key(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the target rows with no null-safe key match in the source, which ``merge`` keeps."""
    source_keys = source.select(
        *(F.col(name).alias(f"changed_{name}") for name in key_cols)
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"changed_{name}")) for name in key_cols
    ]
    return target.join(source_keys, join_condition, "left_anti")


def classify_merge_actions(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return each non-null source key with its merge ``action``: ``updated`` or ``inserted``."""
    matches = prefilter_by_keys(target.select(key), source, key).withColumn(
        "action", F.lit("updated")
    )
    return source.select(key).join(matches, key, "left").fillna("inserted", "action")


def prefilter_by_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Prefilter the target by the source keys, ahead of a join that needs only matching rows.

    If the keys can be broadcast, unmatched rows are dropped during the scan and never shuffled.
    Otherwise the target is returned unfiltered.
    """
    source_keys = source.select(key)
    return (
        target.join(source_keys, key, "left_semi")
        if is_broadcastable(source_keys)
        else target
    )


def filter_newer_versions(
    source: DataFrame, target: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the source rows that have a new key or a higher version than the target's.

    Upserting only these rows is idempotent and independent of arrival order.
    """
    target_versions = target.select(
        F.col(key).alias("stored_key"), F.struct(*version_cols).alias("stored")
    )
    is_stale = (F.col(key) == F.col("stored_key")) & (
        F.struct(*version_cols) <= F.col("stored")
    )
    return source.join(target_versions, is_stale, "left_anti")
