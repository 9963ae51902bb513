"""Recheck open recalls that have aged out of the daily window."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import ReportWindow, resolve_utc_now
from larder.functions.values import hash_columns
from larder.jobs.gold import publish
from larder.jobs.landing import land_manual_batch
from larder.jobs.silver import load_batches
from larder.operators.skew import salted_join
from larder.runtime import materialize, staged
from larder.schema import KEY, TERMINATED, VALUE_FIELDS
from larder.sources.bronze import BronzeFolder
from larder.sources.warehouse import Warehouse


def find_recalls_to_recheck(silver: DataFrame, today: date) -> DataFrame:
    """Return the recalls that are neither terminated nor covered by the lookback window."""
    is_in_lookback = F.col("report_date") >= ReportWindow.lookback(today).start
    is_closed = F.col("status") == TERMINATED
    return silver.filter(~(is_closed | is_in_lookback).eqNullSafe(True))


def recheck_open_recalls(
    feed: DataFrame,
    bronze: BronzeFolder,
    warehouse: Warehouse,
    now: datetime | None = None,
) -> DataFrame:
    """Land the source records of recalls due for a recheck as one batch, merge and republish gold.

    Returns the current row of each rechecked recall with its ``outcome``: ``changed``,
    ``unchanged``, or ``withdrawn`` if it is no longer in the source.
    """
    now = resolve_utc_now(now)
    candidates = find_recalls_to_recheck(warehouse.stored_silver(), now.date())
    prev_hashes = materialize(
        candidates.select(KEY, hash_columns(*VALUE_FIELDS).alias("before"))
    )
    with staged(
        salted_join(feed, prev_hashes.select(KEY), [KEY], "feed_id", "left_semi")
    ) as fetched:
        batches = land_manual_batch(fetched, bronze, now)
        source_keys = fetched.select(KEY, F.lit(True).alias("is_served")).distinct()
        recheck_state = materialize(prev_hashes.join(source_keys, KEY, "left"))
    load_batches(bronze, batches, warehouse)
    silver = warehouse.stored_silver()
    publish(silver, warehouse, now.date())

    outcome = (
        F.when(F.col("is_served").isNull(), "withdrawn")
        .when(F.col("before") != hash_columns(*VALUE_FIELDS), "changed")
        .otherwise("unchanged")
    )
    return silver.join(recheck_state, KEY).select(
        *silver.columns, outcome.alias("outcome")
    )
