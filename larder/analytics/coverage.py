"""Fetch window coverage: backfill planning, lookback sizing and gap detection.

The source is pre-aggregated to one count per report date, so downstream work scales with the
number of days rather than the number of records.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.batch_keys import (
    extract_backfill_year,
    extract_daily_window,
    is_batch,
)
from larder.functions.dates import HISTORY_START, to_day, utc_day

# The daily fetch runs at this UTC hour.
FETCH_HOUR_UTC = 12
# Number of bisections needed to split a leap year into single days.
_MAX_BISECTION_DEPTH = 9


def count_records_per_day(feed: DataFrame) -> DataFrame:
    """Count ``records`` per valid report ``day``, parsing only the distinct date strings."""
    counts = feed.groupBy("report_date").agg(F.count("*").alias("records"))
    return (
        _with_parsed_columns(counts, day=to_day(F.col("report_date")))
        .select("day", "records")
        .dropna()
    )


def count_records_per_window(windows: DataFrame, feed: DataFrame) -> DataFrame:
    """Add a ``source_records`` count to distinct ``(window_start, window_end)`` date ranges."""
    window_days = windows.withColumn(
        "day", F.explode_outer(F.sequence("window_start", "window_end"))
    )
    return (
        window_days.join(count_records_per_day(feed), "day", "left")
        .groupBy("window_start", "window_end")
        .agg(F.coalesce(F.sum("records"), F.lit(0)).alias("source_records"))
    )


def build_year_windows(feed: DataFrame, today: date) -> DataFrame:
    """Return one window per calendar year through the current one, with its source record count."""
    years = feed.sparkSession.range(HISTORY_START.year, today.year + 1, numPartitions=1)
    by_year = count_records_per_day(feed).groupBy(F.year("day").alias("id"))
    return years.join(
        by_year.agg(F.sum("records").alias("records")), "id", "left"
    ).select(
        F.col("id").cast("int").alias("year"),
        F.format_string("%d0101", "id").alias("window_start"),
        F.format_string("%d1231", "id").alias("window_end"),
        F.coalesce("records", F.lit(0)).alias("source_records"),
    )


def get_loaded_years(objects: DataFrame) -> DataFrame:
    """Return each ``year`` with a backfill batch in ``objects``. Daily batches are ignored."""
    key = F.col("object_key")
    years = objects.filter(is_batch(key)).select(
        extract_backfill_year(key).alias("year")
    )
    return years.dropna().distinct()


def build_backfill_plan(feed: DataFrame, objects: DataFrame, today: date) -> DataFrame:
    """Return the yearly windows, flagging years without a backfill batch as ``pending``."""
    loaded_years = get_loaded_years(objects).withColumn("pending", F.lit(False))
    return (
        build_year_windows(feed, today)
        .join(loaded_years, "year", "left")
        .fillna({"pending": True})
    )


def split_windows(feed: DataFrame, today: date, caps: Sequence[int]) -> DataFrame:
    """For each ``cap``, bisect every year of history into windows of at most that many records.

    Each day has a fixed path through the bisection tree, so one aggregation counts all windows.
    A window is a leaf when its parent exceeds the cap and it either fits the cap or spans one day.
    """
    day = F.col("day")

    def make_window(start: Column, end: Column) -> Column:
        return F.struct(start.alias("window_start"), end.alias("window_end"))

    def bisect_last_window(path: Column, _: Column) -> Column:
        start, end = (
            F.element_at(path, -1)[bound] for bound in ("window_start", "window_end")
        )
        midpoint = F.date_add(start, F.shiftright(F.datediff(end, start), 1))
        child = F.when(day <= midpoint, make_window(start, midpoint)).otherwise(
            make_window(midpoint + 1, end)
        )
        return F.when(start < end, F.array_append(path, child)).otherwise(path)

    year_window = make_window(
        F.trunc(day, "year"), F.make_date(F.year(day), F.lit(12), F.lit(31))
    )
    path = F.aggregate(
        F.array_repeat(F.lit(0), _MAX_BISECTION_DEPTH),
        F.array(year_window),
        bisect_last_window,
    )
    windows = (
        count_records_per_day(feed)
        .filter(F.year(day).between(HISTORY_START.year, today.year))
        .withColumn("chain", path)
        .select("*", F.posexplode("chain").alias("depth", "window"))
        .groupBy(F.get("chain", F.col("depth") - 1).alias("parent"), "window")
        .agg(F.sum("records").alias("records"))
        .withColumn(
            "parent_records", F.sum("records").over(Window.partitionBy("parent"))
        )
        .select("*", "window.*", F.explode(F.lit(list(caps))).alias("cap"))
    )
    is_reachable = F.col("parent").isNull() | (F.col("parent_records") > F.col("cap"))
    is_oversize = F.col("records") > F.col("cap")
    is_leaf = ~is_oversize | (F.col("window_start") == F.col("window_end"))
    return windows.filter(is_reachable & is_leaf).select(
        "cap", "window_start", "window_end", "records", is_oversize.alias("oversize")
    )


def compute_lookback_coverage(
    feed: DataFrame, lookbacks: Sequence[int] = (1, 7, 14, 30, 60)
) -> DataFrame:
    """Count the daily fetches' captured records, missed records and deliveries per lookback.

    With a lookback of L days, a record is returned by the fetches 1 to L days after its report date,
    except those that ran before it was published. This closed form avoids simulating each fetch.
    """
    shifted_ts = F.timestamp_micros(
        F.unix_micros("published_at") - FETCH_HOUR_UTC * 3_600_000_000 - 1
    )
    last_fetch_before_publish = utc_day(shifted_ts)
    publish_delay = F.datediff(last_fetch_before_publish, to_day(F.col("report_date")))
    delay_counts = feed.groupBy(publish_delay.alias("too_early")).count()

    def build_metrics(lookback_days: int) -> Column:
        is_captured = F.col("too_early") < lookback_days
        fetch_count = lookback_days - F.greatest("too_early", F.lit(0))
        per_record_metrics = {
            "caught": F.when(is_captured, 1),
            "missed": F.when(~is_captured, 1),
            "deliveries": F.when(is_captured, fetch_count),
        }
        totals = [
            F.coalesce(F.sum(value * F.col("count")), F.lit(0)).alias(name)
            for name, value in per_record_metrics.items()
        ]
        return F.struct(F.lit(lookback_days).alias("lookback_days"), *totals)

    return delay_counts.agg(
        F.array(*map(build_metrics, lookbacks)).alias("rows")
    ).select(F.inline("rows"))


def find_coverage_gaps(
    deliveries: DataFrame, feed: DataFrame, today: date
) -> DataFrame:
    """Return the report date ranges, through yesterday, that no daily batch window covers."""
    start, end = extract_daily_window(F.col("batch_key"))
    intervals = (
        _with_parsed_columns(
            deliveries.select("batch_key").distinct(), start=start, end=end
        )
        .filter(F.col("start") <= F.col("end"))
        .groupBy("start")
        .agg(F.max("end").alias("end"))
    )
    window_spec = Window.orderBy("start")
    yesterday = F.lit(today - timedelta(1))
    gaps = intervals.select(
        (F.max("end").over(window_spec) + 1).alias("window_start"),
        F.least(F.lead("start").over(window_spec) - 1, yesterday).alias("window_end"),
    ).filter(F.col("window_start") <= F.col("window_end"))
    return count_records_per_window(gaps, feed).select(
        F.col("window_start").alias("gap_start"),
        F.col("window_end").alias("gap_end"),
        (F.datediff("window_end", "window_start") + 1).alias("days"),
        "source_records",
    )


def _with_parsed_columns(distinct_df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a generator so Spark cannot push the parsing below the aggregation."""
    fields = F.struct(*(value.alias(name) for name, value in columns.items()))
    return distinct_df.select("*", F.inline(F.array(fields)))
