"""Batch keys: ``bronze/food/yyyy/MM/dd/recalls_<label>.json``, dated by the UTC ingest day.

A label is ``daily_<start>_<end>`` for a window of report dates, ``<year>_full`` for a backfilled
year, or ``HHmm`` for a batch landed by hand. Keys sort in the order in which batches are loaded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.dates import format_compact_date, to_day

# Prefix and suffix shared by all raw batch keys.
PREFIX = "bronze/food/"
SUFFIX = ".json"

# Keys that are unsafe as file system paths are hex-encoded and stored under this prefix.
_ESCAPED_PREFIX = f"{PREFIX}%escaped/"
# Matches an empty, dot or overlong segment, a ".json" directory, a NUL or the escape prefix.
_UNSAFE_PATH_PATTERN = rf"/\.{{0,2}}/|[^/]{{64}}|\{SUFFIX}/|\x00|\A{_ESCAPED_PREFIX}"


def day_prefix(day: Column) -> Column:
    """Build the key prefix for an ingest day. Keys from earlier days sort before it."""
    return F.concat(F.lit(PREFIX), F.translate(day.cast("string"), "-", "/"))


def batch_key(day: Column, label: Column) -> Column:
    """Build a batch key from an ingest day and a label."""
    return F.concat(day_prefix(day), F.lit("/recalls_"), label, F.lit(SUFFIX))


def daily_label(start: Column, end: Column) -> Column:
    """Build the label for a window of report dates."""
    return F.concat(
        F.lit("daily_"),
        format_compact_date(start),
        F.lit("_"),
        format_compact_date(end),
    )


def year_label(year: Column) -> Column:
    """Build the label for a backfilled year."""
    return F.concat(year.cast("string"), F.lit("_full"))


def is_batch(key: Column) -> Column:
    """Check whether an object key identifies a raw batch that a load should read."""
    return key.startswith(PREFIX) & key.endswith(SUFFIX)


def key_to_path(key: Column) -> Column:
    """Convert a batch key to a bucket-relative path, hex-encoding only unsafe keys."""
    hex_path = F.regexp_replace(F.hex(key), "(.{200})(?=.)", "$1/")
    escaped = F.concat(F.lit(_ESCAPED_PREFIX), hex_path, F.lit(SUFFIX))
    return F.when(key.rlike(_UNSAFE_PATH_PATTERN), escaped).otherwise(key)


def path_to_key(path: Column) -> Column:
    """Convert a storage path back to its batch key. Inverse of ``key_to_path``."""
    hex_key = F.translate(
        _regexp_extract_or_null(path, rf"\A{_ESCAPED_PREFIX}([0-9A-F/]+)\{SUFFIX}\z"),
        "/",
        "",
    )
    return F.coalesce(F.unhex(hex_key).cast("string"), path)


def extract_ingest_day(key: Column) -> Column:
    """Extract the ingest day that follows the prefix, or null if it is missing or invalid."""
    date_path = _regexp_extract_or_null(
        key, rf"\A{PREFIX}([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/"
    )
    return to_day(F.translate(date_path, "/", ""))


def extract_label(key: Column) -> Column:
    """Extract the label from a key's file name, or null if it has none."""
    return _regexp_extract_or_null(key, r"/recalls_([^/]*)\.json\z")


def classify_label(label: Column) -> Column:
    """Classify a label by job type: ``backfill``, ``daily``, ``manual`` or ``unknown``."""
    return (
        F.when(label.rlike(r"\A[0-9]{4}_full\z"), "backfill")
        .when(label.startswith("daily_"), "daily")
        .when(label.rlike(r"\A[0-9]{4}\z"), "manual")
        .otherwise("unknown")
    )


def extract_backfill_year(key: Column) -> Column:
    """Extract the year from a backfill batch key; null for any other key."""
    return _regexp_extract_or_null(key, r"/recalls_([0-9]{4})_full\.json\z").cast("int")


def extract_daily_window(key: Column) -> tuple[Column, Column]:
    """Extract the start and end report dates from a daily batch key; null for any other key."""
    pattern = r"/recalls_daily_([0-9]{8})_([0-9]{8})\.json\z"
    return to_day(F.regexp_extract(key, pattern, 1)), to_day(
        F.regexp_extract(key, pattern, 2)
    )


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))
