"""Transform raw string records into typed, labelled recalls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import to_day, to_day_or_fail
from larder.functions.hazard import with_hazard
from larder.operators.latest import get_latest_records
from larder.schema import DATE_FIELDS, LINEAGE, RECORD_FIELDS


def select_record_fields(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the record fields as strings. Missing fields become null."""
    input_cols = set(df.columns)
    fields = [
        (F.col(name) if name in input_cols else F.lit(None)).cast("string").alias(name)
        for name in RECORD_FIELDS
    ]
    return df.select(*keep, *fields)


def parse_dates(df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the four date fields. Invalid values become null, or fail the query if ``strict``."""
    parse = to_day_or_fail if strict else to_day
    return df.withColumns({name: parse(F.col(name)) for name in DATE_FIELDS})


def parse_dates_with_error_count(df: DataFrame, strict: bool = False) -> DataFrame:
    """Apply ``parse_dates`` and count each row's parse failures in ``unreadable``."""
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in DATE_FIELDS)
    parsed_df = parse_dates(df.withColumn("unreadable", non_null_count), strict)
    return parsed_df.withColumn("unreadable", F.col("unreadable") - non_null_count)


def clean_records(df: DataFrame) -> DataFrame:
    """Parse dates and add the hazard label without dropping any rows."""
    return with_hazard(parse_dates(df))


def build_silver_recalls(
    bronze_df: DataFrame, order: Sequence[str] = LINEAGE
) -> DataFrame:
    """Build silver rows by deduplicating to the latest record per recall and cleaning it."""
    return clean_records(
        get_latest_records(select_record_fields(bronze_df, order), order).drop(*order)
    )
