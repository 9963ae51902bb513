"""General-purpose column expression helpers."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_columns(*columns: Column | str) -> Column:
    """Return a null-safe, 32-byte SHA-256 hash of the given named columns.

    Comparing or grouping on the hash avoids shuffling long strings.
    """
    row_json = F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})
    return mark_non_nullable(F.unhex(F.sha2(row_json, 256)), b"")


def collect_in_order(value_col: str, order_col: str) -> Column:
    """Collect values into an array sorted by an integer column. Group size must be bounded."""

    def compare(left: Column, right: Column) -> Column:
        return F.signum(left[order_col] - right[order_col]).cast("int")

    return F.array_sort(F.collect_list(F.struct(order_col, value_col)), compare)[
        value_col
    ]


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def mark_non_nullable(value: Column, default: object) -> Column:
    """Mark an expensive expression non-nullable so a join's null check does not re-evaluate it."""
    return F.coalesce(value, F.lit(default))


def null_if_empty(column: str) -> Column:
    """Convert empty strings in a column to null."""
    return F.when(F.col(column) != "", F.col(column))
