"""Count distinct records per batch using bitmaps, without a deduplication step.

Each bitmap stores one bit per position, with 64 positions per row. Setting a bit is idempotent,
and the shuffle data or streaming state is up to 64 times smaller than the records.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_position_bitmaps(
    df: DataFrame, predicates: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Build a bitmap of the positions matching each predicate, plus any extra aggregates.

    Returns one row per ``batch_key`` and ``block``.
    """
    bit_mask = F.expr("shiftleft(1L, int(pos & 63))")
    bitmaps = [
        F.bit_or(F.when(predicate, bit_mask).otherwise(0)).alias(name)
        for name, predicate in predicates.items()
    ]
    return df.groupBy("batch_key", F.shiftright("pos", 6).alias("block")).agg(
        *bitmaps, *extra_aggs
    )


def count_bitmap_positions(
    bitmaps: DataFrame, bitmap_cols: Iterable[str], *extra_aggs: Column
) -> DataFrame:
    """Count set bits from ``build_position_bitmaps`` per batch, plus any extra aggregates."""
    counts = [F.sum(F.bit_count(name)).alias(name) for name in bitmap_cols]
    return bitmaps.groupBy("batch_key").agg(*counts, *extra_aggs)
