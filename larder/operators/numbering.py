"""Exact row positions and running offsets, without sorting a group in a single task.

Each group is range-partitioned into slices. Each slice is numbered independently and offset by
the total size of the preceding slices, so the group-wide sort sees only one small row per slice.
Grouping columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.values import nested_literal, mark_non_nullable
from larder.runtime import shuffle_partitions

# Target slice size, and the cap on the target slice count. Beyond the cap, slices get larger.
ROWS_PER_SLICE = 20_000
MAX_SLICES = 65_536


def with_position(
    df: DataFrame, group_cols: Sequence[str], order: str, row_count: int
) -> DataFrame:
    """Number the rows of each group from 0, like ``with_offset`` with a row size of 1.

    ``order`` is a numeric or string column, and ``row_count`` is the total across all groups.
    """
    if row_count > ROWS_PER_SLICE:
        return with_offset(
            df, group_cols, order, range_bucket_id(df, order, row_count), F.lit(1)
        )
    position = _exclusive_running_sum(F.lit(1), [*group_cols, "slice"], order)
    return df.withColumn("slice", F.lit(0)).withColumn("offset", position)


def with_offset(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    slice_id: Column,
    size: Column,
    details: DataFrame | None = None,
) -> DataFrame:
    """Add ``offset``, the sum of ``size`` over the group's preceding rows by ``order``.

    ``slice_id`` must be non-decreasing in ``order``. It is kept as ``slice`` so that callers can
    group by it without another shuffle. ``details`` has at most one row per group, and its columns
    are added to the result. It is joined per slice, so a large group never becomes a hot key.
    """
    sliced_df = df.withColumn("slice", slice_id)
    slice_key = [*group_cols, "slice"]
    slice_offsets = (
        sliced_df.groupBy(*slice_key)
        .agg(F.sum(size).alias("slice_size"))
        .select(
            *slice_key,
            _exclusive_running_sum(F.col("slice_size"), group_cols, "slice").alias(
                "start"
            ),
        )
    )
    if details is not None:
        slice_offsets = slice_offsets.join(details, list(group_cols), "left")
    offset = F.col("start") + _exclusive_running_sum(size, slice_key, order)
    return (
        sliced_df.join(slice_offsets, slice_key)
        .withColumn("offset", offset)
        .drop("start")
    )


def _exclusive_running_sum(
    value: Column, partition_cols: Sequence[str], order: str
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(order)
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def range_bucket_id(df: DataFrame, order: str, row_count: int) -> Column:
    """Return a slice id: the number of range boundaries at or below ``order``, by binary search.

    Boundaries are sampled from the data, so slices are of similar size for any distribution.
    They are collected up front, which keeps slice assignment deterministic across task retries.
    """
    # Use many slices per task to even out sampling variance.
    min_slices = 16 * shuffle_partitions(df.sparkSession)
    target_slices = min(max(row_count // ROWS_PER_SLICE, min_slices), MAX_SLICES)
    sample_df = df.select(order).sample(min(target_slices / row_count, 1.0), seed=0)
    sampled_rows = sample_df.orderBy(order).limit(2 * MAX_SLICES).collect()
    values = [row.asDict(recursive=True)[order] for row in sampled_rows]
    boundaries = nested_literal(
        values, f"array<{df.schema[order].dataType.simpleString()}>"
    )
    search_steps = nested_literal(
        [1 << bit for bit in range(len(values).bit_length())][::-1], "array<int>"
    )

    def advance_search(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at(boundaries, index + step) <= F.col(order)
        return F.when(can_advance, index + step).otherwise(index)

    return mark_non_nullable(F.aggregate(search_steps, F.lit(0), advance_search), 0)
