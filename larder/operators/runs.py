"""Find runs of equal values (gaps and islands) in each recall's delivery history.

A typical recall has a few dozen records and fits in one window partition. A placeholder number can
be shared by a large fraction of all records, so a hot key's history is range-partitioned into
slices of similar size, and runs that cross a slice boundary are merged afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.latest import drop_null_keys
from larder.operators.numbering import range_bucket_id
from larder.operators.skew import find_hot_keys, is_hot_key
from larder.schema import KEY, LINEAGE


def value_runs(df: DataFrame, value: Column) -> DataFrame:
    """Return one row per maximal run of a recall's consecutive records with the same ``value``.

    Duplicate rows count once, and comparison is null-safe. Output columns:

    - ``recall_number`` and ``run``, numbered from 1 in delivery order;
    - ``value``, and ``previous``, the value of the previous run;
    - ``copies``, the length of the run;
    - ``from_batch``, where the run starts, and ``to_batch``, where the next run starts;
    - ``last_batch``, the batch of the recall's latest record, set on its last run only.
    """
    history = drop_null_keys(df).select(KEY, *LINEAGE, value.alias("value"))
    hot_keys = find_hot_keys(history, [KEY])
    if not hot_keys:
        return _runs_within_partition(history, [KEY])
    is_hot = is_hot_key(hot_keys, [KEY])
    unskewed_runs = _runs_within_partition(history.filter(~is_hot), [KEY])
    return unskewed_runs.unionByName(_runs_across_slices(history.filter(is_hot)))


def _runs_within_partition(
    history: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    partition_window = Window.partitionBy(*partition_cols)
    ordered_window = partition_window.orderBy(*LINEAGE)
    numbered_df = history.withColumns(
        {
            "is_first": F.row_number().over(ordered_window) == 1,
            "copy": F.dense_rank().over(ordered_window).cast("bigint"),
            "previous": F.lag("value").over(ordered_window),
        }
    )
    run_starts = numbered_df.withColumns(
        {
            "end": F.max("copy").over(partition_window) + 1,
            "last_batch": F.max("batch_key").over(partition_window),
        }
    ).filter(F.col("is_first") | ~F.col("value").eqNullSafe(F.col("previous")))
    to_batch = F.lead("batch_key").over(ordered_window)
    return run_starts.select(
        *partition_cols,
        F.row_number().over(ordered_window).cast("bigint").alias("run"),
        "value",
        "previous",
        (F.coalesce(F.lead("copy").over(ordered_window), "end") - F.col("copy")).alias(
            "copies"
        ),
        F.col("batch_key").alias("from_batch"),
        to_batch.alias("to_batch"),
        F.when(to_batch.isNull(), F.col("last_batch")).alias("last_batch"),
    )


def _runs_across_slices(history: DataFrame) -> DataFrame:
    sort_key = F.struct(KEY, *LINEAGE)
    slice_id = range_bucket_id(
        history.withColumn("place", sort_key), "place", history.count()
    )
    sliced_df = (
        history.distinct().withColumn("place", sort_key).withColumn("slice", slice_id)
    )
    partial_runs = _runs_within_partition(sliced_df, [KEY, "slice"])

    slice_window = Window.partitionBy(KEY).orderBy("slice")
    prev_slice_value = F.lag("last_value").over(slice_window)
    continues_run = (
        F.row_number().over(slice_window) > 1
    ) & prev_slice_value.eqNullSafe(F.col("first_value"))
    slice_boundaries = (
        partial_runs.groupBy(KEY, "slice")
        .agg(
            F.max("run").alias("pieces"),
            F.min("from_batch").alias("first_batch"),
            F.min_by("value", "run").alias("first_value"),
            F.max_by("value", "run").alias("last_value"),
        )
        .withColumn("new_runs", F.col("pieces") - continues_run.cast("int"))
        .select(
            KEY,
            "slice",
            (F.sum("new_runs").over(slice_window) - F.col("pieces")).alias("shift"),
            prev_slice_value.alias("value_before"),
            F.lead("first_batch").over(slice_window).alias("batch_after"),
        )
    )

    prev_value = F.when(F.col("run") > 1, F.col("previous")).otherwise(
        F.col("value_before")
    )
    return (
        partial_runs.join(slice_boundaries, [KEY, "slice"])
        .groupBy(KEY, (F.col("run") + F.col("shift")).alias("run"))
        .agg(
            F.any_value("value").alias("value"),
            F.min_by(prev_value, "slice").alias("previous"),
            F.sum("copies").alias("copies"),
            F.min("from_batch").alias("from_batch"),
            F.max_by(F.coalesce("to_batch", "batch_after"), "slice").alias("to_batch"),
            F.max(F.when(F.isnull("batch_after"), F.col("last_batch"))).alias(
                "last_batch"
            ),
        )
    )
