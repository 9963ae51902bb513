"""Single-pass approximate aggregates using mergeable sketches, with a bounded shuffle size."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import has_lag, lag_days, to_day

# A theta sketch keeps the 2 ** 14 smallest hashes. Its standard error is 0.8%, and its estimate
# is unaffected by row order and duplicates.
THETA_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Tracking this many items limits the error of each count to 0.05% of the total row count.
MAX_TRACKED_ITEMS = 6_000
# Per-partition sketches are combined into this many groups before the final merge.
MERGE_GROUPS = 256


def estimate_distinct_counts(deliveries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct recalls and firms, per report year and overall (``all``)."""

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.theta_sketch_agg(hashed, THETA_PRECISION)

    report_date = F.col("report_date")
    period = F.when(
        to_day(report_date).isNotNull(), report_date.substr(1, 4)
    ).otherwise("unknown")
    period_sketches = deliveries.groupBy(period.alias("period")).agg(
        F.count("*").alias("records"),
        build_sketch("recall_number").alias("recalls"),
        build_sketch("recalling_firm").alias("firms"),
    )
    overall_sketches = period_sketches.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.theta_union_agg("recalls", THETA_PRECISION).alias("recalls"),
        F.theta_union_agg("firms", THETA_PRECISION).alias("firms"),
    )
    estimates = {name: F.theta_sketch_estimate(name) for name in ("recalls", "firms")}
    return period_sketches.unionByName(overall_sketches).withColumns(estimates)


def estimate_lag_quantiles(
    silver: DataFrame, today: date, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate disclosure lag percentiles per state. Results are observed, not interpolated, values."""
    fractions = [p / 100 for p in percentiles]
    state_quantiles = (
        silver.filter(F.col("state").isNotNull() & has_lag(today))
        .groupBy("state")
        .agg(
            F.count("*").alias("recalls"),
            F.percentile_approx(lag_days(today), fractions, QUANTILE_ACCURACY).alias(
                "lags"
            ),
        )
    )
    lag_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "lags")
    return state_quantiles.select(
        "*", F.explode(lag_by_percentile).alias("percentile", "lag_days")
    ).select("state", "percentile", "recalls", "lag_days")


def find_frequent_firms(deliveries: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return every firm with a row share above ``min_support``, and none below half that share."""
    threshold = 0.75 * min_support
    max_tracked = max(MAX_TRACKED_ITEMS, math.ceil(30 / min_support))
    sketches = (
        deliveries.filter(F.col("recalling_firm").isNotNull())
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.count("*").alias("records"),
            F.expr(f"approx_top_k_accumulate(recalling_firm, {max_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant, because an ungrouped merge fails on empty partitions.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("records").alias("total_records"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
    return (
        merged.select(
            "total_records", F.inline(top_k).alias("recalling_firm", "records")
        )
        .filter(F.col("records") > threshold * F.col("total_records"))
        .select("recalling_firm", "records", "total_records")
    )
