"""Sketch-based approximate queries. Results have error bounds instead of exact reference SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import estimates
from larder.plans.snapshot import TODAY
from larder.sources.tables import read_table


def approx_distinct_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct recalls and firms in the bronze records, per report year and overall."""
    return estimates.estimate_distinct_counts(
        read_table(spark, data_dir, "bronze_records")
    )


def approx_lag_quantiles(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate the median and upper quantiles of the disclosure lag per state."""
    return estimates.estimate_lag_quantiles(
        read_table(spark, data_dir, "silver_recalls"), today
    )


def approx_frequent_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent firms in the bronze records, with estimated counts."""
    return estimates.find_frequent_firms(read_table(spark, data_dir, "bronze_records"))
