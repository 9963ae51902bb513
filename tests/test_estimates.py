"""Compare sketch-based estimates with exact results."""

import pytest
from pyspark.sql import functions as F

from larder.analytics import estimates
from larder.functions.dates import has_lag, lag_days
from larder.plans import estimates as queries
from larder.plans.snapshot import TODAY
from larder.sources.tables import read_table
from tests.support import collect_sorted


def test_distinct_counts_are_within_five_percent_and_ignore_duplicates(spark):
    records_df = spark.range(200_000).select(
        F.when(F.col("id") % 2 == 0, "20260930")
        .otherwise("20260931")
        .alias("report_date"),
        F.col("id").cast("string").alias("recall_number"),
        F.when(F.col("id") % 4 == 0, "").alias("recalling_firm"),
    )
    actual = collect_sorted(estimates.estimate_distinct_counts(records_df))
    assert actual == [
        ("2026", 100_000, pytest.approx(100_000, rel=0.05), 1),
        ("all", 200_000, pytest.approx(200_000, rel=0.05), 1),
        ("unknown", 100_000, pytest.approx(100_000, rel=0.05), 0),
    ]
    with_duplicates_df = estimates.estimate_distinct_counts(
        records_df.union(records_df.orderBy(F.rand(1))).coalesce(1)
    )
    assert collect_sorted(with_duplicates_df.drop("records")) == [
        (row[0], *row[2:]) for row in actual
    ]


def test_sketches_handle_empty_tables(spark, empty_dir):
    assert collect_sorted(queries.approx_distinct_recalls(spark, empty_dir)) == [
        ("all", 0, 0, 0)
    ]
    assert queries.approx_frequent_firms(spark, empty_dir).collect() == []
    assert queries.approx_lag_quantiles(spark, empty_dir).collect() == []


def test_finds_frequent_firms_in_long_tail_distribution(spark):
    total, bucket = 400_000, F.col("id") % 10_000
    firm = (
        F.when(bucket < 3_333, "Huge")
        .when(bucket < 3_384, "")
        .when(bucket < 3_408, "Too small")
        .otherwise(F.col("id").cast("string"))
    )
    firms_df = spark.range(total, numPartitions=13).select(firm.alias("recalling_firm"))
    null_firms_df = spark.range(9_000).select(F.lit(None).cast("string"))
    assert collect_sorted(
        estimates.find_frequent_firms(firms_df.union(null_firms_df))
    ) == [
        ("", pytest.approx(51 * 40, abs=total / 1_000), total),
        ("Huge", pytest.approx(3_333 * 40, abs=total / 1_000), total),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_lag_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    lags_by_state = {}
    recalls_df = read_table(spark, data_dir, "silver_recalls").filter(has_lag(TODAY))
    for state, lag in collect_sorted(
        recalls_df.select("state", lag_days(TODAY).alias("lag")).dropna()
    ):
        lags_by_state.setdefault(state, []).append(lag)

    actual = collect_sorted(queries.approx_lag_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (s, p, len(lags_by_state[s])) for s in lags_by_state for p in (50, 90, 99)
    ]
    for state, percentile, size, lag in actual:
        ranks = [
            rank for rank, value in enumerate(lags_by_state[state], 1) if value == lag
        ]
        assert (
            min(abs(rank - percentile * size / 100) for rank in ranks)
            <= size / 1_000 + 1
        )
