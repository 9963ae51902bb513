"""Tests for pruning batches superseded by later ones. All batches are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from larder.operators import latest
from larder.operators.latest import (
    latest_batch_per_key,
    latest_with_delivery_count,
    prune_superseded_batches,
)
from larder.plans.quality import merge_change_feed
from larder.plans.silver import latest_per_key
from larder.schema import KEY
from tests.support import get_physical_plan, collect_sorted, table, write_tables

COLUMNS = ("batch_key", "pos", KEY, "state")
# Batch 2 is fully superseded, while batch 1 still holds the only record for recall A.
OVERLAPPING_RECORDS = [
    ("b1", 0, "A", "CA"),
    ("b1", 1, "B", "CA"),
    ("b2", 0, "B", "NY"),
    ("b2", 1, "C", "NY"),
    ("b3", 0, "C", "TX"),
    ("b3", 1, "B", None),
    ("b3", 2, "C", "WA"),
]
EXPECTED_LATEST = [
    ("b1", 0, "A", "CA", 1),
    ("b3", 1, "B", None, 3),
    ("b3", 2, "C", "WA", 3),
]
EDGE_CASE_RECORDS = [
    *[("b1", 0, "twice", "CA")] * 2,
    ("b1", 1, "", None),
    ("b2", 0, None, "NY"),
    ("b3", None, "unplaced", "TX"),
    ("", 0, "unnamed", "OR"),
    (None, 0, "twice", "WA"),
]


def make_records(rows):
    return [dict(zip(COLUMNS, row)) for row in rows]


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_inputs(bronze_rows, silver_rows=()):
        silver = [
            {KEY: recall_number, "state": state} for recall_number, state in silver_rows
        ]
        return write_tables(
            tmp_path,
            {"bronze_records": make_records(bronze_rows), "silver_recalls": silver},
        )

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield write_inputs
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_superseded_batches_are_counted_without_shuffling_text_columns(
    spark, folder_of
):
    latest_df = latest_per_key(spark, folder_of(OVERLAPPING_RECORDS))
    assert collect_sorted(latest_df, *COLUMNS, "copies") == EXPECTED_LATEST
    assert re.search(
        r"PushedFilters: .*In\(batch_key, \[b1,b3\]", get_physical_plan(latest_df)
    )
    assert "Broadcast" not in get_physical_plan(latest_df)


def test_latest_per_key_is_correct_when_batch_filter_limit_is_exceeded(
    spark, folder_of, monkeypatch
):
    monkeypatch.setattr(latest, "MAX_NAMED_BATCHES", 1)
    latest_df = latest_per_key(spark, folder_of(OVERLAPPING_RECORDS))
    assert collect_sorted(latest_df, *COLUMNS, "copies") == EXPECTED_LATEST
    assert "In(batch_key" not in get_physical_plan(latest_df)


def test_pruning_keeps_entire_batch_containing_a_latest_record(spark):
    records = table(spark, "bronze_records", make_records(OVERLAPPING_RECORDS))
    pruned_df = prune_superseded_batches(records, latest_batch_per_key(records, KEY))
    assert collect_sorted(pruned_df, *COLUMNS) == [
        row for row in OVERLAPPING_RECORDS if row[0] != "b2"
    ]


@pytest.mark.parametrize("batchless", [[], [(None, 1, "batchless", "ME")]])
def test_latest_per_key_handles_nulls_empty_strings_and_duplicates(
    spark, folder_of, batchless
):
    assert collect_sorted(
        latest_per_key(spark, folder_of(EDGE_CASE_RECORDS + batchless)),
        *COLUMNS,
        "copies"
    ) == [
        *((*row, 0) for row in batchless),
        ("", 0, "unnamed", "OR", 1),
        ("b1", 0, "twice", "CA", 1),
        ("b1", 1, "", None, 1),
        ("b3", None, "unplaced", "TX", 0),
    ]


def test_latest_per_key_is_empty_for_empty_bronze(spark, folder_of):
    assert latest_per_key(spark, folder_of([])).isEmpty()


def test_batch_with_invalid_utf8_key_is_not_pruned(spark):
    invalid_key = F.concat("batch_key", F.lit(b"\xff").cast("string"))
    records = table(
        spark, "bronze_records", make_records(OVERLAPPING_RECORDS)
    ).withColumn("batch_key", invalid_key)
    latest_df = latest_with_delivery_count(records, KEY)
    assert collect_sorted(latest_df, *COLUMNS[1:], "copies") == [
        row[1:] for row in EXPECTED_LATEST
    ]


def test_change_feed_does_not_shuffle_superseded_or_null_key_batches(spark, folder_of):
    silver_rows = [("A", "OH"), ("B", "NY"), ("C", "WA"), ("D", "OH")]
    changes = merge_change_feed(
        spark, folder_of([*OVERLAPPING_RECORDS, ("b4", 0, None, "ME")], silver_rows)
    )
    assert collect_sorted(changes) == [
        ("A", "state", "OH", "CA"),
        ("B", "state", "NY", None),
    ]
    assert re.search(
        r"PushedFilters: .*In\(batch_key, \[b1,b3\]", get_physical_plan(changes)
    )


@pytest.mark.parametrize("batchless", [[], [(None, 1, "batchless", "ME")]])
def test_change_feed_handles_nulls_empty_strings_and_duplicates(
    spark, folder_of, batchless
):
    recall_numbers = ["", None, "batchless", "twice", "twice", "unplaced"]
    data_dir = folder_of(
        EDGE_CASE_RECORDS + batchless, [(number, "OH") for number in recall_numbers]
    )
    assert collect_sorted(merge_change_feed(spark, data_dir), KEY, "new_value") == [
        ("", None),
        *(row[2:] for row in batchless),
        *[("twice", "CA")] * 2,
        ("unplaced", "TX"),
    ]


def test_change_feed_is_empty_for_empty_bronze(spark, folder_of):
    assert merge_change_feed(spark, folder_of([], [("A", "OH")])).isEmpty()
