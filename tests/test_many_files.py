"""Tests for bronze folders with too many files to list on the driver. All files are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from larder.sources import announcements, objects
from larder.streaming.ingest import stream_to_silver
from tests.support import (
    make_envelope,
    count_files_listed_by_spark,
    make_batch_key,
    collect_sorted,
    write_files,
)


def write_recall_files(tmp_path, recall_numbers):
    """Write one file per recall, each in its own subfolder of one day, and return sorted keys."""
    files = {
        make_batch_key(f"2026/10/01/{number}", "daily"): make_envelope(
            {"recall_number": str(number)}
        )
        for number in recall_numbers
    }
    write_files(tmp_path / "bucket", files)
    return sorted(files)


def collect_microbatch_keys(stream):
    """Process all available input and return the object keys in each micro-batch."""
    microbatch_keys = []

    def capture_and_store(batch_df, batch_id):
        microbatch_keys.append(
            [key for (key,) in collect_sorted(batch_df, "object_key")]
        )
        stream.store(batch_df, batch_id)

    replace(stream, store=capture_and_store).catch_up()
    return microbatch_keys


def test_stream_lists_files_on_executors(spark, tmp_path, bronze, warehouse):
    write_recall_files(tmp_path, range(600))
    listed_before = count_files_listed_by_spark(spark)
    assert stream_to_silver(bronze, warehouse).catch_up().count() == 600
    assert count_files_listed_by_spark(spark) - listed_before < 100


def test_large_scan_lists_files_on_executors(spark, tmp_path, bronze, monkeypatch):
    write_recall_files(tmp_path, range(600))
    edge_cases = {
        "_hidden": make_envelope({"recall_number": "é"}),
        "a:b": "{",
        "empty": "",
        "[a] %20*": "{}",
    }
    write_files(
        tmp_path / "bucket",
        {f"bronze/food/{key}.json": edge_cases[key] for key in edge_cases},
    )
    file_source_rows = collect_sorted(bronze.scan())

    monkeypatch.setattr(objects, "MAX_DRIVER_FILES", 100)
    listed_before = count_files_listed_by_spark(spark)
    assert collect_sorted(bronze.scan()) == file_source_rows
    assert bronze.listing().count() == len(file_source_rows) == 604
    assert count_files_listed_by_spark(spark) - listed_before < 100


def test_large_day_listing_is_distributed_across_partitions(tmp_path, bronze):
    write_recall_files(tmp_path, range(200))
    listing_df = objects.list_objects(bronze.root, "bronze/food/", ".json")
    partition_sizes = [
        count
        for _, count in listing_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 and max(partition_sizes) < 50


def test_restart_reads_only_new_files_in_bounded_microbatches(
    tmp_path, bronze, warehouse, monkeypatch
):
    initial_keys = write_recall_files(tmp_path, "AB")
    assert collect_microbatch_keys(stream_to_silver(bronze, warehouse)) == [
        initial_keys
    ]
    assert collect_microbatch_keys(stream_to_silver(bronze, warehouse)) == []

    monkeypatch.setattr(announcements, "LISTS_PER_ARRIVAL", 1)
    monkeypatch.setattr(announcements, "BYTES_PER_ARRIVAL", 1024**2)
    backlog_keys = write_recall_files(tmp_path, range(40))
    first_batch, second_batch = collect_microbatch_keys(
        stream_to_silver(bronze, warehouse)
    )
    assert sorted(first_batch + second_batch) == backlog_keys
    assert warehouse.silver.read().count() == 42


def test_deleted_file_fails_scan_but_not_stream(
    tmp_path, bronze, warehouse, monkeypatch
):
    monkeypatch.setattr(objects, "MAX_DRIVER_FILES", 0)
    deleted_key, _ = write_recall_files(tmp_path, "AB")
    stream = stream_to_silver(bronze, warehouse)
    scan_df = bronze.scan()
    stream.announce()
    (tmp_path / "bucket" / deleted_key).unlink()
    assert collect_sorted(stream.catch_up(), "recall_number") == [("B",)]
    with pytest.raises(PythonException, match="FileNotFoundError"):
        scan_df.collect()


def test_running_stream_discovers_new_files(spark, tmp_path, bronze, warehouse):
    write_recall_files(tmp_path, "A")
    stream = stream_to_silver(bronze, warehouse)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream.keep_current, "1 second")
        deadline = time.monotonic() + 60
        while stream.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        write_recall_files(tmp_path, "B")
        while stream.read().count() < 2 and time.monotonic() < deadline:
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    future.result()
    assert collect_sorted(stream.read(), "recall_number") == [("A",), ("B",)]
