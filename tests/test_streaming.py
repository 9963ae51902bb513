"""Streams across arrivals, restarts and replays. The damaged files are made up for the tests."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from larder.jobs.landing import land_daily
from larder.jobs.silver import refresh
from larder.plans import streams
from larder.sources import versioned
from larder.sources.tables import SCHEMAS, stream_table
from larder.sources.warehouse import Warehouse
from larder.streaming import ingest, monitors
from tests.odd_tables import NOON, INVALID_OBJECT_KEYS, generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_envelope,
    make_batch_key,
    collect_sorted,
    table,
    write_files,
)

JOBS = [
    (ingest.live_group_counts, ["bronze_records"], streams.STREAM_GOLD_COUNTS_SQL),
    (
        monitors.class_one_alerts,
        ["bronze_records"],
        streams.STREAM_CLASS_ONE_ALERTS_SQL,
    ),
    (
        monitors.recall_lifecycles,
        ["bronze_records"],
        streams.STREAM_RECALL_LIFECYCLE_SQL,
    ),
    (monitors.batch_quality, ["bronze_records"], streams.STREAM_BATCH_QUALITY_SQL),
    (monitors.rolling_volume, ["recall_feed"], streams.STREAM_ROLLING_VOLUME_SQL),
    (
        monitors.completed_fetches,
        ["fetch_runs", "fetch_pages"],
        streams.STREAM_FETCH_COMPLETION_SQL,
    ),
]


def append_input_files(data_dir, arrival, tables):
    """Add one file to every table of a data folder."""
    for name in SCHEMAS:
        folder = data_dir / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{arrival}.parquet"
        )


def crash_before_commit(live):
    """Process the pending arrival, but fail before Spark can record that it is done."""

    def store(rows, arrival):
        live.store(rows, arrival)
        raise OSError("made-up outage")

    with pytest.raises(StreamingQueryException, match="made-up outage"):
        replace(live, store=store).catch_up()


@pytest.mark.parametrize(
    ("job", "inputs", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_tables_are_right_after_each_arrival_restart_and_replay(
    spark, tmp_path, monkeypatch, job, inputs, sql
):
    monkeypatch.setattr(versioned, "BUCKET_BYTES", 2_000)
    data_dir = tmp_path / "data"
    draw = random.Random(3)
    shuffled = {
        name: draw.sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }

    def restarted():
        sources = (stream_table(spark, str(data_dir), name) for name in inputs)
        return job(*sources, str(tmp_path / "live"))

    for arrival in range(3):
        append_input_files(
            data_dir, arrival, {name: shuffled[name][arrival::3] for name in inputs}
        )
        if arrival == 1:
            crash_before_commit(restarted())
        assert_matches_sql(restarted().catch_up(), str(data_dir), sql)


def test_counts_survive_a_stop_between_their_two_writes(spark, tmp_path):
    def restarted():
        copies = stream_table(spark, str(tmp_path / "data"), "bronze_records")
        return ingest.live_group_counts(copies, str(tmp_path / "live"))

    copy = {"batch_key": "a", "pos": 0, "recall_number": "A", "report_date": "20260930"}
    append_input_files(tmp_path / "data", 0, {"bronze_records": [copy]})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(versioned.KeyedTable, "upsert", lambda *_: 1 / 0)
        restarted().catch_up()
    assert collect_sorted(restarted().catch_up()) == [(2026, None, "other", 1)]

    revised = {**copy, "batch_key": "b", "reason_for_recall": "glass"}
    append_input_files(tmp_path / "data", 1, {"bronze_records": [revised]})
    assert collect_sorted(restarted().catch_up()) == [
        (2026, None, "foreign_material", 1)
    ]


def test_ingest_equals_a_full_refresh_for_any_order_of_files(
    spark, tmp_path, bronze, warehouse
):
    files = [
        (row["object_key"], row["body"])
        for row in generate_edge_case_tables()["bronze_objects"]
    ]
    files = [(key, body) for key, body in files if key not in INVALID_OBJECT_KEYS]
    random.Random(4).shuffle(files)
    for arrival in range(3):
        write_files(tmp_path / "bucket", dict(files[arrival::3]))
        if arrival == 1:
            crash_before_commit(ingest.stream_to_silver(bronze, warehouse))
        streamed = ingest.stream_to_silver(bronze, warehouse).catch_up()

    refreshed = Warehouse(spark, str(tmp_path / "refreshed"))
    refresh(bronze, refreshed)
    assert collect_sorted(streamed) == collect_sorted(refreshed.stored_silver())
    assert collect_sorted(warehouse.quarantine.read()) == collect_sorted(
        refreshed.quarantine.read()
    )


def test_ingest_follows_landings_and_takes_files_of_any_age(
    spark, tmp_path, bronze, warehouse
):
    def land(state, number="A"):
        record = {
            "feed_id": 1,
            "recall_number": number,
            "report_date": "20260930",
            "state": state,
        }
        land_daily(table(spark, "recall_feed", [record]), bronze, NOON)

    def current():
        return collect_sorted(
            ingest.stream_to_silver(bronze, warehouse).catch_up(),
            "recall_number",
            "state",
        )

    land("replaced before any load", number="Z")
    land("CA")
    assert current() == [("A", "CA")]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bronze, "publish", lambda batch: None)
        land("never published")
    assert current() == [("A", "CA")]

    land("NY")
    late = make_batch_key("2020/01/01", "2019_full")
    stale = [{"recall_number": number, "state": "TX"} for number in "AB"]
    write_files(tmp_path / "bucket", {late: make_envelope(*stale)})
    os.utime(tmp_path / "bucket" / late, (1, 1))
    assert current() == [("A", "NY"), ("B", "TX")]


def test_a_table_can_be_kept_current_until_it_is_stopped(spark, tmp_path):
    append_input_files(tmp_path / "data", 0, {})
    copies = stream_table(spark, str(tmp_path / "data"), "bronze_records")
    alerts = monitors.class_one_alerts(copies, str(tmp_path / "live"))
    grave = {
        "batch_key": "a",
        "pos": 0,
        "recall_number": "A",
        "classification": "Class I",
    }
    append_input_files(tmp_path / "data", 1, {"bronze_records": [grave]})

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(alerts.keep_current, "1 second")
        deadline = time.monotonic() + 60
        while alerts.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    running.result()
    assert collect_sorted(alerts.read(), "recall_number") == [("A",)]


def test_hidden_files_are_swept_outside_the_arrivals(
    spark, tmp_path, bronze, monkeypatch
):
    batches = {
        f"bronze/food/{key}.json": make_envelope({"recall_number": key})
        for key in ("a", "_b")
    }
    write_files(tmp_path / "bucket", batches)
    live = ingest.stream_to_silver(
        bronze, Warehouse(spark, str(tmp_path / "tables"), "streamed")
    )
    with monkeypatch.context() as patch:
        patch.setattr(bronze, "unannounced", lambda: 1 / 0)
        assert collect_sorted(
            replace(live, sweep=lambda: None).catch_up(), "recall_number"
        ) == [("a",)]
    live.catch_up()
    named = spark.newSession().table("streamed.silver_recalls")
    assert collect_sorted(named, "recall_number") == [("_b",), ("a",)]
