"""Tests for landing, listing and reading raw batches. All corrupt files are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from larder.errors import InvalidDateError, MissingLocationError
from larder.jobs.landing import (
    backfill,
    land_manual_batch,
    land_daily,
    land_requested_days,
)
from larder.sources import bronze as bronze_module
from larder.sources.bronze import BronzeFolder
from larder.sources.objects import write_objects
from tests.support import (
    make_envelope,
    make_batch_key,
    collect_sorted,
    table,
    write_files,
)

NOON = datetime(2026, 10, 8, 12, tzinfo=timezone.utc)
DAILY_KEY = make_batch_key("2026/10/08", "daily_20260924_20261007")


def make_feed(spark, *report_dates):
    rows = [
        {
            "feed_id": i,
            "recall_number": f"F-{i}",
            "report_date": day,
            "published_at": NOON,
        }
        for i, day in enumerate(report_dates)
    ]
    return table(spark, "recall_feed", rows)


def bronze_path(bronze):
    return Path(bronze.root.path.removeprefix("file:"))


def read_bronze_files(bronze):
    return {
        path: path.read_bytes()
        for path in bronze_path(bronze).rglob("*")
        if path.is_file()
    }


def batch_sizes(bronze):
    return dict(bronze.scan().groupBy("batch_key").count().collect())


@pytest.mark.parametrize("root", [None, ""])
def test_missing_bronze_root_raises(spark, root):
    with pytest.raises(MissingLocationError, match="bronze folder"):
        BronzeFolder(spark, root)


def test_batch_is_stored_as_json_pages_with_meta_and_all_fields(
    spark, bronze, monkeypatch
):
    monkeypatch.setattr(bronze_module, "PAGE_SIZE", 2)
    feed = spark.createDataFrame(
        [(30, "C", None), (10, "A", [1]), (20, None, [])],
        "feed_id long, recall_number string, " "novel array<int>",
    )
    meta = {
        "last_updated": "2026-09-30",
        "results": {"skip": 7, "total": "9"},
        "é": [None],
    }
    (batch,) = land_manual_batch(feed, bronze, NOON, meta=meta)
    assert batch.key == make_batch_key("2026/10/08", "1200")

    parts = sorted(
        bronze_path(bronze).rglob("ingest_date=2026-10-08/label=1200/*.json")
    )
    pages = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    assert sorted(pages, key=lambda page: page["skip"]) == [
        {
            "skip": 0,
            "meta": meta,
            "results": [
                {"recall_number": "A", "novel": [1]},
                {"recall_number": None, "novel": []},
            ],
        },
        {
            "skip": 2,
            "meta": meta,
            "results": [{"recall_number": "C", "novel": None}],
        },
    ]
    assert collect_sorted(bronze.listing()) == [
        (batch.key, sum(part.stat().st_size for part in parts))
    ]


def test_empty_window_and_malformed_date_write_nothing(spark, bronze):
    assert land_daily(make_feed(spark, "20200101"), bronze, NOON) == []
    with pytest.raises(InvalidDateError):
        land_daily(None, bronze, NOON, "2026-09-23")
    assert land_requested_days(None, bronze, ["2026923"], NOON) == ["2026923"]
    assert not bronze_path(bronze).exists()


def test_rejects_path_traversal_in_label(spark, bronze):
    with pytest.raises(ValueError, match="labels"):
        land_manual_batch(make_feed(spark, "20200101"), bronze, NOON, label="../x")


def test_landing_rerun_overwrites_only_matching_batch(spark, bronze):
    other_key = make_batch_key("2026/10/08", "0900")
    write_files(
        bronze_path(bronze),
        {DAILY_KEY: make_envelope({}, {}, {}, {}), other_key: make_envelope({})},
    )
    land_daily(make_feed(spark, "20260930", "20260930", "20261007"), bronze, NOON)
    assert batch_sizes(bronze) == {DAILY_KEY: 3, other_key: 1}
    land_daily(make_feed(spark, "20260924", "20261008"), bronze, NOON)
    assert batch_sizes(bronze) == {DAILY_KEY: 1, other_key: 1}
    assert collect_sorted(bronze.listing(), "object_key") == [
        (other_key,),
        (DAILY_KEY,),
    ]


def test_root_path_supports_spaces_and_accents(spark, tmp_path):
    bronze = BronzeFolder(spark, str(tmp_path / "mes données 100%"))
    write_files(bronze_path(bronze), {"bronze/food/a.json": make_envelope({})})
    land_daily(make_feed(spark, "20260930"), bronze, NOON)
    assert batch_sizes(bronze) == {DAILY_KEY: 1, "bronze/food/a.json": 1}


def test_recursively_lists_only_json_files_under_prefix(bronze):
    batches = {"bronze/food/_a.json": "", "bronze/food/1/2/3/4/5/6/b.json": "é"}
    ignored_keys = [
        "bronze/food/c.JSON",
        "bronze/food/d.json.tmp",
        "bronze/food_trial/e.json",
    ]
    write_files(bronze_path(bronze), batches | dict.fromkeys(ignored_keys, "{}"))
    assert dict(bronze.listing().collect()) == dict(zip(batches, [0, 2]))


def test_non_batch_objects_do_not_block_restore(spark, bronze):
    keys = [
        "logs//x",
        "bronze/food/2026",
        "bronze/food/2026/",
        "bronze/food/2026/a.json",
    ]
    bronze.restore(
        table(spark, "bronze_objects", [{"object_key": k, "body": ""} for k in keys])
    )
    assert collect_sorted(bronze.listing()) == [(keys[-1], 0)]


def test_prevents_path_traversal_in_archived_key(spark, bronze, tmp_path):
    traversal_object = {"object_key": "bronze/food/../../../outside.json", "body": "{}"}
    archive = table(spark, "bronze_objects", [traversal_object])
    with pytest.raises(PythonException, match="plain relative path"):
        write_objects(archive, bronze.root)
    bronze.restore(archive)
    assert not (tmp_path / "outside.json").exists()
    assert collect_sorted(bronze.listing()) == [(traversal_object["object_key"], 2)]


def test_backfill_skips_loaded_years_but_not_those_with_only_daily_batches(
    spark, bronze
):
    existing = {
        make_batch_key("2026/09/22", "2024_full"): "",
        DAILY_KEY: make_envelope({}),
    }
    write_files(bronze_path(bronze), existing)
    files_before = read_bronze_files(bronze)
    feed = make_feed(spark, "20031231", "20240101", "20260930", "20270101")

    assert [batch.label for batch in backfill(feed, bronze, NOON)] == ["2026_full"]
    assert backfill(feed, bronze, NOON) == []
    forced_batches = backfill(feed, bronze, NOON, force=True)
    assert [batch.label for batch in forced_batches] == ["2024_full", "2026_full"]
    assert bronze.landed_batches() == sorted(
        forced_batches, key=lambda batch: batch.label, reverse=True
    )
    assert files_before.items() <= read_bronze_files(bronze).items()


def test_chunked_backfill_matches_single_pass(spark, bronze, tmp_path):
    feed = make_feed(spark, "20210505", "20190505", "20200230", "20201231", "20200101")
    chunked_bronze = BronzeFolder(spark, str(tmp_path / "stepwise"))
    batches = backfill(feed, chunked_bronze, NOON, records_per_step=1)
    assert len({batch.landing for batch in batches}) == 3
    backfill(feed, bronze, NOON)

    def read_pages(folder):
        return sorted(part.read_text() for part in bronze_path(folder).rglob("*.json"))

    assert read_pages(chunked_bronze) == read_pages(bronze)
    assert [
        json.loads(page)["meta"]["results"]["total"] for page in read_pages(bronze)
    ] == [1, 1, 2]


def test_interrupted_backfill_exposes_only_completed_years_and_resumes(spark, bronze):
    class FailingBronzeFolder(BronzeFolder):
        def publish(self, batch):
            if batch.label == "2020_full":
                raise OSError("made-up outage")
            super().publish(batch)

    feed = make_feed(spark, "20190505", "20200101", "20201231", "20210505")
    with pytest.raises(OSError):
        failing_bronze = FailingBronzeFolder(spark, bronze.root.path)
        backfill(feed, failing_bronze, NOON - timedelta(1), records_per_step=1)
    assert list(bronze_path(bronze).rglob("label=2020_full/*.json"))
    assert batch_sizes(bronze) == {make_batch_key("2026/10/07", "2019_full"): 1}

    files_before = read_bronze_files(bronze)
    backfill(feed, bronze, NOON)
    assert files_before.items() <= read_bronze_files(bronze).items()
    assert batch_sizes(bronze) == {
        make_batch_key("2026/10/07", "2019_full"): 1,
        make_batch_key("2026/10/08", "2020_full"): 2,
        make_batch_key("2026/10/08", "2021_full"): 1,
    }
