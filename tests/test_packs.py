"""Reading bronze folders that hold packs. All pages and files are made up for the tests."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from larder.sources import objects
from larder.sources.bronze import read_packs
from tests.support import (
    make_envelope,
    make_batch_key,
    get_physical_plan,
    collect_sorted,
    write_files,
)

ONE = make_batch_key("2026/10/01", "0100")
TWO = make_batch_key("2026/10/01", "0200")


@pytest.fixture
def pack(tmp_path, bronze):
    """Return a function that publishes a pack of (batch key, offset, recall number) pages."""

    def publish(name, *pages):
        lines = (
            {
                "batch_key": key,
                "skip": skip,
                "meta": None,
                "results": [{"recall_number": recall_number}],
            }
            for key, skip, recall_number in pages
        )
        text = "\n".join(json.dumps(line, separators=(",", ":")) for line in lines)
        write_files(tmp_path / "bucket", {f"pack={name}/part-0.txt": text})
        bronze.publish_pack(name)

    return publish


@pytest.fixture
def pages_read(spark, monkeypatch):
    """Return an accumulator that counts the pages emitted by all pack scans."""
    counter = spark.sparkContext.accumulator(0)

    def count_page():
        counter.add(1)
        return True

    count_page_udf = F.udf(count_page, "boolean").asNondeterministic()
    monkeypatch.setattr(
        "larder.sources.bronze.read_packs",
        lambda *args: read_packs(*args).filter(count_page_udf()),
    )
    return counter


def collect_bronze_records(bronze):
    return collect_sorted(bronze.scan(), "batch_key", "recall_number")


def test_single_pack_is_scanned_once(bronze, pack, pages_read):
    pack("p1", (ONE, 0, "A"), (ONE, 1, "B"), (TWO, 0, "C"))
    assert collect_bronze_records(bronze) == [(ONE, "A"), (ONE, "B"), (TWO, "C")]
    assert pages_read.value == 3


def test_only_later_packs_are_scanned_for_replacements(bronze, pack, pages_read):
    pack("p1", (ONE, 0, "A"), (ONE, 1, "B"), (TWO, 0, "C"))
    pack("p2", (ONE, 0, "D"))
    assert collect_bronze_records(bronze) == [(ONE, "D"), (TWO, "C")]
    assert pages_read.value == 3 + 2 * 1


@pytest.mark.parametrize("max_driver_files", [0, 10])
@pytest.mark.parametrize("body", [make_envelope({"recall_number": "old"}), ""])
def test_single_pack_supersedes_raw_files(
    tmp_path, bronze, pack, monkeypatch, body, max_driver_files
):
    monkeypatch.setattr(objects, "MAX_DRIVER_FILES", max_driver_files)
    write_files(tmp_path / "bucket", {ONE: body})
    pack("p1", (ONE, 0, "A"))
    assert collect_bronze_records(bronze) == [(ONE, "A")]


def test_landed_batch_supersedes_batch_in_single_pack(spark, bronze, pack):
    pack("p1", (ONE, 0, "A"), (TWO, 0, "B"))
    records = spark.createDataFrame([(0, "C")], "feed_id long, recall_number string")
    bronze.land(records, "feed_id", F.lit("0100"), date(2026, 10, 1))
    assert collect_bronze_records(bronze) == [(ONE, "C"), (TWO, "B")]


def test_null_key_and_duplicate_pages_are_preserved(bronze, pack):
    pack("p1", (None, 0, "A"), (ONE, 0, None), (ONE, 0, None))
    pack("p2", (None, 0, "B"))
    pack("p3")
    assert collect_bronze_records(bronze) == [
        (None, "A"),
        (None, "B"),
        (ONE, None),
        (ONE, None),
    ]


def test_distributed_listing_is_skipped_without_raw_files(bronze, pack):
    pack("p1", (ONE, 0, "A"))
    listing = objects.list_objects(bronze.root, "bronze/food/", ".json")
    assert listing.columns == ["object_key", "size_bytes"] and listing.isEmpty()
    assert "MapInArrow" not in get_physical_plan(listing)
