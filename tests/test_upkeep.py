"""Tests for audits, compaction, rechecks and retractions. The corrupt files are synthetic."""

import json
import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from larder.cli import main
from larder.errors import CompactionError, MissingLocationError, QualityError
from larder.jobs import compaction, retraction
from larder.jobs.audit import audit, run_audited_load
from larder.jobs.compaction import compact, get_quarantine_table
from larder.jobs.recheck import recheck_open_recalls
from larder.jobs.silver import merge_recalls, refresh
from larder.plans.upkeep import bronze_compaction
from larder.sources.bronze import BronzeFolder
from larder.sources.warehouse import Warehouse
from larder.streaming.ingest import stream_to_silver
from tests.odd_tables import NOON, generate_edge_case_tables
from tests.support import (
    make_envelope,
    sort_nulls_first,
    make_batch_key,
    get_physical_plan,
    collect_sorted,
    table,
    write_files,
)
from tests.test_loads import TODAY, recall, make_silver

SOUND = make_batch_key("2026/09/23", "0900")
FAULTY = make_batch_key("2026/09/24", "0900")
DELIVERIES = {
    SOUND: make_envelope(recall("A", state="CA"), recall("B", state="CA")),
    FAULTY: make_envelope(recall("A", state="??"), recall("C", state="??"), {}),
    "bronze/food/cut.json": '{"results": [',
}


def test_audit_records_history_and_alerts_on_rising_null_date_rate(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "audited")

    def load_and_collect_alerts(*recalls, **options):
        load_fn = partial(merge_recalls, make_silver(spark, *recalls))
        return collect_sorted(
            run_audited_load(load_fn, warehouse, TODAY, **options), "load_no", "metric"
        )

    assert load_and_collect_alerts(recall("A"), recall("B", reported=None)) == []
    assert load_and_collect_alerts(recall("C"), recall("D", reported=None)) == []
    with pytest.raises(QualityError, match="Load 3 raised alerts on null_report_date"):
        load_and_collect_alerts(recall("E", reported=None), strict=True)
    history = collect_sorted(warehouse.audit_history.read())
    assert (3, 0, "gold_rows", "recalls_by_hazard", 1.0, None, False) in history
    assert warehouse.stored_silver().count() == 5

    assert collect_sorted(audit(warehouse, TODAY, load_no=3), "metric") == [
        ("null_report_date",)
    ]
    assert collect_sorted(warehouse.audit_history.read()) == history


def test_audit_requires_database(warehouse):
    with pytest.raises(MissingLocationError, match="database"):
        run_audited_load(print, warehouse, TODAY)


def test_compaction_preserves_edge_case_metadata_and_records(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(compaction, "PAGE_SIZE", 3)
    expected = []
    for row in generate_edge_case_tables()["bronze_objects"]:
        key = row["object_key"]
        try:
            body = json.loads(row["body"])
        except ValueError:
            continue
        is_batch = key.startswith("bronze/food/") and key.endswith(".json")
        if (
            is_batch
            and isinstance(body, dict)
            and isinstance(body.get("results"), list)
        ):
            elements = list(enumerate(body["results"])) or [(None, None)]
            expected += [
                (key, pos, body.get("meta"), element) for pos, element in elements
            ]

    actual = collect_sorted(
        bronze_compaction(spark, odd_dir), "object_key", "pos", "meta", "record"
    )
    decoded = [
        (*row[:2], *(json.loads(text or "null") for text in row[2:])) for row in actual
    ]
    assert decoded == sort_nulls_first(expected)


def test_compaction_is_idempotent_and_preserves_load_results(
    spark, tmp_path, bronze, warehouse
):
    write_files(tmp_path / "bucket", DELIVERIES)
    compacted = BronzeFolder(spark, str(tmp_path / "packed"))
    command = ["compact", "--bronze", bronze.root.path, "--into", compacted.root.path]
    assert main(command, spark) == main(command, spark) == 0
    assert len(list(tmp_path.glob("packed/pack=*/part-*"))) == 1
    assert collect_sorted(
        get_quarantine_table(compacted).read(), "batch_key", "reason"
    ) == [("bronze/food/cut.json", "malformed")]

    write_files(
        tmp_path / "bucket", {"bronze/food/late.json": make_envelope(recall("D"))}
    )
    compact(bronze, compacted)
    refresh(bronze, warehouse)
    refreshed, streamed = (
        Warehouse(spark, str(tmp_path / name)) for name in ("full", "live")
    )
    assert (
        refresh(compacted, refreshed).records_per_batch.agg(F.sum("records")).first()[0]
        == 6
    )
    assert collect_sorted(refreshed.stored_silver()) == collect_sorted(
        warehouse.stored_silver()
    )
    assert collect_sorted(
        stream_to_silver(compacted, streamed).catch_up()
    ) == collect_sorted(warehouse.stored_silver())


def test_compaction_does_not_publish_on_count_mismatch(
    spark, tmp_path, bronze, monkeypatch
):
    write_files(tmp_path / "bucket", DELIVERIES)
    compacted = BronzeFolder(spark, str(tmp_path / "packed"))
    page_lines = compaction._page_lines
    monkeypatch.setattr(compaction, "_page_lines", lambda df: page_lines(df).limit(1))
    with pytest.raises(CompactionError):
        compact(bronze, compacted)
    assert compacted.listing().isEmpty()


def test_count_check_reads_only_compacted_records(spark, tmp_path, bronze, monkeypatch):
    write_files(tmp_path / "bucket", DELIVERIES)
    dataframe_cls, plans = type(spark.range(0)), []

    def first_with_plan_capture(df):
        plans.append(get_physical_plan(df))
        return df.head()

    monkeypatch.setattr(dataframe_cls, "first", first_with_plan_capture)
    compact(bronze, BronzeFolder(spark, str(tmp_path / "packed")))
    (count_plan,) = (plan for plan in plans if "FileScan text" in plan)
    assert "FileScan parquet" in count_plan and not re.search(
        "ReadSchema: .*results", count_plan
    )


def test_recheck_ingests_and_merges_only_old_open_recalls(spark, bronze, warehouse):
    old_recall = partial(recall, reported="20260101", status="Ongoing")
    stored = [
        *map(old_recall, ["moved", "same", "gone"]),
        old_recall("shut", status="Terminated"),
        recall("new"),
    ]
    merge_recalls(make_silver(spark, *stored), warehouse)
    empty_feed_df = table(spark, "recall_feed", [])
    assert recheck_open_recalls(empty_feed_df, bronze, warehouse, NOON).count() == 3
    assert not Path(bronze.root.path.removeprefix("file:")).exists()

    feed_rows = [
        old_recall("same"),
        *(old_recall(number, state="NY") for number in ("moved", "shut", "new", "x")),
    ]
    feed_df = table(
        spark, "recall_feed", [row | {"feed_id": i} for i, row in enumerate(feed_rows)]
    )
    report_df = recheck_open_recalls(feed_df, bronze, warehouse, NOON)
    expected = [("gone", "withdrawn"), ("moved", "changed"), ("same", "unchanged")]
    assert collect_sorted(report_df, "recall_number", "outcome") == expected
    assert collect_sorted(bronze.listing(), "object_key") == [
        (make_batch_key("2026/10/08", "1200"),)
    ]
    assert collect_sorted(warehouse.gold()["recalls_by_state"]) == [("NY", 1)]


def test_retraction_persists_across_failure_reruns_and_loads(
    spark, tmp_path, bronze, warehouse
):
    write_files(tmp_path / "bucket", DELIVERIES)
    refresh(bronze, warehouse)
    path_args = ["--bronze", bronze.root.path, "--warehouse", warehouse.root]
    command = ["retract", *path_args, "--prefix", "bronze/food/2026/09/24/"]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(retraction, "publish", lambda *_: 1 / 0)
        main(command, spark)

    for argv in (command, command, ["stream", *path_args], ["refresh", *path_args]):
        assert main(argv, spark) == 0
        stored = collect_sorted(warehouse.stored_silver(), "recall_number", "state")
        assert stored == [("A", "CA"), ("B", "CA")]
    assert collect_sorted(warehouse.gold()["recalls_by_state"]) == [("CA", 2)]
    assert (tmp_path / "bucket" / FAULTY).exists()
