"""Tests for silver loads, gold publishing and quality checks. All corrupt files are synthetic."""

from datetime import date
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.analytics.summaries import gold_rows, build_gold_tables
from larder.errors import MissingLocationError, QualityError, RejectedInputError
from larder.jobs import daily
from larder.jobs.checks import run_checks
from larder.jobs.gold import (
    GroupCounts,
    compute_group_deltas,
    get_group_memberships,
    publish,
)
from larder.jobs.landing import backfill, land_daily
from larder.jobs.silver import (
    MergeReport,
    load_new_batches,
    load_records,
    merge_recalls,
    refresh,
)
from larder.operators.cleaning import clean_records
from larder.schema import GOLD_SCHEMAS, RECORD_FIELDS
from larder.sources.warehouse import Warehouse
from tests.odd_tables import NOON
from tests.support import (
    make_envelope,
    make_batch_key,
    collect_sorted,
    table,
    write_files,
)

TODAY = NOON.date()
OLD = make_batch_key("2026/09/01", "2026_full")
NEW = make_batch_key("2026/10/01", "0900")
INVALID_BODIES = {
    "malformed": '{"results": [{"recall_number": "CUT"}, {"rec',
    "no_results": '{"error": "busy"}',
    "missing_key": make_envelope({"state": "WA"}),
}


def recall(number, reason=None, reported="20260930", **fields):
    return {
        "recall_number": number,
        "reason_for_recall": reason,
        "report_date": reported,
        **fields,
    }


def make_silver(spark, *recalls):
    return clean_records(table(spark, "bronze_records", recalls).select(*RECORD_FIELDS))


def test_refresh_upserts_idempotently_and_reports_counts(
    spark, tmp_path, bronze, warehouse
):
    merge_recalls(
        make_silver(spark, recall("KEPT"), recall("A", state="TX")), warehouse
    )
    batches = {
        OLD: make_envelope(recall("A", state="CA"), recall("B", "glass")),
        NEW: make_envelope(recall("A", "Listeria")),
        "bronze/food/none.json": make_envelope(),
    }
    write_files(tmp_path / "bucket", batches)

    for _ in range(2):
        report = refresh(bronze, warehouse)
        silver = spark.table("silver_recalls")
        assert collect_sorted(silver, "recall_number", "state", "hazard_category") == [
            ("A", None, "pathogen"),
            ("B", None, "foreign_material"),
            ("KEPT", None, "other"),
        ]
    hazard_counts = {"allergen": 0, "pathogen": 1, "foreign_material": 1, "other": 0}
    assert report.merge == MergeReport(
        unique_recalls=2, hazard_split=hazard_counts, table_rows=3
    )
    assert collect_sorted(report.records_per_batch) == [
        (OLD, 2),
        (NEW, 1),
        ("bronze/food/none.json", 0),
    ]


def test_invalid_input_is_quarantined_with_reason_and_content(
    tmp_path, bronze, warehouse
):
    files = {
        f"bronze/food/{reason}.json": body for reason, body in INVALID_BODIES.items()
    }
    write_files(tmp_path / "bucket", {**files, "bronze/food/blank.json": ""})
    refresh(bronze, warehouse)
    assert warehouse.stored_silver().isEmpty()
    assert collect_sorted(warehouse.quarantine.read()) == [
        ("bronze/food/blank.json", None, "malformed", ""),
        ("bronze/food/malformed.json", None, "malformed", INVALID_BODIES["malformed"]),
        ("bronze/food/missing_key.json", 0, "missing_key", '{"state":"WA"}'),
        (
            "bronze/food/no_results.json",
            None,
            "no_results",
            INVALID_BODIES["no_results"],
        ),
    ]


@pytest.mark.parametrize("reason", INVALID_BODIES)
def test_strict_run_raises_before_writing_any_table(
    tmp_path, bronze, warehouse, reason
):
    write_files(
        tmp_path / "bucket",
        {OLD: make_envelope(recall("A")), NEW: INVALID_BODIES[reason]},
    )
    with pytest.raises(RejectedInputError, match=f"{NEW}.*{reason}"):
        daily.bronze_to_gold(bronze, warehouse, TODAY, strict=True)
    assert not Path(warehouse.root).exists()


def test_load_records_is_idempotent(spark, warehouse):
    null_key_record = recall(None, batch_key=OLD, pos=1)
    records_df = table(
        spark,
        "bronze_records",
        [recall("A", batch_key=OLD, pos=0), null_key_record, null_key_record],
    )
    with pytest.raises(RejectedInputError):
        load_records(records_df, warehouse, strict=True)
    for _ in range(2):
        load_records(records_df, warehouse)
        assert collect_sorted(warehouse.stored_silver(), "recall_number") == [("A",)]
        assert collect_sorted(warehouse.quarantine.read(), "pos", "reason") == [
            (1, "missing_key")
        ]


def test_first_daily_run_succeeds_with_empty_window(spark, bronze, warehouse):
    daily.run_daily(table(spark, "recall_feed", []), bronze, warehouse, NOON)
    assert gold_rows(warehouse.gold()).isEmpty()


def test_missing_folder_or_table_raises(spark, bronze, warehouse):
    with pytest.raises(MissingLocationError, match="no bronze folder at"):
        refresh(bronze, warehouse)
    with pytest.raises(MissingLocationError):
        Warehouse(spark, "")
    with pytest.raises(MissingLocationError, match="run a load first"):
        warehouse.stored_silver()


def test_gold_is_replaced_atomically(spark, warehouse):
    publish(make_silver(spark, recall("A", state="CA")), warehouse, TODAY)
    tables = build_gold_tables(make_silver(spark, recall("B", state="NY")), TODAY)
    failing_df = spark.range(1).select(F.raise_error("made-up failure").cast("int"))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace_gold({**tables, "disclosure_lag": failing_df})
    assert collect_sorted(warehouse.gold()["recalls_by_state"]) == [("CA", 1)]

    warehouse.replace_gold(tables)
    warehouse.register_views()
    assert collect_sorted(spark.sql("SELECT * FROM recalls_by_state")) == [("NY", 1)]
    for name, df in tables.items():
        assert (
            df.schema.simpleString()
            == StructType.fromDDL(GOLD_SCHEMAS[name]).simpleString()
        )


def test_gold_summaries_are_sorted(spark):
    silver = make_silver(
        spark,
        recall(
            "A", reported=None, state="AK", recalling_firm="a", classification="Class I"
        ),
        recall(
            "B",
            reported="20250101",
            state="WY",
            recalling_firm="b",
            classification="Class I",
        ),
        recall("C", "glass", state="WY", recalling_firm="b", classification="Class I"),
        recall("D", classification=None),
    )
    gold = {name: df.collect() for name, df in build_gold_tables(silver, TODAY).items()}
    assert gold["recalls_by_year_class"] == [
        (2025, "Class I", 1),
        (2026, None, 1),
        (2026, "Class I", 1),
    ]
    assert [row[1] for row in gold["recalls_by_hazard"]] == [
        "other",
        "foreign_material",
        "other",
    ]
    assert gold["recalls_by_state"] == [("WY", 2), ("AK", 1)]
    assert gold["recalls_by_firm"] == [("b", 2), ("a", 1)]
    assert [row.recall_number for row in gold["latest_class_one"]] == ["C", "B", "A"]


def test_disclosure_lag_respects_as_of_date(spark):
    silver = make_silver(spark, recall("A", recall_initiation_date="20261001"))
    assert collect_sorted(
        build_gold_tables(silver, date(2026, 10, 1))["disclosure_lag"], "lag_days"
    ) == [(-1,)]
    assert build_gold_tables(silver, date(2026, 9, 30))["disclosure_lag"].isEmpty()


@pytest.mark.parametrize("stage", ["refresh", "publish"])
def test_daily_run_aborts_at_failed_stage_and_can_be_retried(
    spark, bronze, warehouse, stage
):
    def fail(*_):
        raise OSError("made-up outage")

    feed = table(
        spark, "recall_feed", [recall("A", feed_id=1), recall("A", "metal", feed_id=2)]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, stage, fail)
        daily.run_daily(feed, bronze, warehouse, NOON)
    assert warehouse.gold() == {} and warehouse.silver.exists() == (stage == "publish")

    daily.run_daily(feed, bronze, warehouse, NOON)
    assert collect_sorted(gold_rows(warehouse.gold())) == [
        ("recalls_by_hazard", 2026, "foreign_material", 1),
        ("recalls_by_year_class", 2026, None, 1),
    ]


def make_feed(spark, state, recall_numbers):
    rows = [
        recall(number, state=state, feed_id=index)
        for index, number in enumerate(recall_numbers)
    ]
    return table(spark, "recall_feed", rows)


@pytest.mark.parametrize(
    "order", [*permutations(["day", "lookback", "backfill"])], ids="-".join
)
def test_incremental_loads_match_full_refresh_in_any_landing_order(
    spark, tmp_path, bronze, order
):
    incremental, full = (
        Warehouse(spark, str(tmp_path / name), name) for name in ("stepwise", "full")
    )
    for kind in order:
        feed = make_feed(spark, kind, ["shared", kind, None])
        if kind == "backfill":
            backfill(feed, bronze, NOON)
            feed = feed.limit(0)
        report_date = "20260930" if kind == "day" else None
        assert (
            len(daily.run_increment(feed, bronze, incremental, NOON, report_date)) == 1
        )

    daily.bronze_to_gold(bronze, full, TODAY)
    catalog_df = spark.newSession().table("stepwise.silver_recalls")
    assert collect_sorted(catalog_df) == collect_sorted(full.stored_silver())
    assert catalog_df.filter("recall_number = 'shared'").first().state == "day"
    assert collect_sorted(gold_rows(incremental.gold())) == collect_sorted(
        gold_rows(full.gold())
    )
    assert collect_sorted(incremental.quarantine.read()) == collect_sorted(
        full.quarantine.read()
    )


def test_incremental_load_preserves_newer_rows_and_handles_dropped_record(
    spark, bronze, warehouse
):
    def collect_states():
        return collect_sorted(warehouse.stored_silver(), "recall_number", "state")

    land_daily(make_feed(spark, "daily", "AB"), bronze, NOON)
    refresh(bronze, warehouse)
    backfill_batches = backfill(make_feed(spark, "backfill", "AB"), bronze, NOON)
    assert load_new_batches(bronze, warehouse) == backfill_batches
    assert collect_states() == [("A", "daily"), ("B", "daily")]

    land_daily(make_feed(spark, "again", "A"), bronze, NOON)
    load_new_batches(bronze, warehouse)
    assert collect_states() == [("A", "again"), ("B", "backfill")]
    assert load_new_batches(bronze, warehouse) == []


def test_incremental_counts_drop_empty_groups_and_are_idempotent(spark, tmp_path):
    memberships_df = get_group_memberships(
        make_silver(spark, recall("A", reported="20250101"), recall("B"))
    )
    deltas_df = compute_group_deltas(
        memberships_df,
        get_group_memberships(make_silver(spark, recall("A"), recall("C"))),
    )
    counts = GroupCounts(spark, str(tmp_path))
    counts.rebuild(memberships_df)
    assert [counts.apply(deltas_df, "monday"), counts.apply(deltas_df, "monday")] == [
        True,
        False,
    ]
    assert collect_sorted(counts.read()) == [(2026, None, "other", 3)]


def test_duplicate_key_fails_quality_checks(spark):
    with pytest.raises(QualityError, match="1 recall numbers") as exc_info:
        run_checks(make_silver(spark, recall("A"), recall("A"), recall("B")), TODAY)
    assert collect_sorted(exc_info.value.report.filter("check_no = 2"), "value") == [
        (1.0,)
    ]
