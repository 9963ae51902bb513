"""Test queries on small datasets against hand-calculated results."""

from datetime import date, datetime, timedelta, timezone

import pytest

from larder.plans import fetches, gold, hazards, history, landing, trends
from tests.support import make_batch_key, collect_sorted, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *args, **tables: query(
        spark, write_tables(tmp_path, tables), *args
    )


def make_report_date_rows(*report_dates):
    return [{"report_date": report_date} for report_date in report_dates]


def test_windows_are_bisected_until_within_limit_or_single_day(run):
    feed = make_report_date_rows(
        *["20210702"] * 25, "20210703", *["20220101"] * 26, "20220230"
    )
    assert collect_sorted(run(landing.window_split_plan, recall_feed=feed)) == [
        (25, date(2021, 1, 1), date(2021, 7, 2), 25, False),
        (25, date(2021, 7, 3), date(2021, 12, 31), 1, False),
        (25, date(2022, 1, 1), date(2022, 1, 1), 26, True),
        (25_000, date(2021, 1, 1), date(2021, 12, 31), 26, False),
        (25_000, date(2022, 1, 1), date(2022, 12, 31), 26, False),
    ]


def test_longer_lookback_captures_late_arriving_records_and_increases_refetches(run):
    week_later = datetime(2026, 3, 8, 12, tzinfo=timezone.utc)
    publish_times = [
        week_later - timedelta(7),
        week_later,
        week_later + timedelta(seconds=1),
    ]
    feed = [
        {"report_date": "20260301", "published_at": timestamp}
        for timestamp in publish_times
    ]
    assert collect_sorted(run(landing.lookback_coverage, recall_feed=feed)) == [
        (1, 1, 2, 1),
        (7, 2, 1, 7 + 1),
        (14, 3, 0, 14 + 8 + 7),
        (30, 3, 0, 30 + 24 + 23),
        (60, 3, 0, 60 + 54 + 53),
    ]


def test_detects_coverage_gaps_between_and_after_daily_windows(run):
    labels = [
        "daily_20260901_20260910",
        "daily_20260905_20260912",
        "daily_20260916_20261005",
    ]
    bronze_rows = [
        {"batch_key": make_batch_key("2026/10/06", label)}
        for label in [*labels, "2026_full"]
    ]
    feed = make_report_date_rows(
        "20260912", "20260913", "20260915", "20260915", "20261008"
    )
    assert collect_sorted(
        run(landing.uncovered_report_days, bronze_records=bronze_rows, recall_feed=feed)
    ) == [
        (date(2026, 9, 13), date(2026, 9, 15), 3, 3),
        (date(2026, 10, 6), date(2026, 10, 7), 2, 0),
    ]


def test_snapshot_includes_only_batches_before_snapshot_date(run):
    versions = [
        ("2026/03/31", "A", "open"),
        ("2026/04/01", "B", "open"),
        ("2026/07/01", "A", "shut"),
    ]
    bronze_rows = [
        {
            "batch_key": make_batch_key(day, "0900"),
            "pos": 0,
            "recall_number": number,
            "status": status,
        }
        for day, number, status in versions
    ]
    assert collect_sorted(
        run(history.silver_snapshots, bronze_records=bronze_rows)
    ) == [
        (date(2026, 4, 1), None, "open", 1),
        (date(2026, 7, 1), None, "open", 2),
        (date(2026, 10, 1), None, "open", 1),
        (date(2026, 10, 1), None, "shut", 1),
    ]


def test_flags_spikes_above_twice_the_trailing_twelve_week_mean(run):
    monday = date(2026, 1, 5)
    week_offsets = [0] * 12 + [12] * 2 + [13]
    silver_rows = [
        {"report_date": monday + timedelta(weeks=week, days=2)} for week in week_offsets
    ]
    spikes_df = run(trends.weekly_hazard_spikes, silver_recalls=silver_rows)
    assert spikes_df.count() == 14 * 4
    assert collect_sorted(
        spikes_df.filter("hazard_category = 'other' AND recalls > 0")
    ) == [
        (monday, "other", 12, None, False),
        (monday + timedelta(weeks=12), "other", 2, 1.0, False),
        (monday + timedelta(weeks=13), "other", 1, 2 / 12, True),
    ]


def test_cube_distinguishes_null_values_from_subtotals(run):
    silver_rows = [
        {"report_date": date(2026, 1, 1), "state": state, "recalling_firm": firm}
        for state, firm in [("CA", "a"), ("CA", "b"), (None, "a"), (None, None)]
    ]
    cube_df = run(
        gold.dashboard_cube, silver_recalls=[*silver_rows, {"state": "undated"}]
    )
    assert cube_df.count() == 8 * 2 + 8
    assert collect_sorted(cube_df.filter("rolled_up IN (5, 14, 15)")) == [
        (5, 2026, None, "other", None, 4, 2),
        (14, None, None, None, None, 2, 1),
        (14, None, None, None, "CA", 2, 2),
        (15, None, None, None, None, 4, 2),
    ]


def test_fetch_resumes_from_missing_offsets(run):
    responses = [
        *((1, 0, 200, 2_500, 10), (1, 5, 200, 9, 10), (1, 15, 429, None, 0)),
        (1, 1_200, 200, 9, 100),
        *(
            (2, 0, 404, None, 0),
            (3, 0, 503, None, 0),
            (4, 0, 200, 25_001, 1),
            (5, 0, 200, 1, 1),
        ),
    ]
    pages = [
        {"page_id": page_id, "run_id": run_id, "skip": skip, "http_status": status}
        | {"meta": {"results": {"total": total}}, "results": [{}] * size}
        for page_id, (run_id, skip, status, total, size) in enumerate(responses)
    ]
    assert collect_sorted(run(fetches.fetch_resume_plan, fetch_pages=pages)) == [
        (1, 15, 1_000, 2_500),
        (1, 1_015, 185, 2_500),
        (1, 1_300, 1_000, 2_500),
        (1, 2_300, 200, 2_500),
        (3, 0, 1_000, None),
    ]


def test_flags_mismatch_between_udf_and_native_hazard_labels(run):
    silver_rows = [
        {"recall_number": text, "reason_for_recall": text} for text in ("glass", "mold")
    ]
    assert collect_sorted(
        run(hazards.label_with_udf, lambda text: "other", silver_recalls=silver_rows)
    ) == [
        ("glass", "other", "foreign_material", False),
        ("mold", "other", "other", True),
    ]
