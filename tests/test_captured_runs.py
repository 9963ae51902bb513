import json

import pytest
from pyspark.sql import functions as F

from larder.analytics.fetches import find_oversize_runs, compute_retry_stats
from larder.errors import FetchError, MissingLocationError
from larder.jobs.captured import land_captured_runs
from larder.operators.latest import get_latest_records
from larder.sources.bronze import BronzeFolder
from tests.odd_tables import NOON
from tests.support import collect_sorted, table


def make_fetch_log(spark, *pages):
    """Build fetch tables for one daily run from ``(skip, status, total, recall_numbers)`` pages."""
    run = dict(
        run_id=1, started_at=NOON, job="daily", argument="20260930", bucket="main"
    )
    page_rows = [
        {
            "page_id": page_id,
            "run_id": 1,
            "skip": skip,
            "http_status": status,
            "meta": {"results": {"total": total}, "last_updated": f"day {page_id}"},
            "results": [{"recall_number": number} for number in recall_numbers],
        }
        for page_id, (skip, status, total, recall_numbers) in enumerate(pages)
    ]
    return table(spark, "fetch_runs", [run]), table(spark, "fetch_pages", page_rows)


def test_run_lands_as_single_readable_batch(spark, tmp_path, caplog):
    fetch_log = make_fetch_log(
        spark, (2, 200, 9, "AC"), (0, 200, 9, "X"), (0, 200, 3, "AB"), (0, 503, 0, "")
    )
    assert collect_sorted(land_captured_runs(*fetch_log, str(tmp_path))) == [
        (1, "landed", 3, 4, 4)
    ]
    assert "did not receive as many records" in caplog.text

    (file,) = tmp_path.rglob("*.json")
    page_metadata = [json.loads(page)["meta"] for page in file.read_text().splitlines()]
    assert page_metadata == [{"last_updated": "day 2", "results": {"total": 3}}] * 2

    assert collect_sorted(land_captured_runs(*fetch_log, str(tmp_path)), "landed") == [
        (4,)
    ]
    bronze = BronzeFolder(spark, str(tmp_path / "bucket=main"))
    assert collect_sorted(bronze.scan(), "pos", "recall_number") == list(
        enumerate("ABAC")
    )
    ((key,),) = collect_sorted(bronze.listing(), "object_key")
    assert key.endswith("1/recalls_daily_20260930_20260930.json")


def test_large_run_has_single_batch_key(spark, tmp_path):
    fetch_log = make_fetch_log(
        spark, *((skip, 200, 25_000, "A" * 1_000) for skip in range(0, 32_000, 1_000))
    )
    assert collect_sorted(land_captured_runs(*fetch_log, str(tmp_path)), "landed") == [
        (32_000,)
    ]
    rows = collect_sorted(
        BronzeFolder(spark, str(tmp_path / "bucket=main")).scan(), "batch_key", "pos"
    )
    assert rows == [(rows[0][0], pos) for pos in range(32_000)]


def test_daily_run_supersedes_same_day_backfill_regardless_of_run_id(spark, tmp_path):
    runs, pages = make_fetch_log(spark, (0, 200, 1, "A"))
    backfill_columns = {
        "run_id": F.lit(2),
        "job": F.lit("backfill"),
        "argument": F.lit("2026"),
    }
    runs = runs.union(runs.withColumns(backfill_columns))
    pages = pages.union(pages.withColumns({"page_id": F.lit(9), "run_id": F.lit(2)}))
    land_captured_runs(runs, pages, str(tmp_path))
    bronze_df = BronzeFolder(spark, str(tmp_path / "bucket=main")).scan()
    assert (
        bronze_df.count() == 2
        and "daily" in get_latest_records(bronze_df).first().batch_key
    )


@pytest.mark.parametrize(
    ("page", "outcome"),
    [
        ((0, 404, None, ""), "empty"),
        ((0, 200, 2, "A"), "failed"),
        ((0, 200, 25_001, "A"), "oversize"),
    ],
)
def test_empty_failed_and_oversize_runs_write_nothing(spark, tmp_path, page, outcome):
    report = land_captured_runs(*make_fetch_log(spark, page), str(tmp_path))
    assert collect_sorted(report, "outcome", "landed") == [(outcome, 0)]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("total", "advice"), [(2, "again"), (25_001, "smaller date range")]
)
def test_strict_landing_raises_on_failed_or_oversize_run(
    spark, tmp_path, total, advice
):
    with pytest.raises(FetchError, match=advice):
        land_captured_runs(
            *make_fetch_log(spark, (0, 200, total, "A")), str(tmp_path), strict=True
        )


def test_landing_requires_destination(spark):
    with pytest.raises(MissingLocationError):
        land_captured_runs(*make_fetch_log(spark), None)


def test_strict_size_limit_is_inclusive(spark):
    assert find_oversize_runs(
        *make_fetch_log(spark, (0, 200, 25_000, "A")), strict=True
    ).isEmpty()
    with pytest.raises(FetchError, match="smaller date range"):
        find_oversize_runs(*make_fetch_log(spark, (0, 200, 25_001, "A")), strict=True)


def test_successful_request_counts_as_recovered_despite_later_errors(spark):
    _, pages = make_fetch_log(
        spark, *((0, status, 1, "A") for status in (503, 200, 503, 429))
    )
    assert collect_sorted(compute_retry_stats(pages)) == [
        ("rate_limited", 1, 1, 0),
        ("server_error", 2, 1, 1),
    ]
