"""Tests for HTTP fetching. The URL, API key and responses are fake; no network calls are made."""

import json
from datetime import date
from io import BytesIO
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from larder.errors import FetchError
from larder.functions.dates import ReportWindow
from larder.jobs.remote import backfill_from_api, fetch_feed
from larder.sources import paged_api
from larder.sources.paged_api import PagedApi, http_get
from tests.odd_tables import NOON
from tests.support import make_envelope, make_batch_key, collect_sorted, write_files

WINDOW = ReportWindow(date(2026, 9, 24), date(2026, 10, 7))


def make_fake_api(handler, **settings):
    """Build a fake API where ``handler(params, attempt)`` returns ``(status, total, records)``."""
    attempts = {}

    def get(url):
        attempts[url] = attempts.get(url, 0) + 1
        status, total, records = handler(
            dict(parse_qsl(urlsplit(url).query)), attempts[url]
        )
        return status, json.dumps(
            {"meta": {"results": {"total": total}}, "results": records}
        )

    return PagedApi(
        "https://source.invalid/recalls", rest_seconds=0, get=get, **settings
    )


def capture_pages(spark, api):
    window = [(1, WINDOW.start, WINDOW.end)]
    return api.capture(
        spark.createDataFrame(window, ["run_id", "window_start", "window_end"])
    )


def test_paginates_until_total_is_reached(spark):
    def handler(params, _):
        assert params["search"] == "report_date:[20260924 TO 20261007]"
        offset = int(params["skip"])
        return (
            200,
            5,
            [
                {"recall_number": recall_number}
                for recall_number in "ABACD"[offset : offset + 2]
            ],
        )

    feed = fetch_feed(spark, make_fake_api(handler), WINDOW)
    assert [row.recall_number for row in feed.orderBy("feed_id").collect()] == list(
        "ABACD"
    )


def test_oversized_window_is_split_in_half(spark):
    def handler(params, _):
        date_range = params["search"].removeprefix("report_date:")
        return (
            200,
            25_001 if date_range == "[20260924 TO 20261007]" else 1,
            [{"state": date_range}],
        )

    feed = fetch_feed(spark, make_fake_api(handler), WINDOW).orderBy("feed_id")
    assert [row.state for row in feed.collect()] == [
        "[20260924 TO 20260930]",
        "[20261001 TO 20261007]",
    ]


def test_http_404_returns_empty_feed(spark):
    assert (
        fetch_feed(spark, make_fake_api(lambda *_: (404, None, None)), WINDOW).collect()
        == []
    )


@pytest.mark.parametrize(
    "statuses", [[None, 429, 200], [503, 500, 502], [400], [404]], ids=str
)
def test_retries_only_transient_failures_up_to_max_attempts(spark, statuses):
    pages = capture_pages(
        spark, make_fake_api(lambda _, attempt: (statuses[attempt - 1], 1, [{}]))
    )
    assert collect_sorted(pages, "attempt", "http_status") == list(
        enumerate(statuses, 1)
    )


@pytest.mark.parametrize(
    ("status", "total", "advice"),
    [(500, 1, "again"), (200, 25_001, "smaller date range")],
)
def test_failed_or_oversized_fetch_raises(spark, status, total, advice):
    with pytest.raises(FetchError, match=advice):
        fetch_feed(spark, make_fake_api(lambda *_: (status, total, [{}])), WINDOW)


@pytest.mark.parametrize("api_key", [None, "made-up-key"])
def test_api_key_is_sent_only_when_set_and_omitted_from_repr(spark, api_key):
    api = make_fake_api(
        lambda params, _: (200, 1, [{"state": params.get("api_key")}]), api_key=api_key
    )
    assert capture_pages(spark, api).first().results[0].state == api_key
    assert "made-up-key" not in repr(api)


def test_backfill_fetches_only_pending_years_and_preserves_unknown_fields(
    spark, tmp_path, bronze
):
    loaded = {
        make_batch_key("2026/01/01", f"{year}_full"): make_envelope()
        for year in range(2004, 2026)
    }
    write_files(tmp_path / "bucket", loaded)
    record = {
        "report_date": "20260930",
        "lots": [1, {"a": True}],
        "a.b": "x",
        "last_updated": "y",
    }

    def handler(params, _):
        assert params["search"] == "report_date:[20260101 TO 20261231]"
        return 200, 1, [record]

    landed = backfill_from_api(make_fake_api(handler), bronze, NOON)
    assert [batch.label for batch in landed] == ["2026_full"]
    (part_file,) = tmp_path.rglob("label=2026_full/*.json")
    assert record.items() <= json.loads(part_file.read_text())["results"][0].items()


def test_http_get_converts_errors_to_statuses(monkeypatch):
    def fake_urlopen(url, timeout):
        if url == "down":
            raise URLError("made-up outage")
        if url == "busy":
            raise HTTPError(url, 503, "busy", None, None)
        response = BytesIO("é".encode())
        response.status = 200
        return response

    monkeypatch.setattr(paged_api, "urlopen", fake_urlopen)
    responses = [http_get(url) for url in ("down", "busy", "up")]
    assert responses == [(None, None), (503, None), (200, "é")]
