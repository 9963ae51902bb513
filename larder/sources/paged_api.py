"""Fetch response pages from the source's paginated HTTP search API in Spark tasks.

The first page of a window gives its total record count, which determines the remaining offsets.
All first pages are therefore requested in parallel, followed by all remaining pages.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from larder.functions.dates import format_compact_date
from larder.operators.pages import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    HTTP_SERVER_ERROR,
    PAGING_LIMIT,
)
from larder.runtime import materialize
from larder.schema import RECORD_FIELDS, record_type

_RESPONSE_SCHEMA = "run_id bigint, search string, skip bigint, attempt int, http_status int, body string"


def http_get(url: str) -> tuple[int | None, str | None]:
    """Return ``(status, body)``. The body is None on error; both are None without a response."""
    try:
        with urlopen(url, timeout=30) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class PagedApi:
    """Client for the source's paginated API, with retry and rate limit settings."""

    url: str
    api_key: str | None = field(default=None, repr=False)
    page_size: int = 1_000
    attempts: int = 3
    # Number of tasks. Each sends requests serially, sleeping before each and backing off on retry.
    connections: int = 2
    rest_seconds: float = 0.5
    get: Callable[[str], tuple[int | None, str | None]] = http_get

    def capture(self, windows_df: DataFrame) -> DataFrame:
        """Return all responses to ``(run_id, window_start, window_end)`` requests as fetch pages.

        Records keep all source fields. Responses are materialized before use, so later actions do
        not call the API again. For a window over the paging limit, only the first page is fetched.
        """
        bounds = (
            format_compact_date(F.col(name)) for name in ("window_start", "window_end")
        )
        search = F.format_string("report_date:[%s TO %s]", *bounds).alias("search")
        first_df = self._responses(
            windows_df.select("run_id", search, F.lit(0).alias("skip")), phase=0
        )

        total = F.try_variant_get("page", "$.meta.results.total", "bigint")
        step = F.array_size(F.try_variant_get("page", "$.results", "array<variant>"))
        has_more = (step > 0) & (step < total) & (total <= PAGING_LIMIT)
        offsets = F.explode(F.when(has_more, F.sequence(step, total - 1, step))).alias(
            "skip"
        )
        responses_df = first_df.unionByName(
            self._responses(first_df.select("run_id", "search", offsets), phase=1)
        )

        meta_type = "struct<results struct<total bigint>, last_updated string>"
        results = F.try_variant_get("page", "$.results", "variant")
        return responses_df.withColumns(
            {
                "meta": F.try_variant_get("page", "$.meta", meta_type),
                "results": results.try_cast(
                    ArrayType(_infer_record_schema(responses_df))
                ),
            }
        ).drop("search", "page")

    def _responses(self, requests_df: DataFrame, phase: int) -> DataFrame:
        partitioned_df = requests_df.repartition(self.connections, "run_id", "skip")
        responses_df = partitioned_df.mapInPandas(
            self._ask_all, _RESPONSE_SCHEMA
        ).withColumns(
            {
                "page_id": F.monotonically_increasing_id() * 2 + phase,
                "page": F.try_parse_json("body"),
            }
        )
        return materialize(responses_df.drop("body"))

    def _ask_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                responses = self._ask(request["search"], request["skip"])
                yield pd.DataFrame(
                    [request | response for response in responses], dtype=object
                )

    def _ask(self, search: str, skip: int) -> Iterator[dict]:
        auth_params = {"api_key": self.api_key} if self.api_key else {}
        query = urlencode(
            {"search": search, "limit": self.page_size, "skip": skip, **auth_params}
        )
        for attempt in range(1, self.attempts + 1):
            time.sleep(self.rest_seconds * 4 ** (attempt - 1))
            status, body = self.get(f"{self.url}?{query}")
            text = body if status == HTTP_OK else None
            yield {"attempt": attempt, "http_status": status, "body": text}
            if (
                status is not None
                and status != HTTP_RATE_LIMITED
                and status < HTTP_SERVER_ERROR
            ):
                return


def _infer_record_schema(responses_df: DataFrame) -> StructType:
    """Infer the record schema: known fields as strings, then any extra fields as variants."""
    records = F.try_variant_get("page", "$.results", "array<map<string, variant>>")
    fields_df = responses_df.select(F.explode(records).alias("record")).select(
        F.explode("record")
    )
    schema = StructType.fromDDL(record_type())
    for (name,) in fields_df.select("key").distinct().orderBy("key").collect():
        if name not in RECORD_FIELDS:
            schema.add(name, "variant")
    return schema
