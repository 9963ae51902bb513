"""Reassemble the captured API response pages of each fetch run.

A page is ``(page_id, run_id, skip, http_status, meta, results)``. Retries capture an offset more
than once, and only the latest successful response is used. Run metadata comes from the first page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.latest import latest_per_key
from larder.operators.numbering import with_offset
from larder.schema import KEY

# Maximum number of records per page, and across all pages of one request.
PAGE_SIZE = 1_000
PAGING_LIMIT = 25_000
HTTP_OK = 200
HTTP_NO_MATCH = 404
HTTP_RATE_LIMITED = 429
HTTP_SERVER_ERROR = 500
# A run is sorted in slices of at most 2 ** SLICE_BITS offsets.
SLICE_BITS = 16


def page_size() -> Column:
    """Return a page's record count, reading one nested field so the scan can prune the rest."""
    return F.coalesce(F.array_size(F.col("results")[KEY]), F.lit(0)).cast("bigint")


def select_successful_pages(pages: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the latest successful page for each run and offset, with any extra columns."""
    successful_pages = pages.filter(F.col("http_status") == HTTP_OK)
    projected_df = successful_pages.select("page_id", "run_id", "skip", *extra_cols)
    return latest_per_key(projected_df, ["run_id", "skip"], ["page_id"])


def first_page_meta(pages: DataFrame) -> DataFrame:
    """Return ``declared`` and ``last_updated`` for each run with a successful first page."""
    return select_successful_pages(
        pages.filter(F.col("skip") == 0),
        F.col("meta.results.total").alias("declared"),
        "meta.last_updated",
    ).drop("page_id", "skip")


def run_totals(pages: DataFrame) -> DataFrame:
    """Return each run's count of ``pages`` and of records ``declared`` and ``received``.

    Only the latest successful page per offset is counted, and runs without one are omitted.
    """
    successful_pages = select_successful_pages(
        pages, page_size().alias("size"), "meta.results.total"
    )
    return successful_pages.groupBy("run_id").agg(
        F.count("*").alias("pages"),
        F.max(F.when(F.col("skip") == 0, F.col("total"))).alias("declared"),
        F.sum("size").alias("received"),
    )


def pages_with_offsets(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each selected non-empty page's ``results``, ``offset`` and columns from ``runs``.

    Offsets are computed from page sizes alone; the records are joined once, on the unique page id.
    """
    page_sizes = select_successful_pages(pages, page_size().alias("size")).filter(
        F.col("size") > 0
    )
    slice_id = F.shiftright("skip", SLICE_BITS)
    page_offsets = with_offset(
        page_sizes, ["run_id"], "skip", slice_id, F.col("size"), details=runs
    )
    return page_offsets.join(pages.select("page_id", "results"), "page_id").select(
        *runs.columns, "offset", "results"
    )


def assemble_records(pages: DataFrame) -> DataFrame:
    """Explode pages into records, numbered from 0 in offset order within each run.

    Duplicates and records with a null key are kept.
    """
    offset_pages = pages_with_offsets(pages, first_page_meta(pages))
    pos = (F.col("offset") + F.col("index")).alias("pos")
    return offset_pages.select(
        "*", F.posexplode("results").alias("index", "record")
    ).select("run_id", pos, "declared", "last_updated", "record.*")
