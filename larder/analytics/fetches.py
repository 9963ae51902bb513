"""Fetch log audits: the requests, responses and destination of each run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.analytics.coverage import count_records_per_window
from larder.errors import FetchError
from larder.functions.batch_keys import batch_key
from larder.functions.fetches import run_day, run_label, run_window
from larder.functions.values import null_if_empty
from larder.operators.latest import latest_per_key
from larder.operators.pages import (
    HTTP_NO_MATCH,
    HTTP_OK,
    HTTP_RATE_LIMITED,
    HTTP_SERVER_ERROR,
    PAGE_SIZE,
    PAGING_LIMIT,
    first_page_meta,
    page_size,
    run_totals,
    select_successful_pages,
)
from larder.operators.skew import salted_join
from larder.schema import KEY


def get_run_windows(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each run's report date window and the number of source records in it."""
    start, end = run_window()
    join_keys = ["window_start", "window_end"]
    windows = runs.select(
        "run_id", start.alias("window_start"), end.alias("window_end")
    )
    window_counts = count_records_per_window(
        windows.select(*join_keys).distinct(), feed
    )
    return salted_join(windows, window_counts, join_keys, "run_id", "left").select(
        "run_id", *join_keys, "source_records"
    )


def get_run_batch_keys(runs: DataFrame) -> DataFrame:
    """Return each run's batch key and whether a later run to the same bucket ``replaced`` it."""
    keyed_runs = runs.withColumn("label", run_label()).withColumn(
        "batch_key", batch_key(run_day(), F.col("label"))
    )
    has_destination = (
        F.col("batch_key").isNotNull() & null_if_empty("bucket").isNotNull()
    )
    latest_runs = latest_per_key(
        keyed_runs, ["bucket", "batch_key"], ["started_at", "run_id"]
    )
    latest_flags = latest_runs.select("run_id", F.lit(True).alias("last"))
    return keyed_runs.join(latest_flags, "run_id", "left").select(
        "run_id",
        "label",
        "batch_key",
        (has_destination & F.col("last").isNull()).alias("replaced"),
    )


def check_completeness(pages: DataFrame) -> DataFrame:
    """Reconcile each run's received record count with the total declared by the source."""
    page_keys = select_successful_pages(
        pages, F.array_distinct(F.col("results")[KEY]).alias("numbers")
    )
    distinct_counts = (
        page_keys.select("run_id", F.explode_outer("numbers").alias(KEY))
        .groupBy("run_id")
        .agg(F.count_distinct(KEY).alias("distinct_recalls"))
    )
    declared = F.col("declared")
    received = F.col("received")
    verdict = (
        F.when(declared.isNull(), "unknown")
        .when(received < declared, "short")
        .when(received > declared, "surplus")
        .otherwise("complete")
    )
    return (
        run_totals(pages).join(distinct_counts, "run_id").withColumn("verdict", verdict)
    )


def find_oversize_runs(
    runs: DataFrame, pages: DataFrame, limit: int = PAGING_LIMIT, strict: bool = False
) -> DataFrame:
    """Return runs that exceed the pagination limit. If ``strict``, any such run raises ``FetchError``."""
    over_limit = first_page_meta(pages).filter(F.col("declared") > limit)
    oversize_runs = runs.join(over_limit, "run_id").select(
        "run_id",
        "job",
        "argument",
        "declared",
        (F.col("declared") - limit).alias("excess"),
    )
    if strict and (run := oversize_runs.orderBy("run_id").first()):
        raise FetchError(
            f"Run {run.run_id} matches {run.declared} records, but paging ends at {limit}: "
            "ask for a smaller date range."
        )
    return oversize_runs


def with_run_outcomes(
    runs: DataFrame, pages: DataFrame, limit: int = PAGING_LIMIT
) -> DataFrame:
    """Add the ``declared`` and ``received`` record counts and an ``outcome`` to each run.

    The outcome is ``empty``, ``oversize``, ``failed`` (incomplete), ``no_destination``, or otherwise
    ``landed`` (eligible to be written). Receiving more records than declared is not a failure.
    """
    is_no_match = (F.col("skip") == 0) & (F.col("http_status") == HTTP_NO_MATCH)
    no_match_runs = (
        pages.filter(is_no_match)
        .select("run_id", F.lit(True).alias("no_match"))
        .distinct()
    )
    declared = F.col("declared")
    received = F.coalesce("received", F.lit(0))
    outcome = (
        F.when(F.col("pages").isNull() & F.col("no_match"), "empty")
        .when(declared > limit, "oversize")
        .when(declared.isNull() | (declared > received), "failed")
        .when(received == 0, "empty")
        .when(null_if_empty("bucket").isNull(), "no_destination")
        .otherwise("landed")
    )
    return (
        runs.join(run_totals(pages), "run_id", "left")
        .join(no_match_runs, "run_id", "left")
        .select(
            *runs.columns,
            outcome.alias("outcome"),
            declared,
            received.alias("received"),
        )
    )


def compute_retry_stats(pages: DataFrame) -> DataFrame:
    """Count failed responses, affected requests and recovered requests per ``failure`` type.

    A request is identified by its run and offset. It counts as recovered if a non-error response
    follows its first failure.
    """
    status = F.col("http_status")
    failure_type = (
        F.when(status.isNull(), "network_error")
        .when(status == HTTP_RATE_LIMITED, "rate_limited")
        .when(status >= HTTP_SERVER_ERROR, "server_error")
        .when(~status.isin(HTTP_OK, HTTP_NO_MATCH), "refused")
    )
    request_window = Window.partitionBy("run_id", "skip")
    last_success_page = F.max(F.when(F.isnull("failure"), F.col("last_page"))).over(
        request_window
    )
    return (
        pages.groupBy("run_id", "skip", failure_type.alias("failure"))
        .agg(
            F.count("*").alias("responses"),
            F.min("page_id").alias("first_page"),
            F.max("page_id").alias("last_page"),
        )
        .withColumn("has_recovered", last_success_page > F.col("first_page"))
        .filter(F.col("failure").isNotNull())
        .groupBy("failure")
        .agg(
            F.sum("responses").alias("responses"),
            F.count("*").alias("requests"),
            F.count_if("has_recovered").alias("recovered"),
        )
    )


def build_resume_requests(pages: DataFrame, limit: int = PAGING_LIMIT) -> DataFrame:
    """Build the page requests (offset ``skip``, size ``records``) needed to complete each run.

    A run without a ``declared`` total restarts from offset 0, unless the source reported no matches.
    A run whose total exceeds ``limit`` cannot be completed by pagination and gets no requests.
    """
    skip, declared = F.col("skip"), F.col("declared")
    total = F.col("meta.results.total")
    end_offset = (skip + page_size()).alias("end")
    successful_pages = select_successful_pages(
        pages.filter(skip < limit), end_offset, total
    )
    # Only offsets below the limit remain, which bounds the size of each window partition.
    run_id_window = Window.partitionBy("run_id")
    offset_window = run_id_window.orderBy("skip")
    gaps = successful_pages.filter(
        (F.col("end") > F.greatest(skip, F.lit(0))) | (skip == 0)
    ).select(
        "run_id",
        F.max(F.when(skip == 0, F.col("total"))).over(run_id_window).alias("declared"),
        F.max("end").over(offset_window).alias("first"),
        F.lead("skip").over(offset_window).alias("next_held"),
    )
    gap_end = F.least("next_held", declared)
    page_offsets = F.explode(F.sequence("first", gap_end - 1, F.lit(PAGE_SIZE)))
    missing_pages = (
        gaps.filter((declared <= limit) & (F.col("first") < gap_end))
        .withColumn("skip", page_offsets)
        .select(
            "run_id",
            skip,
            F.least(gap_end - skip, F.lit(PAGE_SIZE)).alias("records"),
            declared,
        )
    )

    is_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    is_no_match = F.col("http_status").eqNullSafe(HTTP_NO_MATCH) & (skip == 0)
    runs = pages.groupBy("run_id").agg(
        F.max_by(total, F.when(is_ok & (skip == 0), F.col("page_id"))).alias(
            "declared"
        ),
        (F.bool_or(is_no_match) & ~F.bool_or(is_ok)).alias("is_empty"),
    )
    runs_to_restart = runs.filter(declared.isNull() & ~F.col("is_empty"))
    return missing_pages.union(
        runs_to_restart.select("run_id", F.lit(0), F.lit(PAGE_SIZE), declared)
    )
