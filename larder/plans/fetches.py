"""Query plans for fetch runs, their captured response pages, and the resulting batches."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import fetches
from larder.jobs.captured import land_captured_runs
from larder.operators.pages import assemble_records
from larder.plans import sql
from larder.runtime import scratch_folder
from larder.sources.tables import read_table, read_tables

_REQUESTS_SQL = f"""(
    SELECT *, make_timestamp(epoch_us(started_at)) AS clock,
        CASE WHEN job != 'daily' THEN NULL WHEN coalesce(argument, '') = '' THEN clock::DATE - 14
            ELSE {sql.parse_date("argument")} END AS first,
        CASE WHEN job != 'daily' THEN NULL WHEN coalesce(argument, '') = '' THEN clock::DATE - 1
            ELSE first END AS last,
        CASE WHEN job = 'backfill' AND regexp_full_match(argument, '[0-9]{{4}}') THEN argument END
            AS year_text
    FROM fetch_runs)"""


def run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch run's report-date window and its source record count."""
    runs, feed = read_tables(spark, data_dir, "fetch_runs", "recall_feed")
    return fetches.get_run_windows(runs, feed)


RUN_WINDOWS_SQL = f"""
    WITH windows AS (
        SELECT run_id,
            CASE WHEN year_text::INT BETWEEN 2004 AND year(clock) THEN year_text::INT END AS y,
            coalesce(first, make_date(y, 1, 1)) AS window_start,
            coalesce(last, make_date(y, 12, 31)) AS window_end
        FROM {_REQUESTS_SQL})
    SELECT run_id, window_start, window_end, CASE WHEN window_start IS NOT NULL THEN (
        SELECT count(*) FROM {sql.DATED_FEED} WHERE reported BETWEEN window_start AND window_end
    ) END AS source_records
    FROM windows"""


def bronze_batch_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's bronze batch key and whether a later run overwrites it."""
    return fetches.get_run_batch_keys(read_table(spark, data_dir, "fetch_runs"))


BRONZE_BATCH_KEY_SQL = f"""
    WITH runs AS (
        SELECT *, CASE job
            WHEN 'daily' THEN strftime(first, 'daily_%Y%m%d_') || strftime(last, '%Y%m%d')
            WHEN 'backfill' THEN year_text || '_full'
            ELSE strftime(clock, '%H%M') END AS label,
            strftime(clock, 'bronze/food/%Y/%m/%d/recalls_') || label || '.json' AS batch_key
        FROM {_REQUESTS_SQL})
    SELECT run_id, label, batch_key, EXISTS (
        FROM runs AS later
        WHERE later.batch_key = runs.batch_key AND later.bucket = runs.bucket
            AND later.bucket != '' AND (later.clock, later.run_id) > (runs.clock, runs.run_id)
    ) AS replaced
    FROM runs"""


def page_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each run's pages into records in offset order, with the first page's metadata."""
    return assemble_records(read_table(spark, data_dir, "fetch_pages"))


PAGE_ASSEMBLY_SQL = f"""
    WITH records AS (
        SELECT run_id, skip, generate_subscripts(results, 1) AS i, unnest(results) AS record
        FROM {sql.SUCCESSFUL_PAGES})
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY skip, i) - 1 AS pos,
        meta.results.total AS declared, meta.last_updated, record.*
    FROM records LEFT JOIN (SELECT run_id, meta FROM {sql.SUCCESSFUL_PAGES} WHERE skip = 0) USING (run_id)
    """


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's received record count with the total declared by the source."""
    return fetches.check_completeness(read_table(spark, data_dir, "fetch_pages"))


EXTRACT_COMPLETENESS_SQL = f"""
    WITH records AS (SELECT run_id, unnest(results) AS record FROM {sql.SUCCESSFUL_PAGES})
    SELECT run_id, pages, declared, received,
        count(DISTINCT record.recall_number) AS distinct_recalls,
        CASE WHEN received < declared THEN 'short' WHEN received > declared THEN 'surplus'
            WHEN received = declared THEN 'complete' ELSE 'unknown' END AS verdict
    FROM {sql.RUN_TOTALS} LEFT JOIN records USING (run_id) GROUP BY ALL"""


def oversize_windows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find runs whose window exceeds the source's pagination limit."""
    runs, pages = read_tables(spark, data_dir, "fetch_runs", "fetch_pages")
    return fetches.find_oversize_runs(runs, pages, strict=strict)


OVERSIZE_WINDOWS_SQL = f"""
    SELECT run_id, job, argument, declared, declared - 25000 AS excess
    FROM fetch_runs JOIN {sql.RUN_TOTALS} USING (run_id) WHERE declared > 25000"""


def paged_fetch_landing(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Land each complete run's pages as one raw batch, and report the outcome of every run."""
    runs, pages = read_tables(spark, data_dir, "fetch_runs", "fetch_pages")
    return land_captured_runs(
        runs, pages, scratch_folder(spark, "buckets").path, strict
    )


PAGED_FETCH_LANDING_SQL = f"""
    WITH runs AS (
        SELECT run_id, bucket, pages, declared, coalesce(received, 0) AS received,
            run_id IN (SELECT run_id FROM fetch_pages WHERE skip = 0 AND http_status = 404)
                AS no_match
        FROM fetch_runs LEFT JOIN {sql.RUN_TOTALS} USING (run_id))
    SELECT run_id, CASE
            WHEN pages IS NULL AND no_match THEN 'empty'
            WHEN declared > 25000 THEN 'oversize'
            WHEN declared IS NULL OR declared > received THEN 'failed'
            WHEN received = 0 THEN 'empty'
            WHEN coalesce(bucket, '') = '' THEN 'no_destination'
            ELSE 'landed' END AS outcome,
        declared, received, CASE WHEN outcome = 'landed' THEN received ELSE 0 END AS landed
    FROM runs"""


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed responses and requests recovered by a retry, per failure type."""
    return fetches.compute_retry_stats(read_table(spark, data_dir, "fetch_pages"))


FETCH_RETRY_REPORT_SQL = """
    WITH failures AS (
        SELECT (run_id, skip) AS request,
            CASE WHEN http_status IS NULL THEN 'network_error'
                WHEN http_status = 429 THEN 'rate_limited'
                WHEN http_status >= 500 THEN 'server_error' ELSE 'refused' END AS failure,
            EXISTS (
                FROM fetch_pages AS later
                WHERE later.run_id = page.run_id AND later.skip = page.skip
                    AND later.page_id > page.page_id AND later.http_status IN (200, 404)
            ) AS has_recovered
        FROM fetch_pages AS page WHERE (http_status IN (200, 404)) IS NOT TRUE)
    SELECT failure, count(*) AS responses, count(DISTINCT request) AS requests,
        count(DISTINCT request) FILTER (has_recovered) AS recovered
    FROM failures GROUP BY failure"""


def fetch_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page requests needed to resume each interrupted fetch without restarting it."""
    return fetches.build_resume_requests(read_table(spark, data_dir, "fetch_pages"))


FETCH_RESUME_PLAN_SQL = f"""
    WITH lacking AS (
        SELECT *, place - row_number() OVER (PARTITION BY run_id ORDER BY place) AS stretch
        FROM (SELECT run_id, declared, unnest(range(declared)) AS place
            FROM {sql.RUN_TOTALS} WHERE declared <= 25000)
        ANTI JOIN (SELECT run_id, skip::HUGEINT + unnest(range(size)) AS place
            FROM {sql.SUCCESSFUL_PAGES}) USING (run_id, place))
    SELECT run_id, min(place) AS skip, count(*) AS records, declared
    FROM (SELECT *, place - min(place) OVER (PARTITION BY run_id, stretch) AS nth FROM lacking)
    GROUP BY run_id, declared, stretch, nth // 1000
    UNION ALL
    SELECT run_id, 0, 1000, NULL FROM fetch_pages LEFT JOIN {sql.RUN_TOTALS} USING (run_id)
    WHERE declared IS NULL GROUP BY run_id
    HAVING count(pages) > 0 OR count(*) FILTER (skip = 0 AND http_status = 404) = 0"""
