"""Shared SQL fragments for the DuckDB reference queries."""

from larder.functions.hazard import HAZARD_KEYWORDS
from larder.plans import snapshot
from larder.schema import (
    DATE_FIELDS,
    RECORD_FIELDS,
    SOURCE_FIELDS,
    TEXT_FIELDS,
    VALUE_FIELDS,
)

TODAY = f"DATE '{snapshot.TODAY}'"
RECORD_COLUMNS = ", ".join(RECORD_FIELDS)
VALUE_COLUMNS = ", ".join(VALUE_FIELDS)
SOURCE_COLUMNS = ", ".join(SOURCE_FIELDS)


def parse_date(expr: str) -> str:
    """Build SQL that parses a ``yyyyMMdd`` string as a date, or returns null if invalid."""
    return f"""(CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'
        THEN try_strptime({expr}, '%Y%m%d')::DATE END)"""


def ingest_day(key_expr: str) -> str:
    """Build SQL that extracts the ingest date from a batch key, or returns null if invalid."""
    pattern = "^bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/"
    return parse_date(f"replace(regexp_extract({key_expr}, '{pattern}', 1), '/', '')")


def with_parsed_dates(relation: str) -> str:
    """Build a subquery that selects the record fields and parses the date columns."""
    date_exprs = ", ".join(f"{parse_date(name)} AS {name}" for name in DATE_FIELDS)
    return f"(SELECT recall_number, {', '.join(TEXT_FIELDS)}, {date_exprs} FROM {relation})"


def latest_records(relation: str, order_by: str = "batch_key DESC, pos DESC") -> str:
    """Build a subquery that deduplicates recalls, keeping the first row in the given order."""
    return f"""(SELECT * FROM {relation} WHERE recall_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY {order_by}) = 1)"""


def merge_into_silver(source: str) -> str:
    """Build a subquery for ``silver_recalls`` after upserting the latest raw source records."""
    return f"""(SELECT * FROM {with_parsed_dates(latest_records(source))}
        UNION ALL SELECT {RECORD_COLUMNS} FROM silver_recalls ANTI JOIN {source} USING (recall_number))"""


def lower(expr: str) -> str:
    """Build SQL that lowercases with full Unicode mapping, so a capital dotted I keeps its dot."""
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


def matches_category(category: str) -> str:
    """Build a predicate that checks the recall reason for any of the category's keywords."""
    predicates = [
        f"contains({LOWER_REASON}, '{keyword}')"
        for keyword in HAZARD_KEYWORDS[category]
    ]
    return f"coalesce({' OR '.join(predicates)}, false)"


def with_hazard_category(relation: str) -> str:
    """Build a subquery that adds ``hazard_category`` to a relation."""
    cases = " ".join(
        f"WHEN {matches_category(name)} THEN '{name}'" for name in HAZARD_KEYWORDS
    )
    return (
        f"(SELECT *, CASE {cases} ELSE 'other' END AS hazard_category FROM {relation})"
    )


def with_lag_days(relation: str) -> str:
    """Build a subquery that filters to recalls with usable parsed dates and adds ``lag_days``."""
    return f"""(SELECT *, (report_date - recall_initiation_date)::INT AS lag_days FROM {relation}
        WHERE report_date IS NOT NULL AND {PLAUSIBLE_START})"""


LOWER_REASON = lower("reason_for_recall")
PLAUSIBLE_START = f"recall_initiation_date BETWEEN DATE '2004-01-01' AND {TODAY}"
SILVER = with_hazard_category("silver_recalls")
LAGS = with_lag_days(SILVER)
DATED_FEED = f"(SELECT *, {parse_date('report_date')} AS reported FROM recall_feed)"
DISTINCT_RECORDS = (
    "(SELECT DISTINCT * FROM bronze_records WHERE recall_number IS NOT NULL)"
)
LATEST_RECORDS = latest_records("bronze_records")

IS_BATCH = "starts_with(object_key, 'bronze/food/') AND ends_with(object_key, '.json')"
BATCHES = f"""(
    SELECT object_key, doc,
        CASE WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_extract(doc, '$.results[*]') END
            AS results
    FROM (SELECT object_key, try_cast(body AS JSON) AS doc FROM bronze_objects WHERE {IS_BATCH}))"""
ELEMENTS = f"""(
    SELECT object_key, generate_subscripts(results, 1) - 1 AS pos, unnest(results) AS element
    FROM {BATCHES})"""
_EXTRACTED_FIELDS = ", ".join(
    f"element ->> '$.{name}' AS {name}" for name in RECORD_FIELDS
)
SCANNED_RECORDS = (
    f"(SELECT object_key AS batch_key, pos, {_EXTRACTED_FIELDS} FROM {ELEMENTS})"
)

SUCCESSFUL_PAGES = """(
    SELECT *, coalesce(len(results), 0) AS size FROM fetch_pages WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY run_id, skip ORDER BY page_id DESC) = 1)"""
RUN_TOTALS = f"""(
    SELECT run_id, count(*) AS pages, max(meta.results.total) FILTER (skip = 0) AS declared,
        sum(size)::BIGINT AS received, max(received_at) AS last_page_at
    FROM {SUCCESSFUL_PAGES} GROUP BY run_id)"""
