"""Recall field definitions and schemas for the bronze, silver and gold layers."""

from collections.abc import Iterable

KEY = "recall_number"
FIRM = "recalling_firm"
REASON = "reason_for_recall"

# Fields retained in silver. The source sends all of them as strings, with dates as yyyyMMdd.
TEXT_FIELDS = (
    "status",
    "state",
    "classification",
    "recalling_firm",
    "product_description",
    "reason_for_recall",
)
DATE_FIELDS = (
    "recall_initiation_date",
    "report_date",
    "center_classification_date",
    "termination_date",
)
VALUE_FIELDS = (*TEXT_FIELDS, *DATE_FIELDS)
RECORD_FIELDS = (KEY, *VALUE_FIELDS)

# All fields of a source record, retained in full in bronze.
SOURCE_FIELDS = (
    *RECORD_FIELDS,
    "event_id",
    "city",
    "country",
    "distribution_pattern",
    "product_quantity",
    "code_info",
)

# A record's source batch and position. Sorting by these columns puts the latest version last.
LINEAGE = ("batch_key", "pos")
# Ordering across re-ingestions: a re-ingested batch keeps its key and supersedes the earlier one.
DELIVERY_ORDER = ("batch_key", "landing", "pos")

# Special field values: the placeholder for an unassigned recall number, the open and closed
# statuses, and the classifications from most to least severe.
PLACEHOLDER_KEY = "N/A"
ONGOING = "Ongoing"
TERMINATED = "Terminated"
CLASSES = ("Class I", "Class II", "Class III")
CLASS_ONE = CLASSES[0]


def columns_ddl(data_type: str, names: Iterable[str]) -> str:
    """Build a DDL schema string in which all columns have the given type."""
    return ", ".join(f"{name} {data_type}" for name in names)


def record_type(fields: Iterable[str] = RECORD_FIELDS) -> str:
    """Build the DDL struct type for a raw record with the given fields."""
    return f"struct<{columns_ddl('string', fields)}>"


SILVER_SCHEMA = (
    f"{columns_ddl('string', (KEY, *TEXT_FIELDS))}, {columns_ddl('date', DATE_FIELDS)}, "
    "hazard_category string"
)
DELIVERY_SCHEMA = f"{KEY} string, batch_key string, landing string, pos bigint"
QUARANTINE_SCHEMA = "batch_key string, pos bigint, reason string, content string"
AUDIT_SCHEMA = "load_no int, check_no int, metric string, item string, value double, day date, alert boolean"
GOLD_SCHEMAS = {
    "recalls_by_year_class": "year int, classification string, recall_count bigint",
    "recalls_by_state": "state string, recall_count bigint",
    "recalls_by_firm": "recalling_firm string, recall_count bigint",
    "recalls_by_hazard": "year int, hazard_category string, recall_count bigint",
    "disclosure_lag": (
        "recall_number string, recalling_firm string, classification string, "
        "recall_initiation_date date, report_date date, lag_days int"
    ),
    "latest_class_one": (
        "recall_number string, recalling_firm string, state string, product_description string, "
        "reason_for_recall string, hazard_category string, report_date date, status string"
    ),
}
