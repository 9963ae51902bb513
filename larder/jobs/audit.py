"""Audit each load through the catalog and keep a history of the metrics."""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.analytics.quality import compute_all_checks
from larder.errors import MissingLocationError, QualityError
from larder.functions.dates import LOOKBACK_DAYS
from larder.jobs.gold import publish
from larder.runtime import staged
from larder.schema import GOLD_SCHEMAS
from larder.sources.warehouse import SILVER, Warehouse, quote_identifier

log = logging.getLogger(__name__)

# These metrics trigger an alert when their null rate has increased since the previous load.
_NULL_RATE_METRICS = ("null_report_date", "null_initiation_date")


def run_audited_load(
    load_fn: Callable[[Warehouse], object],
    warehouse: Warehouse,
    today: date,
    load_no: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run ``load_fn``, publish the gold tables, ``audit`` the result and return the alerts."""
    if not warehouse.database:
        raise MissingLocationError(
            "An audit finds the tables by name: give a database."
        )
    load_fn(warehouse)
    warehouse.name_silver()
    publish(warehouse.stored_silver(), warehouse, today)
    return audit(warehouse, today, load_no, strict)


def audit(
    warehouse: Warehouse, today: date, load_no: int | None = None, strict: bool = False
) -> DataFrame:
    """Compute metrics on the catalog tables in a new session, store them and return the alerts.

    The metrics overwrite those of ``load_no``, which defaults to the next load number. Alerts do
    not roll back the load. In strict mode they raise ``QualityError`` after the metrics are stored.
    """
    history = warehouse.audit_history.read()
    load_no_col = F.col("load_no")
    prior_loads = history if load_no is None else history.filter(load_no_col < load_no)
    prev_load_no = prior_loads.agg(F.max(load_no_col)).first()[0]
    load_no = (prev_load_no or 0) + 1 if load_no is None else load_no

    with staged(
        compute_audit_metrics(warehouse.spark.newSession(), warehouse.database, today)
    ) as metrics:
        alert = _is_alert(
            _compute_null_rates(metrics),
            _compute_null_rates(history.filter(load_no_col == prev_load_no)),
            today,
        )
        audit_rows = metrics.withColumns({"load_no": F.lit(load_no), "alert": alert})
        warehouse.audit_history.replace(
            history.filter(load_no_col != load_no).unionByName(audit_rows)
        )

    alerts = warehouse.audit_history.read().filter(
        (load_no_col == load_no) & F.col("alert")
    )
    if alerting_metrics := sorted(row.metric for row in alerts.collect()):
        message = f"Load {load_no} raised alerts on {', '.join(alerting_metrics)}"
        if strict:
            raise QualityError(message, alerts)
        log.warning(message)
    return alerts


def compute_audit_metrics(spark: SparkSession, database: str, today: date) -> DataFrame:
    """Compute the seven checks and the gold row counts (check 0), reading tables by name only."""

    def read_table(table: str) -> DataFrame:
        return spark.table(f"{quote_identifier(database)}.{table}")

    check_labels = (F.lit(0), F.lit("gold_rows"))
    null_day = F.lit(None)
    row_counts = (
        read_table(name).agg(*check_labels, F.lit(name), F.count("*"), null_day)
        for name in GOLD_SCHEMAS
    )
    return reduce(
        DataFrame.union, row_counts, compute_all_checks(read_table(SILVER), today)
    )


def _compute_null_rates(metrics: DataFrame) -> dict[str, Fraction]:
    count_metrics = metrics.filter(
        F.col("metric").isin("total_rows", *_NULL_RATE_METRICS)
    )
    counts = dict(
        count_metrics.select("metric", F.col("value").cast("bigint")).collect()
    )
    total = counts.pop("total_rows", 0)
    return {metric: Fraction(count, total) for metric, count in counts.items() if total}


def _is_alert(
    rates: dict[str, Fraction], prev_rates: dict[str, Fraction], today: date
) -> Column:
    metric = F.col("metric")
    value = F.col("value")
    day = F.col("day")
    is_stale = day.isNull() | (day < today - timedelta(LOOKBACK_DAYS))
    return (
        F.when(metric == "duplicate_keys", value > 0)
        .when(metric == "min_lag", value < 0)
        .when(metric == "latest_report", is_stale)
        .otherwise(
            metric.isin(
                [
                    name
                    for name in rates.keys() & prev_rates
                    if rates[name] > prev_rates[name]
                ]
            )
        )
        .eqNullSafe(True)
    )
