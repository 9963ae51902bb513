"""Data quality checks on the silver table."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.analytics.summaries import compute_disclosure_lags
from larder.functions.dates import HISTORY_START, lag_days
from larder.schema import KEY, PLACEHOLDER_KEY


def check_freshness(silver: DataFrame) -> DataFrame:
    """Check 1: return the row count and latest report date."""
    return silver.agg(*_freshness_metrics())


def duplicate_keys(silver: DataFrame) -> DataFrame:
    """Check 2: find duplicate recall numbers. Merges require this key to be unique."""
    return (
        silver.groupBy(KEY)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def count_placeholder_keys(silver: DataFrame) -> DataFrame:
    """Check 3: count rows that have the placeholder key instead of a recall number."""
    return silver.agg(_placeholder_metric())


def count_null_dates(silver: DataFrame) -> DataFrame:
    """Check 5: count null dates. A spike indicates that the source changed its date format."""
    return silver.agg(*_null_date_metrics())


def compute_lag_stats(silver: DataFrame, today: date) -> DataFrame:
    """Check 6: compute the min, mean, max and non-null count of the disclosure lag."""
    return silver.agg(*_lag_metrics(today))


def find_longest_lags(silver: DataFrame, today: date, limit: int = 5) -> DataFrame:
    """Check 7: return the longest disclosure lags, which help detect mistyped dates."""
    lags = compute_disclosure_lags(silver, today).drop("classification")
    return lags.orderBy(F.desc("lag_days"), KEY).limit(limit)


def compute_all_checks(silver: DataFrame, today: date) -> DataFrame:
    """Return all seven checks as ``(check_no, metric, item, value, day)`` rows.

    Check 4 counts recalls per hazard category. Checks 1, 3, 5 and 6 share a single table scan.
    """
    totals = silver.agg(
        *_freshness_metrics(),
        _placeholder_metric(),
        *_null_date_metrics(),
        *_lag_metrics(today),
    )
    metric_rows = F.array(
        _build_metric_row(1, "total_rows", value="total_rows"),
        _build_metric_row(1, "latest_report", day="latest_report"),
        _build_metric_row(3, "na_recall_numbers", value="na_recall_numbers"),
        *(
            _build_metric_row(5, name, value=name)
            for name in ("null_report_date", "null_initiation_date")
        ),
        *(
            _build_metric_row(6, name, value=name)
            for name in ("min_lag", "avg_lag", "max_lag")
        ),
        _build_metric_row(6, "rows_in_table", value="rows_in_table"),
    )
    duplicate_count = duplicate_keys(silver).groupBy().count()
    hazard_counts = silver.groupBy("hazard_category").count()
    check_results = [
        totals.select(F.explode(metric_rows).alias("measure")),
        duplicate_count.select(_build_metric_row(2, "duplicate_keys", value="count")),
        hazard_counts.select(
            _build_metric_row(4, "recalls", item="hazard_category", value="count")
        ),
        find_longest_lags(silver, today).select(
            _build_metric_row(7, "lag_days", item=KEY, value="lag_days")
        ),
    ]
    return reduce(DataFrame.unionByName, check_results).select("measure.*")


def find_date_violations(silver: DataFrame, today: date) -> DataFrame:
    """Return one row per recall and date violation: missing, out of range or out of order."""
    initiation_date, report_date, termination_date = date_cols = [
        F.col(name)
        for name in ("recall_initiation_date", "report_date", "termination_date")
    ]
    predicates = {
        "no_report_date": report_date.isNull(),
        "no_initiation_date": initiation_date.isNull(),
        "initiation_too_early": initiation_date < HISTORY_START,
        "initiation_in_future": initiation_date > today,
        "report_in_future": report_date > today,
        "report_before_initiation": report_date < initiation_date,
        "termination_before_initiation": termination_date < initiation_date,
    }
    violations = F.array(
        *(F.when(predicate, name) for name, predicate in predicates.items())
    )
    return silver.select(KEY, F.explode(violations).alias("fault"), *date_cols).dropna(
        subset=["fault"]
    )


def _freshness_metrics() -> list[Column]:
    return [
        F.count("*").alias("total_rows"),
        F.max("report_date").alias("latest_report"),
    ]


def _placeholder_metric() -> Column:
    return F.count_if(F.col(KEY) == PLACEHOLDER_KEY).alias("na_recall_numbers")


def _null_date_metrics() -> list[Column]:
    # Use sum instead of count so that an empty table yields null rather than a misleading zero.
    return [
        F.sum(F.isnull("report_date").cast("int")).alias("null_report_date"),
        F.sum(F.isnull("recall_initiation_date").cast("int")).alias(
            "null_initiation_date"
        ),
    ]


def _lag_metrics(today: date) -> list[Column]:
    lag = lag_days(today)
    return [
        F.min(lag).alias("min_lag"),
        F.avg(lag).alias("avg_lag"),
        F.max(lag).alias("max_lag"),
        F.count(lag).alias("rows_in_table"),
    ]


def _build_metric_row(check_no: int, metric: str, **columns: str) -> Column:
    """Build a report row struct; ``columns`` maps ``item``, ``value`` or ``day`` to a source column."""
    value_fields = [
        (F.col(columns[field]) if field in columns else F.lit(None))
        .cast(data_type)
        .alias(field)
        for field, data_type in (
            ("item", "string"),
            ("value", "double"),
            ("day", "date"),
        )
    ]
    label_fields = F.lit(check_no).alias("check_no"), F.lit(metric).alias("metric")
    return F.struct(*label_fields, *value_fields).alias("measure")
