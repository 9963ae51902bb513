"""Gold summary tables for the dashboard, derived from the silver table.

Strings are grouped without normalization. Rankings break ties by name, so they are deterministic.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import has_lag, lag_days
from larder.schema import CLASS_ONE, KEY

CUBE_DIMENSIONS = ("year", "classification", "hazard_category", "state")


def count_by_year_and_class(silver: DataFrame) -> DataFrame:
    """Count recalls by report year and classification."""
    return _count_by_year(silver, "classification")


def count_by_year_and_hazard(silver: DataFrame) -> DataFrame:
    """Count recalls by report year and hazard category."""
    return _count_by_year(silver, "hazard_category")


def count_by_state(silver: DataFrame) -> DataFrame:
    """Count recalls by the recalling firm's state, highest count first."""
    return _count_and_sort(silver, "state")


def top_firms(silver: DataFrame, limit: int = 20) -> DataFrame:
    """Return the firms with the most recalls."""
    return _count_and_sort(silver, "recalling_firm").limit(limit)


def compute_disclosure_lags(silver: DataFrame, today: date) -> DataFrame:
    """Compute days from initiation to report for each recall with a plausible initiation date."""
    return silver.filter(has_lag(today)).select(
        KEY,
        "recalling_firm",
        "classification",
        "recall_initiation_date",
        "report_date",
        lag_days(today).alias("lag_days"),
    )


def latest_class_one(silver: DataFrame, limit: int = 25) -> DataFrame:
    """Return the most recently reported Class I (highest severity) recalls."""
    class_one_recalls = silver.filter(F.col("classification") == CLASS_ONE).select(
        KEY,
        "recalling_firm",
        "state",
        "product_description",
        "reason_for_recall",
        "hazard_category",
        "report_date",
        "status",
    )
    return class_one_recalls.orderBy(*_latest_first()).limit(limit)


def build_gold_tables(silver: DataFrame, today: date) -> dict[str, DataFrame]:
    """Build all six gold tables, keyed by table name."""
    return {
        "recalls_by_year_class": count_by_year_and_class(silver),
        "recalls_by_state": count_by_state(silver),
        "recalls_by_firm": top_firms(silver),
        "recalls_by_hazard": count_by_year_and_hazard(silver),
        "disclosure_lag": compute_disclosure_lags(silver, today),
        "latest_class_one": latest_class_one(silver),
    }


def gold_rows(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Union the six gold tables as ``(gold_table, year, item, amount)`` to compare releases."""
    # An unpartitioned window is safe here: latest_class_one has at most 25 rows.
    rank = F.row_number().over(Window.orderBy(*_latest_first()))
    null_year = F.lit(None).cast("int")
    projections = {
        "recalls_by_year_class": ("year", "classification", "recall_count"),
        "recalls_by_state": (null_year, "state", "recall_count"),
        "recalls_by_firm": (null_year, "recalling_firm", "recall_count"),
        "recalls_by_hazard": ("year", "hazard_category", "recall_count"),
        "disclosure_lag": (null_year, KEY, "lag_days"),
        "latest_class_one": (null_year, KEY, rank),
    }
    tables = [
        gold[name]
        .select(F.lit(name), *columns)
        .toDF("gold_table", "year", "item", "amount")
        for name, columns in projections.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def preview_gold_tables(gold: Mapping[str, DataFrame], limit: int = 10) -> DataFrame:
    """Preview the five small gold tables after a run, latest or highest count first."""

    def preview(
        name: str, sort_column: str, item_column: str, columns: Sequence[str]
    ) -> DataFrame:
        order = [F.desc(sort_column), item_column]
        return (
            gold[name]
            .orderBy(*order)
            .limit(limit)
            .select(
                F.lit(name).alias("gold_table"),
                F.row_number().over(Window.orderBy(*order)).alias("place"),
                F.col(item_column).alias("item"),
                *columns,
            )
        )

    detail_columns = ["recalling_firm", "state", "report_date", "status"]
    previews = [
        preview(
            "recalls_by_year_class", "year", "classification", ["year", "recall_count"]
        ),
        preview(
            "recalls_by_hazard", "year", "hazard_category", ["year", "recall_count"]
        ),
        preview("recalls_by_state", "recall_count", "state", ["recall_count"]),
        preview("recalls_by_firm", "recall_count", "recalling_firm", ["recall_count"]),
        preview("latest_class_one", "report_date", KEY, detail_columns),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), previews
    )
    return combined.select(
        "gold_table", "place", "year", "item", "recall_count", *detail_columns
    )


def count_by_hazard(silver: DataFrame) -> DataFrame:
    """Count recalls by hazard category, highest count first."""
    counts = silver.groupBy("hazard_category").agg(F.count("*").alias("recalls"))
    return counts.orderBy(F.desc("recalls"), "hazard_category")


def compute_hazard_shares(silver: DataFrame) -> DataFrame:
    """Compute each hazard category's recall count and percentage of all recalls."""
    counts = silver.groupBy("hazard_category").agg(F.count("*").alias("recalls"))
    # An unpartitioned window is safe here: there is only one row per hazard.
    total = F.sum("recalls").over(Window.partitionBy())
    return counts.withColumn("pct", 100.0 * F.col("recalls") / total)


def build_dashboard_cube(silver: DataFrame) -> DataFrame:
    """Count recalls and distinct firms for every combination of the dashboard's filters.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up dimension, with the first
    dimension as the most significant bit. Pre-aggregating by firm reduces the rows to expand.
    """
    per_firm = _with_year(silver).groupBy(*CUBE_DIMENSIONS, "recalling_firm").count()
    cube = per_firm.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("recall_count"),
        F.count_distinct("recalling_firm").alias("firms"),
    )
    return cube.select("rolled_up", *CUBE_DIMENSIONS, "recall_count", "firms")


def _latest_first() -> list[Column]:
    return [F.desc_nulls_last("report_date"), F.asc(KEY)]


def _with_year(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("report_date").isNotNull()).withColumn(
        "year", F.year("report_date")
    )


def _count_by_year(silver: DataFrame, column: str) -> DataFrame:
    counts = (
        _with_year(silver)
        .groupBy("year", column)
        .agg(F.count("*").alias("recall_count"))
    )
    return counts.orderBy("year", column)


def _count_and_sort(silver: DataFrame, column: str) -> DataFrame:
    groups = silver.filter(F.col(column).isNotNull()).groupBy(column)
    return groups.agg(F.count("*").alias("recall_count")).orderBy(
        F.desc("recall_count"), column
    )
