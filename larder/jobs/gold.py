"""Publish the gold summary tables, by full rebuild or incrementally from merge deltas."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.analytics.summaries import build_gold_tables
from larder.schema import KEY
from larder.sources.versioned import VersionedTable
from larder.sources.warehouse import Warehouse

GROUP_COLUMNS = ("year", "classification", "hazard_category")
GROUP_SCHEMA = "year int, classification string, hazard_category string"


def publish(silver: DataFrame, warehouse: Warehouse, today: date) -> None:
    """Rebuild all six gold tables from a stored silver table and replace them together."""
    warehouse.replace_gold(build_gold_tables(silver, today))


def get_group_memberships(recalls: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key, ``GROUP_COLUMNS`` and ``extra_cols``. A recall with no year has no group."""
    return recalls.withColumn("year", F.year("report_date")).select(
        KEY, *GROUP_COLUMNS, *extra_cols
    )


def compute_group_deltas(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the recalls that ``entered`` and ``exited`` each group after merging ``updates``.

    Both inputs come from ``get_group_memberships`` and have one row per recall.
    """
    before = existing.select(KEY, F.struct(*GROUP_COLUMNS).alias("before"))
    after = updates.select(KEY, F.struct(*GROUP_COLUMNS).alias("after"))
    transitions = F.stack(F.lit(2), "before", F.lit(False), "after", F.lit(True))
    return (
        after.join(before, KEY, "left")
        .filter(~F.col("after").eqNullSafe(F.col("before")))
        .select(transitions.alias("group", "enters"))
        .select("group.*", "enters")
        .filter(F.col("year").isNotNull())
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.count_if("enters").alias("entered"),
            F.count_if(~F.col("enters")).alias("exited"),
        )
    )


class GroupCounts(VersionedTable):
    """Incrementally maintained recall counts by report year, classification and hazard."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{GROUP_SCHEMA}, recall_count bigint")

    def rebuild(self, memberships: DataFrame) -> None:
        """Recompute all counts from the output of ``get_group_memberships``."""
        groups = memberships.filter(F.col("year").isNotNull()).groupBy(*GROUP_COLUMNS)
        self.replace(groups.agg(F.count("*").alias("recall_count")))

    def apply(self, deltas: DataFrame, merge_id: str) -> bool:
        """Apply a merge's group deltas and drop empty groups. Return False if already applied.

        ``merge_id`` is stored together with the counts, which makes the update idempotent.
        """
        if self.has_tag(merge_id):
            return False
        net_change = (F.col("entered") - F.col("exited")).alias("recall_count")
        counts = (
            self.read()
            .unionByName(deltas.select(*GROUP_COLUMNS, net_change))
            .groupBy(*GROUP_COLUMNS)
            .agg(F.sum("recall_count").alias("recall_count"))
        )
        self.replace(counts.filter(F.col("recall_count") > 0), tag=merge_id)
        return True


def build_delta_report(
    before: DataFrame, deltas: DataFrame, after: DataFrame
) -> DataFrame:
    """Report each group's deltas alongside its counts before and after a merge."""
    metric_cols = ("count_before", "entered", "exited", "count_after")
    return (
        before.withColumnRenamed("recall_count", "count_before")
        .unionByName(deltas, allowMissingColumns=True)
        .unionByName(after.withColumnRenamed("recall_count", "count_after"), True)
        .groupBy(*GROUP_COLUMNS)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols))
    )
