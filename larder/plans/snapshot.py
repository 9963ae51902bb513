"""Define the snapshot's as-of time and restore scratch copies of its stores from a data folder."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

from larder.runtime import run_concurrently, scratch_folder
from larder.sources.bronze import BronzeFolder
from larder.sources.tables import read_silver, read_table
from larder.sources.warehouse import Warehouse

# Default as-of timestamp for the named queries, fixed so that results are reproducible.
NOW = datetime(2026, 10, 8, 12, tzinfo=timezone.utc)
TODAY = NOW.date()


def create_scratch_bronze(spark: SparkSession) -> BronzeFolder:
    """A new bronze folder in scratch space."""
    return BronzeFolder(spark, scratch_folder(spark, "bronze").path)


def create_scratch_warehouse(
    spark: SparkSession, database: str | None = None
) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    return Warehouse(spark, scratch_folder(spark, "warehouse").path, database)


def restored_bronze(spark: SparkSession, data_dir: str) -> BronzeFolder:
    """A bronze folder that holds the objects archived in ``bronze_objects`` as files."""
    bronze = create_scratch_bronze(spark)
    bronze.restore(read_table(spark, data_dir, "bronze_objects"))
    return bronze


def restored_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with its silver table loaded from ``silver_recalls``."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.silver.replace(read_silver(spark, data_dir))
    return warehouse


def restore_stores(
    spark: SparkSession, data_dir: str
) -> tuple[BronzeFolder, Warehouse]:
    """Restore the bronze folder and the warehouse concurrently."""
    bronze, warehouse = run_concurrently(
        spark,
        partial(restored_bronze, spark, data_dir),
        partial(restored_warehouse, spark, data_dir),
    )
    return bronze, warehouse
