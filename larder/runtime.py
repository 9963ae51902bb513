"""Spark runtime helpers for scratch storage, session configuration and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from larder.errors import MissingLocationError
from larder.sources.folders import ScratchFolder


def scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Create a folder that is accessible to all executors and lasts until the application ends.

    The folder is created under ``spark.checkpoint.dir``. That setting is optional only in local
    mode, which falls back to the system temporary directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise MissingLocationError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        base_dir = f"file:{tempfile.gettempdir()}"
    return ScratchFolder(spark, base_dir, f"larder-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch table to truncate lineage and survive executor loss."""
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so streams do not accumulate scratch files."""
    folder = scratch_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_reload(rows, folder, partition_by)
    finally:
        folder.discard()


def _write_and_reload(
    rows: DataFrame, folder: ScratchFolder, partition_by: str | None = None
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def file_task_count(spark: SparkSession) -> int:
    """Return file listing and read parallelism: shuffle partitions if set, else one per core."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured_partitions or spark.sparkContext.defaultParallelism)


def bytes_per_task(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def trigger_seconds(spark: SparkSession, interval: str) -> float:
    """Convert a trigger interval, such as ``5 minutes``, to seconds."""
    trigger = spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(interval)
    return trigger.intervalMs() / 1000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


@contextmanager
def tuned_for_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark to launch fewer tasks when scanning many small files or folders.

    Settings explicitly configured on the session are not overridden.
    """
    settings = {
        # Run one listing job from the first level that branches, instead of one per large folder.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            file_task_count(spark)
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def staged_scan(scan: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``scan`` with ``staged``, using settings tuned for reading many small files."""
    with ExitStack() as stack:
        with tuned_for_small_files(scan.sparkSession):
            staged_df = stack.enter_context(staged(scan))
        yield staged_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Wait for all before raising the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
