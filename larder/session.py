"""SparkSession defaults tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of each expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams keep one state row per recall, which exhausts the heap long before it fills a disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "larder", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying ``settings`` on top of the ``SETTINGS`` defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(partitions_key, None) is None:
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark
