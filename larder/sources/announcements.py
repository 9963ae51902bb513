"""Stream a bucket's new objects without passing their keys through the driver.

Spark's file stream source lists its entire input folder and tracks every file on the driver. To
limit that overhead, the stream reads a folder of Parquet manifests, each listing many objects. The
manifests also record which objects have already been discovered.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from larder.runtime import staged
from larder.sources.folders import Folder
from larder.sources.objects import LISTING_SCHEMA, estimate_read_cost
from larder.sources.tables import BYTES_PER_ARRIVAL, MAX_FILE_AGE

# Number of manifest files in a full micro-batch.
LISTS_PER_ARRIVAL = 256


class ObjectNotificationLog:
    """Log of the ``object_key`` and ``size_bytes`` of every object discovered for one stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark, path).create().path

    def add(self, listing_df: DataFrame) -> None:
        """Append objects not yet in the log. A retry picks up any an interrupted call missed."""
        known_df = self.spark.read.schema(LISTING_SCHEMA).parquet(self.path)
        # Keys compress so well that Spark would pick a broadcast join and exhaust driver memory.
        with staged(
            listing_df.join(known_df.hint("merge"), "object_key", "left_anti")
        ) as new_df:
            if num_manifests := math.ceil(
                estimate_read_cost(new_df) * LISTS_PER_ARRIVAL / BYTES_PER_ARRIVAL
            ):
                new_df.repartition(num_manifests).write.parquet(
                    self.path, mode="append"
                )

    def stream(self) -> DataFrame:
        """Stream the logged objects in micro-batches of up to roughly ``BYTES_PER_ARRIVAL``."""
        options = {"maxFilesPerTrigger": LISTS_PER_ARRIVAL, "maxFileAge": MAX_FILE_AGE}
        return (
            self.spark.readStream.options(**options)
            .schema(LISTING_SCHEMA)
            .parquet(self.path)
        )
