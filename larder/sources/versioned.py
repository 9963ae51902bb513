"""Versioned Parquet tables with atomic commits.

Each write goes to a new subdirectory and is committed by updating a version pointer. Readers
therefore see a consistent snapshot, an interrupted write is never visible, and a job can overwrite
a table it is reading. Each table supports one writer at a time. No data is ever deleted;
``obsolete`` lists the directories that a retention policy may expire.
"""

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.merge import merge
from larder.runtime import estimated_bytes
from larder.sources.folders import Folder, VersionedFolder

# Target size of a hash bucket. A keyed table is rebucketed once its buckets exceed twice this size.
BUCKET_BYTES = 128 * 1024**2


class VersionedTable:
    """A table that is fully overwritten on each write. It reads as empty before the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.folder.current())

    def paths(self) -> list[str]:
        """Return the Parquet directories of the current version."""
        return self._paths(self._parts())

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        return self._scan(self._parts())

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``df``, recording any ``tag`` in the same atomic commit."""
        if tag and not re.fullmatch(r"[\w-]+", tag, re.ASCII):
            raise ValueError(
                f"A tag holds only letters, digits, '_' and '-': got {tag!r}"
            )
        version = self.folder.next_version()
        df.select(self.schema.names).write.parquet(f"{self.folder.path}/{version}")
        self._publish([version], tag)

    def has_tag(self, tag: str) -> bool:
        """Return whether any version had this tag, so callers can skip a duplicate write."""
        return self.folder.current().get("tag") == tag or self._past_tags().exists(tag)

    def obsolete(self) -> list[str]:
        """Return the paths of versions that the current snapshot does not reference."""
        return self.folder.paths_other_than(
            {part.partition("/")[0] for part in self._parts()}
        )

    def _parts(self) -> list[str]:
        return self.folder.current().get("parts", [])

    def _paths(self, parts: Iterable[str]) -> list[str]:
        return [f"{self.folder.path}/{part}" for part in parts if part]

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self._paths(parts))

    def _past_tags(self) -> Folder:
        return Folder(self.spark, f"{self.folder.path}/_tags")

    def _publish(self, parts: list[str], tag: str | None = None) -> None:
        previous_tag = self.folder.current().get("tag")
        if previous_tag and not self._past_tags().exists(previous_tag):
            self._past_tags().write_note(previous_tag, "")
        self.folder.publish(parts=parts, tag=tag)


class KeyedTable(VersionedTable):
    """A hash-bucketed table with one row per key. Upserts rewrite only the affected buckets."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the buckets that the given keys hash to."""
        parts = self._parts()
        bucket_ids = (
            self._touched(keys_df, len(parts)) if len(parts) > 1 else range(len(parts))
        )
        return self._scan(parts[bucket] for bucket in bucket_ids)

    def upsert(self, updates_df: DataFrame) -> None:
        """Idempotently upsert ``updates_df``, which must have one row per key.

        The updates are read several times, so they should be materialized first.
        """
        parts = self._parts()
        if not parts:
            self.replace(updates_df)
            return
        affected_buckets = self._touched(updates_df, len(parts))
        if not affected_buckets:
            return
        target_df = self._scan(parts[bucket] for bucket in affected_buckets)
        if estimated_bytes(target_df) > 2 * BUCKET_BYTES * len(affected_buckets):
            full_df = self._scan(parts)
            parts = [""] * math.ceil(estimated_bytes(full_df) / BUCKET_BYTES)
            target_df = full_df.repartition(len(parts), self._bucket(len(parts)))
        if len(parts) == 1:
            self.replace(merge(target_df, updates_df, self.key))
        else:
            repartitioned_df = updates_df.repartition(self._bucket(len(parts)))
            self._replace_buckets(parts, merge(target_df, repartitioned_df, self.key))

    def _bucket(self, num_buckets: int) -> Column:
        key_cols = (F.col(name).cast(self.schema[name].dataType) for name in self.key)
        return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets))

    def _touched(self, keys_df: DataFrame, num_buckets: int) -> list[int]:
        if num_buckets == 1:
            return [] if keys_df.isEmpty() else [0]
        return [
            bucket
            for (bucket,) in keys_df.select(self._bucket(num_buckets))
            .distinct()
            .collect()
        ]

    def _replace_buckets(self, parts: list[str], df: DataFrame) -> None:
        version = self.folder.next_version()
        version_dir = Folder(self.spark, f"{self.folder.path}/{version}")
        bucketed_df = df.withColumn("key_bucket", self._bucket(len(parts)))
        bucketed_df.write.partitionBy("key_bucket").parquet(version_dir.path)
        new_dirs = {
            int(name.partition("=")[2]): name
            for name in version_dir.names(r"key_bucket=\d+")
        }
        self._publish(
            [
                f"{version}/{new_dirs[i]}" if i in new_dirs else part
                for i, part in enumerate(parts)
            ]
        )
