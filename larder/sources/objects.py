"""Access a bucket's objects as a DataFrame of ``object_key``, ``size_bytes`` and ``body``.

Tasks list, read and write the objects through Arrow's file systems (local, HDFS, S3, GCS and
Azure), so a listing is an ordinary DataFrame. Spark's file source needs no Python workers, but it
collects every file name on the driver, so it is used only for folders with few files. It also
silently skips empty files and hidden names, referred to here as *irregular* objects.
"""

import math
import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from larder.runtime import (
    bytes_per_task,
    file_task_count,
    materialize,
    tuned_for_small_files,
)
from larder.sources.folders import Folder

LISTING_SCHEMA = "object_key string, size_bytes bigint"
# File limit for using Spark's file source. This many names take a few MB of driver memory.
MAX_DRIVER_FILES = 10_000

# Keys that Spark may treat as temporary files, and file names that Hadoop cannot open.
_IRREGULAR_KEY = r"(^|/)[_.]|\._COPYING_/|:(?![^/]*/)"
_OBJECT_SCHEMA = f"{LISTING_SCHEMA}, body binary"
# Repartition a listing's folders after the year, month and day levels, and again one level deeper.
_DEAL_OUT_AFTER = (3, 1)
# Estimated cost of opening a file, expressed in bytes read.
_OPEN_BYTES = 32 * 1024
# Approximate sizes of the Arrow batches that tasks emit when listing and reading.
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 4 * 1024**2


def list_objects(bucket: Folder, prefix: str, suffix: str) -> DataFrame:
    """Recursively list ``object_key`` and ``size_bytes`` of objects in the folder ``prefix``."""
    expand = partial(_expand_directories, bucket.path, suffix)
    root_entry = F.lit(prefix.rstrip("/")), F.lit(None).cast("bigint")
    entries_df = bucket.spark.range(1, numPartitions=1).select(*root_entry)
    for levels in _DEAL_OUT_AFTER:
        entries_df = entries_df.mapInArrow(partial(expand, levels), LISTING_SCHEMA)
        entries_df = entries_df.repartition(file_task_count(bucket.spark), "object_key")
    listing_df = entries_df.mapInArrow(partial(expand, None), LISTING_SCHEMA)
    # A missing folder yields an empty listing without running any of these stages.
    return listing_df if bucket.exists(prefix) else listing_df.limit(0)


def is_regular_object() -> Column:
    """Check that an object is non-empty and its name is neither hidden nor unsupported."""
    return ~F.col("object_key").rlike(_IRREGULAR_KEY) & (F.col("size_bytes") > 0)


def estimate_read_cost(listing_df: DataFrame) -> int:
    """Return the total size of the listed objects in bytes, plus a per-file open cost."""
    return listing_df.agg(F.sum(F.col("size_bytes") + _OPEN_BYTES)).first()[0] or 0


def read_objects(
    listing_df: DataFrame, bucket: Folder, missing_ok: bool = False
) -> DataFrame:
    """Read the ``body`` of each object in a materialized listing, sizing partitions by bytes.

    An object deleted after the listing fails the job, or is skipped if ``missing_ok`` is set.
    """
    cost = estimate_read_cost(listing_df)
    cores = bucket.spark.sparkContext.defaultParallelism
    task_bytes = min(bytes_per_task(bucket.spark), max(cost / cores, _BATCH_BYTES))
    return _with_bodies(
        listing_df.repartition(math.ceil(cost / task_bytes) or 1), bucket, missing_ok
    )


def read_all_objects(bucket: Folder, prefix: str, suffix: str) -> DataFrame:
    """Read every object that ``list_objects`` currently finds, including its ``body``."""
    observation = Observation()
    file_count = F.count("*").alias("files")
    listing_df = materialize(
        list_objects(bucket, prefix, suffix).observe(observation, file_count)
    )
    if observation.get["files"] > MAX_DRIVER_FILES:
        return read_objects(listing_df, bucket)
    irregular_df = read_objects(
        listing_df.filter(~is_regular_object()), bucket, missing_ok=True
    )
    return read_regular_objects(bucket, prefix, suffix).unionByName(irregular_df)


def read_regular_objects(bucket: Folder, prefix: str, suffix: str) -> DataFrame:
    """Read the objects under ``prefix`` visible to Spark's file source, which lists on the driver.

    A file is opened only if its ``body`` is used.
    """
    paths = [f"{bucket.path}/{prefix}"] if bucket.exists(prefix) else []
    with tuned_for_small_files(bucket.spark):
        files_df = (
            bucket.spark.read.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
            .load(paths)
        )
    # A metadata-only filter is pushed down, so it applies before any file is opened.
    readable_df = files_df.filter(~F.col("_metadata.file_name").contains(":"))
    return readable_df.select(
        F.substr("path", F.lit(len(bucket.path) + 2)).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("content").cast("string").alias("body"),
    ).filter(is_regular_object())


def read_irregular_objects(bucket: Folder, prefix: str, suffix: str) -> DataFrame:
    """Read what ``read_regular_objects`` skips: empty files, and hidden or unsupported names."""
    irregular_df = list_objects(bucket, prefix, suffix).filter(~is_regular_object())
    return _with_bodies(
        irregular_df.repartition(file_task_count(bucket.spark)), bucket, missing_ok=True
    )


def write_objects(objects_df: DataFrame, bucket: Folder) -> None:
    """Write each ``body`` to the file named by its ``object_key``.

    Each file is written atomically, and task retries are idempotent. A key that is not a plain
    relative path, and so could point outside the bucket, fails the job.
    """
    files_df = objects_df.select("object_key", F.col("body").cast("binary"))
    written_df = files_df.mapInArrow(
        partial(_write_files, bucket.path), "object_key string"
    )
    written_df.write.format("noop").mode("append").save()


def _with_bodies(listing_df: DataFrame, bucket: Folder, missing_ok: bool) -> DataFrame:
    read_partition = partial(_read_files, bucket.path, missing_ok)
    files_df = listing_df.select("object_key").mapInArrow(
        read_partition, _OBJECT_SCHEMA
    )
    return files_df.withColumn("body", F.col("body").cast("string"))


def _resolve_filesystem(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if root.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), root.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", root), safe="/:@")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [cell.as_py() for cell in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _expand_directories(
    root: str, suffix: str, levels: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand directory rows (null size) into their entries, ``levels`` deep or fully if None."""
    fs, base_path = _resolve_filesystem(root)

    def walk(
        folder: str, remaining_depth: int | None
    ) -> Iterator[tuple[str, int | None]]:
        if remaining_depth == 0:
            yield folder, None
            return
        selector = pyarrow.fs.FileSelector(
            f"{base_path}/{folder}",
            allow_not_found=True,
            recursive=remaining_depth is None,
        )
        for entry in fs.get_file_info(selector):
            key = entry.path[len(base_path) + 1 :]
            if entry.is_file and key.endswith(suffix):
                yield key, entry.size
            elif remaining_depth and entry.type == pyarrow.fs.FileType.Directory:
                yield from walk(key, remaining_depth - 1)

    entries = (
        entry
        for key, size in _iter_rows(batches)
        for entry in (walk(key, levels) if size is None else [(key, size)])
    )
    while chunk := list(islice(entries, _BATCH_ENTRIES)):
        keys, sizes = zip(*chunk)
        yield pa.record_batch(
            {"object_key": keys, "size_bytes": pa.array(sizes, pa.int64())}
        )


def _read_files(
    root: str, missing_ok: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = _resolve_filesystem(root)
    buffer, buffered_bytes = [], 0
    for (key,) in _iter_rows(batches):
        try:
            with fs.open_input_file(f"{base_path}/{key}") as file:
                body = file.read()
        except FileNotFoundError:
            # Hidden files are often temporary and may be deleted after the listing.
            if missing_ok or re.search(_IRREGULAR_KEY, key):
                continue
            raise
        buffer.append({"object_key": key, "size_bytes": len(body), "body": body})
        buffered_bytes += len(key) + len(body)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = _resolve_filesystem(root)
    # Object stores have no directories and expose a file only once it is closed.
    needs_rename = fs.type_name in ("local", "hdfs", "abfs")
    for batch in batches:
        for key, body in _iter_rows([batch]):
            if {"", ".", ".."} & set(key.split("/")):
                raise ValueError(f"The object key {key!r} is not a plain relative path")
            path = write_path = f"{base_path}/{key}"
            if needs_rename:
                fs.create_dir(posixpath.dirname(path))
                write_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(write_path, compression=None) as file:
                file.write(body)
            if needs_rename:
                fs.move(write_path, path)
        yield batch.select(["object_key"])
