"""Pass text to NumPy inside Spark tasks, in chunks of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import empty_if_null

Item = TypeVar("Item")

# Texts are vectorised in chunks of about this many bytes so the arrays stay in the CPU cache.
MAX_CHUNK_BYTES = 256 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit.

    With Spark's default, several copies of a 64 MB batch sit in the JVM and each Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return empty_if_null(text).cast("binary")


def chunk_by_size(
    items: Iterable[Item],
    limit: int = MAX_CHUNK_BYTES,
    size: Callable[[Item], int] = len,
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def values_of(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert an Arrow column to Python values."""
    return (value.as_py() for value in column)


def map_texts(
    text: Column | str,
    make_transform: Callable[[], Callable[[list[bytes]], pa.Array]],
    return_type: str,
) -> Column:
    """Apply an Arrow UDF to whole texts, treating null as empty.

    ``make_transform`` runs once per task and returns a function that maps a list of UTF-8 texts
    to one result per text.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            yield from map(transform, chunk_by_size(values_of(batch)))

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(transform_batches, return_type)(encode_utf8(text))
