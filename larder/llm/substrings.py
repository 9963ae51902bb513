"""Substring deduplication using Rabin-Karp hashes of fixed-length word windows.

Every window in every document is hashed and shuffled by hash. All but the earliest occurrence of a
hash are duplicates, and each document's duplicates are merged into maximal removal intervals.

There are about as many windows as words, so they are shuffled as packed blocks, one per bucket,
rather than as rows. Each task deduplicates its windows map-side and emits each hash once, so even a
passage shared by a third of the corpus does not skew a bucket. A second hash selects the bucket,
adding up to 14 bits to the 64 that are compared.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from larder.llm.batches import (
    chunk_by_size,
    limit_arrow_batch_size,
    encode_utf8,
    values_of,
)
from larder.llm.hashing import (
    WHITESPACE_BYTE_CLASSES,
    hash_tokens,
    mix64,
    find_token_offsets,
)
from larder.runtime import materialize, shuffle_partitions

# Bytes of text whose windows a task holds in memory at once; also the target text size per bucket.
BLOCK_BYTES = 8 * 1024**2
# Maximum number of output buckets per task. A higher fan-out would make blocks too small, so above
# 128 GB of text the windows are bucketed in two shuffles.
FAN_OUT = 16_384

# Odd multipliers for the two rolling hashes, computed modulo 2 ** 64.
_HASH_BASE = 0xD1342543DE82EF95
_BUCKET_BASE = 0xAF251AF3B0F025B5
_LAST_ID = 2**63 - 1
# Sentinel that replaces the hash of a known duplicate window.
_REPEAT = 0
# Unlike its serialized bytes, a block's checksum is independent of window order.
_BLOCKS = "bucket int, checksum bigint, block binary"
_INTERVALS = "array<struct<start int, end int>>"


class _Windows(NamedTuple):
    """Window occurrences. Documents are keyed by ``id``, plus ``variant`` if ids are not unique."""

    hashes: np.ndarray
    ids: np.ndarray
    variants: np.ndarray
    starts: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Windows":
        return _Windows(*(column[indexer] for column in self))


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all words covered by a window that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by integer
    id, then by start position, and duplicates are detected on the original input. The remaining
    text keeps its whitespace. Three columns are added or overwritten: ``n_words`` (input word
    count), ``n_removed`` (removed word count) and ``removed`` (sorted, maximal ``[start, end)``
    word intervals).

    All rows are kept regardless of length. Null text stays null with a word count of 0, and text
    shorter than a window is unchanged. Rows with the same id and text count as one document and get
    the same result. Null ids sort last, and different texts sharing an id are ordered by hash.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    limit_arrow_batch_size(docs.sparkSession)
    raw_id = docs[id_column].cast("long")
    text = docs[text_column]
    doc_id = F.coalesce(raw_id, F.lit(_LAST_ID))
    num_rows, num_ids, total_bytes = docs.agg(
        F.count("*"), F.count_distinct(doc_id), F.sum(F.octet_length(text))
    ).first()
    # Unique ids need no variant, so use a constant, which compresses away in the packed blocks.
    variant = (
        F.xxhash64(raw_id.isNull(), text)
        if num_ids < num_rows
        else F.lit(0).cast("long")
    )
    doc_key = doc_id.alias("id"), variant.alias("variant")
    num_buckets = max(
        math.ceil((total_bytes or 0) / BLOCK_BYTES),
        2 * shuffle_partitions(docs.sparkSession),
    )

    texts_df = docs.select(*doc_key, encode_utf8(text).alias("text"))
    intervals_df = materialize(
        _find_removal_intervals(texts_df, window_words, num_buckets)
    )
    # Intervals grow with the corpus, so never broadcast them. A shuffle hash join avoids a sort.
    joined_df = docs.select(*doc_key, F.struct("*").alias("row")).join(
        intervals_df.hint("shuffle_hash"), ["id", "variant"], "left"
    )
    removed = F.coalesce("removed", F.array().cast(_INTERVALS))
    original = joined_df["row"][text_column]
    cleaned = F.arrow_udf(
        _remove_intervals_in_batches, "struct<kept binary, n_words bigint>"
    )(encode_utf8(original), removed)
    lengths = F.transform(removed, lambda interval: interval["end"] - interval["start"])
    columns = {name: joined_df["row"][name] for name in docs.columns} | {
        text_column: F.when(original.isNotNull(), cleaned["kept"].cast("string")),
        "n_words": cleaned["n_words"],
        "n_removed": F.aggregate(
            lengths, F.lit(0).cast("long"), lambda total, n: total + n
        ),
        "removed": removed,
    }
    return joined_df.select([column.alias(name) for name, column in columns.items()])


def rolling_hashes(words: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute ``sum(words[i + j] * base ** -j for j in range(window))`` for every start ``i``.

    Each hash is derived from the difference of two prefix sums, so it takes constant time.
    """
    powers = np.full(len(words), base, np.uint64).cumprod()
    inverse_powers = np.full(len(words), pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), (words * inverse_powers).cumsum()]
    )
    window_sums = prefix_sums[window:] - prefix_sums[:-window]
    return window_sums * powers[: len(window_sums)]


def _find_removal_intervals(
    texts: DataFrame, window: int, num_buckets: int
) -> DataFrame:
    """Bucket windows by hash to find duplicates, then rebucket by document to build intervals."""
    ways = min(num_buckets, FAN_OUT)
    # Sort deterministically so that a retried task deduplicates and emits the same windows.
    sorted_df = texts.sortWithinPartitions("id", "variant")
    windows_df = sorted_df.mapInArrow(
        partial(_partition_windows, window, ways), _BLOCKS
    )
    duplicates_df = _apply_per_group(
        _group_by_bucket(windows_df, num_buckets),
        partial(_partition_duplicates, ways),
        _BLOCKS,
    )
    output_schema = f"id bigint, variant bigint, removed {_INTERVALS}"
    return _apply_per_group(
        _group_by_bucket(duplicates_df, num_buckets),
        partial(_merge_duplicate_intervals, window),
        output_schema,
    )


def _apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # Wrap the function because Spark's signature inspection does not support partial objects.
    def apply(blocks: pa.Table) -> pa.Table:
        return func(blocks)

    return groups.applyInArrow(apply, schema)


def _group_by_bucket(blocks: DataFrame, num_buckets: int) -> GroupedData:
    """Repartition blocks until there are at least ``num_buckets`` buckets, then group by bucket."""
    spread = min(num_buckets, FAN_OUT)
    while (num_splits := math.ceil(num_buckets / spread)) > 1:
        ways = min(num_splits, FAN_OUT)
        salt = F.pmod(F.hash("checksum"), F.lit(num_splits))
        salted_groups = blocks.withColumn("share", salt).groupBy("bucket", "share")
        blocks = _apply_per_group(
            salted_groups, partial(_repartition_blocks, ways, spread), _BLOCKS
        )
        spread *= ways
    balanced_df = blocks.repartitionById(
        shuffle_partitions(blocks.sparkSession), "bucket"
    )
    return balanced_df.groupBy("bucket")


def _hash_windows(
    rows: list[tuple], window: int, num_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the bucket of every window in ``rows``, followed by the ``_Windows`` columns."""
    ids, variants, texts = zip(*rows)
    words, doc_indices = hash_tokens(texts, WHITESPACE_BYTE_CLASSES)
    end_doc_indices = doc_indices[window - 1 :]
    starts = np.flatnonzero(doc_indices[: len(end_doc_indices)] == end_doc_indices)
    doc_offsets = doc_indices.searchsorted(np.arange(len(texts)))
    doc_indices = doc_indices[starts]
    return (
        (rolling_hashes(words, window, _BUCKET_BASE)[starts] >> 32).astype(np.uint32)
        % num_buckets,
        rolling_hashes(words, window, _HASH_BASE)[starts].view(np.int64),
        np.array(ids)[doc_indices],
        np.array(variants)[doc_indices],
        (starts - doc_offsets[doc_indices]).astype(np.int32),
    )


def _mark_duplicate_windows(windows: _Windows) -> None:
    """Replace all but the earliest occurrence of each hash with ``_REPEAT``, in place."""
    unmarked = np.flatnonzero(windows.hashes != _REPEAT)
    by_hash = unmarked[np.argsort(windows.hashes[unmarked])]
    matches_next = np.diff(windows.hashes[by_hash]) == 0
    is_candidate = np.zeros(len(windows.hashes), bool)
    is_candidate[by_hash[:-1][matches_next]] = is_candidate[
        by_hash[1:][matches_next]
    ] = True

    candidates = np.flatnonzero(is_candidate)
    candidates = candidates[np.lexsort(windows.take(candidates)[::-1])]
    hashes, *position_columns = windows.take(candidates)
    earliest = hashes.searchsorted(hashes)
    is_duplicate = np.any(
        [column != column[earliest] for column in position_columns], axis=0
    )
    windows.hashes[candidates[is_duplicate]] = _REPEAT


def _partition_windows(
    window: int, ways: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*map(values_of, batch.columns)))
    for buffered_rows in chunk_by_size(rows, BLOCK_BYTES, size=_estimate_row_bytes):
        chunks = chunk_by_size(dict.fromkeys(buffered_rows), size=_estimate_row_bytes)
        hashed_chunks = (_hash_windows(chunk, window, ways) for chunk in chunks)
        buckets, *columns = map(np.concatenate, zip(*hashed_chunks))
        windows = _Windows(*columns)
        _mark_duplicate_windows(windows)
        # Partition duplicates by document from here on, so a common passage does not cause skew.
        is_duplicate = windows.hashes == _REPEAT
        buckets[is_duplicate] = _assign_partitions(windows.take(is_duplicate), ways)
        yield from _pack_by_bucket(windows, buckets).to_batches()


def _repartition_blocks(ways: int, spread: int, blocks: pa.Table) -> pa.Table:
    windows = _unpack(blocks["block"])
    _mark_duplicate_windows(windows)
    return _pack_by_bucket(
        windows,
        blocks["bucket"][0].as_py() * ways + _assign_partitions(windows, ways, spread),
    )


def _partition_duplicates(ways: int, blocks: pa.Table) -> pa.Table:
    windows = _unpack(blocks["block"])
    _mark_duplicate_windows(windows)
    duplicates = windows.take(windows.hashes == _REPEAT)
    return _pack_by_bucket(duplicates, _assign_partitions(duplicates, ways))


def _assign_partitions(windows: _Windows, ways: int, seed: int = 0) -> np.ndarray:
    """Assign each window to one of ``ways`` partitions by hash, or by document for duplicates."""
    keys = np.where(
        windows.hashes == _REPEAT, windows.ids ^ windows.variants, windows.hashes
    )
    return (mix64(mix64(keys.view(np.uint64)) + seed) % ways).astype(np.uint32)


def _pack_by_bucket(windows: _Windows, buckets: np.ndarray) -> pa.Table:
    """Pack one row per bucket, keeping duplicates contiguous so their sentinels compress well."""
    order = np.argsort(2 * buckets + (windows.hashes == _REPEAT), kind="stable")
    groups = (
        np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
        if len(order)
        else []
    )
    packed = pa.array([_pack(windows.take(group)) for group in groups], pa.binary())
    bucket_ids = np.array([buckets[group[0]] for group in groups], np.int32)
    checksum_terms = windows.ids + windows.variants + windows.starts
    checksums = np.array([checksum_terms[group].sum() for group in groups], np.int64)
    return pa.table({"bucket": bucket_ids, "checksum": checksums, "block": packed})


def _estimate_row_bytes(row: tuple) -> int:
    return len(row[-1]) + 16


def _merge_duplicate_intervals(window: int, blocks: pa.Table) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into maximal intervals."""
    duplicates = _unpack(blocks["block"])
    _, ids, variants, starts = duplicates.take(np.lexsort(duplicates[:0:-1]))
    is_new_doc = np.append(
        True, (ids[1:] != ids[:-1]) | (variants[1:] != variants[:-1])
    )
    is_new_interval = is_new_doc | (np.diff(starts, prepend=0) > window)
    bounds = starts[is_new_interval], starts[np.roll(is_new_interval, -1)] + window
    intervals = pa.StructArray.from_arrays(
        list(np.array(bounds, np.int32)), ["start", "end"]
    )
    offsets = np.append(np.flatnonzero(is_new_doc[is_new_interval]), len(intervals))
    removed = pa.ListArray.from_arrays(offsets.astype(np.int32), intervals)
    doc_keys = {"id": ids[is_new_doc], "variant": variants[is_new_doc]}
    return pa.table(doc_keys | {"removed": removed})


def _pack(windows: _Windows) -> bytes:
    """Serialize windows using delta encoding, byte shuffling and Zstandard compression."""
    deltas = np.diff(np.stack(windows), prepend=0)
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(blocks: pa.ChunkedArray) -> _Windows:
    num_columns = len(_Windows._fields)
    decoded = []
    for block in values_of(blocks):
        byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
            8, -1
        )
        decoded.append(
            byte_planes.T.copy().view(np.int64).reshape(num_columns, -1).cumsum(axis=1)
        )
    return _Windows(*np.hstack(decoded))


def _remove_intervals_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    result_type = pa.struct({"kept": pa.binary(), "n_words": pa.int64()})
    for texts, removed in batches:
        for rows in chunk_by_size(
            zip(values_of(removed), values_of(texts)), size=_estimate_row_bytes
        ):
            yield pa.array(
                [_remove_intervals(text, intervals) for intervals, text in rows],
                result_type,
            )


def _remove_intervals(text: bytes, removed: list[dict]) -> tuple[bytes, int]:
    """Return the text minus removed words and their trailing space, and the input word count."""
    starts = np.append(find_token_offsets(text, WHITESPACE_BYTE_CLASSES)[0], len(text))
    cut_offsets = [
        starts[interval[bound]] for interval in removed for bound in ("start", "end")
    ]
    bounds = [0, *cut_offsets, len(text)]
    return (
        b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
        len(starts) - 1,
    )
