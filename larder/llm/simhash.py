"""SimHash near-duplicate detection using an inverted index on (byte position, byte value).

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
first ``r`` matching positions therefore fall within the first ``d + r``, so the count filter can
run during posting list intersection instead of after generating all candidate pairs:

1. Spark groups the distinct fingerprints into posting lists keyed on two byte positions, or three
   once there are billions of fingerprints.
2. Each task intersects its posting lists with those of every possible next position.
3. For each remaining candidate pair, the task counts the matching bytes, keeps the pairs with at
   least ``8 - d`` matches, and verifies their Hamming distance.

Pairs are never shuffled: each task returns only a spanning forest of its edges. Fingerprints are
deduplicated up front, and a posting list too large for one task is split into chunks, with one
bucket for each pair of chunks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from larder.functions.values import nested_literal
from larder.llm.batches import map_texts
from larder.llm.corpus import filter_by_keys, join_lookup, row_key
from larder.llm.hashing import WHITESPACE_BYTE_CLASSES, find_token_offsets
from larder.operators.components import min_reachable_nodes, with_component
from larder.operators.skew import salted_join
from larder.runtime import materialize

SEED = 42
# Target number of fingerprints per posting list chunk.
PART_ROWS = 32_768
# Above this fingerprint count, the average posting list with a two-byte key exceeds half a chunk.
MOST_FOR_TWO_BYTES = 256**2 * PART_ROWS // 2
# Number of edges a task buffers before reducing them to a spanning forest.
LINKS_IN_MEMORY = 1_000_000

_BYTES = 8
_SHINGLES_AT_ONCE = 65_536


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` space-joined words is hashed with XXH64; a shorter text is a single shingle.
    A bit is set if it is set in more than half of the hashes. Null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(text, lambda: compute_fingerprints, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``row_key``, ``fingerprint`` and its group's canonical key (``first``).

    Groups are the connected components of rows whose fingerprints differ by at most
    ``max_distance`` bits. The canonical row has the smallest id, with nulls last and ties broken by
    text hash. Null and blank texts form one group. Duplicate rows each produce an output row, other
    columns are ignored, and empty input returns an empty result.
    """
    fingerprints_df = materialize(
        docs.select(
            row_key(docs, id_column, text_column).alias("row_key"),
            fingerprint(docs[text_column], shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("row_key.id").isNull().alias("has_no_id"), "row_key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("order"))
    )
    edges_df = build_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    nodes_df = distinct_df.withColumn("node", F.col("fingerprint"))
    components_df = materialize(
        with_component(nodes_df, edges_df, spread_by="fingerprint")
    )

    canonical_df = components_df.groupBy("component").agg(
        F.min("order")["row_key"].alias("first")
    )
    groups_df = salted_join(
        components_df, canonical_df, ["component"], spread_by="fingerprint"
    )
    groups_df = groups_df.select("fingerprint", "first")
    return salted_join(
        fingerprints_df, groups_df, ["fingerprint"], spread_by="row_key"
    ).select("row_key", "fingerprint", "first")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one canonical row per group from ``find_near_duplicate_groups``, with all columns."""
    groups_df = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    is_canonical = F.col("row_key") == F.col("first")
    counts_df = groups_df.groupBy("row_key", is_canonical.alias("is_first")).count()
    duplicate_keys_df = materialize(
        counts_df.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    key = row_key(docs, id_column, text_column)
    unique_df = filter_by_keys(docs, key, duplicate_keys_df, "anti")

    duplicate_canonical_keys_df = duplicate_keys_df.filter("is_first")
    if duplicate_canonical_keys_df.isEmpty():
        return unique_df
    duplicates_df = filter_by_keys(docs, key, duplicate_canonical_keys_df, "semi")
    packed_df = duplicates_df.select(key.alias("row_key"), F.struct("*").alias("row"))
    canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    return unique_df.union(
        packed_df.groupBy("row_key").agg(canonical_row).select("row.*")
    )


def build_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges ``(a, b)`` spanning each near-duplicate component of distinct fingerprints."""
    if not 0 <= max_distance < _BYTES:
        raise ValueError(f"The byte index finds distances of 0 to {_BYTES - 1} bits.")
    target_key_bytes = 2 if fingerprints.count() <= MOST_FOR_TWO_BYTES else 3
    key_bytes = min(target_key_bytes, _BYTES - 1 - max_distance)
    masks = [
        int.from_bytes(
            [255 * (i in positions) for i in range(_BYTES)], "little", signed=True
        )
        for positions in combinations(range(max_distance + key_bytes), key_bytes)
    ]
    postings_df = fingerprints.withColumn(
        "mask", F.explode(nested_literal(masks, "array<bigint>"))
    )
    postings_df = postings_df.withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )

    sizes_df = postings_df.groupBy("mask", "key").agg(
        F.ceil(F.count("*") / PART_ROWS).alias("parts")
    )
    skewed_keys_df = sizes_df.filter(F.col("parts") > 1)
    num_chunks = F.coalesce("parts", F.lit(1))
    chunk = F.pmod(F.xxhash64("fingerprint"), num_chunks)
    other_chunk = F.col("other")
    bucket_id = F.xxhash64(
        "mask", "key", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
    )
    buckets_df = (
        join_lookup(postings_df, skewed_keys_df, ["mask", "key"], "fingerprint", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .select(bucket_id.alias("meeting"), "mask", "fingerprint")
    )
    # Sort deterministically so that a retried task returns the same spanning forest.
    return (
        buckets_df.repartition("meeting")
        .sortWithinPartitions("meeting", "fingerprint")
        .mapInArrow(
            partial(_build_bucket_edges, max_distance, key_bytes), "a bigint, b bigint"
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.lower().split())
    starts, ends = find_token_offsets(normalized, WHITESPACE_BYTE_CLASSES)
    ends = ends[min(shingle_words, len(ends)) - 1 :]
    bit_counts = np.zeros(8 * _BYTES, np.int64)
    for offset in range(0, len(ends), _SHINGLES_AT_ONCE):
        batch_slice = slice(offset, offset + _SHINGLES_AT_ONCE)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalized[a:b], SEED) for a, b in spans], np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(len(hashes), -1)
            .sum(0, np.int32)
        )
    return int(np.packbits(2 * bit_counts > len(ends)).view(np.int64)[0])


def _build_bucket_edges(
    max_distance: int, key_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket_ids, masks, fingerprints in _iter_complete_buckets(batches):
        nodes = np.arange(len(fingerprints))
        roots, edge_buffer, num_buffered = nodes, [], 0
        for edges in _find_close_pairs(
            bucket_ids, masks, fingerprints, max_distance, key_bytes
        ):
            edge_buffer.append(edges)
            num_buffered += edges.shape[1]
            if num_buffered >= LINKS_IN_MEMORY:
                roots = _merge_components(roots, edge_buffer)
                edge_buffer = []
                num_buffered = 0
        roots = _merge_components(roots, edge_buffer)
        is_non_root = roots != nodes
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )


def _merge_components(roots: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return (
        min_reachable_nodes(*roots[np.hstack(edges)], len(roots))[roots]
        if edges
        else roots
    )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input into arrays of its three columns without splitting any bucket."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = buffer[0].searchsorted(buffer[0, -1])
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def _find_close_pairs(
    bucket_ids: np.ndarray,
    masks: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
    key_bytes: int,
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for the verified near duplicates within each bucket."""
    bucket_indices = np.cumsum(np.diff(bucket_ids, prepend=bucket_ids[:1]) != 0)
    for position in range(key_bytes, max_distance + key_bytes + 1):
        rows = np.flatnonzero(masks >> 8 * position == 0)
        group_keys = (
            bucket_indices[rows] << 8 | fingerprints[rows] >> 8 * position & 255
        )
        for left, right in _iter_pairs_within_groups(rows, group_keys):
            diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            matching_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(matching_bytes >= _BYTES - max_distance)
            verified = candidates[
                np.bitwise_count(diff_bits[candidates]) <= max_distance
            ]
            yield np.stack([left[verified], right[verified]])


def _iter_pairs_within_groups(
    rows: np.ndarray, group_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all row pairs within each group, one batch per offset between the paired rows."""
    order = np.argsort(group_keys)
    rows = rows[order]
    group_keys = np.append(group_keys[order], -1)
    indices, offset = np.arange(len(rows)), 1
    while len(indices := indices[group_keys[indices] == group_keys[indices + offset]]):
        yield rows[indices], rows[indices + offset]
        offset += 1
