"""Exact nearest neighbour search by cosine similarity, using a block matrix join over int8 codes.

Spark cogroups every query block with every candidate block. Each task multiplies their int8 codes
tile by tile to estimate the similarities within a known quantisation error. Only pairs whose upper
bound reaches the query's k-th best lower bound are rescored in double precision and pushed onto the
query's top-k heap. The bounds are guaranteed, so pruning never drops a true neighbour.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.runtime import materialize

# Number of vector components per block. Each task holds one query block and one candidate block.
BLOCK_VALUES = 4 * 1024**2
# Number of queries and candidates per tile of the matrix product.
TILE_QUERIES, TILE_CANDIDATES = 256, 4096

_LARGEST_CODE = 127
# Tolerance for floating-point error in the bounds themselves.
_ROUNDING = 1e-9
_PAIRS = pa.schema(
    {"query_id": pa.int64(), "neighbour_id": pa.int64(), "score": pa.float64()}
)


class QuantisedTile(NamedTuple):
    """Vectors and their int8 codes. ``codes * steps`` is within ``errors`` of the unit vector."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` per query: ``query_id``, 1-based ``rank``, ``neighbour_id``, ``score``.

    The score is the cosine similarity of the original vectors, and ties go to the smaller id. Each
    query is compared with all candidates of the same dimension except the one with its own id, so
    it may get fewer than ``k`` rows. Rows are dropped if the integer id is null, or the vector is
    null, empty, zero or has a null or non-finite component. Ids are deduplicated by keeping the
    smallest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = materialize(_prepare_vectors(queries, id_column, vector_column))
    candidates = materialize(_prepare_vectors(candidates, id_column, vector_column))
    num_query_blocks = _compute_num_blocks(queries)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        _compute_num_blocks(candidates), math.ceil(2 * parallelism / num_query_blocks)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")

    def replicate_to_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def group_by_block(df: DataFrame, query_block: Column, candidate_block: Column):
        assigned = df.select(
            "*", query_block.alias("row"), candidate_block.alias("column")
        )
        return assigned.groupBy("row", "column", "width")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        neighbours = list(_search_block(query_table, candidate_table, k))
        return (
            pa.table(list(zip(*neighbours)), _PAIRS)
            if neighbours
            else _PAIRS.empty_table()
        )

    top_k_per_block = (
        group_by_block(
            queries,
            hash_to_block(num_query_blocks),
            replicate_to_blocks(num_candidate_blocks),
        )
        .cogroup(
            group_by_block(
                candidates,
                replicate_to_blocks(num_query_blocks),
                hash_to_block(num_candidate_blocks),
            )
        )
        .applyInArrow(search, "query_id bigint, neighbour_id bigint, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), "neighbour_id"
    )
    ranked = top_k_per_block.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "score"
    )


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedTile:
    """Normalize each vector, quantise it to int8 and record the quantisation error."""
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit_vectors = vectors / norms[:, None]
    steps = np.abs(unit_vectors).max(axis=1) / _LARGEST_CODE
    codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
    return QuantisedTile(ids, vectors, norms, codes, steps, errors)


def compute_cosine_bounds(
    queries: QuantisedTile, candidates: QuantisedTile
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the cosine similarity of every query-candidate pair."""
    # BLAS has no integer matmul, but float sums of integers are exact if they fit in the mantissa.
    fits_float32 = queries.codes.shape[1] * _LARGEST_CODE**2 < 2**24
    dtype = np.float32 if fits_float32 else np.float64
    dot_products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimate = dot_products * np.outer(queries.steps, candidates.steps)
    error_bound = np.outer(1 + queries.errors, 1 + candidates.errors) - (1 - _ROUNDING)
    return estimate - error_bound, estimate + error_bound


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v")
    )
    is_finite = F.forall("v", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("v", lambda component: component != 0)
    return (
        vectors.filter(F.col("id").isNotNull() & is_finite & is_nonzero)
        .groupBy("id")
        .agg(F.min("v").alias("vector"))
        .withColumn("width", F.size("vector"))
    )


def _compute_num_blocks(df: DataFrame) -> int:
    return math.ceil((df.agg(F.sum("width")).first()[0] or 1) / BLOCK_VALUES)


def _iter_tiles(block: pa.Table, tile_size: int) -> Iterator[QuantisedTile]:
    for start in range(0, block.num_rows, tile_size):
        tile = block.slice(start, tile_size)
        components = tile["vector"].combine_chunks().flatten().to_numpy()
        yield quantise(tile["id"].to_numpy(), components.reshape(tile.num_rows, -1))


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> Iterator[tuple]:
    candidate_tiles = list(_iter_tiles(candidates, TILE_CANDIDATES))
    for query_tile in _iter_tiles(queries, TILE_QUERIES):
        heaps = [[] for _ in query_tile.ids]
        for candidate_tile in candidate_tiles:
            _update_top_k(query_tile, candidate_tile, heaps, k)
        for query_id, heap in zip(query_tile.ids.tolist(), heaps):
            yield from ((query_id, -negated_id, score) for score, negated_id in heap)


def _update_top_k(
    queries: QuantisedTile, candidates: QuantisedTile, heaps: list[list[tuple]], k: int
) -> None:
    """Update each query's min-heap of ``(score, -id)``; the root is the worst of its top ``k``."""
    lower, upper = compute_cosine_bounds(queries, candidates)
    is_not_self = queries.ids[:, None] != candidates.ids
    lower[~is_not_self] = -np.inf
    kth = max(len(candidates.ids) - k, 0)
    kth_lower = np.partition(lower, kth, axis=1)[:, kth]

    for row, heap in enumerate(heaps):
        threshold = (
            max(kth_lower[row], heap[0][0]) if len(heap) == k else kth_lower[row]
        )
        rescore_indices = np.flatnonzero((upper[row] >= threshold) & is_not_self[row])
        dot_products = (candidates.vectors[rescore_indices] * queries.vectors[row]).sum(
            axis=1
        )
        scores = dot_products / (queries.norms[row] * candidates.norms[rescore_indices])
        ids = candidates.ids[rescore_indices]
        for i in np.lexsort((ids, -scores))[:k]:
            push = heapq.heappushpop if len(heap) == k else heapq.heappush
            push(heap, (float(scores[i]), -int(ids[i])))
