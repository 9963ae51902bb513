"""Connected components by randomised contraction.

Each iteration hash-partitions the edges into tasks of bounded size. A task finds the components of
its partition and emits, for every node, the member with the lowest random priority as a candidate
representative. Each node is then contracted into its lowest-priority candidate, and the resulting
self-loops are dropped. An iteration removes at least a quarter of the nodes on average, so even a
long chain needs only a logarithmic number of iterations
(Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.skew import salted_join
from larder.runtime import materialize

# The number of edges that one task holds in memory.
EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected edge list ``(a, b)`` to its ``component``.

    The component ID is the ID of an arbitrary member. Self-loops and edges with a null endpoint
    are ignored, so a node that has no other edge is absent from the result.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    while (num_partitions := math.ceil(edges.count() / EDGES_PER_TASK)) > 1:
        mapping = materialize(
            _local_components(edges, num_partitions, seed=len(mappings))
            .groupBy("node")
            .agg(F.min_by("component", "priority").alias("component"))
        )
        mappings.append(mapping)
        # After deduplication, each edge of a high-degree node has a distinct opposite endpoint,
        # so that endpoint can be used to salt the join.
        half_relabeled = materialize(
            _relabel_nodes(edges, "a", mapping, spread_by="b").distinct()
        )
        edges = _deduplicate_edges(
            _relabel_nodes(half_relabeled, "b", mapping, spread_by="a")
        )

    components = materialize(
        _local_components(edges, 1, seed=len(mappings)).drop("priority")
    )
    for mapping in reversed(mappings):
        components = materialize(
            _relabel_nodes(mapping, "component", components, spread_by="node")
        )
    return components


def with_component(df: DataFrame, edges: DataFrame, spread_by: str) -> DataFrame:
    """Replace the ``node`` column of ``df`` with ``component``; isolated nodes keep their ID."""
    nodes = df.withColumnRenamed("node", "component")
    return _relabel_nodes(nodes, "component", connected_components(edges), spread_by)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        valid_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _relabel_nodes(
    df: DataFrame, column: str, names: DataFrame, spread_by: str
) -> DataFrame:
    lookup = names.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    joined = salted_join(df, lookup, [column], spread_by, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)


def _local_components(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    priorities = {
        f"{column}_priority": F.xxhash64(F.lit(seed), column) for column in ("a", "b")
    }
    partitioned = (
        edges.repartition(num_partitions, F.xxhash64("a", "b"))
        if num_partitions > 1
        else edges.coalesce(1)
    )
    return partitioned.withColumns(priorities).mapInArrow(
        _label_partition_components,
        f"node {node_type}, component {node_type}, priority bigint",
    )


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_batches = list(batches)
    if not partition_batches:
        return
    edges = pa.Table.from_batches(partition_batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[node_indices] = np.concatenate([edges["a_priority"], edges["b_priority"]])

    priority_order = np.argsort(priority)
    a, b = np.argsort(priority_order)[node_indices].reshape(2, -1)
    representatives = priority_order[min_reachable_nodes(a, b, len(nodes))]
    columns = [
        nodes.take(priority_order),
        nodes.take(representatives),
        priority[representatives],
    ]
    yield pa.record_batch(columns, names=["node", "component", "priority"])


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes ``0 .. node_count - 1``."""
    parent = np.arange(node_count)
    while (is_cross_component := a != b).any():
        a = a[is_cross_component]
        b = b[is_cross_component]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent
