"""Shard assignment using hierarchical weighted rendezvous hashing.

Each row is routed from the root to a region, a rack and a shard. At each level, every child gets
the score ``-ln(u) / weight``, where ``u`` is a hash of the row's key and the child's name, and the
lowest score is selected (Weil et al., "CRUSH", SC 2006). Each child therefore receives rows in
proportion to its weight, and rows never move between two siblings whose weights are unchanged.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.values import nested_literal, mark_non_nullable
from larder.operators.numbering import with_offset
from larder.operators.skew import find_hot_keys, is_hot_key
from larder.runtime import materialize, shuffle_partitions

_TOPOLOGY_DEPTH = 3


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. A rack's or region's weight is the sum of its shard weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves rows to the other shards there, because the region's total weight increases.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def assign_shard(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key, based only on its string value and the layout.

    Equal keys map to the same shard, as do all null keys. A shard with weight 0 gets no rows.
    """
    key_hash = F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    tree = nested_literal(
        _build_topology_tree(layout),
        "array<array<struct<name string, weight double, next int>>>",
    )

    def score_child(child: Column) -> Column:
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64(key_hash, child["name"]), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            -F.log(uniform_hash) / child["weight"], child["next"].alias("next")
        )

    def select_child(node: Column, _level: Column) -> Column:
        return F.array_min(F.transform(tree[node], score_child))["next"]

    return mark_non_nullable(
        F.aggregate(
            F.sequence(F.lit(1), F.lit(_TOPOLOGY_DEPTH)), F.lit(0), select_child
        ),
        0,
    )


def with_placement(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a consecutive zero-based position within the shard.

    Slots are ordered by a hash of the whole row, so each shard is shuffled deterministically.
    Duplicate rows get separate slots, nulls are treated as ordinary values, and empty input gives
    empty output. Existing ``shard`` and ``slot`` columns are overwritten. Each shard's sort is
    distributed across tasks.
    """
    df = df.drop("shard", "slot")
    row = F.struct("*")
    materialized = materialize(
        df.select(
            row.alias("row"),
            assign_shard(key, layout).alias("shard"),
            F.xxhash64(row.cast("string")).alias("turn"),
        )
    )
    # Duplicate rows are interchangeable, so rehash hot keys by file position to avoid skew.
    is_hot = is_hot_key(find_hot_keys(materialized, ["turn"]), ["turn"])
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    salted = materialized.withColumn(
        "turn", F.when(is_hot, position_hash).otherwise(F.col("turn"))
    )

    bucket_bits = (4 * shuffle_partitions(df.sparkSession)).bit_length()
    bucket = F.shiftright("turn", 64 - bucket_bits)
    numbered = with_offset(salted, ["shard"], "turn", bucket, F.lit(1))
    return numbered.select("row.*", "shard", F.col("offset").alias("slot"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``with_placement`` output to a new directory as Parquet, partitioned by shard.

    Reading the files of ``shard=N`` in name order yields the rows in slot order.
    """
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _build_topology_tree(layout: Sequence[Shard]) -> list[list[dict]]:
    """Return each internal node's children, root first. ``next`` is a node index or shard number."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be unique.")
    weights = [shard.weight for shard in layout]
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )

    children_by_parent = defaultdict(lambda: defaultdict(list))
    for shard in layout:
        path = (shard.region, shard.rack, shard.number)
        for depth in range(_TOPOLOGY_DEPTH if shard.weight else 0):
            children_by_parent[path[:depth]][path[: depth + 1]].append(shard.weight)
    index_by_path = {path: index for index, path in enumerate(children_by_parent)}
    return [
        [
            {
                "name": json.dumps(path),
                "weight": math.fsum(shard_weights),
                "next": index_by_path.get(path, path[-1]),
            }
            for path, shard_weights in children.items()
        ]
        for children in children_by_parent.values()
    ]
