import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.llm import queries
from larder.llm.sharding import (
    Shard,
    build_uniform_layout,
    assign_shard,
    with_placement,
    write_shards,
)
from tests.llm.corpora import make_dataframe, edge_case_documents, write_corpus
from tests.support import sort_nulls_first, collect_sorted

NUM_KEYS = 40_000


def count_shard_moves(spark, before, after):
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(assign_shard("id", before), assign_shard("id", after))
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect()}


def assert_contiguous_slots(placements):
    sizes = Counter(shard for shard, _ in placements)
    assert sorted(placements) == [
        (s, slot) for s in sorted(sizes) for slot in range(sizes[s])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        replace(shard, weight=shard.number % 4) for shard in build_uniform_layout(11)
    ]
    total_weight = sum(shard.weight for shard in layout)
    counts = count_shard_moves(spark, layout, layout[::-1])
    for shard in layout:
        expected = NUM_KEYS * shard.weight / total_weight
        assert counts.get((shard.number, shard.number), 0) == pytest.approx(
            expected, rel=0.07
        )


def test_increasing_shard_weight_moves_rows_only_into_its_subtrees(spark):
    before = build_uniform_layout(16)
    after = [replace(before[0], weight=2.0), *before[1:]]
    moves = [
        (before[old], before[new])
        for old, new in count_shard_moves(spark, before, after)
        if old != new
    ]
    assert moves
    for old, new in moves:
        assert new.region == before[0].region
        assert old.region != new.region or new.rack == before[0].rack
        assert old.rack != new.rack or new.number == 0


def test_adding_region_moves_proportional_share_only_to_new_shard(spark):
    counts = count_shard_moves(
        spark, build_uniform_layout(16), build_uniform_layout(17)
    )
    assert all(new in (old, 16) for old, new in counts)
    moved_count = sum(count for (_, new), count in counts.items() if new == 16)
    assert moved_count == pytest.approx(NUM_KEYS / 17, rel=0.07)


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [Shard("a", "b", 0, 0.0)],
        [Shard("a", "b", 0, -1.0)],
        [Shard("a", "b", 0)] * 2,
    ],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        assign_shard("id", layout)


def test_assigns_slots_to_all_edge_case_rows(spark, tmp_path):
    docs = [*edge_case_documents(), *((i, "text") for i in range(300))]
    placements = queries.shard_placement(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert sort_nulls_first(row[:3] for row in placements) == sort_nulls_first(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert_contiguous_slots([(row.shard, row.slot) for row in placements])
    assert len({(row.doc_id, row.shard) for row in placements}) == len(dict(docs))
    assert all(row.grown_shard in (row.shard, 16) for row in placements)


def test_placement_is_independent_of_partitioning_and_conflicting_columns(spark):
    df = make_dataframe(
        spark, "documents", [(n, "text") for n in range(200)], "slot", "turn", "row"
    )
    single_partition_df, multi_partition_df = (
        with_placement(df.repartition(n), build_uniform_layout(3)) for n in (1, 5)
    )
    assert single_partition_df.columns == [*df.drop("slot").columns, "shard", "slot"]
    assert collect_sorted(single_partition_df) == collect_sorted(multi_partition_df)


def test_skewed_keys_get_contiguous_slots_and_are_written_in_order(spark, tmp_path):
    df = spark.range(30_000).select(F.least("id", F.lit(10_000)).alias("doc_id"))
    write_shards(with_placement(df, build_uniform_layout(4)), str(tmp_path / "shards"))
    total_rows = 0
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        total_rows += len(slots)
    assert total_rows == 30_000
