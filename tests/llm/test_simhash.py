import random
import re

import numpy as np
import pytest
import xxhash

from larder.llm import queries, simhash
from larder.llm.simhash import drop_near_duplicates, build_spanning_edges
from tests.llm.corpora import (
    make_dataframe,
    edge_case_documents,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support import sort_nulls_first, collect_sorted


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_groups_match_brute_force_on_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    page = random_text("page", 400)
    near_duplicates = [(2000 + i, f"{page} {random_text(i, 3)}") for i in range(40)]
    docs = [
        *read_rows(sample_dir, "documents", "doc_id", "text"),
        *near_duplicates,
        *edge_case_documents(),
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = partition(
        distinct_fingerprints, pairs_within_distance(distinct_fingerprints, 4)
    )
    assert max(map(len, components.values())) > 5

    def get_min_doc_id(fingerprint):
        ids = (
            doc_id
            for doc_id, value in fingerprints
            if value in components[fingerprint] and doc_id is not None
        )
        return min(ids, default=None)

    result_df = queries.simhash_groups(spark, write_corpus(tmp_path, documents=docs))
    assert collect_sorted(result_df) == sort_nulls_first(
        (i, f"{v:016x}", get_min_doc_id(v)) for i, v in fingerprints
    )


@pytest.mark.parametrize(
    "distance, is_huge",
    [*((bits, False) for bits in (0, 1, 3, 4, 6, 7)), (2, True), (4, True)],
)
def test_splitting_buckets_preserves_connected_components(
    spark, monkeypatch, distance, is_huge
):
    monkeypatch.setattr(simhash, "MOST_FOR_TWO_BYTES", 0 if is_huge else 10**9)
    monkeypatch.setattr(simhash, "PART_ROWS", 25)
    monkeypatch.setattr(simhash, "LINKS_IN_MEMORY", 10)
    rng, fingerprints = random.Random(distance), set()
    for _ in range(300):
        value = rng.getrandbits(64)
        byte_indices = rng.sample(range(8), rng.choice([distance, distance + 1]))
        fingerprints |= {
            value,
            value ^ sum(1 << 8 * i + rng.randrange(8) for i in byte_indices),
        }
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(20, 64), 4)) for _ in range(200)
    }
    fingerprints = {value - 2**63 for value in fingerprints}

    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted(build_spanning_edges(df, distance))
    assert partition(fingerprints, edges) == partition(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [(i, random_text("copy", 50).title()) for i in range(100, 0, -1)]
    docs_df = make_dataframe(
        spark,
        "documents",
        duplicates + edge_case_documents(),
        "row_key",
        "first",
        "row",
        "count",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [None, 1, 9003, 9004, 9005, 9006, 9007, 9008, 9008, 9009, 9000]
    assert collect_sorted(deduplicated_df, "doc_id", "row_key") == sort_nulls_first(
        (doc_id, "extra") for doc_id in expected_ids
    )


def test_rejects_hamming_distance_above_index_limit(spark):
    with pytest.raises(ValueError):
        build_spanning_edges(spark.range(1).toDF("fingerprint"), 8)
