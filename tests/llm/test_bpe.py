import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from larder.llm import bpe, queries
from tests.llm.corpora import edge_case_documents, sha256, read_rows, write_corpus
from tests.support import sort_nulls_first, collect_sorted

SINGLE_BYTES = {bytes([value]): value for value in range(256)}


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in vocabulary.tokens.items()}
    return tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def random_strings(seed, alphabet, count=300, longest=60):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(longest))) for _ in range(count)
    ]


def assert_matches_tiktoken(spark, texts, vocabulary):
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    reference_encode = make_tiktoken_encoder(vocabulary)
    for text, ids in df.select("text", bpe.encode("text", vocabulary)).collect():
        assert ids == reference_encode(text), repr(text)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


def test_sample_and_edge_case_documents_round_trip(
    spark, sample_dir, tmp_path, vocabulary
):
    docs = [
        *read_rows(sample_dir, "documents", "doc_id", "text"),
        *edge_case_documents(),
    ]
    reference_encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in docs:
        ids = reference_encode(text or "")
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text or ""))
        )
    result_df = queries.token_round_trip(spark, write_corpus(tmp_path, documents=docs))
    assert collect_sorted(result_df) == sort_nulls_first(expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_on_edge_cases(spark, name, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 50)
    code_point_text = "".join(f"{chr(code)} a{chr(code)}1" for code in range(0x800))
    texts = [
        "<|endoftext|> I'll it's  IT'S \n\n\n x 　 y﻿   ",
        code_point_text,
        *(char * length for char in "=-. a0é😀" for length in (2, 3, 17, 65, 130)),
        *random_strings(1, "aeht s'\n.=-0é日😀\x1c\x85"),
    ]
    vocab = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert_matches_tiktoken(spark, texts, vocab)


def test_overlapping_merges_resolve_leftmost_first(spark):
    merges = [b"aa", b"ba", b"ab", b"aaaa", b"aab", b"bb", b"baa", b"aaa", b"baba"]
    vocab = bpe.build_vocabulary(
        SINGLE_BYTES | {token: rank for rank, token in enumerate(merges, 256)}
    )
    assert_matches_tiktoken(spark, random_strings(2, "aab", count=500), vocab)


def test_build_vocabulary_rejects_invalid_ranks():
    with pytest.raises(ValueError, match="single byte"):
        bpe.build_vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="Token 256"):
        bpe.build_vocabulary(SINGLE_BYTES | {b"abc": 256})


def test_incremental_update_matches_full_encoding(spark, vocabulary):
    rng = random.Random(3)
    edits = [(None, "new"), ("old", None), ("", ""), ("same", "same")]
    for old, inserted in zip(
        random_strings(4, "aeht  s'\né1"), random_strings(5, "aeht s'é", longest=5)
    ):
        start, stop = sorted(rng.choices(range(len(old) + 1), k=2))
        edits += [(old, old + inserted), (old, old[:start] + inserted + old[stop:])]
    edits_df = spark.createDataFrame(edits, "old string, new string").coalesce(1)
    updated_table = bpe.update_last_token_table(
        "old", bpe.build_last_token_table("old", vocabulary), "new", vocabulary
    )
    tables_df = edits_df.select(
        "new",
        updated_table.alias("table"),
        bpe.build_last_token_table("new", vocabulary),
    )
    results = tables_df.withColumn(
        "ids", bpe.ids_from_last_tokens("table", vocabulary)
    ).collect()
    reference_encode = make_tiktoken_encoder(vocabulary)
    for new, table, rebuilt_table, ids in results:
        assert table == rebuilt_table and len(table) == len((new or "").encode())
        assert ids == reference_encode(new or "")


def test_incremental_update_reuses_unaffected_entries(spark, vocabulary):
    # Fill the old table with a deliberately wrong value to tell reused entries from recomputed ones.
    old = F.lit("one two three")
    new = F.lit("one, three")
    tables = [F.array_repeat(F.lit(7), 13), F.array_repeat(F.lit(7), 2)]
    updated_tables = [
        bpe.update_last_token_table(old, table, new, vocabulary) for table in tables
    ]
    reused, recomputed = spark.range(1, numPartitions=1).select(updated_tables).first()
    assert [entry == 7 for entry in reused] == [True] * 3 + [False] + [True] * 6
    assert 7 not in recomputed


def test_decode_returns_null_for_invalid_ids(spark, vocabulary):
    id_lists = [None, [], [64, None], [-1], [10**6], [64, 65], [127]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    decoded = [row[0] for row in df.select(bpe.decode("ids", vocabulary)).collect()]
    assert decoded == [None, b"", None, None, None, b"ab", b"\xc3"]
