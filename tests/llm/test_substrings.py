import random

import numpy as np
import pytest

from larder.llm import queries, substrings
from larder.llm.substrings import remove_repeated_passages, rolling_hashes
from tests.llm.corpora import (
    make_dataframe,
    edge_case_documents,
    read_rows,
    write_corpus,
)
from tests.support import assert_matches_sql


def test_sample_and_edge_case_documents_match_reference_sql(
    spark, sample_dir, tmp_path
):
    docs = [
        *read_rows(sample_dir, "documents", "doc_id", "text"),
        *edge_case_documents(),
    ]
    docs += [(-5, "same " * 70), (2**63 - 1, "same " * 25)]
    data_dir = write_corpus(tmp_path, documents=docs)
    result_df = queries.repeated_passages(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries.REPEATED_PASSAGES_SQL)


@pytest.mark.parametrize("window, fan_out", [(1, 100), (7, 100), (6, 3)])
def test_intervals_match_brute_force_across_many_blocks(
    spark, monkeypatch, window, fan_out
):
    monkeypatch.setattr(substrings, "FAN_OUT", fan_out)
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 300)
    rng = random.Random(window)
    docs = {
        n: rng.choices(["a", "A", "é"], k=rng.randrange(40)) for n in range(-40, 80)
    }
    df = make_dataframe(
        spark, "documents", [(n, " ".join(words)) for n, words in docs.items()]
    )
    rows_by_id = {
        row.doc_id: row for row in remove_repeated_passages(df, window).collect()
    }

    seen = set()
    for doc_id, words in docs.items():
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        row = rows_by_id[doc_id]
        assert [i for start, end in row.removed for i in range(start, end)] == sorted(
            removed
        )
        assert all(
            left.end < right.start for left, right in zip(row.removed, row.removed[1:])
        )
        assert row.text.split() == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))


def test_preserves_whitespace_nulls_and_other_columns(spark):
    texts = [(1, " a b c\n"), (2, "x\n\ny  a\tb c z\n w"), (3, None), (4, "a b c")]
    df = make_dataframe(spark, "documents", texts, "id", "variant", "row", "removed")
    result_df = remove_repeated_passages(df, 3)
    assert result_df.columns == [*df.columns, "n_words", "n_removed"]
    actual = {row.doc_id: (row.text, row.id, row.row) for row in result_df.collect()}
    expected = {1: " a b c\n", 2: "x\n\ny  z\n w", 3: None, 4: ""}
    assert actual == {
        doc_id: (text, "extra", "extra") for doc_id, text in expected.items()
    }


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    words = [2**64 - 1, 5, 2**63, 7, 5, 2**63]
    base = 1_000_003
    expected = [
        sum(word * pow(base, -j, 2**64) for j, word in enumerate(words[i : i + 2]))
        % 2**64
        for i in range(5)
    ]
    assert rolling_hashes(np.array(words, np.uint64), 2, base).tolist() == expected
    assert rolling_hashes(np.array(words, np.uint64), 9, base).tolist() == []
