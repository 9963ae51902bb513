import re

import pytest

import corpus_pipeline
from larder.llm import queries
from larder.runtime import materialize
from tests.llm.corpora import (
    make_dataframe,
    edge_case_documents,
    read_rows,
    write_corpus,
)
from tests.support import sort_nulls_first, collect_sorted

CONFLICTING_COLUMNS = (
    "score",
    "row",
    "row_key",
    "id",
    "first",
    "count",
    "term",
    "span",
    "token_ids",
)


def test_each_stage_affects_only_its_target_rows(spark, sample_dir):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    labels = read_rows(sample_dir, "labels", "doc_id", "toxic")
    toxic_text = max(
        (texts[doc_id] for doc_id, is_toxic in labels if is_toxic), key=len
    )
    benchmark_text = read_rows(sample_dir, "benchmark", "text")[0][0]
    # The email address is synthetic test data.
    pii_doc = (3, "write to ann@example.com", "en", "web", 24)
    injected_docs = [(1, toxic_text), (2, f"before {benchmark_text} after"), pii_doc]
    docs_df = make_dataframe(
        spark,
        "documents",
        [*injected_docs, *edge_case_documents()],
        *CONFLICTING_COLUMNS,
    )

    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, sample_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_by_stage.append(
            collect_sorted(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        )
        docs_df = output_df
    duplicates = sort_nulls_first(
        (doc_id,) for doc_id in (None, None, 9001, 9002, 9007, 9010)
    )
    assert dropped_by_stage == [[(1,)], duplicates, [(2,)], []]
    assert collect_sorted(
        docs_df.filter("doc_id IN (3, 9000, 9003)"), "text", "n_chars", "row"
    ) == [
        (None, None, "extra"),
        ("one", None, "extra"),
        ("write to [EMAIL]", 16, "extra"),
    ]
    encoded_df = corpus_pipeline.encode(spark, docs_df, sample_dir)
    rows = collect_sorted(encoded_df)
    assert len(rows) == docs_df.count() and all(round_trips for *_, round_trips in rows)
    assert (9000, [], 0, True) in rows and (9003, [505], 1, True) in rows


def test_end_to_end_run_retains_most_documents_and_redacts_emails(spark, sample_dir):
    tokens = queries.load_default_vocabulary().tokens
    result = corpus_pipeline.run(spark, sample_dir).collect()
    decoded_texts = [
        b"".join(map(tokens.get, row.token_ids)).decode() for row in result
    ]
    assert (
        0.7
        < len(decoded_texts) / len(read_rows(sample_dir, "documents", "doc_id"))
        < 0.9
    )
    assert len(set(decoded_texts)) == len(decoded_texts)
    assert any("[EMAIL]" in text for text in decoded_texts)
    assert not any(re.search(r"\w@\w+\.\w", text) for text in decoded_texts)


@pytest.mark.parametrize(
    "query",
    [
        queries.shard_placement,
        queries.nearest_embeddings,
        queries.token_round_trip,
        queries.quality_grades,
        queries.personal_data_spans,
        queries.simhash_groups,
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.page_languages,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
