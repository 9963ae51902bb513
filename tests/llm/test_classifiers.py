import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import queries, training
from larder.llm.hashing import WHITESPACE_BYTE_CLASSES, hash_tokens
from larder.llm.quality import fit_quality_model, with_quality
from larder.llm.toxicity import drop_toxic, fit_toxicity
from larder.llm.training import sample_examples
from tests.llm.corpora import (
    make_dataframe,
    edge_case_documents,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support import collect_sorted


def make_examples(spark, texts, labels):
    docs_df = make_dataframe(spark, "documents", enumerate(texts))
    return sample_examples(
        docs_df, make_dataframe(spark, "labels", enumerate(labels)), "quality"
    )


def holdout_labels_and_predictions(result_df, data_dir, prediction_col, label_col):
    labels = dict(read_rows(data_dir, "labels", "doc_id", label_col))
    rows = collect_sorted(result_df.filter("held_out"), "doc_id", prediction_col)
    return np.array(
        [(labels[doc_id], predicted) for doc_id, predicted in rows if doc_id in labels]
    ).T


def test_token_hash_depends_only_on_full_token_content():
    words = [
        b"a",
        b"a\0",
        b"abcdefgh",
        b"abcdefghi",
        b"12345678abcdefgh",
        b"abcdefgh12345678",
    ]
    hashes, doc_indices = hash_tokens(
        [b" ".join(words), b"", b"\n\t".join(words)], WHITESPACE_BYTE_CLASSES
    )
    assert doc_indices.tolist() == [0] * 6 + [2] * 6
    assert len(set(hashes)) == 6 and (hashes[:6] == hashes[6:]).all()


def test_training_sample_is_capped_and_deduplicated_by_id(spark):
    texts = [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    docs_df = make_dataframe(spark, "documents", texts, "label")
    labels_df = make_dataframe(
        spark, "labels", [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1)], "text"
    )
    assert collect_sorted(sample_examples(docs_df, labels_df, "quality")) == [
        (1, 1, "a"),
        (2, 0, None),
    ]
    assert (
        sample_examples(
            docs_df, labels_df.filter("doc_id < 4"), "quality", max_examples=1
        ).count()
        == 1
    )


def test_detects_toxicity_in_holdout_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labels, predicted = holdout_labels_and_predictions(
        scores_df, data_dir, "predicted", "toxic"
    )
    assert predicted[labels == 1].mean() > 0.9 and predicted[labels == 0].mean() < 0.01


def test_toxicity_scores_ignore_holdout_labels_and_other_columns(
    spark, sample_dir, tmp_path
):
    labels = [
        (doc_id, None, toxic if zlib.crc32(str(doc_id).encode()) % 5 else 1 - toxic)
        for doc_id, toxic in read_rows(sample_dir, "labels", "doc_id", "toxic")
    ]
    docs = read_rows(sample_dir, "documents", "doc_id", "text")[::-1]
    modified_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    scores = collect_sorted(queries.toxicity_scores(spark, sample_dir))
    assert collect_sorted(queries.toxicity_scores(spark, modified_dir)) == scores
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0) for row in scores)


def test_skip_grams_capture_word_order_and_l1_keeps_model_sparse(spark, monkeypatch):
    monkeypatch.setattr(training, "EXAMPLES_PER_LEARNER", 150)

    # The insult is made up for this test. Both classes use the same words in a different order.
    def make_text(doc_id):
        first, second = ("you", "turnip") if doc_id % 2 else ("turnip", "you")
        return f"{random_text(doc_id, 30)} {first} {random_text(-doc_id, 1)} {second} {random_text(doc_id / 7, 30)}"

    model = fit_toxicity(make_examples(spark, map(make_text, range(400)), [0, 1] * 200))
    assert len(model.weights.features) < 50

    holdout_docs = [(doc_id, make_text(doc_id).upper()) for doc_id in range(400, 440)]
    docs_df = make_dataframe(
        spark, "documents", [*holdout_docs, *edge_case_documents()], "score"
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df.filter("doc_id < 9000"), "doc_id") == [
        (n,) for n in range(400, 440, 2)
    ]
    scores = dict(docs_df.select("doc_id", model.score("text")).collect())
    assert all(0 < score < 1 for score in scores.values())
    assert scores[9000] == scores[9001] == scores[9002] and scores[9009] == scores[9010]


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([0] * 20, False), ([1] * 20, True)]
)
def test_toxicity_model_handles_missing_classes(spark, labels, is_toxic):
    model = fit_toxicity(
        make_examples(spark, [None, *(random_text(n, 9) for n in range(19))], labels)
    )
    assert (
        spark.range(1).select(model.score(F.lit("any text"))).first()[0] >= 0.5
    ) == is_toxic


def test_selects_high_quality_holdout_documents(spark, sample_dir):
    grades_df = queries.quality_grades(spark, sample_dir)
    labels, selected = holdout_labels_and_predictions(
        grades_df, sample_dir, "selected", "quality"
    )
    assert selected[labels == 1].mean() > 0.97 and selected[labels == 0].mean() < 0.15


def test_quality_model_predicts_grades_on_five_point_scale(spark, monkeypatch):
    monkeypatch.setattr(training, "EXAMPLES_PER_LEARNER", 300)

    def make_text(doc_id):
        grade = doc_id % 5
        return (
            random_text(doc_id, 10, "abc")
            + " fine" * 5 * grade
            + " $$" * 5 * (4 - grade)
        )

    model = fit_quality_model(
        make_examples(spark, map(make_text, range(600)), [0, 1, 2, 3, 4] * 120),
        grades=5,
    )
    assert len(model.thresholds) == 4 and (np.diff(model.thresholds) > 0).all()

    holdout_docs = [(doc_id, make_text(doc_id)) for doc_id in range(600, 700)]
    docs_df = make_dataframe(
        spark, "documents", [*holdout_docs, *edge_case_documents()], "selected", "place"
    )
    graded_rows = with_quality(docs_df, model, min_grade=3).collect()
    assert len(graded_rows) == docs_df.count() and {
        row.place for row in graded_rows
    } == {"extra"}
    assert all(
        0 <= row.expected_grade <= 4 and 0 <= row.tail_probability <= 1
        for row in graded_rows
    )
    rows_by_id = {row.doc_id: row for row in graded_rows}
    assert (
        np.mean([abs(rows_by_id[n].expected_grade - n % 5) for n, _ in holdout_docs])
        < 0.25
    )
    assert all(rows_by_id[n].selected == (n % 5 >= 3) for n, _ in holdout_docs)
    assert [rows_by_id[blank_id].expected_grade for blank_id in (9000, 9001, 9002)] == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("labels, low, high", [([], 0.99, 1.01), ([7] * 30, 1.8, 2)])
def test_quality_model_handles_missing_grades(spark, labels, low, high):
    model = fit_quality_model(make_examples(spark, [None] * 30, labels), grades=3)
    graded_df = with_quality(
        make_dataframe(spark, "documents", [(1, "any text")]), model, min_grade=1
    )
    assert low < graded_df.first().expected_grade < high
