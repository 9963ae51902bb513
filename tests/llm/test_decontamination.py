import random
import re

import pytest

from larder.llm import corpus, queries
from larder.llm.decontamination import (
    build_benchmark_windows,
    build_index,
    build_contamination_report,
    drop_contaminated,
)
from tests.llm.corpora import (
    make_dataframe,
    edge_case_documents,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted

BENCHMARK_TEXT = "one two three four five six seven eight nine ten"


def assert_matches_reference_sql(spark, data_dir):
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    assert_matches_sql(
        result_df.drop("n_near_items"), data_dir, queries.EXACT_CONTAMINATION_SQL
    )


def test_sample_and_edge_case_rows_match_reference_sql(spark, sample_dir, tmp_path):
    edge_case_items = [
        (900, None),
        (901, "?!"),
        (1000, "ONE"),
        (902, "École İSTANBUL"),
        (903, "école"),
        (904, "k"),
        (905, random_text("repeated", 12)),
        (905, random_text("repeated", 12)),
        (10_000, random_text("repeated", 25)),
        (None, random_text("tie", 11)),
        (906, random_text("long", 70_000)[-80:]),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            *read_rows(sample_dir, "documents", "doc_id", "text"),
            *edge_case_documents(),
        ],
        benchmark=[
            *read_rows(sample_dir, "benchmark", "item_id", "text"),
            *edge_case_items,
        ],
    )
    assert_matches_reference_sql(spark, data_dir)


@pytest.mark.usefixtures("tiny_limits")
def test_frequent_words_match_reference_sql_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    rng = random.Random(0)

    def generate_rows(count, max_words):
        lengths = rng.choices(range(3, max_words), k=count)
        return enumerate("-".join(rng.choices("aAb", k=length)) for length in lengths)

    data_dir = write_corpus(
        tmp_path, documents=generate_rows(40, 150), benchmark=generate_rows(12, 16)
    )
    assert_matches_reference_sql(spark, data_dir)


def test_persisted_index_finds_exact_and_proximity_matches(spark, tmp_path):
    prefix = random_text("lead", 60)
    texts = [
        f"{prefix} {BENCHMARK_TEXT.upper()}!",
        f"{prefix} {BENCHMARK_TEXT.replace('five', 'five and then')}",
        BENCHMARK_TEXT.replace("two three", "three two"),
        BENCHMARK_TEXT.replace("five", "five and then also"),
        BENCHMARK_TEXT.replace("five", "other"),
    ]
    build_index(
        make_dataframe(spark, "documents", enumerate(texts)), str(tmp_path / "index")
    )
    windows = build_benchmark_windows(
        make_dataframe(spark, "benchmark", [(7, BENCHMARK_TEXT)], "phrase", "terms")
    )
    report_df = build_contamination_report(
        spark.read.parquet(str(tmp_path / "index")), windows, slop=2
    )
    assert collect_sorted(report_df, "id", "n_hit", "items", "near_items") == [
        (0, 10, [7], []),
        (1, 0, [], [7]),
        (2, 0, [], [7]),
        (3, 0, [], []),
        (4, 0, [], []),
    ]


def test_drops_only_contaminated_rows(spark):
    texts = [
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (1, "clean"),
        (None, BENCHMARK_TEXT),
        (None, None),
        (2, "x"),
        (2, "x"),
    ]
    docs_df = make_dataframe(
        spark, "documents", texts, "id", "row_key", "words", "term"
    )
    filtered_df = drop_contaminated(
        docs_df,
        build_benchmark_windows(
            make_dataframe(spark, "benchmark", [(7, BENCHMARK_TEXT)])
        ),
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (2, "x"),
        (2, "x"),
    ]
