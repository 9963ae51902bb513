import pytest
from pyspark.sql import functions as F

from larder.llm import language, queries
from larder.llm.corpus import read_corpus_table
from larder.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import (
    make_dataframe,
    edge_case_documents,
    random_text,
    read_rows,
)
from tests.support import collect_sorted

# Two synthetic languages with disjoint alphabets.
LETTERS = {"aa": "abcdef", "zz": "uvwxyz"}


def make_html_page(text_lang, declared_lang=None, seed=0):
    lang_attr = f' lang="{declared_lang}"' if declared_lang else ""
    text = random_text(seed, 40, LETTERS[text_lang]) if text_lang else "12:30"
    return f"<html{lang_attr}><script>abc('</p>')</script><!-- fed --><p class='cab'>{text}&nbsp;</p>"


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, random_text(n, 200, LETTERS[lang]), lang)
        for n, lang in enumerate([*LETTERS] * 10)
    ]
    return fit_language_model(
        make_dataframe(
            spark, "documents", [*docs, *edge_case_documents(), (1, None, "aa")]
        )
    )


def test_sample_page_languages_match_url_path(spark, sample_dir):
    expected = {
        n: url.split("/")[3]
        for n, url in read_rows(sample_dir, "pages", "page_id", "url")
    }
    actual = collect_sorted(
        queries.page_languages(spark, sample_dir), "page_id", "language"
    )
    assert len(actual) == len(expected)
    assert sum(expected[page_id] == lang for page_id, lang in actual) >= 0.99 * len(
        expected
    )


def test_identifies_held_out_documents_from_text_only(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    holdout_df = docs_df.filter("doc_id % 2 = 0").withColumn(
        "url", F.lit(None).cast("string")
    )
    trained_model = fit_language_model(docs_df.filter("doc_id % 2 = 1"))
    result_df = identify_languages(
        holdout_df, trained_model, id_column="lang", html_column="text"
    )
    assert (
        result_df.agg(F.avg((F.col("lang") == F.col("language")).cast("int"))).first()[
            0
        ]
        > 0.97
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    crawl = [
        *(
            (f"http://s{n}.site{n}.com/", make_html_page("aa", "aa", n))
            for n in range(150)
        ),
        *(
            (f"http://site{n}.co.zz/", make_html_page("zz", "ZZ-x", n))
            for n in range(20)
        ),
        *((f"http://s{n}.zed.com/", make_html_page("zz", seed=n)) for n in range(30)),
        *(("http://island.zed.com/", make_html_page("aa", seed=n)) for n in range(12)),
    ]
    cases = {
        ("http://new.other.com/", make_html_page(None)): "aa",
        ("http://new.other.com/", make_html_page(None, "zz")): "zz",
        ("https://user@New.CO.zz.:8080/a.com", make_html_page(None)): "zz",
        ("new.zed.com/path", make_html_page(None)): "zz",
        ("http://island.zed.com/", make_html_page(None)): "aa",
        ("http://island.zed.com/", make_html_page("zz", "aa")): "zz",
        (None, make_html_page("zz") * 2000): "zz",
        ("." * 100_000, "<" * 100_000 + "<script"): "aa",
        ("", ""): "aa",
        (None, None): "aa",
    }
    rows = [
        *((None, *row) for row in crawl),
        *((n, *row) for n, row in enumerate(cases)),
    ]
    pages_df = make_dataframe(
        spark, "pages", [*rows, rows[-1]], "host", "language", "id", "votes"
    )
    predictions = identify_languages(pages_df, model).collect()
    assert len(predictions) == len(rows) + 1 and all(
        0.5 <= row.probability <= 1 for row in predictions
    )
    by_id = {row.page_id: row for row in predictions}
    assert [by_id[n].language for n in range(len(cases))] == list(cases.values())
    assert by_id[2][3:] == (None, None, "new.co.zz", "co.zz")


def test_tie_picks_first_language_and_empty_model_returns_null(spark, model):
    pages_df = make_dataframe(spark, "pages", [(1, "http://a.com/", "")])
    assert collect_sorted(
        identify_languages(pages_df, model), "language", "probability"
    ) == [("aa", 0.5)]
    unknown_df = identify_languages(
        pages_df, fit_language_model(make_dataframe(spark, "documents", []))
    )
    assert collect_sorted(unknown_df, "language", "probability") == [(None, None)]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            make_dataframe(spark, "documents", [(1, "a", "aa"), (2, "z", "zz")])
        )
