"""All addresses, numbers and credentials in this module are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import bpe, queries
from larder.llm.boosting import (
    BoostingConfig,
    fit_calibration,
    fit_trees,
    predict_margin,
)
from larder.llm.corpus import read_corpus_table
from larder.llm.pii import find_spans, fit_pii_model, redact, with_redactions
from tests.llm.corpora import (
    make_dataframe,
    edge_case_documents,
    random_text,
    sha256,
    read_rows,
    write_corpus,
)
from tests.support import sort_nulls_first, get_physical_plan, collect_sorted


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text if re.search("[0-9@]", text) else "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_pii_model(read_corpus_table(spark, sample_dir, "documents"))


def test_strict_spans_match_reference_and_are_always_retained(
    spark, sample_dir, tmp_path
):
    rng = random.Random(0)
    fragments = [
        *"@@...-- +(_😀é\n",
        "a",
        "b.c",
        "1",
        "25",
        "0256",
        "1.2.3",
        "+1 555",
        "4" + "1" * 15,
    ]
    texts = [
        "a@b.c_d@e.f a@b@c.d 1.2.3.4.5.6.7.8 999.1.1.1.1 0001.2.3.4 +4111111111111111@1.2.3.4",
        *("".join(rng.choices(fragments, k=150)) for _ in range(200)),
    ]
    docs = [
        *read_rows(sample_dir, "documents", "doc_id", "text"),
        *enumerate(texts, 5000),
        *edge_case_documents(),
    ]
    result_df = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents=docs)
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))

    actual, expected = collect_sorted(result_df), []
    for doc_id, text in docs:
        spans = reference_pii_spans(text or "")
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        )
        expected.append((doc_id, *counts, sha256(",".join(spans)), spans))
    for row, (*summary, spans) in zip(actual, sort_nulls_first(expected), strict=True):
        assert list(row[:-1]) == summary
        assert [span for span in row[-1].split(",") if span in spans] == spans


def test_redacts_pii_missed_by_strict_patterns_and_preserves_clean_text(spark, model):
    cases = {
        "😀 mail ann@example.com or 10.0.0.1.": "😀 mail [EMAIL] or [IP].",
        'token = "0123456789abcdef0123456789abcdef01234567" ok': 'token = "[SECRET]" ok',
        f"use AKIA{'X0' * 8} here": "use [SECRET] here",
        "pay 4111111111111111 5500005555555559 now": "pay [CARD] [CARD] now",
        "+1 (826) 555-4081 190.137.223.204": "[PHONE] [IP]",
        "to root@10.0.0.1 then": "to [EMAIL] then",
    }
    clean_texts = [
        None,
        "",
        "version 2.0, 1999-12-31 12:30:45",
        "4111111111111112 and 300.1.2.3",
    ]
    cases |= {text: text for text in clean_texts}
    docs_df = make_dataframe(spark, "documents", enumerate(cases), "span", "features")
    assert (
        dict(docs_df.select("text", redact(docs_df["text"], model)).collect()) == cases
    )


def test_redacted_texts_can_be_encoded_in_the_same_plan(spark, model):
    redacted_df = with_redactions(
        make_dataframe(spark, "documents", [(1, "to a@b.cd"), (2, None)], "col"), model
    )
    decoded = bpe.round_trip("text", queries.load_default_vocabulary())[
        "decoded"
    ].alias("decoded")
    assert collect_sorted(redacted_df.select("text", decoded)) == [
        (None, b""),
        ("to [EMAIL]", b"to [EMAIL]"),
    ]


def test_scans_long_adversarial_texts_without_truncation(spark, model):
    fillers = ["1" * 200_000, "1 " * 100_000, "a" * 200_000 + "@", "+1" + " " * 200_000]
    texts = [f"{filler} é a@b.cd" for filler in fillers]
    texts += ["é a@b.cd " * 5000, "a@b" + ".c" * 99_999]
    docs_df = make_dataframe(spark, "documents", enumerate(texts))
    span_counts_df = docs_df.select(
        "doc_id", F.size(find_spans(docs_df["text"], model)).alias("spans")
    )
    assert collect_sorted(span_counts_df) == list(enumerate([1, 1, 1, 1, 5000, 1]))
    redacted_df = docs_df.filter("doc_id = 4").select(redact(docs_df["text"], model))
    assert redacted_df.first()[0] == "é [EMAIL] " * 5000


def test_learns_context_from_annotations_and_respects_min_precision(spark):
    rng, docs, true_spans = random.Random(1), [], []
    for doc_id in range(900):
        prefix = f"{random_text(doc_id, 5)} {['call', 'order', 'ssn'][doc_id % 3]} "
        middle = rng.randrange(10, 99) if doc_id % 3 == 2 else rng.randrange(200, 999)
        number = f"{rng.randrange(200, 999)}-{middle}-{rng.randrange(1000, 9999)}"
        docs.append((doc_id, f"{prefix}{number} today"))
        span = len(prefix), len(prefix + number)
        if doc_id % 3 == 0:
            true_spans.append((doc_id, "phone", *span))
        elif doc_id % 3 == 2 and rng.random() < 0.7:
            true_spans.append((doc_id, "national_id", *span))
    annotations_df = spark.createDataFrame(
        true_spans, "doc_id bigint, kind string, start int, end int"
    )
    train_df = make_dataframe(spark, "documents", docs[:750], "id", "label", "kind")
    holdout_df = make_dataframe(spark, "documents", docs[750:])

    def predict_spans(min_precision):
        spans = find_spans(
            holdout_df["text"], fit_pii_model(train_df, annotations_df, min_precision)
        )
        return collect_sorted(
            holdout_df.select("doc_id", F.inline(spans)),
            "doc_id",
            "kind",
            "start",
            "end",
        )

    assert predict_spans(0.95) == [
        span for span in true_spans if span[0] >= 750 and span[1] == "phone"
    ]
    assert set(predict_spans(0.5)) > {span for span in true_spans if span[0] >= 750}


def test_trees_learn_feature_interaction_and_score_in_spark(spark):
    grid = np.array([(a, b) for a in range(6) for b in range(6)])
    positive_rates = np.where((grid[:, 0] > 1) ^ (grid[:, 1] > 3), 0.9, 0.2)
    trees = fit_trees(
        grid,
        positive_rates * 100,
        np.full(len(grid), 100),
        BoostingConfig(trees=30, depth=2),
    )
    df = spark.createDataFrame([(row,) for row in grid.tolist()], "features array<int>")
    margins = np.array(
        df.select(predict_margin(trees, df["features"])).collect()
    ).ravel()
    assert 1 / (1 + np.exp(-margins)) == pytest.approx(positive_rates, abs=0.01)


def test_calibration_corrects_overconfidence():
    margins = np.linspace(-12, 12, 25)
    positive_rates = 1 / (1 + np.exp(-(margins / 4 - 1)))
    coefficients = fit_calibration(margins, positive_rates * 1000, np.full(25, 1000))
    assert coefficients == pytest.approx((0.25, -1), abs=0.01)
