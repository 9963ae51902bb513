from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from larder.errors import InvalidDateError
from larder.functions import batch_keys, hazard
from larder.functions.dates import ReportWindow, parse_day, to_day, to_day_or_fail
from larder.functions.text import extract_ngrams, tokenize_words
from larder.functions.values import hash_columns
from larder.jobs.landing import resolve_daily_window
from tests.odd_tables import BAD_DATES, BOUNDARY_DATES

NOON = datetime(2026, 10, 8, 12, tzinfo=timezone.utc)
REASONS = {
    "Sesame went UNDECLARED": "allergen",
    "the lid does not declare egg": "allergen",
    "the lids do not declare egg": "allergen",
    "egg, not declared": "allergen",
    "the panel does not list rye": "allergen",
    "Salmonella": "pathogen",
    "grew Listeria": "pathogen",
    "C. botulinum spores": "pathogen",
    "E. COLI O26": "pathogen",
    "cyclospora on basil": "pathogen",
    "patulin in juice": "pathogen",
    "Giardia cysts": "pathogen",
    "norovirus in oysters": "pathogen",
    "a foreign object": "foreign_material",
    "dark foreign material": "foreign_material",
    "heavy metals": "foreign_material",
    "no plastic was found": "foreign_material",
    "Glass": "foreign_material",
    "Salmonella, glass and undeclared soy": "allergen",
    "Glass and Salmonella": "pathogen",
    "lot 1, " * 5_000 + "Listeria": "pathogen",
    "E.coli": "other",
    "ex coli": "other",
    "not declared": "other",
    "": "other",
    None: "other",
}


def evaluate(spark, column_fn, texts):
    """Apply ``column_fn`` to a column of ``texts`` and return an input-to-result mapping."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_hazard_rules_label_by_first_matching_category(spark):
    assert evaluate(spark, hazard.hazard_category, REASONS) == REASONS


def test_python_hazard_rules_match_spark_rules():
    assert {text: hazard.hazard_of(text) for text in REASONS} == REASONS


def test_hazard_flags_are_independent_and_false_for_null(spark):
    reasons_df = spark.createDataFrame(
        [("glass, undeclared",), (None,)], "reason_for_recall string"
    )
    flags = [tuple(row)[1:] for row in hazard.with_hazard_flags(reasons_df).collect()]
    assert flags == [(True, False, True), (False, False, False)]


def test_hazard_category_accepts_custom_rules(spark):
    rules = {"pests": ["rodent"], "allergen": ["undeclared"]}
    labels = evaluate(
        spark,
        lambda text: hazard.hazard_category(text, rules),
        ["undeclared Rodent", "glass"],
    )
    assert labels == {"undeclared Rodent": "pests", "glass": "other"}


def test_parses_only_valid_yyyymmdd_dates(spark):
    expected = {
        day.isoformat().replace("-", ""): day
        for day in [*BOUNDARY_DATES, date.min, date.max]
    }
    assert {text: parse_day(text) for text in expected} == expected
    expected |= dict.fromkeys(BAD_DATES)
    assert evaluate(spark, to_day, expected) == expected


def test_strict_date_parsing_raises_on_invalid_date_but_allows_null(spark):
    assert evaluate(spark, to_day_or_fail, [None, "20240229"]) == {
        None: None,
        "20240229": date(2024, 2, 29),
    }
    with pytest.raises(SparkRuntimeException, match="20260230"):
        evaluate(spark, to_day_or_fail, ["20260230"])


@pytest.mark.parametrize("argument", [None, ""])
def test_daily_window_defaults_to_fourteen_days_ending_yesterday(argument):
    assert resolve_daily_window(NOON, argument).bounds == ("20260924", "20261007")


def test_daily_window_uses_utc_date():
    local_evening = datetime(2026, 10, 7, 20, tzinfo=timezone(timedelta(hours=-7)))
    assert resolve_daily_window(local_evening) == resolve_daily_window(NOON)


def test_date_argument_selects_single_day():
    assert resolve_daily_window(NOON, "20260923") == ReportWindow(
        date(2026, 9, 23), date(2026, 9, 23)
    )


@pytest.mark.parametrize("argument", [text for text in BAD_DATES if text])
def test_rejects_malformed_date_argument(argument):
    with pytest.raises(InvalidDateError):
        resolve_daily_window(NOON, argument)


def test_batch_key_round_trip(spark):
    def build_and_parse_key(label):
        key = batch_keys.batch_key(F.lit(date(2026, 3, 4)), label)
        parsed_fields = batch_keys.extract_ingest_day(key), batch_keys.classify_label(
            batch_keys.extract_label(key)
        )
        return F.struct(key, *parsed_fields, batch_keys.extract_backfill_year(key))

    day = date(2026, 3, 4)
    assert evaluate(
        spark, build_and_parse_key, ["2024_full", "daily_x", "0930", "24_full"]
    ) == {
        "2024_full": (
            "bronze/food/2026/03/04/recalls_2024_full.json",
            day,
            "backfill",
            2024,
        ),
        "daily_x": ("bronze/food/2026/03/04/recalls_daily_x.json", day, "daily", None),
        "0930": ("bronze/food/2026/03/04/recalls_0930.json", day, "manual", None),
        "24_full": (
            "bronze/food/2026/03/04/recalls_24_full.json",
            day,
            "unknown",
            None,
        ),
    }


def test_extracts_distinct_word_ngrams(spark):
    texts_df = spark.createDataFrame(
        [("No, no 2 EGGS",), ("one",), (None,)], "text string"
    )
    actual = (
        texts_df.select(tokenize_words("text").alias("words"))
        .select(extract_ngrams("words", 3))
        .collect()
    )
    assert [sorted(row[0]) for row in actual] == [
        ["eggs", "no", "no eggs", "no no", "no no eggs"],
        ["one"],
        [],
    ]


def test_hash_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("null", None),
    ]
    df = spark.createDataFrame(pairs * 2, "x string, y string")
    assert df.select(hash_columns("x", "y")).distinct().count() == len(pairs)
