"""Validate models against held-out data, synthetic topics and reference solutions."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import permutations
from statistics import mode

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from larder.functions.dates import has_lag, lag_days
from larder.functions.hazard import with_hazard
from larder.models.lag_effects import expected_lags
from larder.models.text_classifier import TextClassifier
from larder.models.themes import cluster_unlabelled_reasons
from larder.models.triage import suggest_hazards
from larder.plans import models as queries
from larder.plans.snapshot import TODAY
from larder.schema import CLASSES
from larder.sources.tables import read_silver, read_table
from tests.support import collect_sorted, table

EXAMPLE_SCHEMA = "text string, kind string"


def test_hazard_model_beats_majority_baseline_on_held_out_reviews(spark, sample_dir):
    reviews = read_table(spark, sample_dir, "hazard_reviews")
    labels = dict(collect_sorted(reviews, "review_id", "reviewed_label"))
    held_out = {
        str(review_id): label
        for review_id, label in labels.items()
        if review_id % 5 == 0
    }
    majority_label = mode(label for review_id, label in labels.items() if review_id % 5)

    results = queries.hazard_model(spark, sample_dir).collect()
    predicted = {
        row.id: row.predicted_label for row in results if row.source == "review"
    }
    assert predicted.keys() == held_out.keys()
    accuracy = np.mean(
        [predicted[review_id] == label for review_id, label in held_out.items()]
    )
    assert accuracy >= max(
        0.9, np.mean([label == majority_label for label in held_out.values()]) + 0.25
    )
    assert all(0 <= row.confidence <= 1 for row in results)
    unlabelled_count = (
        read_silver(spark, sample_dir).filter("hazard_category = 'other'").count()
    )
    assert len(results) == len(held_out) + unlabelled_count


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir):
    reviews = read_table(spark, odd_dir, "hazard_reviews")
    silver = read_silver(spark, odd_dir)
    is_held_out = F.col("review_id") % 5 == 0
    relabelled = reviews.withColumn(
        "reviewed_label", F.when(is_held_out, "leak").otherwise(F.col("reviewed_label"))
    )
    assert collect_sorted(suggest_hazards(relabelled, silver)) == collect_sorted(
        suggest_hazards(reviews, silver)
    )


def test_classifier_uses_full_text_and_ignores_case(spark):
    # A load leaves an Observation in the session, which must not be serialized into model tasks.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    train_df = spark.createDataFrame(
        [("weiße Maus", "pest"), ("sand", "grit")] * 20, EXAMPLE_SCHEMA
    )
    classifier = TextClassifier.fit(train_df, ["text"], "kind", "other")
    cases = ["weiße Maus", "WEISSE MAUS", "lot " * 5_000 + "sand", "", None]
    test_df = spark.createDataFrame([(text,) for text in cases], ["text"])
    predictions = classifier.predict(test_df).collect()
    assert [row.predicted for row in predictions[:3]] == ["pest", "pest", "grit"]
    assert (
        predictions[0][1:] == predictions[1][1:]
        and predictions[3][1:] == predictions[4][1:]
    )


def test_classifier_handles_high_cardinality_labels(spark):
    labels = ["".join(letters) for letters in permutations("abcde")]
    train_df = spark.createDataFrame(
        [(f"found {label}", label) for label in labels] * 4, EXAMPLE_SCHEMA
    )
    predictions = TextClassifier.fit(train_df, ["text"], "kind", "other").predict(
        train_df.distinct()
    )
    assert collect_sorted(predictions, "kind", "predicted") == [
        (label, label) for label in labels
    ]


@pytest.mark.parametrize(("labels", "expected"), [([], "other"), (["pest"], "pest")])
def test_classifier_handles_fewer_than_two_labels(spark, labels, expected):
    train_df = spark.createDataFrame(
        [(None, label) for label in labels], EXAMPLE_SCHEMA
    )
    predictions = TextClassifier.fit(train_df, ["text"], "kind", "other").predict(
        spark.createDataFrame([("x",)], ["text"])
    )
    assert predictions.collect() == [("x", expected, {expected: 1.0})]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_severity_model_beats_majority_baseline_on_later_recalls(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    silver = read_table(spark, data_dir, "silver_recalls")
    is_training = F.col("classification").isin(*CLASSES) & (
        F.year("report_date") < 2025
    )
    class_counts = Counter(
        row.classification for row in silver.filter(is_training).collect()
    )

    predictions = queries.severity_model(spark, data_dir).collect()
    assert len(predictions) == silver.count() - class_counts.total()
    assert all(
        row.predicted_class in CLASSES and 0 <= row[3] <= 1 for row in predictions
    )
    labelled = [row for row in predictions if row.classification in CLASSES]
    baseline = np.mean(
        [row.classification == class_counts.most_common(1)[0][0] for row in labelled]
    )
    assert (
        np.mean([row.classification == row.predicted_class for row in labelled])
        >= baseline + 0.05
    )


def assert_least_squares_fit(silver):
    cell = F.struct(F.year("report_date"), "classification", "hazard_category")
    observed = silver.filter(has_lag(TODAY)).select(cell, lag_days(TODAY)).collect()
    levels = list({level for cell, _ in observed for level in enumerate(cell)})
    design = np.array(
        [[cell[i] == value for i, value in levels] for cell, _ in observed], float
    )
    lags = np.array([lag for _, lag in observed], float)
    fitted = design @ np.linalg.lstsq(design, lags, rcond=1e-10)[0]

    actual = {
        tuple(row[:3]): tuple(row[3:]) for row in expected_lags(silver, TODAY).collect()
    }
    assert actual.keys() == {tuple(cell) for cell, _ in observed}
    for key, metrics in actual.items():
        mask = np.array([tuple(cell) == key for cell, _ in observed])
        assert metrics == pytest.approx(
            (mask.sum(), lags[mask].mean(), fitted[mask][0]), abs=1e-7
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_lag_model_matches_least_squares_fit(spark, request, folder):
    assert_least_squares_fit(read_silver(spark, request.getfixturevalue(folder)))


@pytest.mark.parametrize("cells", [1, 3])
def test_lag_model_handles_collinear_effects(spark, cells):
    rows = [
        {
            "classification": CLASSES[i % cells],
            "report_date": date(2020 + i % cells, 6, 1),
            "recall_initiation_date": date(2020, 1, 1) + timedelta(i),
        }
        for i in range(49)
    ]
    assert_least_squares_fit(with_hazard(table(spark, "silver_recalls", rows)))


@pytest.mark.parametrize(("years", "classes"), [(150, 3), (3, 150)])
def test_lag_model_handles_many_invalid_years_or_classes(spark, years, classes):
    rng = random.Random(8)
    rows = [
        {
            "classification": rng.choice([None, "null", *map(str, range(classes))]),
            "report_date": date(2020 + rng.randrange(years), 6, 1),
            "recall_initiation_date": date(2020, 1, 1) + timedelta(rng.randrange(99)),
            "reason_for_recall": rng.choice(["glass", "listeria", None]),
        }
        for _ in range(400)
    ]
    assert_least_squares_fit(with_hazard(table(spark, "silver_recalls", rows)))


def test_clustering_recovers_synthetic_topics_despite_shared_wording(spark):
    rng = random.Random(7)
    defects = [
        "rodent droppings",
        "swollen cans",
        "pesticide residue",
        "Listeria",
        "Listeria",
    ]
    products = ["plum jam", "rye bread", "goat cheese", "lentil soup", "corn chips"]
    reasons = [
        f"Batch {i} of {rng.choice(products)} showed {defects[i % 5]}."
        for i in range(300)
    ]
    rows = [{"reason_for_recall": reason} for reason in [*reasons, None, ""]]
    topics = cluster_unlabelled_reasons(
        with_hazard(table(spark, "silver_recalls", rows))
    )
    assert collect_sorted(topics, "top_words", "recalls") == [
        (None, 2),
        ("cans, swollen", 60),
        ("droppings, rodent", 60),
        ("pesticide, residue", 60),
    ]
    assert collect_sorted(topics, "topic") == [(0,), (1,), (2,), (3,)]


def test_clustering_groups_by_defect_across_sentence_templates(spark):
    rng = random.Random(8)
    templates = [
        "Cases of {} carry {}.",
        "Packs of {} swelled from {}.",
        "The {} was held for {}.",
    ]
    defects = [
        "rodent droppings",
        "rodent activity",
        "surface mold",
        "mold growth",
        "a stale odor",
    ]
    products = ["plum jam", "rye bread", "goat cheese", "lentil soup", "corn chips"]
    reasons = [
        f"{template.format(rng.choice(products), defect)} Lot {lot}."
        for template in templates
        for defect in defects
        for lot in range(10)
    ]
    labelled = [
        f"Listeria grew in {rng.choice(products)}. Lot {lot}." for lot in range(200)
    ]
    rows = [{"reason_for_recall": reason} for reason in reasons + labelled]
    topics = cluster_unlabelled_reasons(
        with_hazard(table(spark, "silver_recalls", rows))
    )
    assert collect_sorted(topics, "top_words", "recalls", "cohesion") == [
        ("mold, growth, surface", 60, 1.0),
        ("odor, stale", 30, 1.0),
        ("rodent, activity, droppings", 60, 1.0),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_topics_cover_all_unlabelled_recalls(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    topics = queries.other_reason_topics(spark, data_dir).collect()
    unlabelled_count = (
        read_silver(spark, data_dir).filter("hazard_category = 'other'").count()
    )
    assert sum(topic.recalls for topic in topics) == unlabelled_count
    assert sum(topic.pct for topic in topics) == pytest.approx(100)


@pytest.mark.parametrize(
    "name",
    ["hazard_model", "severity_model", "disclosure_lag_model", "other_reason_topics"],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []
