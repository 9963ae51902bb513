"""Compare clustering and greedy selection with brute-force Python implementations."""

import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest

from larder.analytics.linkage import cluster_firm_names, assign_incidents
from larder.functions.hazard import hazard_of
from larder.plans.firms import firm_name_groups, recall_incident_groups
from larder.plans.hazards import keyword_suggestions
from larder.plans.history import placeholder_key_recovery
from larder.sources.tables import read_table
from tests.brute_force import edit_distance, connected_groups
from tests.support import sort_nulls_first, collect_sorted, table


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def any_limits(request):
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_firm_name_clusters_match_brute_force(spark, any_limits):
    rng = random.Random(5)
    names = [
        "",
        ".",
        " ,",
        "Short Co",
        "short co.",
        "Shart Co",
        "Short Cox",
        "Short Coy",
        "é" * 9,
    ]
    for base_name in ("Acme Foods, Inc.", "Crème 😀 Brûlée", "abcdefgh", "aaaaaaaaa"):
        name = base_name
        for _ in range(25):
            pos = rng.randrange(len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "É", "😀", ". ", "xy"])
                + name[pos + 1 :]
            )
            names += [name] * rng.randrange(1, 4)
    counts = Counter(names)

    def is_linked(*pair):
        first, second = (re.sub("[ ,.]", "", name.lower()) for name in pair)
        return edit_distance(first, second) <= (min(len(first), len(second)) >= 8)

    expected = [
        (
            name,
            counts[name],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
            sum(counts[member] for member in group),
        )
        for name, group in connected_groups(counts, is_linked).items()
    ]
    silver = table(
        spark, "silver_recalls", [{"recalling_firm": name} for name in [*names, None]]
    )
    assert collect_sorted(cluster_firm_names(silver)) == sort_nulls_first(expected)


def test_incident_groups_match_brute_force(spark, any_limits):
    rng = random.Random(6)

    def random_date(num_weeks):
        return date(2026, 1, 1) + timedelta(
            7 * rng.randrange(num_weeks) + rng.randrange(2)
        )

    recalls = {
        f"F-{number}": (
            rng.choice([None, "", "Hot", "Hot", *"ABCDEFGH"]),
            rng.choice([None, date(2026, 1, 1), random_date(6), random_date(6)]),
            rng.choice([None, "", "mold", "mold", *"ABCDEFGH"]),
            rng.choice([None, random_date(40), random_date(40), random_date(40)]),
        )
        for number in range(300)
    }

    def is_linked(first, second):
        (firm, initiation_date, reason, report_date), other = (
            recalls[first],
            recalls[second],
        )
        if firm and initiation_date and (firm, initiation_date) == other[:2]:
            return True
        is_candidate_pair = reason and reason == other[2] and report_date and other[3]
        return bool(is_candidate_pair) and abs(report_date - other[3]).days <= 14

    expected = [
        (
            number,
            min(group),
            len(group),
            len({recalls[member][0] for member in group} - {None, ""}),
        )
        for number, group in connected_groups(recalls, is_linked).items()
    ]
    fields = (
        "recalling_firm",
        "recall_initiation_date",
        "reason_for_recall",
        "report_date",
    )
    rows = [
        {"recall_number": key, **dict(zip(fields, values))}
        for key, values in recalls.items()
    ]
    assert collect_sorted(
        assign_incidents(table(spark, "silver_recalls", rows))
    ) == sort_nulls_first(expected)


@pytest.mark.parametrize("query", [firm_name_groups, recall_incident_groups])
def test_linkage_queries_handle_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_keyword_suggestions_match_brute_force(spark, any_dir):
    silver = read_table(spark, any_dir, "silver_recalls")
    reasons = [row.reason_for_recall for row in silver.collect()]
    word_sets = [
        set(re.findall("[a-z]{4,}", (reason or "").lower())) for reason in reasons
    ]
    uncovered = [
        words for words, text in zip(word_sets, reasons) if hazard_of(text) == "other"
    ]
    total_counts = Counter(word for words in word_sets for word in words)
    unlabelled_counts = Counter(word for words in uncovered for word in words)
    candidates = {
        word
        for word, count in unlabelled_counts.items()
        if 10 * count >= 9 * total_counts[word]
    }

    expected = []
    while len(expected) < 10:
        gains = Counter(word for words in uncovered for word in words & candidates)
        if not gains:
            break
        best_word = min(gains, key=lambda word: (-gains[word], word))
        uncovered = [words for words in uncovered if best_word not in words]
        expected.append(
            (len(expected) + 1, best_word, gains[best_word], len(uncovered))
        )
    assert collect_sorted(keyword_suggestions(spark, any_dir)) == expected


def test_placeholder_recalls_are_deduplicated_with_stable_surrogate_keys(
    spark, any_dir
):
    records_by_key = {}
    for record in sorted(set(read_table(spark, any_dir, "bronze_records").collect())):
        if record.recall_number == "N/A":
            natural_key = (
                record.recalling_firm,
                record.product_description,
                record.recall_initiation_date,
            )
            records_by_key.setdefault(natural_key, []).append(record)
    expected = [
        (
            *natural_key,
            latest.status,
            latest.classification,
            latest.report_date,
            len(earlier) + 1,
        )
        for natural_key, (*earlier, latest) in records_by_key.items()
    ]

    recovered_df = placeholder_key_recovery(spark, any_dir)
    assert collect_sorted(recovered_df.drop("surrogate_key")) == sort_nulls_first(
        expected
    )
    assert len(
        {key for (key,) in collect_sorted(recovered_df, "surrogate_key")} - {None}
    ) == len(expected)
    assert collect_sorted(recovered_df) == collect_sorted(
        placeholder_key_recovery(spark, any_dir)
    )
