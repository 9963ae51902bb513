"""Hazard rule audits: keyword hit counts and agreement with other rule sets and manual labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.hazard import (
    HAZARD_KEYWORDS,
    OTHER,
    KeywordRules,
    hazard_category,
)
from larder.functions.values import nested_literal
from larder.operators.labelling import with_rule_matches
from larder.runtime import materialize
from larder.schema import REASON


def count_keyword_hits(
    silver: DataFrame, rules: KeywordRules = HAZARD_KEYWORDS
) -> DataFrame:
    """Count each keyword's total hits, exclusive hits and hits where an earlier rule takes precedence.

    Recalls are pre-aggregated by keyword combination, which leaves only a few rows.
    """
    entries = [
        (keyword, category)
        for category, keywords in rules.items()
        for keyword in keywords
    ]
    match_flags = F.array(
        *(F.lower(REASON).contains(keyword) for keyword, _ in entries)
    )
    combination_counts = silver.groupBy(match_flags.alias("found")).count()

    categories = nested_literal([category for _, category in entries], "array<string>")
    label = F.element_at(categories, F.array_position("found", True).cast("int"))
    is_only_match = F.size(F.array_remove("found", False)) == 1
    hit_counts = (
        combination_counts.select(
            "*", F.posexplode_outer("found").alias("entry", "is_hit")
        )
        .filter("is_hit")
        .groupBy("entry")
        .agg(
            F.sum("count").alias("hits"),
            F.sum(F.when(is_only_match, F.col("count"))).alias("sole_hits"),
            F.sum(F.when(label != F.get(categories, "entry"), F.col("count"))).alias(
                "outranked"
            ),
        )
    )
    exploded_keywords = F.posexplode(
        nested_literal([keyword for keyword, _ in entries], "array<string>")
    )
    return (
        silver.sparkSession.range(1, numPartitions=1)
        .select(exploded_keywords.alias("entry", "keyword"))
        .withColumn("category", F.get(categories, "entry"))
        .join(hit_counts, "entry", "left")
        .drop("entry")
        .fillna(0)
    )


def compute_rule_agreement(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """Cross-tabulate the stored hazard label against the label assigned by each rule set.

    Rule sets are evaluated once per distinct reason. Each set's ``other`` count is the total minus
    its matches.
    """
    reason_counts = silver.groupBy(REASON, "hazard_category").count()
    decision_counts = materialize(
        with_rule_matches(reason_counts, REASON, row_id=REASON, rules=rules)
        .groupBy("hazard_category", "decisions")
        .agg(F.sum("count").alias("count"))
    )
    # One row per hazard category, used as the initial "other" count for every rule set.
    totals = decision_counts.groupBy("hazard_category").agg(
        F.sum("count").alias("count")
    )
    rule_sets = rules.select("rule_set").distinct()
    baseline_counts = rule_sets.select(
        "rule_set",
        F.lit(OTHER).alias("set_category"),
        F.inline(
            totals.agg(F.collect_list(F.struct("hazard_category", "count"))).scalar()
        ),
    )
    deltas = F.stack(F.lit(2), "category", "count", F.lit(OTHER), -F.col("count"))
    match_adjustments = decision_counts.select(
        "hazard_category", "count", F.inline("decisions")
    ).select("rule_set", "hazard_category", deltas.alias("set_category", "count"))
    return (
        baseline_counts.unionByName(match_adjustments)
        .groupBy("rule_set", "hazard_category", "set_category")
        .agg(F.sum("count").alias("recalls"))
        .filter(F.col("recalls") > 0)
        .withColumn("agree", F.col("hazard_category") == F.col("set_category"))
    )


def evaluate_rule_accuracy(
    reviews: DataFrame, rules: KeywordRules = HAZARD_KEYWORDS
) -> DataFrame:
    """Evaluate the keyword rules against manually labelled reasons, per label.

    ``precision`` is true positives over predicted positives. ``coverage`` (the recall metric) is
    true positives over manually labelled positives.
    """
    confusion_matrix = reviews.groupBy(
        hazard_category(REASON, rules).alias("ruled"), "reviewed_label"
    ).count()
    unpivoted_labels = F.stack(
        F.lit(2), "ruled", F.lit(True), "reviewed_label", F.lit(False)
    )
    is_predicted = F.col("is_ruled")
    is_correct = F.col("ruled") == F.col("reviewed_label")
    predicates = {
        "by_rules": is_predicted,
        "by_hand": ~is_predicted,
        "agreed": is_predicted & is_correct,
    }
    agg_exprs = [
        F.sum(F.col("count") * predicate.cast("int")).alias(name)
        for name, predicate in predicates.items()
    ]
    return (
        confusion_matrix.select("*", unpivoted_labels.alias("label", "is_ruled"))
        .groupBy("label")
        .agg(*agg_exprs)
        .withColumn("precision", F.try_divide("agreed", "by_rules"))
        .withColumn("coverage", F.try_divide("agreed", "by_hand"))
    )
