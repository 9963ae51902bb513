"""Label text with a user-supplied function or a table of keyword rules.

A rule table has the columns ``rule_set``, ``priority``, ``rule_id``, ``category`` and ``keyword``.
A rule matches when its lower-cased, non-empty keyword is a literal substring of the lower-cased
text. Within a set, the best match has the lowest priority, with ties broken by the lowest id.
"""

from collections.abc import Callable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from larder.functions.hazard import OTHER
from larder.functions.values import nested_literal, hash_columns
from larder.operators.skew import salted_join
from larder.runtime import materialize

# Maximum number of rules evaluated as inline expressions. Above this, matching uses a join.
MAX_INLINE_RULES = 200
# Length of the keyword prefix used as the join key.
ANCHOR_LENGTH = 8

_DECISION = ("rule_set", "category", "rule_id", "keyword")
_DECISION_TYPE = (
    "struct<rule_set string, category string, rule_id bigint, keyword string>"
)


def label_with_function(
    df: DataFrame,
    text_col: str,
    label_fn: Callable[[str | None], str | None],
    name: str = "label",
) -> DataFrame:
    """Add a label column by applying ``label_fn`` to each value of ``text_col``, including nulls.

    Values are sent to Python in Arrow batches, and each distinct value is labelled once per batch.
    """

    @F.arrow_udf("string")
    def label_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode(null_encoding="encode")
        labels = [label_fn(text) for text in encoded.dictionary.to_pylist()]
        return pa.array(labels, pa.string()).take(encoded.indices)

    return df.withColumn(name, label_batch(text_col))


def label_by_rules(
    df: DataFrame, text_col: str, row_id: str, rules: DataFrame, rule_set: str
) -> DataFrame:
    """Add the ``category``, ``rule_id`` and ``keyword`` of the best match in ``rule_set``.

    If no rule matches, the category is ``other`` and the other two columns are null.
    """
    matched_df = with_rule_matches(
        df, text_col, row_id, rules.filter(F.col("rule_set") == rule_set)
    )
    best_match = F.get("decisions", 0)
    return matched_df.withColumns(
        {
            "category": F.coalesce(best_match["category"], F.lit(OTHER)),
            "rule_id": best_match["rule_id"],
            "keyword": best_match["keyword"],
        }
    ).drop("decisions")


def with_rule_matches(
    df: DataFrame, text_col: str, row_id: str, rules: DataFrame
) -> DataFrame:
    """Add ``decisions``, an array of the best match from each rule set that matches the text.

    ``row_id`` is a column that distinguishes rows with the same text, used to salt the join.
    """
    valid_rules = rules.filter(F.col("keyword") != "").select(
        "rule_set",
        F.struct("priority", "rule_id").alias("rank"),
        F.lower("keyword").alias("needle"),
        F.struct(*_DECISION).alias("decision"),
    )
    lowercased_df = df.withColumn("lowered", F.lower(text_col))
    collected_rules = valid_rules.limit(MAX_INLINE_RULES + 1).collect()
    if len(collected_rules) > MAX_INLINE_RULES:
        return _match_rules_by_join(lowercased_df, row_id, valid_rules).drop("lowered")
    return lowercased_df.withColumn(
        "decisions", _match_rules_inline(collected_rules)
    ).drop("lowered")


def _match_rules_inline(rules: list[Row]) -> Column:
    sorted_rules = sorted(rules, key=lambda rule: (rule.rule_set, rule.rank))
    decisions = nested_literal(
        [rule.decision.asDict() for rule in sorted_rules], f"array<{_DECISION_TYPE}>"
    )
    text = F.col("lowered")
    first_matches = [
        F.coalesce(
            *(
                F.when(text.contains(rule.needle), index)
                for index, rule in indexed_rules
            )
        )
        for _, indexed_rules in groupby(
            enumerate(sorted_rules), key=lambda entry: entry[1].rule_set
        )
    ]
    match_indices = F.array_compact(F.array(*first_matches).cast("array<int>"))
    return F.transform(match_indices, lambda index: F.get(decisions, index))


def _match_rules_by_join(df: DataFrame, row_id: str, rules: DataFrame) -> DataFrame:
    """Find candidates with an equi-join on the keyword prefix, then check the full keyword."""
    df = df.withColumn("text_id", hash_columns("lowered"))
    texts = materialize(
        df.filter(F.col("lowered") != "").select("text_id", "lowered").distinct()
    )
    rules_with_prefix = rules.withColumn(
        "anchor", F.substring("needle", 1, ANCHOR_LENGTH)
    )
    prefix_lengths = rules_with_prefix.agg(F.collect_set(F.length("anchor"))).scalar()
    ngrams = F.regexp_extract_all(
        "lowered", F.format_string("(?s)(?=(.{%d}))", "length")
    )
    text_ngrams = texts.withColumn("length", F.explode(prefix_lengths)).select(
        "text_id", F.explode(F.array_distinct(ngrams)).alias("anchor")
    )
    decisions = (
        salted_join(text_ngrams, rules_with_prefix, ["anchor"], spread_by="text_id")
        .join(texts, "text_id")
        .filter(F.contains("lowered", "needle"))
        .groupBy("text_id", "rule_set")
        .agg(F.min_by("decision", "rank").alias("decision"))
        .groupBy("text_id")
        .agg(F.collect_list("decision").alias("decisions"))
    )
    matched_df = salted_join(df, decisions, ["text_id"], row_id, "left").drop("text_id")
    return matched_df.withColumn("decisions", F.coalesce("decisions", F.array()))
