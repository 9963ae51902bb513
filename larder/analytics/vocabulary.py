"""Mine candidate keywords from the recall reasons that match no hazard rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.hazard import OTHER
from larder.functions.text import extract_ngrams, tokenize_words
from larder.functions.values import nested_literal, hash_columns
from larder.operators.skew import salted_join
from larder.runtime import materialize
from larder.schema import REASON


def aggregate_by_reason(silver: DataFrame) -> DataFrame:
    """Count ``other_recalls`` and ``labelled_recalls`` for each distinct reason.

    Products recalled together share a reason, so mining distinct reasons is several times cheaper.
    """
    is_other = F.col("hazard_category") == OTHER
    return silver.groupBy(REASON).agg(
        F.count_if(is_other).alias("other_recalls"),
        F.count_if(~is_other).alias("labelled_recalls"),
    )


def count_terms(reasons: DataFrame, terms_column: str) -> DataFrame:
    """Total ``aggregate_by_reason`` output per ``term``. Term arrays must have no duplicates."""
    recall_sums = [
        F.sum(name).alias(name) for name in ("other_recalls", "labelled_recalls")
    ]
    return (
        reasons.withColumn("term", F.explode_outer(terms_column))
        .groupBy("term")
        .agg(*recall_sums, F.count("*").alias("reasons"))
        .filter(F.col("term").isNotNull())
    )


def top_unlabelled_phrases(
    silver: DataFrame, max_words: int = 3, limit: int = 100
) -> DataFrame:
    """Return the phrases whose unlabelled recall count most exceeds their labelled count."""
    reasons = (
        aggregate_by_reason(silver)
        .withColumn("words", tokenize_words(REASON))
        .withColumn("phrases", extract_ngrams("words", max_words))
    )
    count_diff = F.col("other_recalls") - F.col("labelled_recalls")
    counts = (
        count_terms(reasons, "phrases")
        .withColumnRenamed("term", "phrase")
        .drop("reasons")
    )
    return (
        counts.filter(count_diff > 0).orderBy(count_diff.desc(), "phrase").limit(limit)
    )


def extract_discriminative_words(
    silver: DataFrame,
    min_length: int = 4,
    min_percent_other: int = 90,
    min_reasons: int = 1,
) -> DataFrame:
    """Return each unlabelled reason with its ``recalls`` count and sorted discriminative ``words``.

    A word is discriminative if it occurs in at least ``min_reasons`` distinct reasons and at least
    ``min_percent_other`` percent of the recalls containing it are unlabelled. This excludes product
    names and boilerplate, which also occur in labelled reasons. ``words`` may be empty.
    """
    reasons = materialize(
        aggregate_by_reason(silver).withColumns(
            {
                "reason_id": hash_columns(REASON),
                "words": F.array_distinct(tokenize_words(REASON, min_length)),
            }
        )
    )
    other = F.col("other_recalls")
    labelled = F.col("labelled_recalls")
    discriminative_terms = count_terms(reasons, "words").filter(
        (other * 100 >= (other + labelled) * min_percent_other)
        & (F.col("reasons") >= min_reasons)
    )
    unlabelled = reasons.filter(other > 0)
    tokens = unlabelled.select("reason_id", F.explode("words").alias("term"))
    terms_by_reason = (
        salted_join(
            tokens,
            discriminative_terms.select("term"),
            ["term"],
            "reason_id",
            "left_semi",
        )
        .groupBy("reason_id")
        .agg(F.sort_array(F.collect_list("term")).alias("telling"))
    )
    return unlabelled.join(terms_by_reason, "reason_id", "left").select(
        REASON, other.alias("recalls"), F.coalesce("telling", F.array()).alias("words")
    )


def suggest_keywords(silver: DataFrame, limit: int = 10) -> DataFrame:
    """Greedily select the discriminative words that cover the most remaining ``other`` recalls.

    The recalls are pre-aggregated once into weighted word sets; each round runs one aggregation.
    """
    word_sets = materialize(
        extract_discriminative_words(silver)
        .groupBy("words")
        .agg(F.sum("recalls").alias("recalls"))
    )
    suggestions, covered, uncovered = [], 0, word_sets
    while len(suggestions) < limit:
        by_word = uncovered.withColumn("word", F.explode("words")).groupBy("word")
        best = (
            by_word.agg(F.sum("recalls").alias("gain"))
            .orderBy(F.desc("gain"), "word")
            .first()
        )
        if best is None:
            break
        covered += best.gain
        suggestions.append(
            {"round": len(suggestions) + 1, **best.asDict(), "covered": covered}
        )
        uncovered = uncovered.filter(~F.array_contains("words", best.word))

    suggestions_array = nested_literal(
        suggestions,
        "array<struct<round int, word string, gain bigint, covered bigint>>",
    )
    return (
        word_sets.agg(F.sum("recalls").alias("unlabelled"))
        .select("unlabelled", F.inline(suggestions_array))
        .select(
            "round",
            "word",
            F.col("gain").alias("newly_covered"),
            (F.col("unlabelled") - F.col("covered")).alias("still_uncovered"),
        )
    )
