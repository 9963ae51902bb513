"""Cluster recall reasons that match no hazard rule into recurring themes.

A reason is a defect embedded in a sentence template: "Packs of ... swelled following *a seal
failure*". Template words (``is_frame``) are detected from grammar: one is nearly always followed by
a stop word, and the others co-occur only with that one. The remaining words are linked to the
neighbours they usually co-occur with, and each connected component of words is a theme.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.analytics.vocabulary import extract_discriminative_words
from larder.functions.values import hash_columns
from larder.operators.components import with_component
from larder.operators.latest import top_per_group
from larder.operators.skew import salted_join
from larder.runtime import materialize
from larder.schema import REASON

# English articles, prepositions, conjunctions, auxiliaries and determiners.
STOP_WORDS = """
    a about after all an and any are as at be because been before being but by can could did didn do
    does doesn due during each for from had has have in into is isn it its may might more most no
    not of off on or other out over some such than that the their there these they this those
    through to under up upon was wasn were when which while will with within without would
""".split()
# Minimum fraction of a word's occurrences needed to flag it as a template word (HABIT) and to link
# it to a neighbour's theme (TIE).
HABIT, TIE = 0.8, 0.6
# Discriminative words within this distance of each other in a reason are neighbours.
CONTEXT_WINDOW = 2

_NO_THEME = ""


def cluster_unlabelled_reasons(
    silver_df: DataFrame, max_themes: int = 60, top_words: int = 5
) -> DataFrame:
    """Cluster the ``other`` reasons by the defect they describe, regardless of phrasing.

    Returns one row per ``topic``, numbered from 1 by size, with its most frequent words
    (``top_words``), recall count (``recalls``), percentage of all unlabelled recalls (``pct``),
    distinct reason count (``reasons``), fraction of reasons containing the top word
    (``cohesion``) and most frequent reason (``example``).
    Topic 0 collects the reasons outside the ``max_themes`` largest themes, so none are dropped.
    """
    reasons = extract_discriminative_words(
        silver_df, min_percent_other=75, min_reasons=5
    )
    reasons = materialize(reasons.withColumn("reason_id", hash_columns(REASON)))
    occurrences = materialize(_extract_word_occurrences(reasons))
    themed_occurrences = salted_join(
        occurrences, _build_vocabulary(occurrences), ["word"], "reason_id"
    )
    reason_words = themed_occurrences.select(
        "reason_id", "word", "is_frame", "uses", "theme"
    ).distinct()

    # Assign each reason the theme of its most frequent defect word, falling back to template words.
    primary_theme = F.max_by("theme", F.struct(~F.col("is_frame"), "uses", "word"))
    theme_words = materialize(
        reason_words.withColumn(
            "leading", primary_theme.over(Window.partitionBy("reason_id"))
        )
        .filter(F.col("theme") == F.col("leading"))
        .select("reason_id", "theme", "word")
    )
    assigned = reasons.join(theme_words.drop("word").distinct(), "reason_id", "left")
    theme_sizes = (
        assigned.dropna(subset="theme")
        .groupBy("theme")
        .agg(F.sum("recalls").alias("recalls"))
    )
    top_themes = [
        row.theme
        for row in theme_sizes.orderBy(F.desc("recalls"), "theme").take(max_themes)
    ]
    theme = F.when(F.col("theme").isin(top_themes), F.col("theme")).otherwise(_NO_THEME)
    themes = assigned.groupBy(theme.alias("theme")).agg(
        F.sum("recalls").alias("recalls"),
        F.count("*").alias("reasons"),
        F.max(F.struct("recalls", REASON))[REASON].alias("example"),
    )
    topic = F.array_position(F.lit(top_themes).cast("array<string>"), F.col("theme"))
    return themes.join(
        _build_theme_labels(theme_words, top_words), "theme", "left"
    ).select(
        topic.cast("int").alias("topic"),
        F.array_join("top_words", ", ").alias("top_words"),
        "recalls",
        (100.0 * F.col("recalls") / F.sum("recalls").over(Window.partitionBy())).alias(
            "pct"
        ),
        "reasons",
        (F.col("with_first_word") / F.col("reasons")).alias("cohesion"),
        "example",
    )


def _extract_word_occurrences(reasons: DataFrame) -> DataFrame:
    """Return one row per occurrence of a discriminative word, with its neighbours.

    ``leads_on`` is true when the next token is a stop word.
    """

    def to_occurrence(token: Column, next_token: Column) -> Column:
        is_discriminative = F.array_contains("words", token) & ~token.isin(STOP_WORDS)
        precedes_stop_word = next_token.isin(STOP_WORDS).eqNullSafe(True)
        return F.when(
            is_discriminative,
            F.struct(token.alias("word"), precedes_stop_word.alias("leads_on")),
        )

    tokens = F.regexp_extract_all(F.lower(REASON), F.lit("[a-z]+|[.;!?]"), 0)
    occurrences = F.array_compact(
        F.zip_with("tokens", F.slice("tokens", 2, F.size("tokens")), to_occurrence)
    )
    offsets = [
        offset for offset in range(-CONTEXT_WINDOW, CONTEXT_WINDOW + 1) if offset
    ]
    neighbours = F.array(
        [F.get("in_order", F.col("place") + offset)["word"] for offset in offsets]
    )
    return (
        reasons.withColumn("tokens", tokens)
        .select("reason_id", occurrences.alias("in_order"))
        .select("*", F.posexplode("in_order").alias("place", "use"))
        .select(
            "reason_id",
            "use.*",
            F.array_distinct(F.array_compact(neighbours)).alias("neighbours"),
        )
    )


def _build_vocabulary(occurrences: DataFrame) -> DataFrame:
    """Return each word with its count (``uses``), template flag (``is_frame``) and ``theme``."""
    is_template = (F.avg(F.col("leads_on").cast("int")) >= HABIT).alias("is_frame")
    words = materialize(
        occurrences.groupBy("word").agg(F.count("*").alias("uses"), is_template)
    )
    cooccurrences = occurrences.select("word", F.explode("neighbours").alias("other"))
    pairs = materialize(
        cooccurrences.filter("word != other").groupBy("word", "other").count()
    )

    is_collocation = F.col("count") >= HABIT * F.greatest("uses", "other_uses")
    collocations = _join_word_attributes(pairs, words).filter(
        F.col("other_is_frame") & is_collocation
    )
    template_words = collocations.select("word", "uses", F.lit(True).alias("is_frame"))
    any_template = F.max("is_frame").alias("is_frame")
    words = materialize(
        words.union(template_words).groupBy("word", "uses").agg(any_template)
    )

    is_same_type = F.col("is_frame") == F.col("other_is_frame")
    is_linked = is_same_type & (F.col("count") >= TIE * F.col("uses"))
    top_neighbour = F.max_by("other", F.struct("count", "other_uses", "other")).alias(
        "b"
    )
    edges = (
        _join_word_attributes(pairs, words)
        .filter(is_linked)
        .groupBy(F.col("word").alias("a"))
        .agg(top_neighbour)
    )
    components = with_component(
        words.withColumn("node", F.col("word")), edges, spread_by="word"
    )
    return materialize(components.withColumnRenamed("component", "theme"))


def _join_word_attributes(pairs: DataFrame, words: DataFrame) -> DataFrame:
    other_words = words.toDF("other", "other_uses", "other_is_frame")
    return salted_join(
        salted_join(pairs, words, ["word"], "other"), other_words, ["other"], "word"
    )


def _build_theme_labels(theme_words: DataFrame, top_words: int) -> DataFrame:
    counts = theme_words.groupBy("theme", "word").count()
    # Words much rarer than the theme's top word are noise, such as site names.
    is_frequent = F.col("count") * 4 > F.max("count").over(Window.partitionBy("theme"))
    return (
        top_per_group(counts, ["theme"], [F.desc("count"), "word"], top_words)
        .withColumn("entry", F.when(is_frequent, F.struct("place", "word")))
        .groupBy("theme")
        .agg(
            F.sort_array(F.collect_list("entry"))["word"].alias("top_words"),
            F.max("count").alias("with_first_word"),
        )
    )
