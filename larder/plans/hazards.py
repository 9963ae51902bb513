"""Query plans for hazard labelling and keyword rule maintenance."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import keywords, vocabulary
from larder.functions.dates import ReportWindow
from larder.functions.hazard import (
    HAZARD_KEYWORDS,
    first_pathogen_in,
    hazard_of,
    with_hazard,
    with_hazard_flags,
)
from larder.operators.labelling import label_by_rules, label_with_function
from larder.plans import sql
from larder.plans.landing import REPORT_PERIOD, REPORT_WINDOW_SQL, report_window
from larder.schema import KEY, REASON
from larder.sources.tables import read_silver, read_table, read_tables


def hazard_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each source record with the ordered keyword rules and flag every rule match."""
    reasons = read_table(spark, data_dir, "recall_feed").select("feed_id", REASON)
    return with_hazard(with_hazard_flags(reasons)).drop(REASON)


_FLAGS = ", ".join(
    f"{sql.matches_category(category)} AS is_{category}" for category in HAZARD_KEYWORDS
)
HAZARD_CATEGORY_SQL = f"""
    SELECT feed_id, {_FLAGS}, hazard_category FROM {sql.with_hazard_category("recall_feed")}"""


def _filter_by_hazard_keywords(
    spark: SparkSession, data_dir: str, hazard: str
) -> DataFrame:
    flagged = with_hazard_flags(read_silver(spark, data_dir)).filter(f"is_{hazard}")
    return flagged.select(KEY, "classification", REASON, "hazard_category")


def _hazard_keyword_filter_sql(hazard: str) -> str:
    return f"""
    SELECT recall_number, classification, reason_for_recall, hazard_category
    FROM {sql.SILVER} WHERE {sql.matches_category(hazard)}"""


def is_allergen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recalls whose reason matches an allergen keyword."""
    return _filter_by_hazard_keywords(spark, data_dir, "allergen")


IS_ALLERGEN_SQL = _hazard_keyword_filter_sql("allergen")


def is_pathogen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recalls whose reason matches a pathogen keyword, ignoring rule priority."""
    return _filter_by_hazard_keywords(spark, data_dir, "pathogen")


IS_PATHOGEN_SQL = _hazard_keyword_filter_sql("pathogen")


def is_foreign_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recalls whose reason matches a foreign material keyword, ignoring rule priority."""
    return _filter_by_hazard_keywords(spark, data_dir, "foreign_material")


IS_FOREIGN_MATERIAL_SQL = _hazard_keyword_filter_sql("foreign_material")


def label_with_own_function(
    spark: SparkSession,
    data_dir: str,
    labeller: Callable[[str | None], str | None] = first_pathogen_in,
    column: str = REASON,
) -> DataFrame:
    """Label a text column of the silver table with a caller-supplied Python function."""
    silver = read_table(spark, data_dir, "silver_recalls")
    return label_with_function(silver, column, labeller).select(KEY, "label")


LABEL_WITH_OWN_FUNCTION_SQL = f"""
    SELECT recall_number, CASE WHEN reason_for_recall IS NULL THEN 'missing' ELSE coalesce((
        SELECT arg_min(germ, nullif(instr({sql.LOWER_REASON}, germ), 0))
        FROM unnest({list(HAZARD_KEYWORDS["pathogen"])}) AS germs(germ)), 'none') END AS label
    FROM silver_recalls"""


def label_with_udf(
    spark: SparkSession,
    data_dir: str,
    labeller: Callable[[str | None], str | None] = hazard_of,
) -> DataFrame:
    """Compare each recall's hazard label from a Python UDF with the native rules' label."""
    labelled = label_with_function(read_silver(spark, data_dir), REASON, labeller)
    labels_match = labelled["label"].eqNullSafe(labelled["hazard_category"])
    return labelled.select(KEY, "label", "hazard_category", labels_match.alias("agree"))


LABEL_WITH_UDF_SQL = f"""
    SELECT recall_number, hazard_category AS label, hazard_category, true AS agree FROM {sql.SILVER}
    """

_DECISIONS_SQL = f"""(
    SELECT recall_number, rule_set, category, rule_id, keyword
    FROM silver_recalls
    JOIN hazard_rules ON keyword != '' AND contains({sql.LOWER_REASON}, {sql.lower("keyword")})
    QUALIFY row_number() OVER (PARTITION BY recall_number, rule_set ORDER BY priority, rule_id) = 1)
    """


def label_by_rule_table(
    spark: SparkSession, data_dir: str, rule_set: str = "proposed"
) -> DataFrame:
    """Relabel all silver recalls with the given rule set and include the rule that applied."""
    silver, rules = read_tables(spark, data_dir, "silver_recalls", "hazard_rules")
    return label_by_rules(
        silver.select(KEY, REASON), REASON, KEY, rules, rule_set
    ).drop(REASON)


LABEL_BY_RULE_TABLE_SQL = f"""
    SELECT recall_number, coalesce(category, 'other') AS category, rule_id, keyword
    FROM silver_recalls
    LEFT JOIN (FROM {_DECISIONS_SQL} WHERE rule_set = 'proposed') USING (recall_number)"""


def rule_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the built-in hazard labels with those from each rule set in the rule table."""
    rules = read_table(spark, data_dir, "hazard_rules")
    return keywords.compute_rule_agreement(read_silver(spark, data_dir), rules)


RULE_PARITY_SQL = f"""
    WITH trials AS (
        SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM hazard_rules)) AS rule_set
        FROM {sql.SILVER})
    SELECT rule_set, hazard_category, coalesce(category, 'other') AS set_category,
        count(*) AS recalls, hazard_category = set_category AS agree
    FROM trials LEFT JOIN {_DECISIONS_SQL} USING (recall_number, rule_set) GROUP BY 1, 2, 3"""


def hazard_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the precision and coverage of the built-in rules on hand-labelled reasons."""
    return keywords.evaluate_rule_accuracy(
        read_table(spark, data_dir, "hazard_reviews")
    )


HAZARD_RULE_ACCURACY_SQL = f"""
    WITH cases AS (
        SELECT *, unnest(list_distinct([hazard_category, reviewed_label])) AS label
        FROM {sql.with_hazard_category("hazard_reviews")})
    SELECT label, count(*) FILTER (hazard_category = label) AS by_rules,
        count(*) FILTER (reviewed_label = label) AS by_hand,
        count(*) FILTER (hazard_category = reviewed_label) AS agreed,
        agreed / nullif(by_rules, 0) AS precision, agreed / nullif(by_hand, 0) AS coverage
    FROM cases GROUP BY label"""


def keyword_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hazard keyword's matches and how often a higher-priority rule overrides it."""
    return keywords.count_keyword_hits(read_table(spark, data_dir, "silver_recalls"))


_KEYWORDS = ", ".join(
    str((word, category))
    for category, words in HAZARD_KEYWORDS.items()
    for word in words
)
KEYWORD_HIT_COUNTS_SQL = f"""
    WITH hits AS (
        SELECT *, count(*) OVER (PARTITION BY recall_number) AS keywords
        FROM (VALUES {_KEYWORDS}) AS rules(keyword, category)
        LEFT JOIN {sql.SILVER} ON contains({sql.LOWER_REASON}, keyword))
    SELECT keyword, category, count(recall_number) AS hits,
        count(recall_number) FILTER (keywords = 1) AS sole_hits,
        count(recall_number) FILTER (hazard_category != category) AS outranked
    FROM hits GROUP BY ALL"""


def reason_sample(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = REPORT_PERIOD,
    size: int = 40,
) -> DataFrame:
    """Return the first ``size`` reasons in a report window, for review when designing rules."""
    reasons = report_window(spark, data_dir, window).select(
        "feed_id", "classification", REASON
    )
    return reasons.orderBy("feed_id").limit(size)


REASON_SAMPLE_SQL = f"""
    SELECT feed_id, classification, reason_for_recall FROM ({REPORT_WINDOW_SQL})
    ORDER BY feed_id LIMIT 40"""


def unlabelled_reason_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find n-grams typical of unlabelled reasons, as candidates for new rules."""
    return vocabulary.top_unlabelled_phrases(read_silver(spark, data_dir))


UNLABELLED_REASON_PHRASES_SQL = f"""
    WITH texts AS (
        SELECT recall_number, hazard_category, unnest([1, 2, 3]) AS n,
            regexp_extract_all({sql.LOWER_REASON}, '[a-z]+') AS words
        FROM {sql.SILVER}),
    uses AS (
        SELECT DISTINCT recall_number, hazard_category,
            unnest([array_to_string(words[i : i + n - 1], ' ')
                FOR i IN generate_series(1, len(words) - n + 1)]) AS phrase
        FROM texts)
    SELECT phrase, count(*) FILTER (hazard_category = 'other') AS other_recalls,
        count(*) FILTER (hazard_category != 'other') AS labelled_recalls
    FROM uses GROUP BY ALL HAVING other_recalls > labelled_recalls
    ORDER BY other_recalls - labelled_recalls DESC, phrase LIMIT 100"""


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new keywords for unlabelled recalls using greedy maximum coverage."""
    return vocabulary.suggest_keywords(read_silver(spark, data_dir))


KEYWORD_SUGGESTIONS_SQL = f"""
    WITH RECURSIVE texts AS (
        SELECT hazard_category = 'other' AS is_other,
            list_distinct(regexp_extract_all({sql.LOWER_REASON}, '[a-z]{{4,}}')) AS words
        FROM {sql.SILVER}),
    uses AS (SELECT *, unnest(words) AS word FROM texts),
    candidates AS (
        SELECT word FROM uses GROUP BY word HAVING 10 * count_if(is_other) >= 9 * count(*)),
    picks(chosen, gain, remaining) AS (
        SELECT []::VARCHAR[], 0::BIGINT, count(*) FROM texts WHERE is_other
        UNION ALL
        SELECT list_append(chosen, word), count(*), remaining - count(*)
        FROM picks JOIN uses ON NOT list_has_any(words, chosen) SEMI JOIN candidates USING (word)
        WHERE is_other AND len(chosen) < 10 GROUP BY chosen, remaining, word
        QUALIFY row_number() OVER (ORDER BY count(*) DESC, word) = 1)
    SELECT len(chosen)::INT AS round, chosen[-1] AS word, gain AS newly_covered,
        remaining AS still_uncovered
    FROM picks WHERE gain > 0"""
