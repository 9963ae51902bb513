"""Classify free-text recall reasons into hazard categories using ordered keyword rules.

A keyword matches as a literal substring of the lower-cased text, without word boundaries or
negation. So "heavy metals" counts as foreign material, and "E.coli" matches nothing.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.schema import REASON

KeywordRules = Mapping[str, Sequence[str]]

# Lower-case keywords per hazard category, in priority order: the first match is used.
HAZARD_KEYWORDS: KeywordRules = {
    "allergen": (
        "undeclared",
        "does not declare",
        "do not declare",
        "not declared",
        "does not list",
    ),
    "pathogen": (
        "salmonella",
        "listeria",
        "botulinum",
        "e. coli",
        "cyclospora",
        "patulin",
        "giardia",
        "norovirus",
    ),
    "foreign_material": (
        "foreign object",
        "foreign material",
        "metal",
        "plastic",
        "glass",
    ),
}
OTHER = "other"
HAZARDS = (*HAZARD_KEYWORDS, OTHER)


def contains_any_keyword(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the lower-case keywords; false for null."""
    lowered = F.lower(text)
    return reduce(
        or_, (F.contains(lowered, F.lit(word)) for word in keywords)
    ).eqNullSafe(True)


def hazard_category(
    text: Column | str, rules: KeywordRules = HAZARD_KEYWORDS
) -> Column:
    """Return the first category in ``rules`` that matches the text, else ``other``. Never null."""
    matches = [
        F.when(contains_any_keyword(text, keywords), name)
        for name, keywords in rules.items()
    ]
    return F.coalesce(*matches, F.lit(OTHER))


def with_hazard(recalls: DataFrame, rules: KeywordRules = HAZARD_KEYWORDS) -> DataFrame:
    """Add ``hazard_category``, derived from ``reason_for_recall``."""
    return recalls.withColumn("hazard_category", hazard_category(REASON, rules))


def with_hazard_flags(
    recalls: DataFrame, rules: KeywordRules = HAZARD_KEYWORDS
) -> DataFrame:
    """Add an ``is_<category>`` flag per rule, set on any match regardless of rule priority."""
    return recalls.withColumns(
        {
            f"is_{name}": contains_any_keyword(REASON, keywords)
            for name, keywords in rules.items()
        }
    )


def hazard_of(text: str | None, rules: KeywordRules = HAZARD_KEYWORDS) -> str:
    """Classify a single Python string using the same logic as ``hazard_category``."""
    lowered = (text or "").lower()
    matches = (
        name for name, keywords in rules.items() for word in keywords if word in lowered
    )
    return next(matches, OTHER)


def first_pathogen_in(text: str | None) -> str:
    """Return the first pathogen in a Python string, ``none`` if absent, or ``missing`` for None."""
    if text is None:
        return "missing"
    lowered = text.lower()
    matches = [
        pathogen for pathogen in HAZARD_KEYWORDS["pathogen"] if pathogen in lowered
    ]
    return min(matches, key=lowered.index, default="none")
