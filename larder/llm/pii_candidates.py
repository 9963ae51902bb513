"""Candidate PII span generation and extraction of format and context features.

The patterns favour recall, and their matches may overlap. They use lookbehinds and possessive
quantifiers to avoid catastrophic backtracking and stack overflows on long or pathological input.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.values import nested_literal, let
from larder.llm.expressions import (
    substring_from_blocks,
    split_into_blocks,
    regex_matches,
)

# Each PII kind and the keywords that typically precede it.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mailto|contact|write",
    "ip": "ip|ipv[46]|host|server|client|address",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|telephone|tel|mobile|cell|fax|call",
    "national_id": "ssn|social security|tax id|national id",
    "account": "iban|account|bank|wire",
    "secret": "token|secret|passw(?:or)?d|key|apikey|bearer",
}
PII_KINDS = tuple(CONTEXT_KEYWORDS)
# Documented prefixes of common access keys, which identify a secret without any context.
SECRET_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|sk[-_]|xox[abps]-"
# Keywords indicating that the following number or code is not PII.
NEGATIVE_CONTEXT_KEYWORDS = (
    "version|build|order|invoice|isbn|serial|sku|tracking|commit|checksum|sha|md5"
)

# Matches that also pass validation for their kind are always treated as PII.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<!\d)\d++\.\d++\.\d++\.\d++",
    "card": r"\d(?:[ -]?\d)++",
    "phone": r"\+\d[ ().0-9-]+\d",
}
# Matches of these patterns are classified by the model.
LOOSE_PATTERNS = {
    "email": (
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: @ | ?[\[(]at[\])] ?)"
        r"[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
    ),
    "ip": r"(?<![\w:])(?:\p{XDigit}{1,4}+::?){2,7}+\p{XDigit}{1,4}+(?![\w:])",
    "card": r"(?<!\d)\d{4}(?:\d{8,15}|([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))(?!\d)",
    "phone": (
        r"(?=[+(\d])(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)|\d{2,4})"
        r"[ .-]?\d{3,4}[ .-]?\d{4}(?!\w)"
    ),
    "national_id": r"(?<![\w-])\d{3}([ -])\d{2}\1\d{4}(?![\w-])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    "secret": (
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]++={0,2}"
    ),
}
# Every pattern match contains one of these characters, so texts without them can be skipped.
_PREFILTER_PATTERN = r"[0-9@\[(]"

FEATURE_NAMES = (
    "passes_check",
    "has_cue",
    "has_key_prefix",
    "has_counter_cue",
    "is_fragment",
    "is_assigned",
    "kind",
    "length",
    "digits",
    "marks",
    "has_dialling_mark",
)
# Size of the context window before a span, and the cap applied to feature values.
CONTEXT_CHARS = 32
_MAX_FEATURE_VALUE = 64


def map_candidates(text: Column, map_fn: Callable[[Column, Column], Column]) -> Column:
    """Apply ``map_fn(span, features)`` to each candidate in ``text``. Null text has no candidates.

    A span has ``start``, ``end``, ``kind`` (an index into ``PII_KINDS``) and ``is_certain``. Its
    features are integers in ``FEATURE_NAMES`` order.
    """

    def map_matches(full_text: Column, matches: Column) -> Column:
        def with_context(blocks: Column) -> Column:
            return F.transform(
                matches, lambda match: _map_candidate(match, blocks, map_fn)
            )

        return F.when(
            F.size(matches) > 0, let(split_into_blocks(full_text), with_context)
        )

    def generate_candidates(full_text: Column) -> Column:
        mapped = let(
            _find_matches(full_text), lambda matches: map_matches(full_text, matches)
        )
        return F.coalesce(
            F.when(full_text.rlike(_PREFILTER_PATTERN), mapped), F.array()
        )

    return let(text, generate_candidates)


def weak_label(span: Column, features: Column) -> Column:
    """Label a candidate using heuristics: true, false, or null when they are inconclusive."""
    by_name = {name: features[index] for index, name in enumerate(FEATURE_NAMES)}
    has_negative_signal = (1 - by_name["passes_check"]) + by_name[
        "has_counter_cue"
    ] + by_name["is_fragment"] > 0
    is_unformatted_phone = (by_name["marks"] == 0) & (
        span["kind"] == PII_KINDS.index("phone")
    )
    return (
        F.when(span["is_certain"], True)
        .when(has_negative_signal, False)
        .when(by_name["has_cue"] + by_name["has_key_prefix"] > 0, True)
        .when(is_unformatted_phone | (span["kind"] == PII_KINDS.index("secret")), False)
    )


def _find_matches(text: Column) -> Column:
    generators = [
        {
            "kind": PII_KINDS.index(kind),
            "is_strict": patterns is STRICT_PATTERNS,
            "pattern": pattern,
        }
        for patterns in (STRICT_PATTERNS, LOOSE_PATTERNS)
        for kind, pattern in patterns.items()
    ]

    def match_pattern(generator: Column) -> Column:
        matches = regex_matches(text, generator["pattern"])
        return F.transform(
            matches, lambda match: match.withField("generator", generator)
        )

    generator_array = nested_literal(
        generators, "array<struct<kind int, is_strict boolean, pattern string>>"
    )
    return F.flatten(F.transform(generator_array, match_pattern))


def _map_candidate(
    match: Column, blocks: Column, map_fn: Callable[[Column, Column], Column]
) -> Column:
    def with_features(features: Column) -> Column:
        passes_check = features[FEATURE_NAMES.index("passes_check")] == 1
        span = F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            match["generator"]["kind"].alias("kind"),
            (match["generator"]["is_strict"] & passes_check).alias("is_certain"),
        )
        return let(span, lambda bound_span: map_fn(bound_span, features))

    left_context = substring_from_blocks(
        blocks, match["start"] - CONTEXT_CHARS, match["start"]
    )
    right_context = substring_from_blocks(blocks, match["end"], match["end"] + 2)
    return let(
        let(left_context, lambda left: _extract_features(match, left, right_context)),
        with_features,
    )


def _extract_features(
    match: Column, left_context: Column, right_context: Column
) -> Column:
    value = match["value"]
    kind = match["generator"]["kind"]
    keyword_patterns = nested_literal(
        [_build_keyword_pattern(keywords) for keywords in CONTEXT_KEYWORDS.values()],
        "array<string>",
    )
    by_name = {
        "passes_check": _passes_validation(kind, value),
        "has_cue": F.regexp_like(left_context, keyword_patterns[kind]),
        "has_key_prefix": value.rlike(rf"\A(?:{SECRET_KEY_PREFIXES})"),
        "has_counter_cue": left_context.rlike(
            _build_keyword_pattern(NEGATIVE_CONTEXT_KEYWORDS)
        ),
        "is_fragment": left_context.rlike(r"(?:\w|\d[.,-])\z")
        | right_context.rlike(r"\A(?:\w|[.,-]\d)"),
        "is_assigned": left_context.rlike(r"""[:=]\s*["']?\z"""),
        "kind": kind,
        "length": F.length(value),
        "digits": F.length(_extract_digits(value)),
        "marks": F.regexp_count(value, F.lit("[^A-Za-z0-9]")),
        "has_dialling_mark": value.rlike(r"\A[+(]"),
    }
    return F.array(
        [
            F.least(by_name[name].cast("int"), F.lit(_MAX_FEATURE_VALUE))
            for name in FEATURE_NAMES
        ]
    )


def _build_keyword_pattern(keywords: str) -> str:
    """Build a regex for a keyword with no digits after it, so it cannot refer to another number."""
    return rf"(?i)(?<![a-z])(?:{keywords})(?![a-z])\D*\z"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D+", "")


def _passes_validation(kind: Column, value: Column) -> Column:
    octets_in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    is_complete_ipv6 = value.rlike(r"::|(?::\w+){7}")
    is_valid_ip = F.when(value.contains(":"), is_complete_ipv6).otherwise(
        octets_in_range
    )
    return (
        F.when(kind == PII_KINDS.index("ip"), is_valid_ip)
        .when(
            kind == PII_KINDS.index("card"),
            let(_extract_digits(value), _is_card_number),
        )
        .when(
            kind == PII_KINDS.index("phone"),
            F.length(_extract_digits(value)).between(9, 15),
        )
        .otherwise(True)
    )


def _is_card_number(digits: Column) -> Column:
    """Check that the number has 12 to 19 digits and a valid Luhn checksum."""

    def add_digit(acc: Column, pos_from_right: Column) -> Column:
        weighted = F.substr(digits, -pos_from_right, F.lit(1)).cast("int") * (
            2 - pos_from_right % 2
        )
        return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)
