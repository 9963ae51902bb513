"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page)  ~  P(text | language) * P(declared tag | language) * P(language | host)

The text likelihood is naive Bayes over byte trigrams, trained on labelled documents. The other two
factors are estimated from the input pages by summing their text likelihoods per group, so a tag
that is just a template default carries little weight. Priors are smoothed hierarchically: host
towards domain, domain towards suffix, and suffix towards the whole crawl. Each level excludes the
contribution of the level below it, down to the page itself, to avoid double counting.
"""

import html
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.values import nested_literal, let
from larder.llm.batches import (
    chunk_by_size,
    map_texts,
    limit_arrow_batch_size,
    encode_utf8,
    values_of,
)
from larder.llm.corpus import empty_if_null
from larder.operators.skew import salted_join
from larder.runtime import materialize

# Trigrams are hashed into 2 ** HASH_BITS buckets. This and MAX_LANGUAGES bound the model size.
HASH_BITS = 16
MAX_LANGUAGES = 256
# Prior strength: the page count at which a host, domain, suffix or tag weighs as much as its prior.
PRIOR_PAGES = 5.0

_BUCKETS = 1 << HASH_BITS
_SMOOTHING = 0.1
# The Fibonacci hashing multiplier: 2 ** 32 divided by the golden ratio.
_FIBONACCI = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE for b in bytes(range(256)).lower()
)

_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>"
_DECLARED = r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})\b"""
_HOST = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
# Matches a top-level domain, or a country-code second-level domain such as co.uk.
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language codes and the per-language log-probability of each trigram bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def text_evidence(self, text: Column | str) -> Column:
        """Return the full text's normalized likelihood per language; null if it has no letters."""
        score_batch = partial(_score_texts, self.log_probabilities)
        return map_texts(text, lambda: score_batch, "array<double>")


def fit_language_model(
    docs: DataFrame, language_column: str = "lang", text_column: str = "text"
) -> LanguageModel:
    """Fit a trigram model on all documents with a non-null language, including duplicates."""
    labelled = docs.select(
        docs[language_column].alias("language"), encode_utf8(docs[text_column])
    )
    labelled = labelled.filter(F.col("language").isNotNull())
    language_rows = (
        labelled.select("language").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    languages = tuple(sorted(row.language for row in language_rows))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} holds more than {MAX_LANGUAGES} languages."
        )

    limit_arrow_batch_size(docs.sparkSession)
    totals = (
        labelled.mapInArrow(
            partial(_count_trigrams, languages), "cell bigint, count bigint"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.full((len(languages), _BUCKETS), _SMOOTHING)
    counts.flat[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(probabilities).astype(np.float32))


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, most likely ``language`` and its posterior ``probability``.

    ``text_language``, ``declared``, ``host`` and ``suffix`` hold the input signals, or null where
    missing. Pages without text are classified by tag and URL, and pages with no signals use the
    global prior. Ties go to the lowest language code. Duplicate rows are each counted and returned,
    and other columns are ignored. A model with no languages predicts null for every page.
    """
    signals = materialize(
        _extract_language_signals(pages, model, id_column, url_column, html_column)
    )
    num_languages = len(model.languages)
    zeros = F.array_repeat(F.lit(0.0), num_languages)
    ones = F.array_repeat(F.lit(1.0), num_languages)
    signals = signals.withColumn("votes", F.coalesce("evidence", zeros))
    vote_sums = F.array([F.sum(F.col("votes")[i]) for i in range(num_languages)]).cast(
        "array<double>"
    )

    hosts = materialize(
        signals.groupBy("suffix", "domain", "host").agg(vote_sums.alias("votes"))
    )
    global_votes = (
        np.array([votes or 0.0 for votes in hosts.agg(vote_sums).first()[0]]) + 1
    )
    global_prior = nested_literal(
        (global_votes / global_votes.sum()).tolist(), "array<double>"
    )
    tags = signals.groupBy("declared").agg(vote_sums.alias("tag_votes"))
    joined = salted_join(signals, materialize(tags), ["declared"], "spread")
    joined = salted_join(
        joined, _compute_host_priors(hosts, vote_sums, global_prior), ["host"], "spread"
    )

    host_prior = _smooth_votes(
        F.col("host_votes"), F.col("votes"), F.col("domain_prior")
    )
    tag_posterior = _smooth_votes(F.col("tag_votes"), F.col("votes"), global_prior)
    tag_likelihood = F.zip_with(
        tag_posterior, global_prior, lambda posterior, prior: posterior / prior
    )
    factors = F.array(
        F.coalesce("evidence", ones),
        F.when(F.col("declared") != "", tag_likelihood).otherwise(ones),
        F.when(F.col("host") != "", host_prior).otherwise(global_prior),
    )
    scored = joined.withColumn(
        "posterior", _normalize(F.aggregate(factors, ones, _elementwise_product))
    )

    def get_top_language(scores_column: str) -> Column:
        best_position = F.array_position(
            scores_column, F.array_max(scores_column)
        ).cast("int")
        return F.get(
            nested_literal(model.languages, "array<string>"), best_position - 1
        )

    return scored.select(
        F.col("id").alias(id_column),
        get_top_language("posterior").alias("language"),
        F.array_max("posterior").alias("probability"),
        get_top_language("evidence").alias("text_language"),
        *(
            F.nullif(name, F.lit("")).alias(name)
            for name in ("declared", "host", "suffix")
        ),
    )


def _extract_language_signals(
    pages: DataFrame,
    model: LanguageModel,
    id_column: str,
    url_column: str,
    html_column: str,
) -> DataFrame:
    markup = empty_if_null(pages[html_column])
    url = F.lower(empty_if_null(pages[url_column]))
    return pages.select(
        pages[id_column].alias("id"),
        F.xxhash64(pages[id_column], url).alias("spread"),
        F.regexp_extract(url, _HOST, 1).alias("host"),
        F.lower(F.regexp_extract(markup, _DECLARED, 1)).alias("declared"),
        model.text_evidence(F.regexp_replace(markup, _MARKUP, " ")).alias("evidence"),
    ).withColumns(
        {
            "domain": F.regexp_extract("host", rf"(?<![^.])(?:[^.]++\.)?{_SUFFIX}$", 0),
            "suffix": F.regexp_extract("host", rf"(?<![^.]){_SUFFIX}$", 0),
        }
    )


def _compute_host_priors(
    hosts: DataFrame, vote_sums: Column, global_prior: Column
) -> DataFrame:
    """Return each host's ``host_votes`` and a ``domain_prior`` estimated from all other hosts."""
    joined = hosts
    for level in ("domain", "suffix"):
        level_votes = materialize(
            hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes"))
        )
        joined = salted_join(joined, level_votes, [level], spread_by="host")
    suffix_prior = _smooth_votes(
        F.col("suffix_votes"), F.col("domain_votes"), global_prior
    )
    domain_prior = _smooth_votes(F.col("domain_votes"), F.col("votes"), suffix_prior)
    return materialize(
        joined.select(
            "host",
            F.col("votes").alias("host_votes"),
            domain_prior.alias("domain_prior"),
        )
    )


def _smooth_votes(votes: Column, excluded_votes: Column, prior: Column) -> Column:
    """Subtract ``excluded_votes`` from ``votes``, smooth towards ``prior`` and normalize."""
    remaining = F.zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )
    return _normalize(
        F.zip_with(remaining, prior, lambda count, prob: count + PRIOR_PAGES * prob)
    )


def _elementwise_product(first: Column, second: Column) -> Column:
    return F.zip_with(first, second, lambda left, right: left * right)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda total, value: total + value,
            lambda total: F.transform(values, lambda value: value / total),
        )

    return let(weights, divide_by_sum)


def _hash_trigrams(text: bytes) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each byte of each word."""
    codes = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8).astype(
        np.uint32
    )
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[codes[1:-1] != _SPACE]
    return trigrams * _FIBONACCI >> 32 - HASH_BITS


def _count_trigrams(
    languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), _BUCKETS), np.int64)
    for batch in batches:
        labels, texts = batch.columns
        for language in labels.unique():
            language_counts = counts[languages.index(language.as_py())]
            for chunk in chunk_by_size(
                values_of(texts.filter(pc.equal(labels, language)))
            ):
                language_counts += np.bincount(
                    _hash_trigrams(b" ".join(chunk)), minlength=_BUCKETS
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})


def _score_texts(log_probabilities: np.ndarray, texts: list[bytes]) -> pa.Array:
    def score_text(text: bytes) -> np.ndarray | None:
        unescaped = html.unescape(text.decode(errors="replace"))
        buckets, counts = np.unique(
            _hash_trigrams(unescaped.encode()), return_counts=True
        )
        if not len(log_probabilities) or not any(map(str.isalpha, unescaped)):
            return None
        # Trigrams overlap and words repeat, so treat n trigrams as sqrt(n) independent samples.
        tempered = log_probabilities[:, buckets] @ counts / np.sqrt(counts.sum())
        likelihoods = np.exp(tempered - tempered.max())
        return likelihoods / likelihoods.sum()

    return pa.array([score_text(text) for text in texts], pa.list_(pa.float64()))
