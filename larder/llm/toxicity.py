"""Toxicity scoring with FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Parallel learners each run FTRL-proximal (McMahan et al., "Ad click prediction: a view from the
trenches", KDD 2013) on one shard of the examples. A learner's state is a per-feature quadratic
objective with an L1 term. Spark sums these objectives and minimizes the total to get the model. L1
regularization keeps the model sparse, and only nonzero weights are sent to the scoring tasks.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import chunk_by_size, map_texts
from larder.llm.hashing import (
    build_byte_classes,
    count_features_per_text,
    hash_token_pairs,
    hash_tokens,
)
from larder.llm.training import (
    SparseWeights,
    collect_weights,
    lookup_feature_indices,
    find_repeated_features,
    train_in_parallel,
    sigmoid,
)

# Words, stems and word pairs are hashed into separate ranges, so the far more numerous pairs cannot
# collide with a predictive word. The intercept uses the last index.
RANGE_BITS = 23
_PAIR_FEATURE_OFFSET = 2 << RANGE_BITS
_INTERCEPT = 3 << RANGE_BITS
_FILTER_MASK = (1 << 20) - 1

# Prefix length for stem features, which let a word's inflections and compounds share a weight.
STEM_BYTES = 6
# A feature's value is the cube root of its frequency per approximately this many words.
TYPICAL_WORDS = 256
# Pseudo-count, split according to the class prior, used to smooth each feature's odds.
PRIOR_EXAMPLES = 4.0

# Token distances for bigrams and for skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Scale of pair features relative to words, so pairs need a stronger signal for a nonzero weight.
PAIR_VALUE = 0.4

_WORD_BYTES = build_byte_classes(lambda byte: byte.isalnum() or not byte.isascii())
# UTF-8 encodings of the Latin-1, general and CJK punctuation blocks.
_UNICODE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2[\x80\x81].|\xe3\x80.")


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal hyperparameters.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    ``l1`` and ``l2`` accumulate once per pass, so more ``passes`` do not weaken regularization.
    """

    alpha: float = 3.0
    beta: float = 0.3
    l1: float = 0.6
    l2: float = 0.001
    passes: int = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model for toxicity.

    Of at most ``3 * 2 ** RANGE_BITS + 1`` weights, L1 leaves hundreds or thousands nonzero.
    """

    weights: SparseWeights

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic, without truncating it.

        The score depends only on the text, regardless of the names or values of other columns.
        Null or empty text, or text with no words, is scored using only the intercept.
        """
        return map_texts(text, partial(_make_scorer, self.weights), "double")


def fit_toxicity(
    examples: DataFrame, settings: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Fit a model on the output of ``training.sample_examples``; labels above 0 are toxic.

    Unless both classes are present, every text scores about 0, or about 1 if all examples are
    toxic.
    """
    states_df, _ = train_in_parallel(
        examples,
        partial(_train_ftrl, settings),
        "feature int, linear double, curvature double, l1 double",
    )
    # L1 acts as a noise threshold, and noise from independent learners adds in quadrature.
    linear = F.sum("linear")
    l1 = F.sqrt(F.sum(F.col("l1") ** 2))
    thresholded = F.greatest(F.abs(linear) - l1, F.lit(0.0))
    optimal_weight = -F.signum(linear) * thresholded / F.sum("curvature")
    weights_df = states_df.groupBy("feature").agg(optimal_weight.alias("weight"))
    weights = collect_weights(weights_df.filter(F.col("weight") != 0))
    if not len(weights.features):
        weights = SparseWeights(np.array([_INTERCEPT]), np.array([-np.inf]))
    return ToxicityModel(weights)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows scoring below ``threshold``, including duplicates, with all columns unchanged."""
    return docs.filter(model.score(text_column) < threshold)


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract word, stem, pair and intercept features.

    Returns the text index and feature id of each occurrence, and a length normalization factor for
    each text.
    """
    normalized = [text.decode(errors="replace").lower().encode() for text in texts]
    normalized = [_UNICODE_PUNCTUATION.sub(b" ", text) for text in normalized]
    words = hash_tokens(normalized, _WORD_BYTES)
    stems = hash_tokens(normalized, _WORD_BYTES, STEM_BYTES)
    pairs = [hash_token_pairs(words, distance) for distance in PAIR_DISTANCES]

    doc_indices = [np.arange(len(texts))]
    features = [np.full(len(texts), _INTERCEPT)]
    for feature_range, token_groups in enumerate([[words], [stems], pairs]):
        for tokens in token_groups:
            local_ids = (tokens.hashes >> (64 - RANGE_BITS)).view(np.int64)
            features.append(local_ids + (feature_range << RANGE_BITS))
            doc_indices.append(tokens.owners)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    scales = TYPICAL_WORDS / (word_counts + TYPICAL_WORDS / 4)
    return np.concatenate(doc_indices), np.concatenate(features), scales


def _feature_values(features: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    scales = np.where(features >= _PAIR_FEATURE_OFFSET, PAIR_VALUE, 1.0)
    return np.where(features == _INTERCEPT, 1.0, scales * np.cbrt(frequencies)).astype(
        np.float32
    )


def _make_scorer(weights: SparseWeights) -> Callable[[list[bytes]], pa.Array]:
    # Most features have zero weight, so prefilter them with a small lookup table on their low bits.
    may_have_weight = np.zeros(_FILTER_MASK + 1, bool)
    may_have_weight[weights.features & _FILTER_MASK] = True

    def score_batch(texts: list[bytes]) -> pa.Array:
        doc_indices, features, scales = _extract_features(texts)
        is_candidate = may_have_weight[features & _FILTER_MASK]
        doc_indices, features, counts = count_features_per_text(
            doc_indices[is_candidate], features[is_candidate]
        )
        found, indices = lookup_feature_indices(features, weights.features)
        terms = (
            weights.values[indices]
            * _feature_values(features, counts * scales[doc_indices])[found]
        )
        return pa.array(sigmoid(np.bincount(doc_indices[found], terms, len(texts))))

    return score_batch


def _vectorize_examples(
    texts: list[bytes],
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the feature vocabulary and a sparse ``(indices, values)`` vector for each text."""
    examples = []
    for chunk in chunk_by_size(texts):
        doc_indices, features, scales = _extract_features(chunk)
        doc_indices, features, counts = count_features_per_text(doc_indices, features)
        values = _feature_values(features, counts * scales[doc_indices])
        bounds = doc_indices.searchsorted(np.arange(1, len(chunk)))
        examples += zip(np.split(features, bounds), np.split(values, bounds))
    vocab = find_repeated_features(
        [np.array([_INTERCEPT], np.int32), *(features for features, _ in examples)]
    )
    for i, (features, values) in enumerate(examples):
        found, indices = lookup_feature_indices(features, vocab)
        examples[i] = indices.astype(np.int32), values[found]
    return vocab, examples


def _l1_penalty_factors(
    vocab: np.ndarray, feature_indices: list[np.ndarray], is_toxic: np.ndarray
) -> np.ndarray:
    """Compute per-feature L1 multipliers; a smaller shift in log-odds gets a larger penalty."""
    toxic_prior = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    counts = np.outer(
        [1 - toxic_prior, toxic_prior], np.full(len(vocab), PRIOR_EXAMPLES)
    )
    for indices, label in zip(feature_indices, is_toxic):
        counts[int(label), indices] += 1
    log_odds_ratio = np.log(counts[1] / counts[0] * (1 - toxic_prior) / toxic_prior)
    return np.where(vocab == _INTERCEPT, 0.0, 1 / (np.abs(log_odds_ratio) ** 3 + 0.01))


def _train_ftrl(
    settings: FtrlConfig, texts: list[bytes], labels: np.ndarray
) -> pa.Table:
    vocab, examples = _vectorize_examples(texts)
    penalties = _l1_penalty_factors(
        vocab, [indices for indices, _ in examples], labels > 0
    )
    linear = np.zeros(len(vocab))
    gradient_norm = np.zeros(len(vocab))
    for epoch in range(1, settings.passes + 1):
        l1 = epoch * settings.l1 * penalties
        l2 = epoch * settings.l2
        for (indices, values), is_toxic in zip(examples, labels > 0):
            z, norm = linear[indices], gradient_norm[indices]
            thresholded = np.maximum(np.abs(z) - l1[indices], 0.0)
            weights = np.copysign(thresholded, -z) / (
                (settings.beta + norm) / settings.alpha + l2
            )
            gradient = (sigmoid((weights * values).sum()) - is_toxic) * values
            gradient_norm[indices] = new_norm = np.sqrt(norm**2 + gradient**2)
            linear[indices] = (
                z + gradient - (new_norm - norm) / settings.alpha * weights
            )
    curvature = (settings.beta + gradient_norm) / settings.alpha + l2
    return pa.table(
        {"feature": vocab, "linear": linear, "curvature": curvature, "l1": l1}
    )
