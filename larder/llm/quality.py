"""Text quality grading using cumulative-link ordinal regression over hashed features.

A weight vector maps each text to a latent score, and ordered thresholds divide the scores into
grades: ``P(grade > g) = sigmoid(score - threshold[g])`` (McCullagh, "Regression models for ordinal
data", 1980). Parallel learners each maximise the likelihood on a subset of the labelled examples,
and Spark averages their parameters, which preserves the threshold order.
"""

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

HASH_BITS = 20
_REPETITION_FEATURE_INDEX = 1 << HASH_BITS
_NUM_FEATURES = _REPETITION_FEATURE_INDEX + 1


def _classify_byte(byte: bytes) -> int:
    """Classify a byte as whitespace (0), word character (1) or punctuation (2).

    Punctuation runs are tokens and case is preserved, as both help distinguish junk from prose.
    """
    if byte.isspace():
        return 0
    return 1 if byte.isalnum() or not byte.isascii() else 2


_WORD_PUNCT_BYTE_CLASSES = build_byte_classes(_classify_byte)


@dataclass(frozen=True)
class AdamConfig:
    """Full-batch Adam hyperparameters: learning rate, step count and L2 penalty on the weights."""

    rate: float = 0.5
    steps: int = 60
    l2: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Up to ``2 ** HASH_BITS + 1`` weights and the increasing thresholds between adjacent grades."""

    weights: SparseWeights
    thresholds: tuple[float, ...]

    def place(self, text: Column | str) -> Column:
        """Return the latent quality score of the full text."""
        weights = self.weights
        return map_texts(
            text, lambda: partial(_score_texts, weights.dense(_NUM_FEATURES)), "double"
        )


def fit_quality_model(
    examples: DataFrame, grades: int, settings: AdamConfig = AdamConfig()
) -> QualityModel:
    """Train a model for grades ``0 .. grades - 1`` on the output of ``training.sample_examples``.

    Out-of-range labels are clipped, and a grade may have no examples. With no examples at all,
    every grade is equally likely.
    """
    if grades < 2:
        raise ValueError("An ordinal scale needs at least two grades.")
    learner_params, num_learners = train_in_parallel(
        examples,
        partial(_fit_ordinal_regression, grades, settings),
        "feature int, weight double",
    )
    mean_weight = (F.sum("weight") / num_learners).alias("weight")
    features, values = collect_weights(
        learner_params.groupBy("feature").agg(mean_weight)
    )
    is_weight = features < _NUM_FEATURES
    thresholds = (
        values[~is_weight]
        if len(features)
        else _compute_prior_thresholds(np.zeros(grades))
    )
    weights = SparseWeights(features[is_weight], values[is_weight])
    return QualityModel(weights, tuple(thresholds.tolist()))


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``selected``.

    A row is selected if that probability is at least ``min_probability``. Every row is graded on
    its full text alone, so duplicates get identical results. Null or blank text gets grade 0 with
    probability 1. Existing columns with these three names are overwritten; all others are kept.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}.")
    score = model.place(text_column)
    tail_probs = [1 / (1 + F.exp(threshold - score)) for threshold in model.thresholds]
    tail_prob = tail_probs[min_grade - 1]
    grade_columns = {"expected_grade": sum(tail_probs), "tail_probability": tail_prob}
    return docs.withColumns(grade_columns | {"selected": tail_prob >= min_probability})


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit-norm rows: square roots of relative unigram and bigram frequencies.

    Each bigram counts once per text. Further occurrences of any bigram are added to a single
    shared repetition feature.
    """
    tokens = hash_tokens(texts, _WORD_PUNCT_BYTE_CLASSES)
    unigrams, (text_indices, bigrams, counts) = (
        count_features_per_text(
            ngrams.owners, (ngrams.hashes >> (64 - HASH_BITS)).view(np.int64)
        )
        for ngrams in (tokens, hash_token_pairs(tokens, 1))
    )
    repeat_counts = np.bincount(text_indices, counts - 1)
    repeat_indices = np.flatnonzero(repeat_counts).astype(np.int32)
    repetition = (
        repeat_indices,
        np.full_like(repeat_indices, _REPETITION_FEATURE_INDEX),
        repeat_counts[repeat_indices],
    )
    distinct_bigrams = text_indices, bigrams, np.ones_like(counts)
    text_indices, features, counts = map(
        np.concatenate, zip(unigrams, distinct_bigrams, repetition)
    )
    return (
        text_indices,
        features,
        np.sqrt(
            counts / np.bincount(text_indices, counts)[text_indices], dtype=np.float32
        ),
    )


def _score_texts(weights: np.ndarray, texts: list[bytes]) -> pa.Array:
    text_indices, features, values = _extract_features(texts)
    scores = np.bincount(text_indices, weights[features] * values, len(texts))
    return pa.array(
        np.where(np.bincount(text_indices, minlength=len(texts)), scores, -np.inf)
    )


def _compute_prior_thresholds(grade_counts: np.ndarray) -> np.ndarray:
    """Return thresholds at which a score of 0 predicts the Laplace-smoothed grade distribution."""
    cum_counts = np.cumsum(grade_counts + 1.0)
    return np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1]))


def _build_design_matrix(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the features to train on and their COO design matrix as rows, columns and values."""
    parts, row_offset = [], 0
    for chunk in chunk_by_size(texts):
        text_indices, features, values = _extract_features(chunk)
        parts.append((text_indices + row_offset, features, values))
        row_offset += len(chunk)
    rows, features, values = map(np.concatenate, zip(*parts))
    vocabulary = find_repeated_features([features])
    in_vocabulary, columns = lookup_feature_indices(features, vocabulary)
    return (
        vocabulary,
        rows[in_vocabulary].astype(np.intp),
        columns,
        values[in_vocabulary],
    )


def _params_to_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (first threshold, then log gaps) to increasing thresholds."""
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _compute_loss_gradients(
    scores: np.ndarray, threshold_params: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return negative log-likelihood gradients with respect to scores and threshold parameters."""
    bounds = np.concatenate(
        [[-np.inf], _params_to_thresholds(threshold_params), [np.inf]]
    )
    lower = bounds[targets]
    upper = bounds[targets + 1]
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    grad_bounds = np.bincount(targets, prob_below + gap_term, len(bounds))
    grad_bounds -= np.bincount(targets + 1, prob_above + gap_term, len(bounds))
    grad_increments = np.cumsum(grad_bounds[-2:0:-1])[::-1]
    return prob_above - prob_below, grad_increments * np.concatenate(
        [[1.0], np.exp(threshold_params[1:])]
    )


def _fit_ordinal_regression(
    grades: int, settings: AdamConfig, texts: list[bytes], labels: np.ndarray
) -> pa.Table:
    vocabulary, rows, columns, values = _build_design_matrix(texts)
    # One featureless pseudo-example per grade keeps thresholds of unused grades finite and distinct.
    targets = np.concatenate([labels.clip(0, grades - 1), np.arange(grades)])
    prior = _compute_prior_thresholds(np.bincount(targets))
    parameters = np.concatenate(
        [np.zeros(len(vocabulary)), prior[:1], np.log(np.diff(prior))]
    )
    weights, threshold_params = np.split(parameters, [len(vocabulary)])

    momentum = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    for step in range(1, settings.steps + 1):
        scores = np.bincount(rows, weights[columns] * values, len(targets))
        grad_scores, grad_threshold_params = _compute_loss_gradients(
            scores, threshold_params, targets
        )
        grad_weights = np.bincount(columns, grad_scores[rows] * values, len(vocabulary))
        gradient = np.concatenate(
            [grad_weights + settings.l2 * weights, grad_threshold_params]
        )
        momentum += (gradient - momentum) * 0.1
        variance += (gradient**2 - variance) * 0.01
        denominator = np.sqrt(variance / (1 - 0.99**step)) + 1e-8
        parameters -= settings.rate * momentum / (1 - 0.9**step) / denominator

    features = np.concatenate(
        [vocabulary, _NUM_FEATURES + np.arange(grades - 1, dtype=np.int32)]
    )
    return pa.table(
        {
            "feature": features,
            "weight": np.concatenate(
                [weights, _params_to_thresholds(threshold_params)]
            ),
        }
    )
