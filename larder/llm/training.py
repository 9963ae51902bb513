"""Shared text classifier utilities for bounded sampling and data-parallel training."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import encode_utf8
from larder.runtime import materialize

# Default maximum number of labelled documents used to train a classifier.
MAX_EXAMPLES = 40_000
# Target number of examples and bytes of text that each learner holds in memory.
EXAMPLES_PER_LEARNER = 2_000
BYTES_PER_LEARNER = 8 * 1024**2


class SparseWeights(NamedTuple):
    """Nonzero weights of a linear model over hashed features."""

    features: np.ndarray
    values: np.ndarray

    def dense(self, num_features: int) -> np.ndarray:
        """Return a dense weight vector for lookups within a task."""
        weights = np.zeros(num_features, np.float32)
        weights[self.features] = self.values
        return weights


def collect_weights(df: DataFrame) -> SparseWeights:
    """Collect ``feature`` and ``weight`` to the driver; the hash space bounds the row count."""
    table = (
        df.select("feature", F.col("weight").cast("float")).toArrow().sort_by("feature")
    )
    return SparseWeights(table["feature"].to_numpy(), table["weight"].to_numpy())


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: Column | str,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample up to ``max_examples`` documents as ``id``, ``text`` and integer ``label``.

    Selects the labelled ids with the lowest hashes, so the sample is independent of storage layout.
    Labels with a null id, a null value or no matching document are ignored. Each id is deduplicated
    to its maximum label and its first text in byte order.
    """
    sampled_labels_df = (
        labels.groupBy(F.col(id_column).alias("id"))
        .agg(F.max(label).cast("int").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    return (
        texts_df.join(F.broadcast(sampled_labels_df), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )


def train_in_parallel(
    examples: DataFrame,
    train_fn: Callable[[list[bytes], np.ndarray], pa.Table],
    result_schema: str,
) -> tuple[DataFrame, int]:
    """Run ``train_fn(texts, labels)`` in parallel on hash-partitioned shards of the examples.

    Returns the learners' output rows and the number of learners. Shard assignment and row order
    depend only on the data, so a retried task produces the same result.
    """
    examples_df = materialize(
        examples.select("id", encode_utf8("text").alias("text"), "label")
    )
    num_examples, total_bytes = examples_df.agg(
        F.count("*"), F.sum(F.length("text"))
    ).first()
    num_learners = math.ceil(
        max(num_examples / EXAMPLES_PER_LEARNER, (total_bytes or 1) / BYTES_PER_LEARNER)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        return train_fn(shard["text"].to_pylist(), shard["label"].to_numpy())

    hashed_df = examples_df.select(
        F.xxhash64(F.lit("turn"), "id").alias("turn"), "text", "label"
    )
    sharded_df = hashed_df.withColumn(
        "learner", F.pmod("turn", F.lit(num_learners)).cast("int")
    )
    shards = sharded_df.repartitionById(num_learners, "learner").groupBy("learner")
    return shards.applyInArrow(train_shard, result_schema), num_learners


def find_repeated_features(features: list[np.ndarray]) -> np.ndarray:
    """Return the sorted features that occur more than once; singletons would only overfit."""
    sorted_features = np.concatenate(features)
    sorted_features.sort()
    duplicates = sorted_features[1:][sorted_features[1:] == sorted_features[:-1]]
    return duplicates[np.diff(duplicates, prepend=-1) != 0]


def lookup_feature_indices(
    features: np.ndarray, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``features`` found in the sorted ``vocab``, and their indices in it."""
    indices = vocab.searchsorted(features)
    found = indices < len(vocab)
    found[found] = vocab[indices[found]] == features[found]
    return found, indices[found]


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflowing for any margin."""
    return np.exp(-np.logaddexp(0.0, -margin))
