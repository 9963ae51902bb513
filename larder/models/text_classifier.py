"""Sparse logistic regression on bag-of-words features from text columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import tokenize_words
from larder.functions.values import nested_literal
from larder.runtime import materialize, scratch_folder

# Number of feature hash buckets, regardless of input size. Only buckets seen in training get
# weights, one per label, which bounds the model size without dropping any words.
HASH_BUCKETS = 1 << 18
PASSES = 15


@dataclass(frozen=True)
class TextClassifier:
    """Predicts one of ``labels`` from untruncated text, ignoring case and nulls."""

    columns: Sequence[str]
    labels: Sequence[str]
    model: PipelineModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        columns: Sequence[str],
        label_column: str,
        default: str,
    ) -> "TextClassifier":
        """Fit on all examples, whose labels must be non-null; with none, predict ``default``."""
        label_counts = dict(examples.groupBy(label_column).count().collect())
        labels = sorted(label_counts, key=lambda name: (-label_counts[name], name)) or [
            default
        ]
        if len(labels) == 1:
            return cls(columns, labels, None)

        label_index = (
            F.array_position(
                nested_literal(labels, "array<string>"), F.col(label_column)
            )
            - 1
        )
        # Collapse duplicates into weighted rows to avoid repeated tokenization and training work.
        weighted_df = examples.groupBy(
            *columns, label_index.alias("label_index")
        ).count()
        training_df = materialize(
            weighted_df.select(
                _hash_features(columns), F.col("label_index").alias("label"), "count"
            )
        )
        vectorizer = CountVectorizer(
            inputCol="buckets",
            outputCol="features",
            vocabSize=HASH_BUCKETS + 1,
            binary=True,
        ).fit(training_df)
        # L1 drops words whose correlation with the label is within noise, which scales as 1/sqrt(n).
        penalty = min(0.02, 1 / math.sqrt(sum(label_counts.values())))
        estimator = LogisticRegression(
            weightCol="count", maxIter=PASSES, regParam=penalty, elasticNetParam=1.0
        )
        lr_model = _strip_training_summary(
            estimator.fit(vectorizer.transform(training_df)), examples.sparkSession
        )
        return cls(columns, labels, PipelineModel([vectorizer, lr_model]))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely label as ``predicted`` and a per-label ``probabilities`` map."""
        if self.model is None:
            scored_df = df.withColumn("scores", F.array(F.lit(1.0)))
        else:
            features_df = df.select("*", _hash_features(self.columns))
            # Round because the last digits depend on task completion order.
            scores = F.transform(
                vector_to_array(F.col("probability")), lambda p: F.round(p, 6)
            )
            scored_df = self.model.transform(features_df).withColumn("scores", scores)
        labels = nested_literal(list(self.labels), "array<string>")
        best_index = F.array_position("scores", F.array_max("scores")).cast("int")
        return scored_df.select(
            *df.columns,
            F.element_at(labels, best_index).alias("predicted"),
            F.map_from_arrays(labels, "scores").alias("probabilities"),
        )


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Drop a binary model's training summary, whose SparkSession is not always serializable."""
    if model.numClasses > 2:
        return model
    path = f"{scratch_folder(spark, 'model').path}/model"
    model.save(path)
    return LogisticRegressionModel.load(path)


def _hash_features(columns: Sequence[str]) -> Column:
    # Uppercase first so that characters such as the sharp s case-fold like their uppercase forms.
    tokens = F.array_distinct(
        tokenize_words(F.concat_ws(" ", *map(F.upper, columns)), min_length=2)
    )
    buckets = F.transform(
        tokens, lambda word: F.pmod(F.hash(word), F.lit(HASH_BUCKETS))
    )
    # Append a constant bucket to every text so that examples with no words can still be fitted.
    return F.array_append(buckets, HASH_BUCKETS).cast("array<string>").alias("buckets")
