"""Predict a recall's hazard or class from its text when the rules and the source provide none."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.hazard import OTHER
from larder.models.text_classifier import TextClassifier
from larder.schema import CLASS_ONE, CLASSES, KEY, REASON

# Reviews whose id is a multiple of this are held out from training to measure accuracy.
HOLDOUT_MODULUS = 5


def suggest_hazards(reviews_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Train on hand-labelled reasons, then predict hazards for holdouts and ``other`` recalls."""
    is_holdout = F.col("review_id") % HOLDOUT_MODULUS == 0
    classifier = TextClassifier.fit(
        reviews_df.filter(~is_holdout), [REASON], "reviewed_label", OTHER
    )

    def select_inputs(df: DataFrame, source: str, id_col: str) -> DataFrame:
        record_id = F.col(id_col).cast("string").alias("id")
        return df.select(F.lit(source).alias("source"), record_id, REASON)

    holdout_df = select_inputs(reviews_df.filter(is_holdout), "review", "review_id")
    unlabelled_df = select_inputs(
        silver_df.filter(F.col("hazard_category") == OTHER), "recall", KEY
    )
    return classifier.predict(holdout_df.unionByName(unlabelled_df)).select(
        "source",
        "id",
        F.col("predicted").alias("predicted_label"),
        F.col("probabilities")[F.col("predicted")].alias("confidence"),
    )


def predict_classes(silver_df: DataFrame, training_cutoff: date) -> DataFrame:
    """Train on classified recalls reported before the cutoff and predict the class of the rest."""
    feature_cols = [REASON, "product_description"]
    is_training = (F.col("report_date") < training_cutoff) & F.col(
        "classification"
    ).isin(*CLASSES)
    classifier = TextClassifier.fit(
        silver_df.filter(is_training), feature_cols, "classification", CLASS_ONE
    )
    scoring_df = silver_df.filter(~is_training.eqNullSafe(True)).select(
        KEY, "classification", *feature_cols
    )
    return classifier.predict(scoring_df).select(
        KEY,
        "classification",
        F.col("predicted").alias("predicted_class"),
        F.coalesce(F.col("probabilities")[CLASS_ONE], F.lit(0.0)).alias(
            "class_one_probability"
        ),
    )
