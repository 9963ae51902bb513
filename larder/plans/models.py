"""Query plans for ML models, tested on holdout data or against a direct solution instead of SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.models.lag_effects import expected_lags
from larder.models.themes import cluster_unlabelled_reasons
from larder.models.triage import predict_classes, suggest_hazards
from larder.plans.snapshot import TODAY
from larder.sources.tables import read_silver, read_table

TRAINING_CUTOFF = date(2025, 1, 1)


def hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on hand-labelled reasons and predict a hazard for recalls categorized as ``other``."""
    reviews = read_table(spark, data_dir, "hazard_reviews")
    return suggest_hazards(reviews, read_silver(spark, data_dir))


def severity_model(
    spark: SparkSession, data_dir: str, trained_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the classification of each recent or unclassified recall from its text."""
    return predict_classes(
        read_table(spark, data_dir, "silver_recalls"), trained_before
    )


def disclosure_lag_model(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare observed disclosure lag with the lag predicted from year, class and hazard."""
    return expected_lags(read_silver(spark, data_dir), today)


def other_reason_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unlabelled reasons into topics, as candidates for new hazard categories."""
    return cluster_unlabelled_reasons(read_silver(spark, data_dir))
