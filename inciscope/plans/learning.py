"""Models that impute missing catalog values. Each logs its score on a holdout set."""

from pyspark.sql import DataFrame, SparkSession

from inciscope.learning import (
    calibration,
    categories,
    name_model,
    percentages,
    review_model,
)
from inciscope.schema import (
    EMISSIONS,
    INGREDIENTS,
    LINKS,
    MODEL_SCORES,
    PRODUCTS,
    REVIEWS,
)
from inciscope.sources.scratch import scratch_path
from inciscope.sources.snapshot import Snapshot


def learn_ingredient_labels(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a name classifier on the stored labels, and label the whole dictionary."""
    input_dfs = map(Snapshot(spark, data_dir).read, (INGREDIENTS, EMISSIONS))
    path = model_path or scratch_path(spark, "name-model")
    predictions, _ = name_model.learn_ingredient_labels(*input_dfs, path)
    return predictions


def retrain_from_reviews(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on expert reviews to correct the stored labels and predict missing ones."""
    input_dfs = map(
        Snapshot(spark, data_dir).read, (INGREDIENTS, EMISSIONS, MODEL_SCORES, REVIEWS)
    )
    path = model_path or scratch_path(spark, "review-model")
    predictions, _ = review_model.retrain_from_reviews(*input_dfs, path)
    return predictions


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each confidence score to the probability that an expert agrees with the label."""
    snapshot = Snapshot(spark, data_dir)
    return calibration.calibrate_confidence(
        snapshot.read(EMISSIONS), snapshot.read(REVIEWS)
    )


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product from its ingredients."""
    snapshot = Snapshot(spark, data_dir)
    predictions, _ = categories.predict_categories(
        snapshot.read(PRODUCTS), snapshot.read(LINKS)
    )
    return predictions


def impute_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product-ingredient link's percentage from its rank in the ingredient list."""
    predictions, _ = percentages.impute_percentages(
        Snapshot(spark, data_dir).read(LINKS)
    )
    return predictions
