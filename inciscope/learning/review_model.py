"""Learn ensemble weights for each source of ingredient predictions from expert reviews.

There are too few reviews to learn word features, so the name model learns those from the larger set
of stored labels. The reviews only fit a ridge classifier that combines the name model, the stored
label and the external model's scores. Its normal equations need one fixed-size aggregation.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from inciscope.functions.impact import LABELS, SCORE_COLUMNS, best_label
from inciscope.learning.holdout import TEST, TRAIN, in_split, fraction_true, split
from inciscope.learning.name_model import NameModel, join_known_labels
from inciscope.operators.responses import combined_scores
from inciscope.operators.reviews import majority_verdicts
from inciscope.operators.rows import constant_rows
from inciscope.operators.scoring import dictionary_names
from inciscope.sources.scratch import materialize

log = logging.getLogger(__name__)

# Each source contributes one feature per label.
_SOURCES = ("stored_label", "stored_confidence", "outside_model", "name_model")
# Prior weights: with no reviews, all sources contribute equally to each label's score.
_UNIFORM_WEIGHTS = np.tile(np.eye(len(LABELS)), (len(_SOURCES), 1)) / len(_SOURCES)
_RIDGE = 1.0


@dataclass(frozen=True)
class ReviewAccuracy:
    """Overall test accuracy, plus model and stored-label accuracy on rows with a stored label."""

    model: float | None
    model_where_stored: float | None
    stored: float | None


@dataclass(frozen=True)
class ReviewModel:
    """A name model and a weight matrix with one row per feature and one column per label."""

    names: NameModel
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReviewModel":
        weights = spark.read.parquet(f"{path}/weights").first()["weights"]
        return cls(NameModel.load(spark, f"{path}/names"), np.array(weights))

    def predict(
        self, ingredients: DataFrame, emissions: DataFrame, responses: DataFrame
    ) -> DataFrame:
        """Return a ``predicted_label`` for every ingredient."""
        features = _build_features(ingredients, emissions, responses, self.names)
        return features.select("ingredient_id", self.label())

    def label(self) -> Column:
        features = [col("features")[index] for index in range(len(self.weights))]
        scores = [
            sum(x * w for x, w in zip(features, coefs))
            for coefs in self.weights.T.tolist()
        ]
        return best_label(scores).alias("predicted_label")


def retrain_from_reviews(
    ingredients: DataFrame,
    emissions: DataFrame,
    responses: DataFrame,
    reviews: DataFrame,
    model_path: str,
) -> tuple[DataFrame, ReviewAccuracy]:
    """Fit to the expert consensus, save the model to a new path and label the whole dictionary."""
    stored_label = col("known_label")
    expert_label = col("expert_label")
    labelled_names = join_known_labels(ingredients, emissions).filter(
        stored_label.isNotNull()
    )
    name_model = NameModel.train(labelled_names, f"{model_path}/names")
    dataset = materialize(
        _build_features(ingredients, emissions, responses, name_model)
        .join(
            majority_verdicts(reviews).select("ingredient_id", expert_label),
            "ingredient_id",
            "left",
        )
        .withColumn("split", split(expert_label.isNotNull(), "ingredient_id"))
    )
    model = ReviewModel(name_model, _fit_weights(dataset.filter(in_split(TRAIN))))
    weights_table = constant_rows(
        dataset.sparkSession, [{"weights": model.weights.tolist()}]
    )
    weights_table.write.parquet(f"{model_path}/weights")

    predictions = dataset.select(
        "ingredient_id", "split", expert_label, model.label(), stored_label
    )
    is_correct = col("predicted_label") == expert_label
    metrics = map(
        fraction_true,
        (
            is_correct,
            when(stored_label.isNotNull(), is_correct),
            stored_label == expert_label,
        ),
    )
    accuracy = ReviewAccuracy(*predictions.filter(in_split(TEST)).agg(*metrics).first())
    log.info("Review model saved at %s; %s", model_path, accuracy)
    return predictions.drop("known_label"), accuracy


def _build_features(
    ingredients: DataFrame,
    emissions: DataFrame,
    responses: DataFrame,
    name_model: NameModel,
) -> DataFrame:
    scores = array(*SCORE_COLUMNS)
    external_scores = combined_scores(responses).select(
        "inci_name", scores.alias("outside")
    )
    name_scores = name_model.score(dictionary_names(ingredients))
    label_one_hot = [
        col("known_label").eqNullSafe(label).cast("double") for label in LABELS
    ]
    features = concat(
        array(*label_one_hot),
        array(*(flag * zeroifnull("known_confidence") for flag in label_one_hot)),
        coalesce("outside", lit([0.0] * len(LABELS))),
        "own",
    )
    return (
        join_known_labels(ingredients, emissions)
        .join(name_scores.select("ingredient_id", scores.alias("own")), "ingredient_id")
        .join(external_scores, "inci_name", "left")
        .select("ingredient_id", "known_label", features.alias("features"))
    )


def _fit_weights(train: DataFrame) -> np.ndarray:
    targets = array(
        *((col("expert_label") == label).cast("double") for label in LABELS)
    )
    # Decimal sums are exact, so the fit does not depend on how the rows are partitioned.
    product = (col("x") * col("y")).cast("decimal(12, 9)")
    moment_sums = (
        train.select(posexplode("features").alias("i", "x"), "features", "expert_label")
        .select("i", "x", posexplode(concat("features", targets)).alias("j", "y"))
        .groupBy("i", "j")
        .agg(F.sum(product).cast("double"))
    )
    num_features = len(_UNIFORM_WEIGHTS)
    moments = np.zeros((num_features, num_features + len(LABELS)))
    for i, j, total in moment_sums.collect():
        moments[i, j] = total
    gram = moments[:, :num_features]
    cross_moments = moments[:, num_features:]
    return np.linalg.solve(
        gram + _RIDGE * np.eye(num_features), cross_moments + _RIDGE * _UNIFORM_WEIGHTS
    )
