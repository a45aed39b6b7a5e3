"""A lightweight naive Bayes classifier over the words in ingredient names.

The model is a table of counts per word, so it is trained by one aggregation, applied by a join and
saved as Parquet, regardless of vocabulary size.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    greatest,
    lit,
    zeroifnull,
)

from inciscope.functions.impact import LABELS, SCORE_COLUMNS, is_label
from inciscope.functions.text import distinct_words
from inciscope.learning.holdout import TEST, TRAIN, in_split, fraction_true, split
from inciscope.operators.joins import lookup_join
from inciscope.operators.scoring import dictionary_names, label_names
from inciscope.sources.scratch import materialize

log = logging.getLogger(__name__)

_SCHEMA = "word string, low bigint, medium bigint, high bigint"
# This token is appended to every training name, so its counts are the label totals.
_BIAS_TOKEN = ""
# Pseudo-count that smooths each word's label distribution towards the prior.
_SMOOTHING = 10
# Evidence is summed as fixed-point multiples of this unit, so the total is order-independent.
_EVIDENCE_UNIT = 1e-9


@dataclass(frozen=True)
class NameModel:
    """Label counts per word. Implements `Scorer` for use in the classification jobs."""

    counts: DataFrame
    method: str = "name-model"

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> "NameModel":
        """Train on ``inci_name`` and ``known_label``, and save the model to a new path."""
        counts = (
            examples.select(explode(_tokenize_name()).alias("word"), "known_label")
            .groupBy("word")
            .agg(
                *(
                    count_if(col("known_label") == label).alias(label)
                    for label in LABELS
                )
            )
        )
        counts.write.parquet(path)
        return cls.load(examples.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NameModel":
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def score(self, names: DataFrame) -> DataFrame:
        totals = self.counts.filter(col("word") == _BIAS_TOKEN).first()
        smoothed_totals = {
            label: 1 + (totals[label] if totals else 0) for label in LABELS
        }

        def compute_logit(label: str) -> Column:
            prior = smoothed_totals[label] / sum(smoothed_totals.values())
            word_count = sum(map(col, LABELS))
            posterior = (col(label) + _SMOOTHING * prior) / (word_count + _SMOOTHING)
            evidence = (F.log(posterior / prior) / _EVIDENCE_UNIT).cast("bigint")
            total_evidence = zeroifnull(F.sum(evidence)) * _EVIDENCE_UNIT
            return (F.log(lit(prior)) + total_evidence).alias(label)

        exp_logits = [exp(col(label) - greatest(*LABELS)) for label in LABELS]
        words = names.withColumn("word", explode_outer(distinct_words("inci_name")))
        return (
            lookup_join(words, self.counts, "word", "left")
            .groupBy("ingredient_id", "inci_name")
            .agg(*map(compute_logit, LABELS))
            .withColumns(
                {
                    name: x / sum(exp_logits)
                    for name, x in zip(SCORE_COLUMNS, exp_logits)
                }
            )
            .drop(*LABELS)
        )


def join_known_labels(ingredients: DataFrame, emissions: DataFrame) -> DataFrame:
    """Left join each name to its stored ``known_label`` and ``known_confidence``."""
    label = col("estimated_impact")
    known_labels = emissions.filter(is_label(label)).select(
        "ingredient_id",
        label.alias("known_label"),
        col("confidence_score").alias("known_confidence"),
    )
    return dictionary_names(ingredients).join(known_labels, "ingredient_id", "left")


def learn_ingredient_labels(
    ingredients: DataFrame, emissions: DataFrame, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train on stored labels; return predictions for the whole dictionary and the test accuracy."""
    names = join_known_labels(ingredients, emissions).withColumn(
        "split", split(col("known_label").isNotNull(), "ingredient_id")
    )
    model = NameModel.train(names.filter(in_split(TRAIN)), model_path)
    predictions = materialize(
        names.join(
            label_names(dictionary_names(ingredients), model), "ingredient_id"
        ).select(
            "ingredient_id",
            "split",
            "known_label",
            col("estimated_impact").alias("predicted_label"),
            col("confidence_score").alias("confidence"),
        )
    )
    is_correct = col("predicted_label") == col("known_label")
    accuracy = (
        predictions.filter(in_split(TEST)).agg(fraction_true(is_correct)).first()[0]
    )
    log.info("Name model saved at %s; test accuracy %s", model_path, accuracy)
    return predictions, accuracy


def _tokenize_name() -> Column:
    return array_append(distinct_words("inci_name"), _BIAS_TOKEN)
