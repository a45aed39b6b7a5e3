"""Score ingredient names against the impact labels with a pluggable scorer.

Scoring runs over the ingredient dictionary, never over the links, so each name is scored once
regardless of how many products use it.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, greatest, lit, pandas_udf, when

from inciscope.functions.impact import LABELS, SCORE_COLUMNS, best_label
from inciscope.functions.text import distinct_words
from inciscope.operators.joins import lookup_join

# Hypothesis templates; the placeholder is replaced with a label.
FOOTPRINT_TEMPLATE = "The environmental CO2 impact of this ingredient is {}"
SOURCING_TEMPLATE = (
    "This ingredient has a {} environmental impact due to production and sourcing."
)

ZERO_SHOT_METHOD = "zero-shot-distilbart"

# (names, labels, hypothesis template) -> one row of label probabilities per name
BatchModel = Callable[[Sequence[str], Sequence[str], str], ArrayLike]


class Scorer(Protocol):
    """Predicts label probabilities for ingredient names. ``method`` is stored with the results."""

    method: str

    def score(self, names: DataFrame) -> DataFrame:
        """Return ingredient_id and inci_name with score_low, score_medium and score_high."""


@dataclass(frozen=True)
class BatchScorer:
    """Runs any Python model on the executors, ``batch_size`` names at a time."""

    model: BatchModel
    method: str
    template: str = FOOTPRINT_TEMPLATE
    batch_size: int = 32

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")

    def score(self, names: DataFrame) -> DataFrame:
        model = self.model
        template = self.template
        batch_size = self.batch_size

        @pandas_udf(", ".join(f"{column} double" for column in SCORE_COLUMNS))
        def predict_probabilities(
            chunks: Iterator[pd.Series],
        ) -> Iterator[pd.DataFrame]:
            for chunk in chunks:
                scores = np.empty((len(chunk), len(LABELS)))
                # Models pad a batch to its longest text, so sort by length to minimize padding.
                sorted_indices = np.argsort(chunk.str.len().to_numpy(), kind="stable")
                for start in range(0, len(chunk), batch_size):
                    batch_indices = sorted_indices[start : start + batch_size]
                    predictions = model(
                        chunk.iloc[batch_indices].tolist(), LABELS, template
                    )
                    scores[batch_indices] = np.reshape(
                        predictions, (len(batch_indices), len(LABELS))
                    )
                yield pd.DataFrame(scores, columns=SCORE_COLUMNS)

        # Names are small but slow to score, so size-based partitioning would create too few tasks.
        cores = names.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(cores, names.count() // batch_size + 1)
        # Mark the UDF nondeterministic so that Spark does not duplicate it in filters on its result.
        scores = predict_probabilities.asNondeterministic()("inci_name")
        return (
            names.repartition(num_partitions, "ingredient_id")
            .withColumn("scores", scores)
            .select("ingredient_id", "inci_name", "scores.*")
        )


@dataclass(frozen=True)
class LexiconScorer:
    """A lexicon-based alternative to a text model, implemented as a join.

    A label's weight is 1 plus the weights of its terms that match the name's distinct words.
    Scores are the three label weights normalized to sum to 1.
    """

    lexicon: DataFrame
    method: str = "lexicon"

    def score(self, names: DataFrame) -> DataFrame:
        terms = self.lexicon.where(col("weight") >= 1)
        words = names.withColumn("term", explode_outer(distinct_words("inci_name")))
        weights = [
            1 + F.sum(when(col("impact_label") == label, col("weight")).otherwise(0))
            for label in LABELS
        ]
        return (
            lookup_join(words, terms, "term", "left")
            .groupBy("ingredient_id", "inci_name")
            .agg(
                *(
                    (weight / sum(weights)).alias(name)
                    for name, weight in zip(SCORE_COLUMNS, weights)
                )
            )
        )


def dictionary_names(ingredients: DataFrame) -> DataFrame:
    """Project the ingredient dictionary to the scorer input schema."""
    return ingredients.select(col("id").alias("ingredient_id"), "inci_name")


def pending_names(ingredients: DataFrame, emissions: DataFrame) -> DataFrame:
    """Return the names with no stored result. Any row in ``emissions`` counts, even if invalid."""
    return dictionary_names(ingredients).join(emissions, "ingredient_id", "left_anti")


def with_top_label(scored: DataFrame) -> DataFrame:
    """Add the most probable label, ``estimated_impact``, and its ``confidence_score``."""
    return scored.withColumns(
        {"estimated_impact": best_label(), "confidence_score": greatest(*SCORE_COLUMNS)}
    )


def label_names(names: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each name with its most probable label, confidence score and scoring method."""
    labelled = with_top_label(scorer.score(names)).drop(*SCORE_COLUMNS)
    return labelled.withColumn("method", lit(scorer.method))
