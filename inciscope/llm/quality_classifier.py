"""A quality classifier trained only on trusted positives and unlabelled text (PU learning).

It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator" (2017). The class prior comes from best bin estimation on a preliminary classifier,
as in Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).

Each feature is discretised into a few bins, so a document maps to one cell of a fixed grid. Spark
counts the documents and positives per cell. These counts give the exact risk over the whole corpus
without sampling, and at most one row per cell is collected to the driver.
"""

import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, exp, expr, lit, struct, when

from inciscope.llm.corpus import text_or_empty
from inciscope.llm.text_statistics import (
    text_statistics_column,
    compute_text_statistics,
)
from inciscope.operators.joins import lookup_join
from inciscope.sources.scratch import materialize

MIN_SCORE = 0.3

# Maps each feature, a SQL expression over the text statistics, to its bin edges.
FEATURES = {
    "n_words": (1, 10, 50),
    "try_divide(word_chars, n_words)": (3, 8, 12),
    "try_divide(n_symbols, n_words)": (0.05, 0.2),
    "try_divide(n_exclamations, n_words)": (0.2, 0.5),
    "try_divide(n_capitals, word_chars)": (0.2, 0.4),
    "try_divide(n_digits, word_chars)": (0.1, 0.3),
    "try_divide(n_doubled_words, n_words)": (0.1, 0.2, 0.35),
    "try_divide(n_repeat_words, n_words)": (0.2, 0.4, 0.7),
    "try_divide(n_dup_lines, n_lines)": (0.3, 0.6),
}

_TRAINING_STEPS = 800
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A logistic model with one weight per bin edge in `FEATURES`, and its class prior."""

    bias: float
    weights: tuple[float, ...]
    prior: float

    def score(self, statistics: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``accepted`` per `compute_text_statistics` row."""
        scored = statistics.select("doc_id", self._score().alias("score"))
        return scored.withColumn("accepted", col("score") >= min_score)

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the full rows whose ``text`` scores at least ``min_score``, without a shuffle."""
        with_stats = docs.select(
            struct("*").alias("row"), text_statistics_column(text_or_empty()).alias("n")
        )
        return (
            with_stats.select("row", "n.*")
            .filter(self._score() >= min_score)
            .select("row.*")
        )

    def _score(self) -> Column:
        terms = (
            indicator * weight
            for indicator, weight in zip(_threshold_features(), self.weights)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))


def classify_quality(
    docs: DataFrame,
    positives: DataFrame,
    min_score: float = MIN_SCORE,
    prior: float | None = None,
) -> DataFrame:
    """Train on the ``doc_id`` values in ``positives`` and score every row, in one pass.

    Returns ``doc_id``, ``score`` and ``accepted``. A row's score depends only on its text.

    There is one output row per input row, and rows with a null id are treated as unlabelled. Null
    text is scored as empty text. Null, duplicate and unknown ids in ``positives`` are ignored. If
    there are no positives to train on, every score is 0.5.
    """
    statistics = materialize(compute_text_statistics(docs))
    return fit_quality_model(statistics, positives, prior).score(statistics, min_score)


def drop_low_quality(
    docs: DataFrame,
    positives: DataFrame,
    min_score: float = MIN_SCORE,
    prior: float | None = None,
) -> DataFrame:
    """Return the rows accepted by `classify_quality`, with all their columns.

    The texts are read twice, for training and for scoring, and are never shuffled. Each row is
    scored on its own text, even if its id is null or duplicated.
    """
    return fit_quality_model(compute_text_statistics(docs), positives, prior).accepted(
        docs, min_score
    )


def fit_quality_model(
    statistics: DataFrame, positives: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit on `compute_text_statistics` output. ``prior`` is the fraction of good texts, if known."""
    indicators = _threshold_features()
    cell_id = functools.reduce(
        operator.add, (bit * (1 << position) for position, bit in enumerate(indicators))
    )
    trusted = positives.select(
        col("doc_id").cast("bigint"), lit(1).alias("trusted")
    ).distinct()
    cell_counts = (
        lookup_join(
            statistics.select("doc_id", cell_id.alias("cell")),
            trusted,
            "doc_id",
            "left",
        )
        .groupBy("cell")
        .agg(count("trusted").alias("positives"), count("*").alias("documents"))
        .toArrow()
        .sort_by("cell")
    )
    cell_ids, positive_counts, unlabelled_counts = (
        column.to_numpy() for column in cell_counts.columns
    )
    if not positive_counts.any():
        return QualityModel(0.0, (0.0,) * len(indicators), 0.5)
    bits = (cell_ids[:, None] >> np.arange(len(indicators))) & 1
    features = np.column_stack([np.ones(len(cell_ids)), bits])
    prior = (
        estimate_prior(features, positive_counts, unlabelled_counts)
        if prior is None
        else prior
    )
    bias, *weights = _minimise_risk(
        features, positive_counts, unlabelled_counts, prior
    ).tolist()
    return QualityModel(bias, tuple(weights), prior)


def estimate_prior(
    features: np.ndarray, positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the positive class prior from per-cell positive and unlabelled counts.

    For any set of cells, its fraction of the corpus is at least the prior times its fraction of the
    positives, with equality if it contains no negatives. Cells are ranked by a positive-versus-
    unlabelled classifier, and the top-ranked set with the lowest upper confidence bound is used.
    """
    p = positive_counts / positive_counts.sum()
    u = unlabelled_counts / unlabelled_counts.sum()
    weights = _run_adam(
        features, lambda margins: (p + u) * _sigmoid(margins) - p, positive_counts.sum()
    )
    order = np.argsort(-(features @ weights), kind="stable")
    top_p = np.maximum(np.cumsum(p[order]), 1e-12)
    top_u = np.cumsum(u[order])
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_index = np.argmin((top_u + error_bound) / top_p)
    return float(min(top_u[best_index] / top_p[best_index], 1))


def _minimise_risk(
    features: np.ndarray,
    positive_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
) -> np.ndarray:
    positive_mass = prior * positive_counts / positive_counts.sum()
    negative_mass = unlabelled_counts / unlabelled_counts.sum() - positive_mass

    def compute_gradient(margins: np.ndarray) -> np.ndarray:
        scores = _sigmoid(margins)
        # A negative-class risk below zero indicates overfitting, so use gradient ascent on it.
        if negative_mass @ np.logaddexp(0, margins) < 0:
            return -negative_mass * scores
        return positive_mass * (scores - 1) + negative_mass * scores

    return _run_adam(features, compute_gradient, positive_counts.sum())


def _run_adam(
    features: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_examples: int,
) -> np.ndarray:
    """Run Adam on per-cell loss gradients, with an L2 penalty that shrinks as ``n_examples`` grows."""
    weights, momentum, variance = np.zeros((3, features.shape[1]))
    l2_penalty = np.r_[0, np.full(len(weights) - 1, 0.3 / n_examples + 1e-4)]
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_fn(features @ weights) @ features + l2_penalty * weights
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        scale = np.sqrt(variance / (1 - 0.999**step)) + 1e-8
        weights = (
            weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * momentum / scale
        )
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _threshold_features() -> list[Column]:
    return [
        when(expr(feature) >= edge, 1).otherwise(0)
        for feature, edges in FEATURES.items()
        for edge in edges
    ]
