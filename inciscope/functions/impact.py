"""The impact scale: labels, numeric values, score bands and confidence thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, get, greatest, isnan, lit, when

LABELS = ("low", "medium", "high")
SCORE_COLUMNS = tuple(f"score_{label}" for label in LABELS)
UNKNOWN = "unknown"
UNCLASSIFIED = "unclassified"
NEUTRAL_VALUE = 1.5
CONFIDENCE_THRESHOLD = 0.6

# The band boundaries 1.5 and 2.5 apply to scores rounded to 9 decimals, so floating-point error in
# a sum cannot change a product's band. These are the smallest scores that round to each boundary.
_MEDIUM_THRESHOLD = 1.4999999995
_HIGH_THRESHOLD = 2.4999999995


def is_label(label: Column) -> Column:
    """Check whether the label is exactly low, medium or high."""
    return label.isin(*LABELS)


def impact_value(label: Column) -> Column:
    """Map the exact labels low, medium and high to 1, 2 and 3, and anything else to null."""
    return when(label == "low", 1).when(label == "medium", 2).when(label == "high", 3)


def impact_band(score: Column) -> Column:
    """Map a score between 1 and 3 to its impact label, preserving nulls."""
    return (
        when(score < _MEDIUM_THRESHOLD, "low")
        .when(score < _HIGH_THRESHOLD, "medium")
        .when(score.isNotNull(), "high")
    )


def best_label(scores: Sequence[Column | str] = SCORE_COLUMNS) -> Column:
    """Return the argmax label of the low, medium and high scores. Ties go to the lower label."""
    position = array_position(array(*scores), greatest(*scores))
    return get(lit(list(LABELS)), (position - 1).cast("int"))


def is_confident(confidence: Column, threshold: float | None) -> Column:
    """Check that the confidence is neither null nor NaN and meets the threshold, if one is set."""
    is_number = confidence.isNotNull() & ~isnan(confidence)
    return is_number if threshold is None else is_number & (confidence >= threshold)
