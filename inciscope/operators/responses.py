"""Derive impact labels from the logged responses of an external text model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, struct, when

from inciscope.functions.impact import (
    CONFIDENCE_THRESHOLD,
    SCORE_COLUMNS,
    best_label,
    is_confident,
)
from inciscope.operators.scoring import with_top_label

PROMPTS = ("footprint", "sourcing")


def top_labels(
    responses: DataFrame, threshold: float | None = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Label the latest valid response per name and prompt, marking confident ones as accepted."""
    latest_responses = (
        _filter_valid_responses(responses)
        .groupBy("inci_name", "prompt")
        .agg(F.max(_timestamped_scores()).alias("newest"))
        .select("inci_name", "prompt", "newest.*")
    )
    return (
        with_top_label(latest_responses)
        .withColumn("accepted", is_confident(col("confidence_score"), threshold))
        .drop("scored_at", *SCORE_COLUMNS)
    )


def combined_scores(responses: DataFrame) -> DataFrame:
    """Return per-prompt labels and mean scores for each name, using the latest valid responses."""

    def mean_score(score_column: str) -> Column:
        first, second = (col(prompt)[score_column] for prompt in PROMPTS)
        return coalesce((first + second) / 2, first, second).alias(score_column)

    def prompt_label(prompt: str) -> Column:
        scores = [col(prompt)[score_column] for score_column in SCORE_COLUMNS]
        return best_label(scores).alias(f"{prompt}_label")

    return (
        _filter_valid_responses(responses)
        .filter(col("prompt").isin(*PROMPTS))
        .groupBy("inci_name")
        .agg(
            *(
                F.max(when(col("prompt") == p, _timestamped_scores())).alias(p)
                for p in PROMPTS
            )
        )
        .select(
            "inci_name", *map(prompt_label, PROMPTS), *map(mean_score, SCORE_COLUMNS)
        )
    )


def prompt_ensemble(responses: DataFrame) -> DataFrame:
    """Return each name's ensemble label and whether the two prompts agree."""
    return combined_scores(responses).select(
        "inci_name",
        "footprint_label",
        "sourcing_label",
        (col("footprint_label") == col("sourcing_label")).alias("prompts_agree"),
        best_label().alias("ensemble_label"),
        greatest(*SCORE_COLUMNS).alias("ensemble_confidence"),
    )


def _filter_valid_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(
        " AND ".join(f"{column} BETWEEN 0 AND 1" for column in SCORE_COLUMNS)
    )


def _timestamped_scores() -> Column:
    return struct("scored_at", "response_id", *SCORE_COLUMNS)
