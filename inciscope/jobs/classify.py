"""Classify ingredients and persist their impact labels."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp

from inciscope.functions.impact import CONFIDENCE_THRESHOLD, is_confident
from inciscope.jobs.rate import rate, refresh_ratings
from inciscope.operators.numbering import iter_chunks
from inciscope.operators.responses import top_labels
from inciscope.operators.rows import cached
from inciscope.operators.scoring import (
    ZERO_SHOT_METHOD,
    Scorer,
    dictionary_names,
    label_names,
    pending_names,
)
from inciscope.schema import EMISSIONS, INGREDIENTS, REJECTED_NAMES
from inciscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHUNK_SIZE = 1000


@dataclass(frozen=True)
class ClassifySummary:
    """Counts of accepted names and of names written to ``rejected_ingredients``."""

    accepted: int
    rejected: int


def classify(
    warehouse: Warehouse,
    scorer: Scorer,
    threshold: float = CONFIDENCE_THRESHOLD,
    use_threshold: bool = True,
    chunk_size: int | None = CHUNK_SIZE,
) -> ClassifySummary:
    """Classify the names that have no result yet, then recompute all product ratings.

    Names below the threshold stay pending; ``rejected_ingredients`` holds only this run's rejects.
    Results are written after every ``chunk_size`` names, in name order, so a failure loses at most
    one chunk. Chunks run sequentially: scale the size with the number of cores, or pass None to
    disable chunking if the scorer is cheap to rerun.
    """
    pending_df = pending_names(warehouse.read(INGREDIENTS), warehouse.read(EMISSIONS))
    previous_rejects_df = warehouse.read(REJECTED_NAMES)
    if not previous_rejects_df.isEmpty():
        warehouse.replace(REJECTED_NAMES, previous_rejects_df.limit(0))
    summaries = [
        classify_names(
            warehouse, chunk_df, scorer, threshold if use_threshold else None
        )
        for chunk_df in iter_chunks(
            pending_df, ["inci_name", "ingredient_id"], chunk_size
        )
    ]
    rate(warehouse)
    return ClassifySummary(
        sum(s.accepted for s in summaries), sum(s.rejected for s in summaries)
    )


def classify_names(
    warehouse: Warehouse, pending_df: DataFrame, scorer: Scorer, threshold: float | None
) -> ClassifySummary:
    """Score pending names once, append the confident results and record the rest as rejected."""
    results_df = label_names(pending_df, scorer).withColumn(
        "created_at", localtimestamp()
    )
    meets_threshold = is_confident(col("confidence_score"), threshold)
    with cached(results_df):
        # Write emissions last: the cache is derived from that table, so the write invalidates it.
        rejected_count = warehouse.insert_new(
            REJECTED_NAMES, results_df.filter(~meets_threshold)
        )
        accepted_count = warehouse.append(EMISSIONS, results_df.filter(meets_threshold))
    summary = ClassifySummary(accepted_count, rejected_count)
    log.info("%s", summary)
    return summary


def refresh_emissions(
    warehouse: Warehouse,
    responses: DataFrame,
    threshold: float | None = CONFIDENCE_THRESHOLD,
    prompt: str = "footprint",
    method: str = ZERO_SHOT_METHOD,
) -> None:
    """Overwrite all classifications with a model run's confident results for known names."""
    labels_df = top_labels(responses.filter(col("prompt") == prompt), threshold).filter(
        "accepted"
    )
    df = labels_df.join(dictionary_names(warehouse.read(INGREDIENTS)), "inci_name")
    warehouse.replace(
        EMISSIONS,
        df.withColumns({"method": lit(method), "created_at": localtimestamp()}),
    )
    refresh_ratings(warehouse)
