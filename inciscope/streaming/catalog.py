"""Streaming jobs for parsing, classification and rating.

Each job accepts any streaming DataFrame as input. By default it streams changes from the upstream
stage's output table, so each run processes only the data added since the previous one.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from inciscope.functions.impact import CONFIDENCE_THRESHOLD
from inciscope.functions.names import DEFAULT_NAME_RULES, NameRules
from inciscope.jobs.classify import classify_names
from inciscope.jobs.parse import merge_records
from inciscope.jobs.rate import find_affected_products, rerate
from inciscope.operators.scoring import Scorer, dictionary_names
from inciscope.schema import EMISSIONS, INGREDIENTS, LINKS, PRODUCTS, RAW_PRODUCTS
from inciscope.sources.scratch import materialize
from inciscope.sources.warehouse import Warehouse
from inciscope.streaming.runner import stream_changes, start, filter_current_version


def stream_parse(
    warehouse: Warehouse,
    raw_df: DataFrame | None = None,
    rules: NameRules = DEFAULT_NAME_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally parse raw records into products, ingredient dictionary entries and links."""

    def merge_batch(batch_df: DataFrame) -> None:
        merge_records(
            warehouse, filter_current_version(warehouse, RAW_PRODUCTS, batch_df), rules
        )

    stream_df = stream_changes(warehouse, RAW_PRODUCTS) if raw_df is None else raw_df
    return start(warehouse, "parse", stream_df, merge_batch, every)


def stream_classify(
    warehouse: Warehouse,
    scorer: Scorer,
    ingredients: DataFrame | None = None,
    threshold: float | None = CONFIDENCE_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Classify dictionary entries, skipping those that have a stored result."""

    def classify_batch(batch_df: DataFrame) -> None:
        names = dictionary_names(
            filter_current_version(warehouse, INGREDIENTS, batch_df)
        ).distinct()
        with warehouse.with_stored_keys(EMISSIONS, names) as (names, classified_ids):
            pending_df = names.join(classified_ids, "ingredient_id", "left_anti")
            classify_names(warehouse, pending_df, scorer, threshold)

    stream_df = (
        stream_changes(warehouse, INGREDIENTS) if ingredients is None else ingredients
    )
    return start(warehouse, "classify", stream_df, classify_batch, every)


def stream_ratings(
    warehouse: Warehouse,
    classifications: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Recompute ratings for the products affected by each batch, using the stored policy.

    By default this streams changes to classifications, links and products, so a new product is
    rated even if all its ingredients were already classified. External ``classifications`` are
    written to the warehouse first. Only the first classification of each ingredient is kept, so
    duplicates are ignored.
    """

    def rerate_changes(batch_df: DataFrame) -> None:
        changes = materialize(batch_df.distinct())
        emissions, links, products = (
            filter_current_version(warehouse, table, changes)
            for table in (EMISSIONS, LINKS, PRODUCTS)
        )
        affected_ids = links.select("product_id").union(products.select("id"))
        if not emissions.isEmpty():
            affected_ids = affected_ids.union(
                find_affected_products(warehouse, emissions).select("product_id")
            )
        rerate(warehouse, affected_ids)

    def store_and_rerate(batch_df: DataFrame) -> None:
        result = struct("created_at", "estimated_impact", "confidence_score", "method")
        earliest_df = materialize(
            batch_df.groupBy("ingredient_id").agg(F.min(result).alias("first"))
        )
        warehouse.insert_new(EMISSIONS, earliest_df.select("ingredient_id", "first.*"))
        rerate(warehouse, find_affected_products(warehouse, earliest_df))

    if classifications is not None:
        return start(
            warehouse, "outside_ratings", classifications, store_and_rerate, every
        )
    key_streams = (
        stream_changes(warehouse, table).drop(*table.columns.keys() - {key})
        for table, key in (
            (EMISSIONS, "ingredient_id"),
            (LINKS, "product_id"),
            (PRODUCTS, "id"),
        )
    )
    changed_keys = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), key_streams
    )
    return start(warehouse, "catalog_ratings", changed_keys, rerate_changes, every)
