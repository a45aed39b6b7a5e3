"""Parse raw records into the product, ingredient and link tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    localtimestamp,
    min_by,
    size,
)

from inciscope.functions.names import DEFAULT_NAME_RULES, NameRules
from inciscope.operators.joins import lookup_join
from inciscope.operators.parsing import parse_products
from inciscope.operators.rows import cached, repartition_small_scan
from inciscope.schema import INGREDIENTS, LINKS, PRODUCTS, RAW_PRODUCTS
from inciscope.session import run_concurrently
from inciscope.sources.scratch import materialize
from inciscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum number of existing product ids to broadcast when filtering their stored links.
_BROADCAST_PRODUCTS = 100_000


@dataclass(frozen=True)
class ParseSummary:
    """Counts of rows inserted per table and of existing products given their first ingredients."""

    products: int
    ingredients: int
    links: int
    flagged: int


def parse(
    warehouse: Warehouse, limit: int = 0, rules: NameRules = DEFAULT_NAME_RULES
) -> ParseSummary:
    """Parse the raw table, or its first ``limit`` rows by ingestion time and code; 0 means all."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    raw = warehouse.read(RAW_PRODUCTS)
    if limit:
        first_ids_df = (
            raw.orderBy("ingested_at", "product_code").select("id").limit(limit)
        )
        raw = raw.join(materialize(first_ids_df), "id", "left_semi")
    return merge_records(warehouse, raw, rules)


def merge_records(
    warehouse: Warehouse, raw: DataFrame, rules: NameRules = DEFAULT_NAME_RULES
) -> ParseSummary:
    """Parse raw rows and insert the products, ingredients and links missing from the catalog.

    Parent rows are written before the links that reference them, and links are also derived for
    existing products, so a rerun completes a run that failed between two writes.
    """
    with cached(parse_products(repartition_small_scan(raw), rules)) as parsed_df:
        log.info("Parsed %d named records", parsed_df.count())
        names_df = parsed_df.select(explode("mentions.inci_name").alias("inci_name"))
        last_ids = warehouse.last_ids(PRODUCTS, INGREDIENTS, LINKS)
        product_count, ingredient_count = run_concurrently(
            warehouse.spark,
            lambda: _add_products(warehouse, parsed_df, last_ids[PRODUCTS]),
            lambda: register_ingredients(warehouse, names_df, last_ids[INGREDIENTS]),
        )
        stored_df = warehouse.read(PRODUCTS).select(
            *PRODUCTS.key, "id", "has_ingredients"
        )
        with_mentions_df = parsed_df.filter(size("mentions") > 0)
        with cached(
            stored_df.join(with_mentions_df, PRODUCTS.key, "left_semi")
        ) as matched_df:
            links = build_deduplicated_links(
                warehouse, with_mentions_df.join(matched_df, PRODUCTS.key)
            )
            existing_df = _find_existing_products(matched_df, last_ids[PRODUCTS])
            link_count, flagged_count = run_concurrently(
                warehouse.spark,
                lambda: warehouse.insert_new(
                    LINKS, links, after=last_ids[LINKS], among=existing_df
                ),
                lambda: _set_ingredient_flags(warehouse, matched_df),
            )
    summary = ParseSummary(product_count, ingredient_count, link_count, flagged_count)
    log.info("%s", summary)
    return summary


def register_ingredients(
    warehouse: Warehouse, mentions_df: DataFrame, last_id: int | None = None
) -> int:
    """Insert each distinct ``inci_name`` missing from the dictionary and return the count."""
    names_df = mentions_df.select("inci_name").distinct()
    ingredients = names_df.withColumns(
        {"is_good": lit(True), "created_at": localtimestamp()}
    )
    return warehouse.insert_new(
        INGREDIENTS, ingredients, repeatable_ids=True, after=last_id
    )


def _add_products(warehouse: Warehouse, parsed_df: DataFrame, last_id: int) -> int:
    products = parsed_df.withColumns(
        {"has_ingredients": size("mentions") > 0, "created_at": localtimestamp()}
    )
    return warehouse.insert_new(PRODUCTS, products, repeatable_ids=True, after=last_id)


def build_deduplicated_links(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Link each product ``id`` to its registered ``mentions``, keeping the first per ingredient."""
    mentions_df = products.select(col("id").alias("product_id"), inline("mentions"))
    lookup_df = warehouse.read(INGREDIENTS).select(
        col("id").alias("ingredient_id"), "inci_name"
    )
    return (
        lookup_join(mentions_df, lookup_df, "inci_name")
        # Co-locate each product's links so they can be partially aggregated before later shuffles.
        .repartition("product_id")
        .groupBy(*LINKS.key)
        .agg(
            *(
                min_by(name, "entry_no").alias(name)
                for name in ("percentage_estimated", "rank")
            )
        )
    )


def _find_existing_products(matched_df: DataFrame, last_id: int) -> DataFrame | None:
    """Return existing product ids (new ones have no links), or None if too many to broadcast."""
    existing_df = matched_df.filter(col("id") <= last_id).select(
        col("id").alias("product_id")
    )
    return existing_df if existing_df.count() <= _BROADCAST_PRODUCTS else None


def _set_ingredient_flags(warehouse: Warehouse, matched_df: DataFrame) -> int:
    stale_df = matched_df.filter("has_ingredients IS NOT TRUE").select("id")
    products = warehouse.read(PRODUCTS).filter("has_ingredients IS NOT TRUE")
    updates = products.join(stale_df, "id", "left_semi").withColumn(
        "has_ingredients", lit(True)
    )
    return warehouse.upsert(PRODUCTS, updates)
