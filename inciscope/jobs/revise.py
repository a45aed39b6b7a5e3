"""Apply updates and cascading deletes to products that are already in the catalog.

Both jobs compare the desired state with the stored state and write only the difference. They are
idempotent: a rerun either changes nothing or completes an interrupted run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, inline, lit, size, struct

from inciscope.functions.impact import UNKNOWN, is_label
from inciscope.functions.names import DEFAULT_NAME_RULES, NameRules
from inciscope.jobs.parse import build_deduplicated_links, register_ingredients
from inciscope.jobs.rate import rerate
from inciscope.operators.joins import lookup_join
from inciscope.operators.parsing import parse_products
from inciscope.operators.rows import repartition_small_scan
from inciscope.schema import (
    EMISSIONS,
    INGREDIENTS,
    LINKS,
    PRODUCTS,
    RATINGS,
    RAW_PRODUCTS,
)
from inciscope.session import run_concurrently
from inciscope.sources.scratch import materialize
from inciscope.sources.warehouse import Warehouse

_LINK_VALUES = ("percentage_estimated", "rank")
_LINK_CHANGES = ("links_added", "links_removed", "links_changed")


def apply_product_updates(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    rules: NameRules = DEFAULT_NAME_RULES,
) -> DataFrame:
    """Update existing products from ``raw`` records, which default to the raw table.

    A product keeps its id and creation time. Its other fields and its links are overwritten, not
    merged, and its rating is recomputed. Records of unknown products are left to `parse`. Returns
    each updated product with its added, removed and changed link counts and old and new ratings.
    """
    raw = warehouse.read(RAW_PRODUCTS) if raw is None else raw
    products = warehouse.read(PRODUCTS)
    keys = products.select("source", col("code").alias("product_code"))
    matched_df = repartition_small_scan(
        materialize(raw.join(keys, keys.columns, "left_semi"))
    )
    updates = materialize(
        parse_products(matched_df, rules)
        .join(products.select(*PRODUCTS.key, "id", "created_at"), PRODUCTS.key)
        .withColumns({"product_id": col("id"), "has_ingredients": size("mentions") > 0})
        .transform(_with_rating, warehouse, "old")
    )
    fields_struct = struct(*PRODUCTS.columns).alias("fields")
    changed_products = updates.select("id", fields_struct).join(
        products.select("id", fields_struct), ["id", "fields"], "left_anti"
    )
    changes_df, _ = run_concurrently(
        warehouse.spark,
        lambda: _replace_ingredient_links(warehouse, updates),
        lambda: warehouse.upsert(PRODUCTS, changed_products.select("fields.*")),
    )
    rerate(warehouse, updates)

    counts = changes_df.groupBy("product_id").agg(
        *(count_if(c).alias(c) for c in _LINK_CHANGES)
    )
    return (
        updates.join(counts, "product_id", "left")
        .fillna(0, list(_LINK_CHANGES))
        .transform(_with_rating, warehouse, "new")
        .select(
            "product_id",
            "product_name",
            "brands",
            "has_ingredients",
            *_LINK_CHANGES,
            "old_impact",
            "new_impact",
            "new_score",
        )
    )


def cascade_deletes(
    warehouse: Warehouse, products: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Delete the products and ingredients with the given ``id`` values, and their dependent rows.

    All orphaned links, classifications and ratings are deleted, including pre-existing orphans.
    Returns each product that is deleted or loses a link, with its resulting state.
    """
    stored_df = warehouse.read(PRODUCTS)
    product_deletes = products.select("id", lit(True).alias("is_deleted")).distinct()
    status_df = stored_df.join(product_deletes, "id", "left").select(
        col("id").alias("product_id"), col("is_deleted").isNotNull().alias("is_deleted")
    )
    ingredient_deletes = ingredients.select("id")
    names_df = warehouse.read(INGREDIENTS)
    valid_names_df = names_df.join(ingredient_deletes, "id", "left_anti").select(
        col("id").alias("ingredient_id"), lit(True).alias("has_name")
    )
    links = warehouse.read(LINKS)
    orphan_links = materialize(
        lookup_join(
            lookup_join(links, valid_names_df, "ingredient_id", "left"),
            status_df,
            "product_id",
            "left",
        )
        .filter("has_name IS NULL OR is_deleted IS NOT FALSE")
        .select(*LINKS.columns)
    )
    affected_df = materialize(
        _with_link_count(status_df, orphan_links, "removed_links")
        .filter("is_deleted OR removed_links > 0")
        .transform(_with_rating, warehouse, "old")
    )

    # Update flags and ratings first: once links are deleted, affected products cannot be found.
    valid_links = links.join(orphan_links, "id", "left_anti")
    unlinked_products = _with_link_count(affected_df, valid_links, "link_count").filter(
        "link_count = 0 AND NOT is_deleted"
    )
    stale_df = stored_df.filter("has_ingredients IS NOT FALSE").join(
        unlinked_products, col("id") == col("product_id"), "left_semi"
    )
    warehouse.upsert(PRODUCTS, stale_df.withColumn("has_ingredients", lit(False)))
    orphan_ratings = (
        warehouse.read(RATINGS)
        .join(status_df, "product_id", "left_anti")
        .select("product_id")
    )
    rerate(
        warehouse,
        affected_df.select("product_id").union(orphan_ratings),
        links=valid_links,
    )
    orphan_emissions = warehouse.read(EMISSIONS).join(
        valid_names_df, "ingredient_id", "left_anti"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.delete(LINKS, orphan_links),
        lambda: warehouse.delete(EMISSIONS, orphan_emissions),
        lambda: warehouse.delete(
            PRODUCTS, stored_df.join(product_deletes, "id", "left_semi")
        ),
        lambda: warehouse.delete(
            INGREDIENTS, names_df.join(ingredient_deletes, "id", "left_semi")
        ),
    )

    flags = warehouse.read(PRODUCTS).select(
        col("id").alias("product_id"), "has_ingredients"
    )
    return (
        _with_link_count(affected_df, warehouse.read(LINKS), "link_count")
        .join(flags, "product_id", "left")
        .transform(_with_rating, warehouse, "new")
        .select(
            "product_id",
            "is_deleted",
            "removed_links",
            "link_count",
            (col("has_ingredients") & ~col("is_deleted")).alias("has_ingredients"),
            "old_impact",
            "new_score",
            "new_impact",
        )
    )


def _replace_ingredient_links(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Sync the updated products' links with their mentions and return the links that changed."""
    register_ingredients(warehouse, updates.select(inline("mentions")))
    old_df = lookup_join(
        warehouse.read(LINKS), updates.select("product_id"), "product_id"
    ).select("id", *LINKS.key, struct(*_LINK_VALUES).alias("old"))
    new_df = build_deduplicated_links(warehouse, updates).select(
        *LINKS.key, struct(*_LINK_VALUES).alias("new")
    )
    changes_df = materialize(
        old_df.join(new_df, LINKS.key, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "id",
            *LINKS.key,
            "new.*",
            "old IS NULL AS links_added",
            "new IS NULL AS links_removed",
            "old IS NOT NULL AND new IS NOT NULL AS links_changed",
        )
    )
    warehouse.insert_new(LINKS, changes_df.filter("links_added").drop("id"))
    warehouse.upsert(
        LINKS, changes_df.filter("NOT links_added"), deleted=col("links_removed")
    )
    return changes_df


def _with_link_count(products: DataFrame, links: DataFrame, name: str) -> DataFrame:
    counts = links.groupBy("product_id").agg(count("*").alias(name))
    return products.join(counts, "product_id", "left").fillna(0, name)


def _with_rating(products: DataFrame, warehouse: Warehouse, prefix: str) -> DataFrame:
    """Add the currently stored score and impact label, defaulting to null and ``unknown``."""
    impact_col = col("estimated_impact")
    ratings = (
        warehouse.read(RATINGS)
        .filter(is_label(impact_col))
        .select("product_id", "avg_score", impact_col)
        .toDF("product_id", f"{prefix}_score", f"{prefix}_impact")
    )
    return products.join(ratings, "product_id", "left").fillna(
        UNKNOWN, f"{prefix}_impact"
    )
