"""Maintenance jobs that repair the stored catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from inciscope.jobs.rate import refresh_ratings
from inciscope.operators.spelling import remap_links, build_survivor_mapping
from inciscope.schema import EMISSIONS, INGREDIENTS, LINKS, MERGED_IDS, PRODUCTS, Table
from inciscope.session import run_concurrently
from inciscope.sources.scratch import materialize
from inciscope.sources.warehouse import Warehouse


def sync_ingredient_flags(warehouse: Warehouse) -> DataFrame:
    """Set each product's ``has_ingredients`` to whether it has a link, then refresh the ratings.

    Returns every product's flag and whether it ``changed``.
    """
    products = warehouse.read(PRODUCTS)
    linked_ids_df = warehouse.read(LINKS).select("product_id").distinct()
    has_link = col("product_id").isNotNull()
    flags = materialize(
        products.join(linked_ids_df, col("id") == col("product_id"), "left").select(
            "id",
            has_link.alias("has_ingredients"),
            (~has_link.eqNullSafe(col("has_ingredients"))).alias("changed"),
        )
    )
    warehouse.upsert(
        PRODUCTS, products.drop("has_ingredients").join(flags.filter("changed"), "id")
    )
    refresh_ratings(warehouse)
    return flags.withColumnRenamed("id", "product_id")


def merge_variant_spellings(warehouse: Warehouse) -> DataFrame:
    """Merge ingredients with the same normalized name into the oldest, and remap their links.

    Returns the resulting links, each with its count of original links in ``merged_links``. The
    dictionary is overwritten last, so a rerun after a partial failure finds the same merges.
    Stored ratings are recomputed.
    """
    mapping_df = materialize(build_survivor_mapping(warehouse.read(INGREDIENTS)))
    links = warehouse.read(LINKS)
    if mapping_df.isEmpty():
        return links.withColumn("merged_links", lit(1).cast("bigint"))

    def rewrite_links() -> DataFrame:
        remapped_df = materialize(remap_links(links, mapping_df))
        warehouse.replace(LINKS, remapped_df)
        return remapped_df

    def delete_merged_rows(table: Table) -> None:
        ids_df = mapping_df.select(col("ingredient_id").alias(table.primary_key))
        warehouse.replace(
            table, warehouse.read(table).join(ids_df, table.primary_key, "left_anti")
        )

    remapped_df, *_ = run_concurrently(
        warehouse.spark,
        rewrite_links,
        lambda: warehouse.insert_new(MERGED_IDS, mapping_df),
        lambda: delete_merged_rows(EMISSIONS),
    )
    refresh_ratings(warehouse)
    delete_merged_rows(INGREDIENTS)
    return remapped_df
