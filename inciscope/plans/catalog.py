"""Queries that build, repair and export the product, ingredient and link tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from inciscope.functions.names import DEFAULT_NAME_RULES
from inciscope.jobs import maintenance, revise
from inciscope.jobs.offline import EXCHANGED_TABLES, export_tables
from inciscope.jobs.parse import parse, register_ingredients
from inciscope.jobs.rate import rate
from inciscope.operators.catalog import is_new_since, enrich_links, with_link_counts
from inciscope.operators.joins import lookup_join
from inciscope.operators.parsing import ingredient_mentions
from inciscope.operators.rows import repartition_small_scan
from inciscope.operators.scoring import dictionary_names
from inciscope.schema import EMISSIONS, INGREDIENTS, LINKS, PRODUCTS, RAW_PRODUCTS
from inciscope.sources.scratch import materialize, scratch_path
from inciscope.sources.snapshot import Snapshot


def parse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw records into the catalog and return all products with their link counts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.branch(RAW_PRODUCTS, PRODUCTS, INGREDIENTS, LINKS)
    parse(warehouse)
    return with_link_counts(warehouse.read(PRODUCTS), warehouse.read(LINKS)).select(
        *PRODUCTS.key,
        *(
            name
            for name in PRODUCTS.columns
            if name not in (*PRODUCTS.key, "created_at")
        ),
        "link_count",
        is_new_since(snapshot.read(PRODUCTS)),
    )


def apply_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply newer raw product versions to a rated catalog and return the changes."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.branch(RAW_PRODUCTS, PRODUCTS, INGREDIENTS, LINKS, EMISSIONS)
    rate(warehouse)
    return revise.apply_product_updates(warehouse)


def cascade_deletes(
    spark: SparkSession, data_dir: str, withdrawn_source: str = "label_scans"
) -> DataFrame:
    """Delete a source's products and invalid names from a rated catalog and report the deletions."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.branch(PRODUCTS, INGREDIENTS, LINKS, EMISSIONS)
    rate(warehouse)
    withdrawn = snapshot.read(PRODUCTS).filter(col("source") == withdrawn_source)
    invalid = snapshot.read(INGREDIENTS).filter(
        ~DEFAULT_NAME_RULES.is_valid(col("inci_name"))
    )
    return revise.cascade_deletes(
        warehouse, withdrawn, materialize(invalid.select("id"))
    )


def build_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each distinct mentioned name and return the dictionary with mention counts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.branch(INGREDIENTS)
    mention_counts = materialize(
        ingredient_mentions(repartition_small_scan(snapshot.read(RAW_PRODUCTS)))
        .groupBy("inci_name")
        .count()
    )
    register_ingredients(warehouse, mention_counts)
    return (
        warehouse.read(INGREDIENTS)
        .join(mention_counts, "inci_name", "left")
        .select(
            "inci_name",
            "id",
            zeroifnull("count").alias("mention_count"),
            is_new_since(snapshot.read(INGREDIENTS)),
        )
    )


def build_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build links from each ingredient's first mention in a product and return the new links."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.branch(RAW_PRODUCTS, PRODUCTS, INGREDIENTS, LINKS)
    parse(warehouse)
    new_links = warehouse.read(LINKS).filter(is_new_since(snapshot.read(LINKS)))
    return enrich_links(
        new_links, warehouse.read(PRODUCTS), warehouse.read(INGREDIENTS)
    ).select("source", "code", "inci_name", "percentage_estimated", "rank")


FLAG_HAS_INGREDIENTS_SQL = """
SELECT product_id, linked AS has_ingredients, stored IS DISTINCT FROM linked AS changed
FROM (SELECT id AS product_id, has_ingredients AS stored,
             id IN (SELECT product_id FROM product_ingredients) AS linked
      FROM products)
"""


def flag_has_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync ``has_ingredients`` with the links and return each flag and whether it changed."""
    return maintenance.sync_ingredient_flags(
        Snapshot(spark, data_dir).branch(PRODUCTS, LINKS)
    )


EXCHANGE_CSV_TABLES_SQL = """
SELECT p.id, nullif(code, '') AS code, nullif(product_name, '') AS product_name,
       nullif(brands, '') AS brands, total_quantity, has_ingredients, p.created_at,
       count(l.id) AS link_count, count(e.ingredient_id) AS emission_count,
       min(nullif(inci_name, '')) AS first_ingredient
FROM products p
LEFT JOIN product_ingredients l ON l.product_id = p.id
LEFT JOIN ingredient_emissions e ON e.ingredient_id = l.ingredient_id
LEFT JOIN ingredients i ON i.id = l.ingredient_id
GROUP BY ALL
"""


def exchange_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as CSV and return a per-product summary built only from those files."""
    warehouse = Snapshot(spark, data_dir).branch(*EXCHANGED_TABLES)
    products, ingredients, links, emissions = export_tables(
        warehouse, scratch_path(spark, "export")
    ).read_all(EXCHANGED_TABLES)
    classified = emissions.select("ingredient_id", lit(True).alias("has_result"))
    ingredient_details = dictionary_names(ingredients).join(
        classified, "ingredient_id", "full"
    )
    links = lookup_join(links, ingredient_details, "ingredient_id", "left")
    product_details = products.select(
        "id",
        "code",
        "product_name",
        "brands",
        "total_quantity",
        "has_ingredients",
        "created_at",
    )
    return with_link_counts(
        product_details,
        links,
        emission_count=count("has_result"),
        first_ingredient=F.min("inci_name"),
    ).fillna(0, "emission_count")
