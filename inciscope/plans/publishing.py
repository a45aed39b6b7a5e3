"""Analytics views and the star schema for BI tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from inciscope.jobs import publish
from inciscope.jobs.rate import rate, add_rating_metadata
from inciscope.operators import views
from inciscope.operators.catalog import label_totals
from inciscope.operators.joins import lookup_join
from inciscope.operators.ratings import rate_products
from inciscope.plans.ratings import RATED_PRODUCTS_SQL, RATING_INPUTS
from inciscope.schema import EMISSIONS, INGREDIENTS, LINKS, PRODUCTS
from inciscope.sources.snapshot import Snapshot

INGREDIENTS_CO2_SQL = """
SELECT id AS ingredient_id, inci_name, coalesce(e.estimated_impact, 'unknown') AS estimated_impact,
       coalesce(e.confidence_score, 0) AS confidence_score,
       coalesce(list_position(['low', 'medium', 'high'], e.estimated_impact), 0) AS impact_score,
       CASE WHEN e.confidence_score > 0.9 THEN 'High Trust'
            WHEN e.confidence_score > 0.7 THEN 'Medium Trust'
            WHEN e.confidence_score > 0 THEN 'Low Trust' ELSE 'Unverified' END AS trust_level,
       coalesce(e.method, 'none') AS method, e.created_at AS recorded_at
FROM ingredients LEFT JOIN ingredient_emissions e ON e.ingredient_id = id
"""


def ingredients_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingredient with its impact, confidence and trust level."""
    snapshot = Snapshot(spark, data_dir)
    return views.ingredient_facts(snapshot.read(INGREDIENTS), snapshot.read(EMISSIONS))


def products_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its descriptive fields and impact band."""
    snapshot = Snapshot(spark, data_dir)
    ratings = add_rating_metadata(rate_products(*map(snapshot.read, RATING_INPUTS)))
    return views.product_facts(snapshot.read(PRODUCTS), ratings)


INGREDIENT_BRIDGE_SQL = """
SELECT product_id, ingredient_id, percentage_estimated, rank FROM product_ingredients
"""


def ingredient_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between the product and ingredient facts."""
    return views.ingredient_bridge(Snapshot(spark, data_dir).read(LINKS))


PUBLISH_VIEWS_SQL = f"""
WITH facts AS ({INGREDIENTS_CO2_SQL})
SELECT *, (SELECT count(*) FROM ({RATED_PRODUCTS_SQL}) WHERE band = impact_label) AS product_count,
       (SELECT count(*) FROM facts WHERE estimated_impact = impact_label) AS ingredient_count,
       (SELECT count(*) FROM facts JOIN product_ingredients USING (ingredient_id)
        WHERE estimated_impact = impact_label) AS link_count
FROM (VALUES ('low', 1, 3, 'Low environmental impact'),
             ('medium', 2, 2, 'Medium environmental impact'),
             ('high', 3, 1, 'High environmental impact'),
             ('unknown', 0, 4, 'Not yet classified')
) AS impacts (impact_label, impact_score, sort_order, description)
"""


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analytics views to new databases and query them for totals per impact label."""
    warehouse = Snapshot(spark, data_dir).branch(INGREDIENTS, *RATING_INPUTS)
    rate(warehouse)
    suffix = uuid.uuid4().hex
    publish.publish_views(warehouse, f"catalog_{suffix}", f"analytics_{suffix}")
    view_names = (
        "dim_impact",
        "products_co2",
        "ingredients_co2",
        "product_ingredients",
    )
    return label_totals(
        *(spark.table(f"analytics_{suffix}.{name}") for name in view_names)
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and query it for the products in each brand and category."""
    warehouse = Snapshot(spark, data_dir).branch(INGREDIENTS, *RATING_INPUTS)
    rate(warehouse)
    publish.build_star_schema(warehouse)
    brands, categories = (
        lookup_join(
            warehouse.read(publish.bridge_table(name)),
            warehouse.read(publish.dimension_table(name)),
            "member_id",
        ).withColumn("dimension", lit(name))
        for name in publish.LIST_DIMENSIONS
    )
    product_facts = warehouse.read(publish.FACT_PRODUCTS)
    return lookup_join(
        brands.unionByName(categories), product_facts, "product_id"
    ).select("dimension", "member", "product_id", "member_id", "estimated_impact")
