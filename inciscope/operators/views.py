"""The analytics views, defined once for both DataFrames and the SQL catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from inciscope.schema import EMISSIONS, INGREDIENTS, LINKS, PRODUCTS, RATINGS

_IMPACT_SCORE = (
    "CASE estimated_impact WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3"
    " ELSE 0 END AS impact_score"
)

_INGREDIENT_COLUMNS = (
    "id AS ingredient_id",
    "inci_name",
    "coalesce(estimated_impact, 'unknown') AS estimated_impact",
    "coalesce(confidence_score, 0D) AS confidence_score",
    _IMPACT_SCORE,
    "CASE WHEN confidence_score > 0.9D THEN 'High Trust'"
    " WHEN confidence_score > 0.7D THEN 'Medium Trust'"
    " WHEN confidence_score > 0D THEN 'Low Trust' ELSE 'Unverified' END AS trust_level",
    "coalesce(method, 'none') AS method",
    "result.created_at AS recorded_at",
)

_PRODUCT_COLUMNS = (
    "id AS product_id",
    "product_name",
    "brands",
    "categories",
    "countries",
    "total_quantity",
    "unit",
    "coalesce(nullif(estimated_impact, 'unclassified'), 'unknown') AS estimated_impact",
    _IMPACT_SCORE,
    "if(estimated_impact = 'unclassified', 'none', coalesce(method, 'none')) AS method",
    "if(estimated_impact = 'unclassified', NULL, updated_at) AS recorded_at",
)

_BRIDGE_COLUMNS = ("product_id", "ingredient_id", "percentage_estimated", "rank")

_IMPACT_DIMENSION = """
SELECT * FROM VALUES
    ('low', 1, 3, 'Low environmental impact'),
    ('medium', 2, 2, 'Medium environmental impact'),
    ('high', 3, 1, 'High environmental impact'),
    ('unknown', 0, 4, 'Not yet classified')
AS impact (impact_label, impact_score, sort_order, description)
"""


def ingredient_facts(ingredients: DataFrame, emissions: DataFrame) -> DataFrame:
    """Return every ingredient with its impact (``unknown`` if null), confidence and trust level."""
    joined = ingredients.join(
        emissions.alias("result"), expr("id = ingredient_id"), "left"
    )
    return joined.selectExpr(*_INGREDIENT_COLUMNS)


def product_facts(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return every product with its band. ``impact_score`` is the band's ordinal, not the mean."""
    return products.join(ratings, expr("id = product_id"), "left").selectExpr(
        *_PRODUCT_COLUMNS
    )


def ingredient_bridge(links: DataFrame) -> DataFrame:
    """Return the product-ingredient bridge table for dashboard drill-through, without link ids."""
    return links.select(*_BRIDGE_COLUMNS)


def impact_dimension(spark: SparkSession) -> DataFrame:
    """Return the four impact labels with their score, display order and description."""
    return spark.sql(_IMPACT_DIMENSION)


def view_definitions(database: str) -> dict[str, str]:
    """Map each view name to its SQL definition over the warehouse tables in ``database``."""
    return {
        "ingredients_co2": (
            f"SELECT {', '.join(_INGREDIENT_COLUMNS)} FROM {database}.{INGREDIENTS.name}"
            f" LEFT JOIN {database}.{EMISSIONS.name} AS result ON id = ingredient_id"
        ),
        "products_co2": (
            f"SELECT {', '.join(_PRODUCT_COLUMNS)} FROM {database}.{PRODUCTS.name}"
            f" LEFT JOIN {database}.{RATINGS.name} ON id = product_id"
        ),
        "product_ingredients": f"SELECT {', '.join(_BRIDGE_COLUMNS)} FROM {database}.{LINKS.name}",
        "dim_impact": _IMPACT_DIMENSION,
    }
