"""Publish the catalog to SQL clients and BI tools as live views or a materialized star schema."""

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from inciscope.functions.lists import members
from inciscope.operators import views
from inciscope.operators.joins import lookup_join
from inciscope.operators.numbering import with_deterministic_ids
from inciscope.schema import EMISSIONS, INGREDIENTS, LINKS, PRODUCTS, RATINGS, Table
from inciscope.session import run_concurrently
from inciscope.sources.warehouse import Warehouse

FACT_PRODUCTS = Table(
    "fact_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "brands": "string",
        "categories": "string",
        "countries": "string",
        "total_quantity": "double",
        "unit": "string",
        "estimated_impact": "string",
        "impact_score": "int",
        "method": "string",
        "recorded_at": "timestamp_ntz",
    },
)
FACT_INGREDIENTS = Table(
    "fact_ingredients",
    {
        "ingredient_id": "bigint",
        "inci_name": "string",
        "estimated_impact": "string",
        "confidence_score": "double",
        "impact_score": "int",
        "trust_level": "string",
        "method": "string",
        "recorded_at": "timestamp_ntz",
    },
)
DIM_IMPACT = Table(
    "dim_impact",
    {
        "impact_label": "string",
        "impact_score": "int",
        "sort_order": "int",
        "description": "string",
    },
)
BRIDGE_INGREDIENT = Table(
    "bridge_ingredient",
    {name: dtype for name, dtype in LINKS.columns.items() if name != "id"},
)

# Maps each multi-valued dimension to the product column that holds its members.
LIST_DIMENSIONS = {"brand": "brands", "category": "categories"}


def dimension_table(dimension: str) -> Table:
    return Table(f"dim_{dimension}", {"member_id": "bigint", "member": "string"})


def bridge_table(dimension: str) -> Table:
    return Table(f"bridge_{dimension}", {"product_id": "bigint", "member_id": "bigint"})


def publish_views(
    warehouse: Warehouse, database: str = "inciscope", view_database: str = "analytics"
) -> None:
    """Register the tables in ``database`` and (re)create the four views in ``view_database``.

    No data is modified, and the views reflect writes made by later jobs.
    """
    if not all(
        re.fullmatch(r"\w+", name, re.ASCII) for name in (database, view_database)
    ):
        raise ValueError("Database names may hold only letters, digits and underscores")
    spark = warehouse.spark
    warehouse.register(database)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {view_database} LOCATION {{home}}",
        home=f"{warehouse.root}/_views",
    )
    for name, query in views.view_definitions(database).items():
        spark.sql(f"CREATE OR REPLACE VIEW {view_database}.{name} AS {query}")


def build_star_schema(warehouse: Warehouse) -> None:
    """Overwrite the fact, dimension and bridge tables. Member ids are deterministic per catalog."""
    read = warehouse.read
    products = read(PRODUCTS)
    table_dfs = {
        FACT_PRODUCTS: views.product_facts(products, read(RATINGS)),
        FACT_INGREDIENTS: views.ingredient_facts(read(INGREDIENTS), read(EMISSIONS)),
        BRIDGE_INGREDIENT: views.ingredient_bridge(read(LINKS)),
        DIM_IMPACT: views.impact_dimension(warehouse.spark),
    }
    run_concurrently(
        warehouse.spark,
        *(
            partial(_build_dimension, warehouse, products, name)
            for name in LIST_DIMENSIONS
        ),
        *(partial(warehouse.replace, table, df) for table, df in table_dfs.items()),
    )


def _build_dimension(warehouse: Warehouse, products: DataFrame, dimension: str) -> None:
    member_col = explode(members(LIST_DIMENSIONS[dimension])).alias("member")
    pairs_df = products.select(col("id").alias("product_id"), member_col)
    dimension_df = with_deterministic_ids(
        pairs_df.select("member").distinct(), ["member"]
    )
    dim = dimension_table(dimension)
    warehouse.replace(dim, dimension_df.withColumnRenamed("id", "member_id"))
    warehouse.replace(
        bridge_table(dimension), lookup_join(pairs_df, warehouse.read(dim), "member")
    )
