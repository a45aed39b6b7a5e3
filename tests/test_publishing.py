import uuid

import pytest

from inciscope import Snapshot, Warehouse
from inciscope.functions.impact import LABELS
from inciscope.jobs import publish
from inciscope.jobs.rate import rate
from inciscope.operators.ratings import RATING_METHOD, RatingPolicy
from inciscope.plans import publishing as plans
from inciscope.schema import EMISSIONS, INGREDIENTS, LINKS, PRODUCTS, WAREHOUSE_TABLES
from tests import by_hand
from tests.support import assert_rows, read_rows, override_spark_conf, append_tables


@pytest.fixture
def databases():
    return [f"{name}_{uuid.uuid4().hex}" for name in ("tables", "views")]


def compute_reference_ratings(data_dir):
    products, links, emissions = (
        read_rows(data_dir, t) for t in (PRODUCTS, LINKS, EMISSIONS)
    )
    ratings = by_hand.ratings(products, links, emissions)
    return [(row, ratings[row.id][1]) for row in products]


def test_products_co2(spark, data_dir):
    expected = [
        (
            p.id,
            p.product_name,
            p.brands,
            p.categories,
            p.countries,
            p.total_quantity,
            p.unit,
            band,
        )
        + (
            (LABELS.index(band) + 1, RATING_METHOD, True)
            if band in LABELS
            else (0, "none", False)
        )
        for p, band in compute_reference_ratings(data_dir)
    ]
    result_df = plans.products_co2(spark, data_dir)
    assert_rows(
        result_df.withColumn("recorded_at", result_df.recorded_at.isNotNull()), expected
    )


def test_build_star_schema(spark, data_dir):
    expected = [
        (dimension, member, product.id, band)
        for product, band in compute_reference_ratings(data_dir)
        for dimension, members_text in (
            ("brand", product.brands),
            ("category", product.categories),
        )
        for member in by_hand.members(members_text)
    ]
    result_df = plans.build_star_schema(spark, data_dir)
    assert_rows(result_df.drop("member_id"), expected)
    member_ids_df = result_df.select("dimension", "member_id").dropna().distinct()
    assert member_ids_df.count() == len({row[:2] for row in expected})


def test_star_schema_rebuild_is_deterministic(spark, odd_dir):
    warehouse = Snapshot(spark, odd_dir).branch(PRODUCTS, INGREDIENTS, LINKS, EMISSIONS)
    publish.build_star_schema(warehouse)
    tables = (
        publish.dimension_table("brand"),
        publish.bridge_table("category"),
        publish.DIM_IMPACT,
    )
    expected = {table: warehouse.read(table).collect() for table in tables}
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        publish.build_star_schema(warehouse)
    expected[publish.FACT_INGREDIENTS] = plans.ingredients_co2(spark, odd_dir).collect()
    expected[publish.BRIDGE_INGREDIENT] = plans.ingredient_bridge(
        spark, odd_dir
    ).collect()
    for table, rows in expected.items():
        assert_rows(warehouse.read(table), rows)


def test_views_preserve_existing_rows_and_reflect_later_writes(
    spark, warehouse, databases
):
    tables_db, views_db = databases
    append_tables(warehouse, {INGREDIENTS: [(1, "Musk")]})
    for _ in range(2):
        publish.publish_views(warehouse, tables_db, views_db)
    for table in WAREHOUSE_TABLES:
        assert spark.table(f"{tables_db}.{table.name}").dtypes == list(
            table.columns.items()
        )

    def read_impacts(view):
        rows = spark.sql(f"SELECT estimated_impact FROM {views_db}.{view}").collect()
        return sorted(row[0] for row in rows)

    assert (read_impacts("ingredients_co2"), read_impacts("products_co2")) == (
        ["unknown"],
        [],
    )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    products = [{"id": key, "has_ingredients": True} for key in (1, 2)]
    append_tables(
        reopened_warehouse,
        {PRODUCTS: products, LINKS: [(1, 1, 1), (2, 2, 9)], EMISSIONS: [(1, "high")]},
    )
    rate(reopened_warehouse, RatingPolicy.NEUTRAL)
    assert (read_impacts("ingredients_co2"), read_impacts("products_co2")) == (
        ["high"],
        ["high", "unknown"],
    )
    assert spark.table(f"{views_db}.product_ingredients").count() == 2


def test_republishing_repairs_stale_catalog_location(spark, warehouse, databases):
    publish.publish_views(warehouse, *databases)
    stale_location = warehouse.location(INGREDIENTS)
    warehouse.replace(INGREDIENTS, spark.sql("SELECT 1 AS id, 'Musk' AS inci_name"))
    spark.sql(f"ALTER TABLE {databases[0]}.ingredients SET LOCATION '{stale_location}'")
    publish.publish_views(warehouse, *databases)
    assert spark.table(f"{databases[1]}.ingredients_co2").count() == 1


def test_publish_rejects_database_owned_by_another_warehouse(
    spark, warehouse, databases, tmp_path
):
    publish.publish_views(warehouse, *databases)
    with pytest.raises(ValueError, match="does not belong"):
        publish.publish_views(Warehouse(spark, str(tmp_path / "other")), *databases)
    with pytest.raises(ValueError, match="letters"):
        publish.publish_views(warehouse, "a; b")
