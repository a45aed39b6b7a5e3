from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pytest

from inciscope import Snapshot
from inciscope.jobs import maintenance
from inciscope.jobs.parse import ParseSummary, parse
from inciscope.operators.catalog import enrich_links
from inciscope.plans import catalog as plans
from inciscope.schema import (
    EMISSIONS,
    INGREDIENTS,
    LINKS,
    MERGED_IDS,
    PRODUCTS,
    RAW_PRODUCTS,
)
from tests import by_hand
from tests.support import (
    Interrupted,
    assert_rows,
    fail_on_write,
    read_rows,
    override_spark_conf,
    collect_stage_metrics,
    append_tables,
)

PARSED_TABLES = (RAW_PRODUCTS, PRODUCTS, INGREDIENTS, LINKS)


@pytest.fixture
def before(data_dir):
    raw_rows, products, ingredients, links = (
        read_rows(data_dir, table) for table in PARSED_TABLES
    )
    product_keys = {row.id: (row.source, row.code) for row in products}
    names = {row.id: row.inci_name for row in ingredients}
    existing_link_keys = {
        (product_keys.get(link.product_id), names.get(link.ingredient_id))
        for link in links
    }
    records = {
        (r.source, r.product_code): (r.id, by_hand.record(r.raw_json)) for r in raw_rows
    }
    new_links = [
        (*key, name, *values)
        for key, (_, fields) in records.items()
        for name, values in by_hand.first_mentions(fields).items()
        if (key, name) not in existing_link_keys
    ]
    return SimpleNamespace(
        records=records,
        products=products,
        names=names,
        links=links,
        new_links=new_links,
    )


def assert_distinct_ids(df):
    assert df.select("id").dropna().distinct().count() == df.count()


def test_parse_catalog(spark, data_dir, before):
    existing_link_counts = Counter(link.product_id for link in before.links)
    new_link_counts = Counter(link[:2] for link in before.new_links)
    expected = {
        key: (None, raw_id, name)
        + tuple(
            by_hand.clean_list(fields, f) for f in ("brands", "categories", "countries")
        )
        + (by_hand.stripped_field(fields, "quantity"), *by_hand.pack_size(fields))
        + (bool(by_hand.mentions(fields)), new_link_counts[key], True)
        for key, (raw_id, fields) in before.records.items()
        if (name := by_hand.stripped_field(fields, "product_name"))
    }
    for p in before.products:
        key = p.source, p.code
        has_mentions = key in expected and expected[key][-3]
        expected[key] = (
            *(
                p.id,
                p.raw_product_id,
                p.product_name,
                p.brands,
                p.categories,
                p.countries,
            ),
            *(
                p.quantity_text,
                p.total_quantity,
                p.unit,
                has_mentions or p.has_ingredients,
            ),
            *(existing_link_counts[p.id] + new_link_counts[key], False),
        )
    result_df = plans.parse_catalog(spark, data_dir)
    assert_distinct_ids(result_df)
    assert_rows(
        result_df.selectExpr(
            "source", "code", "if(is_new, NULL, id)", *result_df.columns[3:]
        ),
        [key + row for key, row in expected.items()],
    )


def test_build_ingredients(spark, data_dir, before):
    records = [fields for _, fields in before.records.values()]
    counts = Counter(
        mention[0] for fields in records for mention in by_hand.mentions(fields)
    )
    ids = {name: ingredient_id for ingredient_id, name in before.names.items()}
    result_df = plans.build_ingredients(spark, data_dir)
    assert_distinct_ids(result_df)
    assert_rows(
        result_df.selectExpr(
            "inci_name", "if(is_new, NULL, id)", "mention_count", "is_new"
        ),
        [
            (name, ids.get(name), counts[name], name not in ids)
            for name in {*ids, *counts}
        ],
    )


def test_build_links(spark, data_dir, before):
    assert_rows(plans.build_links(spark, data_dir), before.new_links)


def collect_parsed_tables(warehouse):
    products_df, ingredients_df, links_df = map(
        warehouse.read, (PRODUCTS, INGREDIENTS, LINKS)
    )
    dfs = (
        products_df,
        ingredients_df,
        enrich_links(links_df, products_df, ingredients_df).drop("id"),
    )
    return [Counter(df.drop("created_at").collect()) for df in dfs]


@pytest.fixture(scope="module")
def parsed(spark, odd_dir):
    warehouse = Snapshot(spark, odd_dir).branch(*PARSED_TABLES)
    parse(warehouse)
    return warehouse


def test_parse_is_idempotent(parsed):
    assert parse(parsed) == ParseSummary(0, 0, 0, 0)


@pytest.mark.parametrize(
    "table", [PRODUCTS, INGREDIENTS, LINKS], ids=lambda table: table.name
)
def test_parse_recovers_from_failure_between_writes(spark, odd_dir, parsed, table):
    warehouse = Snapshot(spark, odd_dir).branch(*PARSED_TABLES)
    with fail_on_write(warehouse, table), pytest.raises(Interrupted):
        parse(warehouse)
    parse(warehouse)
    assert collect_parsed_tables(warehouse) == collect_parsed_tables(parsed)


def test_parse_limit_orders_by_timestamp_then_code(warehouse):
    assert parse(warehouse, limit=2) == ParseSummary(0, 0, 0, 0)
    ingested = [(1, "a", 2026), (2, "d", 2025), (3, "c", 2025), (4, "b", 2025)]
    record = '{"product_name":"A"}'
    rows = [(n, "s", code, record, datetime(year, 1, 1)) for n, code, year in ingested]
    append_tables(warehouse, {RAW_PRODUCTS: rows})
    parse(warehouse, limit=2)
    assert_rows(warehouse.read(PRODUCTS).select("code"), [("b",), ("c",)])


def test_parse_scans_links_once_for_all_last_ids(spark, warehouse, any_table_size):
    record = '{"product_name":"A","ingredients_text":"Aqua"}'
    append_tables(warehouse, {RAW_PRODUCTS: [(1, "s", "a", record)]})
    links_df = spark.range(10_000).selectExpr(
        "id", "id AS product_id", "id AS ingredient_id"
    )
    warehouse.append(LINKS, links_df)
    # Expect one scan for the max IDs and at most one for the existing keys.
    assert collect_stage_metrics(spark, lambda: parse(warehouse)).read < 21_000


def test_parse_shuffles_only_links_of_existing_products_with_mentions(spark, warehouse):
    record = '{"product_name":"A","ingredients_text":"Aqua"}'
    boundary_rows = [(0, None, "A", "a"), (9_999, None, "A", "b")]
    products = [
        dict(zip(PRODUCTS.columns, row), source="s", has_ingredients=True)
        for row in boundary_rows
    ]
    raw_rows = [(n, "s", code, record) for n, code in enumerate("abc")]
    append_tables(warehouse, {RAW_PRODUCTS: raw_rows, PRODUCTS: products})
    links_df = spark.range(10_000).selectExpr(
        "id", "id AS product_id", "id AS ingredient_id"
    )
    warehouse.append(LINKS, links_df)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_stage_metrics(spark, lambda: parse(warehouse)).shuffled < 1_000
    assert warehouse.read(LINKS).count() == 10_003


@pytest.mark.parametrize("broadcast_products", [0, 100])
def test_links_and_flags_with_null_keys_and_duplicate_ids(
    warehouse, monkeypatch, broadcast_products
):
    monkeypatch.setattr("inciscope.jobs.parse._BROADCAST_PRODUCTS", broadcast_products)
    record = '{"product_name":"A","ingredients_text":"Aqua, Musk"}'
    keys = [(1, "a"), (1, "twin"), (2, None)]
    append_tables(
        warehouse,
        {
            RAW_PRODUCTS: [
                (1, "s", "a", record),
                (2, "s", None, record),
                (3, "s", "b", None),
            ],
            PRODUCTS: [
                {"id": product_id, "source": "s", "code": code}
                for product_id, code in keys
            ],
            INGREDIENTS: [(1, "Aqua"), (2, "Musk")],
            LINKS: [(1, 1, 1), (1, 1, 1), (2, None, 2), (3, 1, None)],
        },
    )
    assert parse(warehouse) == ParseSummary(1, 0, 1, 2)
    assert_rows(
        warehouse.read(LINKS).filter("id > 3").select(*LINKS.key, "rank"), [(1, 2, 2)]
    )
    flags_df = (
        warehouse.read(PRODUCTS).filter("id <= 2").select("code", "has_ingredients")
    )
    assert_rows(flags_df, [("a", True), ("twin", True), (None, None)])


def test_last_ids_with_orphans_nulls_duplicates_and_empty_tables(warehouse):
    tables = PRODUCTS, INGREDIENTS, LINKS
    assert warehouse.last_ids(*tables) == dict.fromkeys(tables, 0)
    links = [(7, 9, None), (7, None, -8), (None, 2, -8)]
    append_tables(
        warehouse, {PRODUCTS: [(3,), (3,)], INGREDIENTS: [(-5,), (None,)], LINKS: links}
    )
    assert warehouse.last_ids(*tables) == {PRODUCTS: 9, INGREDIENTS: -5, LINKS: 7}


def test_sync_flags_updates_only_flag_column_and_is_idempotent(spark, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    warehouse = snapshot.branch(PRODUCTS, LINKS)
    flags = maintenance.sync_ingredient_flags(warehouse).drop("changed").collect()
    products_df = warehouse.read(PRODUCTS)
    assert_rows(products_df.select("id", "has_ingredients"), flags)
    original_rows = snapshot.read(PRODUCTS).drop("has_ingredients").collect()
    assert_rows(products_df.drop("has_ingredients"), original_rows)
    assert maintenance.sync_ingredient_flags(warehouse).filter("changed").isEmpty()


@pytest.mark.parametrize("table", [LINKS, INGREDIENTS], ids=lambda table: table.name)
def test_merge_variant_spellings_recovers_from_failure_and_is_idempotent(
    warehouse, table
):
    append_tables(
        warehouse,
        {
            INGREDIENTS: [(1, "Aqua / Water"), (2, "AQUA-WATER"), (3, "*"), (4, "-")],
            LINKS: [(10, 7, 2, None, 5), (11, 7, 1, 80.0, 1), (12, 7, 4), (13, 8, 99)],
            EMISSIONS: [(1, "low"), (2, "high")],
        },
    )
    with fail_on_write(warehouse, table), pytest.raises(Interrupted):
        maintenance.merge_variant_spellings(warehouse)
    maintenance.merge_variant_spellings(warehouse)
    assert_rows(
        warehouse.read(LINKS),
        [(10, 7, 1, None, 5), (12, 7, 4, None, None), (13, 8, 99, None, None)],
    )
    assert_rows(warehouse.read(INGREDIENTS).select("id"), [(1,), (3,), (4,)])
    assert_rows(warehouse.read(EMISSIONS).select("ingredient_id"), [(1,)])
    assert_rows(warehouse.read(MERGED_IDS), [(2, 1)])

    tables = (INGREDIENTS, LINKS, EMISSIONS, MERGED_IDS)
    files_before = [sorted(warehouse.read(t).inputFiles()) for t in tables]
    maintenance.merge_variant_spellings(warehouse)
    assert [sorted(warehouse.read(t).inputFiles()) for t in tables] == files_before
