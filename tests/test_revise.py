from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from inciscope import Snapshot
from inciscope.jobs import inspection, maintenance, revise
from inciscope.jobs.rate import apply_reviews, rate
from inciscope.operators.ratings import RatingPolicy, rate_products
from inciscope.operators.views import product_facts
from inciscope.plans import catalog as plans
from inciscope.schema import (
    EMISSIONS,
    INGREDIENTS,
    LINKS,
    PRODUCTS,
    RATINGS,
    RAW_PRODUCTS,
    REVIEWS,
    WAREHOUSE_TABLES,
)
from tests import by_hand
from tests.support import Interrupted, assert_rows, fail_on_write, read_rows

TABLES = (RAW_PRODUCTS, PRODUCTS, INGREDIENTS, LINKS, EMISSIONS)


def assert_matches_full_recompute(warehouse, policy):
    expected = rate_products(*map(warehouse.read, (PRODUCTS, LINKS, EMISSIONS)), policy)
    assert_rows(warehouse.read(RATINGS).select(expected.columns), expected.collect())


def collect_warehouse_tables(warehouse):
    return [
        Counter(map(repr, warehouse.read(table).collect()))
        for table in WAREHOUSE_TABLES
    ]


def test_apply_product_updates(spark, data_dir):
    raw_products, products, ingredients, links, emissions = (
        read_rows(data_dir, t) for t in TABLES
    )
    records = {
        (row.source, row.product_code): by_hand.record(row.raw_json)
        for row in raw_products
    }
    names_by_id = {row.id: row.inci_name for row in ingredients}
    labels = {
        names_by_id.get(row.ingredient_id): row.estimated_impact for row in emissions
    }
    formulas = defaultdict(dict)
    old_ratings = by_hand.ratings(products, links, emissions)
    for link in links:
        name = names_by_id.get(link.ingredient_id, link.ingredient_id)
        formulas[link.product_id][name] = link.percentage_estimated, link.rank
    expected = []
    for product in products:
        fields = records.get((product.source, product.code), {})
        if product_name := by_hand.stripped_field(fields, "product_name"):
            old, new = formulas[product.id], by_hand.first_mentions(fields)
            changed_count = sum(
                old[name] != new[name] for name in old.keys() & new.keys()
            )
            score, band = by_hand.compute_rating(
                (labels.get(name), new[name][0]) for name in new
            )
            expected.append(
                (
                    product.id,
                    product_name,
                    by_hand.clean_list(fields, "brands"),
                    bool(new),
                )
                + (
                    len(new.keys() - old.keys()),
                    len(old.keys() - new.keys()),
                    changed_count,
                )
                + (old_ratings[product.id][1], band, score)
            )
    assert_rows(plans.apply_product_updates(spark, data_dir), expected)


def test_cascade_deletes(spark, data_dir):
    products, ingredients, links, emissions = (
        read_rows(data_dir, t) for t in TABLES[1:]
    )
    valid_ids = {
        row.id for row in ingredients if by_hand.verdict(row.inci_name) == "valid"
    }
    deleted_ids = {row.id for row in products if row.source == "label_scans"}
    remaining_links = [
        row
        for row in links
        if row.ingredient_id in valid_ids and row.product_id not in deleted_ids
    ]
    old_counts, new_counts = (
        Counter(link.product_id for link in rows) for rows in (links, remaining_links)
    )
    updated_products = [
        SimpleNamespace(
            id=row.id, has_ingredients=new_counts[row.id] > 0 and row.has_ingredients
        )
        for row in products
    ]
    old_ratings = by_hand.ratings(products, links, emissions)
    new_ratings = by_hand.ratings(updated_products, remaining_links, emissions)
    expected = [
        (
            key,
            key in deleted_ids,
            old_counts[key] - new_counts[key],
            new_counts[key],
            has_ingredients,
            old_ratings[key][1],
            *new_ratings[key],
        )
        for key, has_ingredients in (vars(row).values() for row in updated_products)
        if key in deleted_ids or old_counts[key] > new_counts[key]
    ]
    assert_rows(plans.cascade_deletes(spark, data_dir), expected)


def delete_every_fifth(warehouse):
    to_delete = (
        warehouse.read(table).filter("id % 5 = 0") for table in (PRODUCTS, INGREDIENTS)
    )
    return revise.cascade_deletes(warehouse, *to_delete)


@pytest.mark.parametrize("job", [revise.apply_product_updates, delete_every_fifth])
@pytest.mark.usefixtures("large_tables")
def test_revision_recovers_from_interruption_and_is_idempotent(spark, sample_dir, job):
    warehouse = Snapshot(spark, sample_dir).branch(*TABLES)
    rate(warehouse, RatingPolicy.NEUTRAL)
    with fail_on_write(warehouse, RATINGS), pytest.raises(Interrupted):
        job(warehouse)
    job(warehouse)
    assert_matches_full_recompute(warehouse, RatingPolicy.NEUTRAL)
    recovered_tables = collect_warehouse_tables(warehouse)
    job(warehouse)
    assert collect_warehouse_tables(warehouse) == recovered_tables
    if job is delete_every_fifth:
        product_ids, ingredient_ids = (
            {row.id for row in warehouse.read(t).collect()} for t in TABLES[1:3]
        )
        links, emissions = (
            warehouse.read(table).collect() for table in (LINKS, EMISSIONS)
        )
        assert all(key % 5 for key in product_ids | ingredient_ids)
        assert {row.product_id for row in links} <= product_ids
        assert {row.ingredient_id for row in links + emissions} <= ingredient_ids


@pytest.mark.parametrize("policy", RatingPolicy)
def test_reviews_and_repairs_preserve_rating_policy(spark, odd_dir, policy):
    snapshot = Snapshot(spark, odd_dir)
    warehouse = snapshot.branch(*TABLES)
    rate(warehouse, policy)
    apply_reviews(warehouse, snapshot.read(REVIEWS))
    assert_matches_full_recompute(warehouse, policy)
    for repair in (
        maintenance.merge_variant_spellings,
        maintenance.sync_ingredient_flags,
    ):
        repair(warehouse)
        assert_matches_full_recompute(warehouse, policy)


def test_unclassified_products_are_unrated_and_pass_audit(spark, odd_dir):
    warehouse = Snapshot(spark, odd_dir).branch(*TABLES)
    rate(warehouse, RatingPolicy.NEUTRAL)
    assert (
        not warehouse.read(RATINGS)
        .filter("estimated_impact = 'unclassified'")
        .isEmpty()
    )
    facts = product_facts(warehouse.read(PRODUCTS), warehouse.read(RATINGS))
    unrated_df = facts.filter("estimated_impact = 'unknown'").select(
        "method", "recorded_at"
    )
    assert_rows(unrated_df.distinct(), [("none", None)])
    audit = inspection.audit(warehouse).filter("table_name = 'co2_metrics'")
    assert {row.violations for row in audit.collect()} == {0}
