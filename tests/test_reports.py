from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from inciscope import Snapshot
from inciscope.jobs import inspection
from inciscope.operators import quality, reports
from inciscope.operators.scoring import LexiconScorer
from inciscope.plans import quality as quality_plans
from inciscope.plans import reports as plans
from inciscope.plans.reviews import review_sample
from inciscope.schema import (
    EMISSIONS,
    INGREDIENTS,
    LEXICON,
    LINKS,
    PRODUCTS,
    RATINGS,
    RAW_PRODUCTS,
)
from tests import by_hand
from tests.support import (
    assert_rows,
    create_df,
    read_rows,
    append_tables,
    write_snapshot,
)


def assert_estimates(estimates, exact_counts):
    errors = [
        (abs(estimate - count), count)
        for estimate, count in zip(estimates, exact_counts)
    ]
    assert all(error <= max(0.15 * count, 4 * bool(count)) for error, count in errors)
    assert (
        sum(error > max(0.05 * count, 2) for error, count in errors)
        <= len(errors) / 100
    )


def test_brand_profile(spark, data_dir):
    ingredients_by_product = by_hand.group_ingredients_by_product(
        read_rows(data_dir, LINKS)
    )
    high_impact_ids = {
        r.ingredient_id
        for r in read_rows(data_dir, EMISSIONS)
        if r.estimated_impact == "high"
    }
    product_counts = Counter()
    ingredients_by_brand = defaultdict(set)
    for product in read_rows(data_dir, PRODUCTS):
        for brand in by_hand.members(product.brands):
            product_counts[brand] += 1
            ingredients_by_brand[brand] |= ingredients_by_product[product.id]
    rows = plans.approx_brand_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(product_counts.items())
    assert_estimates(
        [r.distinct_ingredients for r in rows],
        [len(ingredients_by_brand[r.brand]) for r in rows],
    )
    assert_estimates(
        [r.distinct_high for r in rows],
        [len(ingredients_by_brand[r.brand] & high_impact_ids) for r in rows],
    )


def test_brand_profile_estimates_high_cardinality_counts(spark):
    products = create_df(
        spark, PRODUCTS, [{"id": i, "brands": f"B{i}"} for i in range(5)]
    )
    links = spark.range(500_000).selectExpr(
        "id % 5 AS product_id", "id AS ingredient_id"
    )
    rows = reports.brand_profile(
        products, links, create_df(spark, EMISSIONS, [])
    ).collect()
    assert_estimates([row.distinct_ingredients for row in rows], [100_000] * 5)
    assert [row.distinct_high for row in rows] == [0] * 5


def assert_quantiles(result, scores_by_category):
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (k, len(v)) for k, v in scores_by_category.items()
    )
    for category, count, *estimates in rows:
        ranked_scores = list(enumerate(sorted(scores_by_category[category]), 1))
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            ranks = [
                rank for rank, score in ranked_scores if abs(score - estimate) <= 1e-9
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_score_quantiles(spark, data_dir):
    products, links, emissions = (
        read_rows(data_dir, t) for t in (PRODUCTS, LINKS, EMISSIONS)
    )
    ratings = by_hand.ratings(products, links, emissions)
    scores_by_category = defaultdict(list)
    for product in products:
        score, _ = ratings[product.id]
        for category in by_hand.members(product.categories if score else None):
            scores_by_category[category].append(score)
    assert_quantiles(plans.approx_score_quantiles(spark, data_dir), scores_by_category)


def test_score_quantiles_for_large_category(spark):
    rated_df = spark.range(200_000).selectExpr(
        "'A' AS categories", "2 + sin(id) AS avg_score"
    )
    assert_quantiles(
        reports.score_quantiles(rated_df), {"A": [row[1] for row in rated_df.collect()]}
    )


def test_drillthrough_applies_product_filter(spark, odd_dir):
    unfiltered_df = plans.product_drillthrough(spark, odd_dir)
    filtered_df = plans.product_drillthrough(
        spark, odd_dir, col("product_id").isin(3, 4, 5)
    )
    assert filtered_df.count() > 0
    assert_rows(filtered_df, unfiltered_df.filter("product_id IN (3, 4, 5)").collect())


def test_review_sample_respects_size_and_seed(spark, sample_dir):
    def sample_product_ids(size, seed):
        sample = review_sample(spark, sample_dir, size, seed).orderBy("sample_no")
        return [row.product_id for row in sample.collect()]

    assert (
        sample_product_ids(20, 1)[:5]
        == sample_product_ids(5, 1)
        != sample_product_ids(5, 2)
    )


@pytest.mark.parametrize("healthy", [True, False])
def test_every_sanity_check_can_pass_and_fail(spark, healthy):
    checks = quality.sanity_checks(
        create_df(
            spark,
            PRODUCTS,
            [{"id": i, "has_ingredients": i < 3 + healthy} for i in range(5)],
        ),
        create_df(
            spark, INGREDIENTS, [(1, "Aqua"), (2, "Musk" if healthy else "AQUA")]
        ),
        create_df(spark, EMISSIONS, [(1, "low", 0.6)]),
        create_df(
            spark, RATINGS, [{"product_id": 1, "avg_score": 3.0 if healthy else 3.01}]
        ),
        LexiconScorer(create_df(spark, LEXICON, [("musk", "high", 5)])),
    )
    assert [row.passed for row in checks.collect()] == [healthy] * 4


def test_inspection_exports_field_counts(spark, odd_dir, tmp_path):
    warehouse = Snapshot(spark, odd_dir).branch(*inspection.INSPECTED_TABLES)
    for _ in range(2):
        assert inspection.inspect(warehouse, str(tmp_path / "new")).count() == 17
    (part_file,) = (tmp_path / "new" / "data_field_counts").glob("*.csv")
    header, _ = part_file.read_text().splitlines()
    assert header == "has_name,has_brands,has_categories,has_ingredients"


INVALID_TABLES = {
    RAW_PRODUCTS: [
        (1, "s", "a", "{}"),
        (1, None, "a", None),
        (1, "s", None, "{}"),
        (None, "s"),
    ],
    PRODUCTS: [
        dict(id=1, source="s", code="a", product_name="A", unit="G", raw_product_id=1),
        {"id": 1, "source": "s", "code": "a", "unit": "kg", "raw_product_id": 8},
        {"source": "s"},
        {"source": "s"},
    ],
    INGREDIENTS: [
        (1, "Aqua", None, None, "low"),
        (1, "Aqua", None, None, "Low"),
        (None,),
    ],
    LINKS: [
        (1, 1, 1, 100.0),
        (1, 1, 1, 100.5),
        (None, 7, 1, float("nan")),
        (2, 7, 9),
        (3,),
    ],
    EMISSIONS: [(1, "low"), (1, None), (9, "High"), (None, "low")],
}
EXPECTED_VIOLATIONS = {
    "raw_products": {
        "not_null:id": 1,
        "unique:id": 2,
        "unique:product_code": 1,
        "not_null:source": 1,
        "not_null:raw_json": 2,
    },
    "products": {
        "not_null:id": 2,
        "unique:id": 1,
        "unique:source+code": 1,
        "not_null:product_name": 3,
        "not_null:code": 2,
        "check:unit": 1,
        "ref:raw_product_id": 1,
    },
    "ingredients": {
        "not_null:id": 1,
        "unique:id": 1,
        "unique:inci_name": 1,
        "not_null:inci_name": 1,
        "check:co2_impact": 1,
    },
    "product_ingredients": {
        "not_null:id": 1,
        "unique:id": 1,
        "unique:product_id+ingredient_id": 1,
        "check:percentage_estimated": 2,
        "ref:product_id": 2,
        "ref:ingredient_id": 1,
    },
    "ingredient_emissions": {
        "not_null:ingredient_id": 1,
        "unique:ingredient_id": 1,
        "check:estimated_impact": 1,
        "ref:ingredient_id": 1,
    },
}
EXPECTED_VIOLATION_ROWS = [
    (table, *rule)
    for table, rules in EXPECTED_VIOLATIONS.items()
    for rule in rules.items()
]


def test_counts_violations_per_constraint(spark, tmp_path, empty_dir):
    invalid_dir = write_snapshot(tmp_path, INVALID_TABLES)
    assert_rows(
        quality_plans.constraint_violations(spark, invalid_dir), EXPECTED_VIOLATION_ROWS
    )
    zero_counts = [(table, rule, 0) for table, rule, _ in EXPECTED_VIOLATION_ROWS]
    assert_rows(quality_plans.constraint_violations(spark, empty_dir), zero_counts)


def test_warehouse_audit_includes_ratings_table(warehouse):
    append_tables(warehouse, {RATINGS: [(1, "low")]})
    violations = inspection.audit(warehouse).filter("violations > 0")
    assert_rows(violations, [("co2_metrics", "ref:product_id", 1)])
