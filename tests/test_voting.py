"""Check that all category votes are summed without shuffling a row per product-category pair."""

import random
from collections import Counter, defaultdict

import pytest

from inciscope.learning.categories import predict_categories
from inciscope.schema import LINKS, PRODUCTS
from tests.support import assert_rows, create_df, override_spark_conf


def get_shuffle_write_records(spark):
    """Return the cumulative number of shuffle records written by this local session."""
    metrics_system = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics_system.getSourcesByName("executor").head().metricRegistry()
    return registry.counter("shuffleRecordsWritten").getCount()


def compute_reference_predictions(categories, formulas):
    train_ids = [
        product_id
        for product_id in formulas
        if product_id % 5 and categories[product_id]
    ]
    category_counts = Counter(
        category for product_id in train_ids for category in categories[product_id]
    )
    ingredient_counts = Counter()
    cooccurrences = defaultdict(Counter)
    for product_id in train_ids:
        for ingredient in formulas[product_id]:
            ingredient_counts[ingredient] += 1
            cooccurrences[ingredient].update(categories[product_id])
    for product_id, formula in formulas.items():
        vote_totals = Counter()
        for ingredient in formula:
            for category, count in cooccurrences[ingredient].items():
                expected = (
                    ingredient_counts[ingredient]
                    * category_counts[category]
                    / len(train_ids)
                )
                vote_totals[category] += int(
                    (count - expected) / (ingredient_counts[ingredient] + 20) / 1e-9
                )
        yield product_id, min(
            (-total, category)
            for category, total in (vote_totals or category_counts).items()
        )[1]


def predicted(spark, categories, formulas):
    products = [
        {"id": product_id, "categories": ", ".join(names)}
        for product_id, names in categories.items()
    ]
    links = [
        (0, product_id, ingredient)
        for product_id, formula in formulas.items()
        for ingredient in formula
    ]
    result, _ = predict_categories(
        create_df(spark, PRODUCTS, products), create_df(spark, LINKS, links)
    )
    return result.drop("split")


def test_shuffle_records_stay_bounded_with_many_categories(spark):
    products = spark.range(4000).selectExpr(
        "id", "concat('Kind ', id % 101) AS categories"
    )
    links = spark.range(20_000).selectExpr(
        "id DIV 5 AS product_id", "id % 23 AS ingredient_id"
    )
    records_before = get_shuffle_write_records(spark)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result, _ = predict_categories(products, links)
    assert 0 < get_shuffle_write_records(spark) - records_before < 3 * 20_000
    assert result.filter("predicted_category IS NOT NULL").count() == 4000


@pytest.mark.parametrize(("block_links", "tally_cells"), [(20, 1), (10_000, 500)])
def test_predictions_match_reference_for_any_block_size(
    spark, monkeypatch, block_links, tally_cells
):
    monkeypatch.setattr("inciscope.learning.voting.BLOCK_LINKS", block_links)
    monkeypatch.setattr("inciscope.learning.voting.TALLY_CELLS", tally_cells)
    rng = random.Random(3)
    names = [f"{letter}{i}" for letter in "aZÉ" for i in range(25)]
    categories = {
        product_id: rng.sample(names, rng.randint(0, 3))
        for product_id in range(-50, 550)
    }
    formulas = {
        product_id: {
            rng.randrange(rng.choice([3, 40, 2000])) for _ in range(rng.randint(1, 6))
        }
        for product_id in categories
    }
    assert_rows(
        predicted(spark, categories, formulas),
        compute_reference_predictions(categories, formulas),
    )


def test_handles_ties_negative_totals_and_products_without_votes(spark):
    categories = {1: ["B"], 2: ["C"], 3: ["A", "B", "C"], 4: ["B", "C"], 6: ["C"]}
    categories |= {7: ["E", "D", "B", "C"], 10: [], 11: []}
    # Ingredient 1 is underrepresented in both of its categories and never occurs in A.
    formulas = {1: [1], 2: [1], 3: [2], 4: [3], 6: [4], 7: [5], 10: [99], 11: [None]}
    expected = {1: "B", 2: "B", 3: "A", 4: "B", 6: "C", 7: "D", 10: "C", 11: "C"}
    assert_rows(predicted(spark, categories, formulas), expected.items())
