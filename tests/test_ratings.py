import pytest
from pyspark.sql.functions import col

from inciscope import Snapshot
from inciscope.functions.impact import impact_band
from inciscope.jobs.rate import apply_reviews, rate
from inciscope.operators.ratings import RatingPolicy, rate_formulas
from inciscope.schema import EMISSIONS, LINKS, PRODUCTS, RATINGS, REVIEWS
from tests.support import Interrupted, assert_rows, create_df, fail_on_write

NO_ROW, NO_SCORE = None, (None, "unclassified")

# Each case: a product's links and its expected default, equal-share and neutral policy ratings.
CASES = [
    ([("low", 50), ("medium", 50)], [(1.5, "medium")] * 3),
    ([("medium", 50), ("high", 50)], [(2.5, "high")] * 3),
    ([("low", 2), ("high", None)], [(5 / 3, "medium"), (1.4, "low"), (1.4, "low")]),
    ([("high", 10), (None, 90)], [(3.0, "high"), (3.0, "high"), (1.65, "medium")]),
    ([(None, None), ("High", None)], [NO_ROW, NO_ROW, NO_SCORE]),
    ([("low", 0)], [NO_ROW, NO_ROW, NO_SCORE]),
    ([("low", 0), (None, 5)], [NO_ROW, NO_ROW, (1.5, "medium")]),
    ([("low", None), ("medium", None)] * 19, [(1.5, "medium")] * 3),
]


def compute_ratings(spark, formulas, policy):
    link_rows = list(
        enumerate(
            (product_id, *link)
            for product_id, links in enumerate(formulas)
            for link in links
        )
    )
    links = create_df(
        spark,
        LINKS,
        [(i, product_id, i, share) for i, (product_id, _, share) in link_rows],
    )
    emissions = create_df(
        spark, EMISSIONS, [(i, label) for i, (_, label, _) in link_rows if label]
    )
    return rate_formulas(links, emissions, policy).drop("classified_links")


@pytest.mark.parametrize(("column", "policy"), list(enumerate(RatingPolicy)))
def test_ratings_match_expected_values(spark, column, policy):
    expected = [
        (product_id, *ratings[column])
        for product_id, (_, ratings) in enumerate(CASES)
        if ratings[column]
    ]
    assert_rows(compute_ratings(spark, [links for links, _ in CASES], policy), expected)


@pytest.mark.parametrize("policy", RatingPolicy)
def test_scores_stay_in_range_despite_floating_point_error(spark, policy):
    formulas = [
        [(label, share / 7) for share in range(1, size)] + [(label, None)]
        for label in ("low", "high")
        for size in range(2, 30)
    ]
    assert {
        row.avg_score for row in compute_ratings(spark, formulas, policy).collect()
    } == {1.0, 3.0}


def test_impact_band_rounds_score_to_nine_decimals(spark):
    cases = [
        (1.4999999994, "low"),
        (1.4999999996, "medium"),
        (2.4999999996, "high"),
        (None, None),
    ]
    scores = spark.createDataFrame([case[:1] for case in cases], "score double")
    assert_rows(scores.select("score", impact_band(col("score"))), cases)


@pytest.mark.parametrize("table", [RATINGS, EMISSIONS], ids=lambda table: table.name)
def test_apply_reviews_matches_full_recompute_after_interruption(spark, odd_dir, table):
    snapshot = Snapshot(spark, odd_dir)
    warehouse = snapshot.branch(PRODUCTS, LINKS, EMISSIONS)
    reviews = snapshot.read(REVIEWS)
    rate(warehouse)
    with fail_on_write(warehouse, table), pytest.raises(Interrupted):
        apply_reviews(warehouse, reviews)
    before = warehouse.read(RATINGS).collect()
    affected_ids = {
        row.product_id for row in apply_reviews(warehouse, reviews).collect()
    }
    after = warehouse.read(RATINGS)
    assert {row for row in before if row.product_id not in affected_ids} < set(
        after.collect()
    )

    locations = [warehouse.location(t) for t in (RATINGS, EMISSIONS)]
    assert apply_reviews(warehouse, reviews).isEmpty()
    assert [warehouse.location(t) for t in (RATINGS, EMISSIONS)] == locations

    incremental_rows = after.drop("updated_at").collect()
    rate(warehouse)
    assert_rows(warehouse.read(RATINGS).drop("updated_at"), incremental_rows)
