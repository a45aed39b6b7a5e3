import bisect
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col, upper, when

from inciscope import Snapshot
from inciscope.functions.impact import LABELS
from inciscope.learning import calibration
from inciscope.learning.categories import predict_categories
from inciscope.learning.name_model import NameModel, learn_ingredient_labels
from inciscope.learning.percentages import impute_percentages
from inciscope.learning.review_model import ReviewModel, retrain_from_reviews
from inciscope.operators.scoring import dictionary_names, label_names
from inciscope.plans import learning as plans
from inciscope.schema import (
    EMISSIONS,
    INGREDIENTS,
    LINKS,
    MODEL_SCORES,
    PRODUCTS,
    REVIEWS,
)
from tests import by_hand
from tests.support import (
    assert_rows,
    create_df,
    read_rows,
    override_spark_conf,
    write_snapshot,
)

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def assign_split(key, has_label):
    return "predict" if not has_label else "train" if key % 5 else "test"


def corrupt_test_labels(df, key_col, label_col, replacement):
    """Overwrite the test split's labels to detect leakage; no prediction may depend on them."""
    return df.withColumn(
        label_col, when(col(key_col) % 5 == 0, replacement).otherwise(col(label_col))
    )


def count_verdicts(data_dir):
    expert_labels = defaultdict(list)
    for review in {row.review_id: row for row in read_rows(data_dir, REVIEWS)}.values():
        label = (review.expert_label or "").strip(" ").lower()
        expert_labels[review.ingredient_id] += [label] * (label in LABELS)
    return expert_labels


def read_stored_labels(data_dir):
    rows = read_rows(data_dir, EMISSIONS)
    return {
        r.ingredient_id: r.estimated_impact
        for r in rows
        if r.estimated_impact in LABELS
    }


def test_name_model_labels_every_ingredient(spark, data_dir):
    known_labels = read_stored_labels(data_dir)
    result_df = plans.learn_ingredient_labels(spark, data_dir)
    is_valid = col("predicted_label").isin(*LABELS) & col("confidence").between(0, 1)
    assert_rows(
        result_df.select("ingredient_id", "split", "known_label", is_valid),
        [
            (
                row.id,
                assign_split(row.id, row.id in known_labels),
                known_labels.get(row.id),
                True,
            )
            for row in read_rows(data_dir, INGREDIENTS)
        ],
    )


def test_name_model_is_accurate_leakage_free_and_reloadable(
    spark, sample_dir, tmp_path
):
    ingredients_df, emissions_df = map(
        Snapshot(spark, sample_dir).read, (INGREDIENTS, EMISSIONS)
    )
    result_df, accuracy = learn_ingredient_labels(
        ingredients_df, emissions_df, str(tmp_path / "first")
    )
    rows = result_df.collect()
    ((majority_label, _),) = Counter(
        r.known_label for r in rows if r.split == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.split == "test"]
    assert accuracy == pytest.approx(
        fmean(r.predicted_label == r.known_label for r in test_rows)
    )
    assert (
        accuracy >= fmean(row.known_label == majority_label for row in test_rows) + 0.15
    )

    with override_spark_conf(spark, ALTERNATE_PARTITIONING_CONF):
        corrupted_df = corrupt_test_labels(
            emissions_df, "ingredient_id", "estimated_impact", "high"
        )
        learn_ingredient_labels(ingredients_df, corrupted_df, str(tmp_path / "second"))
        uppercase_df = dictionary_names(ingredients_df).withColumn(
            "inci_name", upper("inci_name")
        )
        rerun_rows = label_names(
            uppercase_df, NameModel.load(spark, str(tmp_path / "second"))
        ).collect()
    assert {
        (r.ingredient_id, r.estimated_impact, r.confidence_score) for r in rerun_rows
    } == {(r.ingredient_id, r.predicted_label, r.confidence) for r in rows}


def test_review_model_labels_every_ingredient(spark, data_dir):
    expert_labels = count_verdicts(data_dir)
    expected = []
    for row in read_rows(data_dir, INGREDIENTS):
        votes = expert_labels[row.id]
        label = next(
            (label for label in LABELS if 2 * votes.count(label) > len(votes)), None
        )
        expected.append((row.id, assign_split(row.id, label), label, True))
    result_df = plans.retrain_from_reviews(spark, data_dir)
    is_valid_label = result_df.predicted_label.isin(*LABELS)
    assert_rows(result_df.withColumn("predicted_label", is_valid_label), expected)


def test_review_model_is_accurate_leakage_free_and_reloadable(
    spark, sample_dir, tmp_path
):
    snapshot = Snapshot(spark, sample_dir)
    *feature_dfs, reviews_df = map(
        snapshot.read, (INGREDIENTS, EMISSIONS, MODEL_SCORES, REVIEWS)
    )
    result_df, accuracy = retrain_from_reviews(
        *feature_dfs, reviews_df, str(tmp_path / "first")
    )
    test_rows = result_df.filter("split = 'test'").collect()
    is_correct = [row.predicted_label == row.expert_label for row in test_rows]
    assert accuracy.model == pytest.approx(fmean(is_correct))
    assert accuracy.model >= 0.65
    assert accuracy.model_where_stored >= accuracy.stored

    with override_spark_conf(spark, ALTERNATE_PARTITIONING_CONF):
        corrupted_df = corrupt_test_labels(
            reviews_df, "ingredient_id", "expert_label", "high"
        )
        retrain_from_reviews(*feature_dfs, corrupted_df, str(tmp_path / "second"))
        rerun_df = ReviewModel.load(spark, str(tmp_path / "second")).predict(
            *feature_dfs
        )
        assert_rows(
            rerun_df, result_df.select("ingredient_id", "predicted_label").collect()
        )


def test_categories_are_predicted_for_every_linked_product(spark, data_dir):
    ingredients_by_product = by_hand.group_ingredients_by_product(
        read_rows(data_dir, LINKS)
    )
    known_categories = {
        row.id: by_hand.members(row.categories)
        for row in read_rows(data_dir, PRODUCTS)
        if row.id in ingredients_by_product
    }
    result_df = plans.predict_missing_category(spark, data_dir)
    assert_rows(
        result_df.drop("predicted_category"),
        [(p, assign_split(p, known_categories[p])) for p in known_categories],
    )
    train_categories = {
        category
        for product in known_categories
        if product % 5
        for category in known_categories[product]
    }
    assert {row.predicted_category for row in result_df.collect()} <= train_categories


def test_lowest_weight_votes_can_determine_predicted_category(spark):
    train_ids = [key for key in range(1, 200) if key % 5]
    categories = dict(
        zip(train_ids, ["A, B, C, Z", "D, E, F, Z", "G", "G", *["Common"] * 100])
    )
    categories |= {1000: None, 1005: None}
    # Ingredients 1 and 2 share only their fourth category; 3 is only slightly more frequent in G.
    ingredients_by_product = dict.fromkeys(categories, [9]) | dict.fromkeys(
        train_ids[2:60], [3]
    )
    ingredients_by_product |= {
        train_ids[0]: [1],
        train_ids[1]: [2],
        1000: [1, 2],
        1005: [3],
    }
    products = [{"id": key, "categories": text} for key, text in categories.items()]
    links = [
        (0, key, ingredient_id)
        for key, ids in ingredients_by_product.items()
        for ingredient_id in ids
    ]
    result_df, _ = predict_categories(
        create_df(spark, PRODUCTS, products), create_df(spark, LINKS, links)
    )
    assert_rows(
        result_df.filter("split = 'predict'").drop("split"), [(1000, "Z"), (1005, "G")]
    )


def test_category_model_is_accurate_and_leakage_free(spark, sample_dir):
    products_df, links_df = map(Snapshot(spark, sample_dir).read, (PRODUCTS, LINKS))
    known_categories = {
        row.id: by_hand.members(row.categories)
        for row in read_rows(sample_dir, PRODUCTS)
    }
    result_df, hit_rate = predict_categories(products_df, links_df)
    rows = result_df.collect()
    train_counts = Counter(
        name
        for row in rows
        if row.split == "train"
        for name in known_categories[row.product_id]
    )
    test_pairs = [
        (known_categories[row.product_id], row[2])
        for row in rows
        if row.split == "test"
    ]
    assert hit_rate == pytest.approx(
        fmean(predicted in actual for actual, predicted in test_pairs)
    )
    assert (
        hit_rate
        >= fmean(
            train_counts.most_common(1)[0][0] in actual for actual, _ in test_pairs
        )
        + 0.2
    )

    with override_spark_conf(spark, ALTERNATE_PARTITIONING_CONF):
        rerun_df, _ = predict_categories(
            corrupt_test_labels(products_df, "id", "categories", "Soaps"), links_df
        )
    assert_rows(rerun_df.drop("split"), result_df.drop("split").collect())


def test_percentages_are_estimated_for_every_link(spark, data_dir):
    result_df = plans.impute_percentages(spark, data_dir)
    assert_rows(
        result_df.withColumn(
            "predicted_percentage", result_df.predicted_percentage.between(0, 100)
        ),
        [
            (row.product_id, row.ingredient_id)
            + (assign_split(row.product_id, row.percentage_estimated is not None), True)
            for row in read_rows(data_dir, LINKS)
        ],
    )


def test_percentage_model_is_accurate_and_leakage_free(spark, sample_dir):
    links_df = Snapshot(spark, sample_dir).read(LINKS)
    rows = read_rows(sample_dir, LINKS)
    result_df, mae = impute_percentages(links_df)
    actuals = {
        (row.product_id, row.ingredient_id): row.percentage_estimated for row in rows
    }
    ingredients_by_product = by_hand.group_ingredients_by_product(rows)
    test_rows = result_df.filter("split = 'test'").collect()
    assert mae.model == pytest.approx(
        fmean(abs(r[3] - actuals[r[:2]]) for r in test_rows)
    )
    baseline_mae = fmean(
        abs(100 / len(ingredients_by_product[row[0]]) - actuals[row[:2]])
        for row in test_rows
    )
    assert mae.equal_share == pytest.approx(baseline_mae)
    assert mae.model <= 0.6 * baseline_mae

    with override_spark_conf(spark, ALTERNATE_PARTITIONING_CONF):
        corrupted_df = corrupt_test_labels(
            links_df, "product_id", "percentage_estimated", 99
        )
        rerun_df, _ = impute_percentages(corrupted_df)
        assert_rows(rerun_df.drop("split"), result_df.drop("split").collect())


def compute_reference_calibration(data_dir):
    """Yield the expected calibration rows using isotonic regression (pool adjacent violators)."""
    expert_labels = count_verdicts(data_dir)
    outcomes = defaultdict(list)
    rows = [
        row
        for row in read_rows(data_dir, EMISSIONS)
        if row.estimated_impact in LABELS and row.confidence_score is not None
    ]
    for row in rows:
        for label in expert_labels[row.ingredient_id]:
            outcomes[row.confidence_score].append(label == row.estimated_impact)
    boundaries, pools = [], []
    for confidence in sorted(outcomes):
        boundaries.append(confidence)
        pools.append(outcomes[confidence])
        while len(pools) > 1 and fmean(pools[-2]) >= fmean(pools[-1]):
            boundaries.pop()
            pools[-2:] = [pools[-2] + pools[-1]]
    for row in rows:
        pool_index = max(bisect.bisect_right(boundaries, row.confidence_score) - 1, 0)
        calibrated = fmean(pools[pool_index]) if pools else None
        yield row.ingredient_id, row.confidence_score, len(
            expert_labels[row.ingredient_id]
        ), calibrated


def test_calibration(spark, data_dir):
    assert_rows(
        plans.calibrate_confidence(spark, data_dir),
        compute_reference_calibration(data_dir),
    )


@pytest.mark.parametrize("slope", [1.0, 0.2, 0.0, -1.0])
def test_calibration_pools_across_partitions(spark, tmp_path, slope):
    rng = random.Random(9)
    emissions = [(n, "low", rng.randrange(401) / 400) for n in range(900)]
    reviews = [
        (
            review_id,
            key,
            "low" if rng.random() < 0.5 + slope * (confidence - 0.5) else "high",
        )
        for review_id, (key, _, confidence) in enumerate(rng.choices(emissions, k=1200))
    ]
    snapshot_dir = write_snapshot(tmp_path, {EMISSIONS: emissions, REVIEWS: reviews})
    with override_spark_conf(spark, ALTERNATE_PARTITIONING_CONF):
        input_dfs = map(Snapshot(spark, snapshot_dir).read, (EMISSIONS, REVIEWS))
        assert_rows(
            calibration.calibrate_confidence(*input_dfs),
            compute_reference_calibration(snapshot_dir),
        )
