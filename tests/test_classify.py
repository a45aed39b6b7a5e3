import pytest

from inciscope.functions.impact import LABELS
from inciscope.jobs.classify import ClassifySummary, classify, refresh_emissions
from inciscope.operators.scoring import SOURCING_TEMPLATE, BatchScorer, dictionary_names
from inciscope.schema import (
    EMISSIONS,
    INGREDIENTS,
    LINKS,
    MODEL_SCORES,
    PRODUCTS,
    RATINGS,
    REJECTED_NAMES,
)
from tests.odd_catalog import START_TIME
from tests.support import (
    Interrupted,
    assert_rows,
    create_df,
    fail_on_write,
    append_tables,
)

# Synthetic scores returned by the stub model.
STUB_SCORES = {
    "Aqua": [0.95, 0.05, 0.0],
    "Glycerin": [0.6, 0.3, 0.1],
    "Musk": [0.0, 0.1, 0.9],
    "Talc": [0.2, 0.59, 0.21],
    "Tied": [0.2, 0.4, 0.4],
    "Void": [float("nan")] * 3,
}


@pytest.fixture
def calls(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def scorer(calls):
    scores_by_name = dict(STUB_SCORES)

    def stub_model(names, labels, template):
        calls.add(len(names))
        return [scores_by_name[name] for name in names]

    return BatchScorer(stub_model, "stub")


@pytest.fixture
def catalog(warehouse):
    append_tables(
        warehouse,
        {
            INGREDIENTS: [*enumerate(STUB_SCORES), (50, "Done")],
            EMISSIONS: [(50, None)],
            PRODUCTS: [{"id": 1, "has_ingredients": True}],
            LINKS: [(1, 1, 0, 50.0), (2, 1, 2, 50.0)],
        },
    )
    return warehouse


def stored(warehouse):
    return warehouse.read(EMISSIONS).drop("created_at")


EXPECTED_CONFIDENT_ROWS = [
    (0, "low", 0.95, "stub"),
    (1, "low", 0.6, "stub"),
    (2, "high", 0.9, "stub"),
    (50, None, None, None),
]


@pytest.mark.parametrize("chunk_size", [None, 4])
def test_scores_only_pending_names_once_per_run(catalog, scorer, calls, chunk_size):
    assert classify(catalog, scorer, chunk_size=chunk_size) == ClassifySummary(3, 3)
    assert calls.value == 6
    assert classify(catalog, scorer, chunk_size=chunk_size) == ClassifySummary(0, 3)
    assert calls.value == 9
    assert_rows(stored(catalog), EXPECTED_CONFIDENT_ROWS)
    assert_rows(catalog.read(RATINGS).select("product_id", "avg_score"), [(1, 2.0)])
    rejected_df = catalog.read(REJECTED_NAMES).selectExpr(
        "inci_name", "nanvl(confidence_score, NULL)"
    )
    assert_rows(rejected_df, [("Talc", 0.59), ("Tied", 0.4), ("Void", None)])


def test_stores_all_non_nan_scores_when_threshold_is_disabled(catalog, scorer):
    classify(catalog, scorer)
    assert classify(catalog, scorer, use_threshold=False) == ClassifySummary(2, 1)
    new_rows = [(3, "medium", 0.59, "stub"), (4, "medium", 0.4, "stub")]
    assert_rows(stored(catalog), EXPECTED_CONFIDENT_ROWS + new_rows)
    assert_rows(catalog.read(REJECTED_NAMES).select("inci_name"), [("Void",)])


def test_restart_preserves_committed_chunks(catalog, scorer, calls):
    with fail_on_write(catalog, EMISSIONS, after_write=True), pytest.raises(
        Interrupted
    ):
        classify(catalog, scorer, chunk_size=2)
    assert classify(catalog, scorer) == ClassifySummary(1, 3)
    assert calls.value == 6
    assert_rows(stored(catalog), EXPECTED_CONFIDENT_ROWS)


def test_ratings_are_replaced_even_if_nothing_is_pending(warehouse, scorer):
    append_tables(warehouse, {RATINGS: [(99, "high")]})
    assert classify(warehouse, scorer) == ClassifySummary(0, 0)
    assert warehouse.read(RATINGS).isEmpty()


def test_model_receives_bounded_batches_with_labels_and_template(spark):
    expected = (LABELS, SOURCING_TEMPLATE)

    def stub_model(names, labels, template):
        has_expected_args = len(names) <= 7 and (labels, template) == expected
        return [[len(name), has_expected_args, 0] for name in names]

    names = [(n, "x" * (n * 37 % 101)) for n in range(200)]
    scorer = BatchScorer(stub_model, "stub", SOURCING_TEMPLATE, batch_size=7)
    assert_rows(
        scorer.score(dictionary_names(create_df(spark, INGREDIENTS, names))),
        [(n, name, float(len(name)), 1.0, 0.0) for n, name in names],
    )


@pytest.mark.parametrize(("threshold", "ids"), [(0.6, [0]), (0.95, []), (None, [0, 3])])
def test_refresh_overwrites_all_emissions_at_any_threshold(
    spark, catalog, threshold, ids
):
    responses = [
        (1, "Aqua", "footprint", 0.9, 0.1, 0.0, START_TIME),
        (2, "Talc", "footprint", 1.0, 0.0, 0.0, START_TIME),
        (3, "Talc", "footprint", 0.5, 0.3, 0.2, START_TIME),
        (4, "Unheard Of", "footprint", 1.0, 0.0, 0.0, START_TIME),
    ]
    refresh_emissions(catalog, create_df(spark, MODEL_SCORES, responses), threshold)
    assert_rows(stored(catalog).select("ingredient_id"), zip(ids))
