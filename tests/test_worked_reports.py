"""Test reports against manually calculated results for a small catalog.

The data covers ties, scores of exactly 1.5, confidences of exactly 0.6, 0.7 and 0.9, and null labels.
"""

from datetime import datetime

import pytest

from inciscope import schema
from inciscope.plans import named_queries
from tests.support import assert_rows, write_snapshot

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)

FORMULAS = {
    1: {1: 50.0, 3: 50.0},
    2: {2: None, 4: None, 6: None},
    3: {1: 3.0, 2: None},
    4: {5: 10.0, 6: 0.0},
    5: {2: 100.0, 4: 0.0},
    77: {4: None},
}
TABLES = {
    schema.PRODUCTS: [
        {"id": 1, "has_ingredients": True, "brands": "A, B,A", "categories": "Soap"},
        {"id": 2, "has_ingredients": True, "brands": "A"},
        {"id": 3, "has_ingredients": True, "brands": "C", "countries": ""},
        {"id": 4, "has_ingredients": True, "brands": "D"},
        {"id": 5, "has_ingredients": False},
    ],
    schema.INGREDIENTS: list(
        enumerate(["Aqua", "Musk", "Talc", "Amber", "Mica", "Zinc"], 1)
    ),
    schema.LINKS: [
        (10 * product_id + ingredient_id, product_id, ingredient_id, share)
        for product_id, formula in FORMULAS.items()
        for ingredient_id, share in formula.items()
    ],
    schema.EMISSIONS: [
        (1, "low", 0.9),
        (2, "high", 0.6),
        (3, "medium", 0.7),
        (4, "high", None),
        (5, None, 1.0),
        (99, "High", 0.05),
    ],
    schema.REVIEWS: [
        *[(1, 1, " HIGH ")] * 2,
        *[(2, 1, "high"), (3, 1, "low"), (4, 1, "unsure")],
        *[
            (5, 2, "low"),
            (6, 2, "medium"),
            (7, 3, "medium"),
            (8, 4, "low"),
            (9, 5, "low"),
        ],
    ],
    schema.MODEL_SCORES: [
        (1, "Aqua", "footprint", 0.6, 0.2, 0.2, LATE),
        (2, "Aqua", "footprint", 0.0, 0.0, 1.0, EARLY),
        (3, "Aqua", "footprint", float("nan"), 0.0, 1.0, LATE),
        (4, "Aqua", "sourcing", 0.0, 0.1, 0.9, EARLY),
        (5, "Musk", "footprint", 0.9, 0.0, 0.1, LATE),
        *[(6, "Musk", "footprint", 0.0, 0.5, 0.5, LATE)] * 2,
        (7, "Talc", "sourcing", None, 0.5, 0.5, LATE),
    ],
    schema.IMPORTED_DICTIONARY: [
        (i, name, i)
        for i, name in enumerate([None, "", "a", "B", "c", "d", "e"] * 2 + ["a", "A"])
    ],
}

SINGLE_MEDIUM_PRODUCT_STATS = (1, 1, 1.5, 0.0, 100.0, 0.0)
EXPECTED_REPORTS = {
    "executive_kpis": [(4, 3, 2.0, 100 / 3)],
    "top_brands": [
        *[
            ("highest", 1, "A", 2, 2.25),
            ("highest", 2, "B", 1, 1.5),
            ("highest", 3, "C", 1, 1.5),
        ],
        *[
            ("lowest", 1, "B", 1, 1.5),
            ("lowest", 2, "C", 1, 1.5),
            ("lowest", 3, "A", 2, 2.25),
        ],
    ],
    "impact_by_dimension": [
        ("brand", "A", 2, 2, 2.25, 0.0, 50.0, 50.0),
        ("brand", "B", *SINGLE_MEDIUM_PRODUCT_STATS),
        ("brand", "C", *SINGLE_MEDIUM_PRODUCT_STATS),
        ("category", "Soap", *SINGLE_MEDIUM_PRODUCT_STATS),
        ("brand", "D", 1, 0, None, None, None, None),
    ],
    "impact_cube": [
        *[
            ("", "", "", 5, 3, 1, 2.0),
            ("A", "", "", 2, 2, 1, 2.25),
            ("D", "", "", 1, 0, 0, None),
        ],
        *((brand, "", "", 1, 1, 0, 1.5) for brand in ("B", "C")),
        *((brand, "Soap", "", 1, 1, 0, 1.5) for brand in ("", "A", "B")),
    ],
    "high_impact_ingredients": [(4, "Amber", 0.0, 3, 1), (2, "Musk", 0.6, 3, 2)],
    "confidence_vs_usage": [
        (1, "Aqua", "low", 0.9, "Medium Trust", 2),
        (2, "Musk", "high", 0.6, "Low Trust", 3),
        (3, "Talc", "medium", 0.7, "Low Trust", 1),
        (4, "Amber", "high", 0.0, "Unverified", 3),
        (5, "Mica", "unknown", 1.0, "High Trust", 1),
        (6, "Zinc", "unknown", 0.0, "Unverified", 2),
    ],
    "confidence_histogram": [
        (bucket, (bucket - 1) / 10, bucket / 10, count, 20.0 * count)
        for bucket, count in enumerate([1, 0, 0, 0, 0, 0, 1, 1, 0, 2], 1)
    ],
    "classification_coverage": [(6, 4, 200 / 3, 75.0)],
    "classification_backlog": [(5, "Mica", 1, 1, 1), (6, "Zinc", 2, 0, 2)],
    "threshold_sweep": [
        *[(0, 4, 3, 0, 2, 1), (50, 3, 3, 0, 2, 1), (60, 3, 3, 0, 2, 1)],
        *[(70, 2, 2, 1, 1, 0), (80, 1, 2, 2, 0, 0), (90, 1, 2, 2, 0, 0)],
    ],
    "policy_comparison": [
        ("medium", "medium", "medium", 1, 20.0),
        ("high", "high", "high", 1, 20.0),
        ("medium", "low", "low", 1, 20.0),
        ("unknown", "unknown", "unknown", 1, 20.0),
        ("unknown", "high", "unknown", 1, 20.0),
    ],
    "rating_reliability": [
        (1, 100.0, 1.5, 1.5, 0.8),
        (2, 200 / 3, 7 / 3, 3.0, 0.3),
        (3, 100.0, 1.5, 1.5, 0.825),
        (4, 0.0, 1.0, 3.0, None),
    ],
    "reformulation_opportunities": [
        (1, 3, 1.5, "medium", 1.0, "low"),
        (2, 2, 3.0, "high", 2.0, "medium"),
        (3, 2, 1.5, "medium", 1.0, "low"),
    ],
    "review_discrepancies": [
        (1, "low", 0.9, "high", 3, 2),
        (4, "high", None, "low", 1, 1),
    ],
    "top_label": [
        ("Aqua", "footprint", 1, "low", 0.6, True),
        ("Aqua", "sourcing", 4, "high", 0.9, True),
        ("Musk", "footprint", 6, "medium", 0.5, False),
    ],
    "prompt_ensemble": [
        ("Aqua", "low", "high", False, "high", 0.55),
        ("Musk", "medium", None, None, "medium", 0.5),
    ],
    "duplicate_ingredients": [
        ("", 2, 6),
        ("B", 2, 6),
        ("a", 3, 6),
        ("c", 2, 6),
        ("d", 2, 6),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, tmp_path, name):
    assert_rows(
        named_queries()[name](spark, write_snapshot(tmp_path, TABLES)),
        EXPECTED_REPORTS[name],
    )
