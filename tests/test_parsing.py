import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, struct

from inciscope.functions.lists import LIST_RULES, clean_list
from inciscope.functions.names import DEFAULT_NAME_RULES, NameRules
from inciscope.functions.quantities import parse_pack_size
from inciscope.operators import blends, parsing
from inciscope.plans import parsing as plans
from inciscope.schema import RAW_PRODUCTS
from tests import by_hand
from tests.support import assert_rows, create_df, read_rows


def evaluate_expression(spark, cases, expression):
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    return dict(input_df.select("text", expression(col("text"))).collect())


def create_raw_products_df(spark, *records):
    texts = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return create_df(
        spark, RAW_PRODUCTS, [(n, "shop", str(n), text) for n, text in enumerate(texts)]
    )


@pytest.fixture
def landed(data_dir):
    return [
        (row, by_hand.record(row.raw_json)) for row in read_rows(data_dir, RAW_PRODUCTS)
    ]


def test_parse_pack_size_examples(spark):
    cases = {
        "100ml": (100, "ml"),
        "2 X 50 ml": (100, "ml"),
        "50ml x 3": (150, "ml"),
        "2 × 50 ml": (50, "ml"),
        "25 g x 4 + 2 x 10 ml": (20, "ml"),
        "0,5 KG": (0.5, "kg"),
        "1,000 ml": (1, "ml"),
        ".5 l": (5, "l"),
        "5. ml": (5, "ml"),
        "5. mlx": (5, None),
        "8.4 fl oz / 250 ml": (250, "ml"),
        "25 lingettes": (25, "l"),
        "500 mg": (500, None),
        "1.2.3 oz": None,
        "250": None,
        None: None,
    }
    assert evaluate_expression(spark, cases, parse_pack_size) == cases


@pytest.mark.parametrize(
    ("field", "text", "cleaned"),
    [
        ("categories", "shampoos; HAIR  care, Shampoos", "Hair Care, Shampoos"),
        ("categories", "12.5, 50 ml, 30°, SPF 50+, b12, Vitamin C", None),
        ("categories", "one two three four five, anti-age", "Anti-Age"),
        ("brands", "k&o, 7k, ***, velmi's", "7K, K&O, Velmi'S"),
        ("brands", "a b d e f h", None),
        ("countries", "états-unis, UK, U.S.A, Zone 1, spain", "Spain, États-Unis"),
    ],
)
def test_clean_list_examples(spark, field, text, cleaned):
    assert evaluate_expression(
        spark, [text], lambda c: clean_list(c, LIST_RULES[field])
    ) == {text: cleaned}


def test_name_cleaning_and_validation_examples(spark):
    rules = DEFAULT_NAME_RULES
    cases = {
        "INGREDIENTS: Aqua (Water)": ("Aqua", "valid"),
        "fr:eau": ("eau", "valid"),
        " : en:aqua": ("en:aqua", "valid"),
        "Fragrance": ("agrance", "valid"),
        "Glycerin 5%": ("Glycerin 5", "valid"),
        "Argan 10 ml oil*": ("Argan oil", "valid"),
        "*élan de karité*": ("élan de karité", "valid"),
        "CI 77891": ("CI 77891", "valid"),
        "E330": (None, "empty"),
        "(Aqua)": (None, "empty"),
        "Centella Asiatica": ("Centella Asiatica", "keyword"),
        "12345": ("12345", "few_letters"),
        "Вода": ("Вода", "few_letters"),
    }
    assert (
        evaluate_expression(
            spark, cases, lambda c: struct(rules.clean(c), rules.verdict(c))
        )
        == cases
    )


def test_default_keywords_match_documented_list():
    assert list(NameRules().keywords) == by_hand.PACKAGING_KEYWORDS


def test_name_rules_accept_custom_prefixes_and_keywords(spark):
    rules = NameRules(prefixes="fr(?=:)", keywords=())
    cases = {"Fragrance": ("Fragrance", True), "fr:Centella": ("Centella", True)}
    assert (
        evaluate_expression(
            spark, cases, lambda c: struct(rules.clean(c), rules.is_valid(c))
        )
        == cases
    )


def test_label_text_examples(spark):
    cases = {
        "Aqua (Water, Eau), Glycerin.": ["Aqua", "Glycerin"],
        "Composition: Talc. Ingredients: Mica, Silica": ["Mica", "Silica"],
        "INCI/ Aqua, 1,2-Hexanediol": ["Aqua", "2-Hexanediol"],
        "Aqua; Glycerin": ["Aqua; Glycerin"],
        "Mica [CI 77019, CI 77891]": ["Mica", "CI 77891]"],
        "Talc,1 Mica,0 Urea), Aqua": ["Talc,1 Mica,0 Urea)", "Aqua"],
        "Made in Valdoria, www.example.invalid": [],
    }
    raw_df = create_raw_products_df(
        spark, *({"ingredients_text": text} for text in cases)
    )
    assert_rows(
        parsing.explode_text_ingredients(raw_df),
        [
            (n, *item)
            for n, names in enumerate(cases.values())
            for item in enumerate(names, 1)
        ],
    )


def test_very_long_texts_are_parsed_without_truncation(spark):
    names = [f"Plant {n} Oil" for n in range(40_000)] + [" ".join(["ab"] * 50_000)]
    label_text = ", ".join(names)
    record = {
        "product_name": "Long",
        "ingredients_text": label_text,
        "quantity": "9" * 99_999,
    }
    product = parsing.parse_products(create_raw_products_df(spark, record)).first()
    assert [mention.inci_name for mention in product.mentions] == names
    assert product.total_quantity is None


def test_malformed_or_non_object_json_yields_no_fields(spark):
    # The malformed JSON is synthetic test data.
    raw_df = create_raw_products_df(
        spark, '[{"product_name":"A"}]', '{"product_name":"A",', "7", ""
    )
    assert parsing.parse_products(raw_df).isEmpty()
    assert parsing.field_profile(raw_df).isEmpty()


def test_extract_fields(spark, data_dir, landed):
    expected = [
        (
            row.id,
            row.source,
            row.product_code,
            name,
            by_hand.stripped_field(fields, "quantity"),
        )
        + tuple(by_hand.scalar(fields.get(key)) for key in LIST_RULES)
        for row, fields in landed
        if (name := by_hand.stripped_field(fields, "product_name"))
    ]
    assert_rows(plans.extract_fields(spark, data_dir), expected)


def test_normalize_quantities(spark, data_dir, landed):
    expected = [(row.id, *by_hand.pack_size(fields)) for row, fields in landed]
    assert_rows(plans.normalize_quantities(spark, data_dir), expected)


@pytest.mark.parametrize("key", LIST_RULES)
def test_normalize_lists(spark, data_dir, landed, key):
    expected = [(row.id, by_hand.clean_list(fields, key)) for row, fields in landed]
    assert_rows(getattr(plans, f"normalize_{key}")(spark, data_dir), expected)


def test_clean_and_validate_ingredient_names(spark, data_dir, landed):
    counts = Counter(
        text for _, fields in landed for text in by_hand.entry_texts(fields)
    )
    assert_rows(
        plans.clean_ingredient_names(spark, data_dir),
        [(text, by_hand.clean_name(text), count) for text, count in counts.items()],
    )
    assert_rows(
        plans.filter_valid_ingredients(spark, data_dir),
        [(text, by_hand.verdict(text)) for text in counts],
    )


def test_explode_text_ingredients(spark, data_dir, landed):
    expected = [
        (row.id, *item)
        for row, fields in landed
        for item in enumerate(by_hand.label_items(fields), 1)
    ]
    assert_rows(plans.explode_text_ingredients(spark, data_dir), expected)


def test_explode_structured_ingredients(spark, data_dir, landed):
    expected = [
        (row.id, *entry)
        for row, fields in landed
        for entry in by_hand.structured_entries(fields)
    ]
    assert_rows(plans.explode_structured_ingredients(spark, data_dir), expected)


def test_ingredient_mentions(spark, data_dir, landed):
    expected = [
        (row.id, position, *mention)
        for row, fields in landed
        for position, mention in enumerate(by_hand.mentions(fields), 1)
    ]
    assert_rows(plans.ingredient_mentions(spark, data_dir), expected)


def test_raw_field_profile(spark, data_dir, landed):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    totals = Counter(row.source for row, _ in landed)
    counts, empty_counts = Counter(), Counter()
    for row, fields in landed:
        for name, value in fields.items():
            key = row.source, name, json_types.get(type(value), "number")
            counts[key] += 1
            empty_counts[key] += value in ("", [], {})
    expected = [
        (*key, n, empty_counts[key], 100 * n / totals[key[0]])
        for key, n in counts.items()
    ]
    assert_rows(plans.raw_field_profile(spark, data_dir), expected)


def walk_ingredient_tree(parent, path=(), root_name=None):
    for position, entry in enumerate(
        by_hand.list_or_empty(parent.get("ingredients")), 1
    ):
        if isinstance(entry, dict):
            name = (
                by_hand.string(entry.get("text"))
                or by_hand.string(entry.get("id"))
                or None
            )
            entry_path = (*path, str(position))
            descendants = list(
                walk_ingredient_tree(entry, entry_path, root_name if path else name)
            )
            yield ".".join(entry_path), len(
                entry_path
            ), name, root_name, not descendants
            yield from descendants


def test_flatten_blends(spark, data_dir, landed):
    expected = [
        (row.id, *entry)
        for row, fields in landed
        for entry in walk_ingredient_tree(fields)
    ]
    assert_rows(plans.flatten_blends(spark, data_dir), expected)


@pytest.mark.parametrize("levels_per_pass", [3, 8])
def test_flatten_blends_handles_nesting_deeper_than_levels_per_pass(
    spark, levels_per_pass
):
    record = {"text": "core"}
    for depth in range(18):
        record = {"id": f"layer {depth}", "ingredients": ["filler", record, {}]}
    result_df = blends.flatten_blends(
        create_raw_products_df(spark, record), levels_per_pass
    )
    assert_rows(result_df, [(0, *entry) for entry in walk_ingredient_tree(record)])
