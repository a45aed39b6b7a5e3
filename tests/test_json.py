"""Tests for strict JSON parsing. All malformed and oversized lines are synthetic test data."""

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from inciscope.functions.json_text import extract_json_objects
from inciscope.functions.mentions import MENTION_FIELDS
from inciscope.jobs.ingest import diagnose_malformed, ingest
from inciscope.operators import feed
from inciscope.operators.blends import flatten_blends
from inciscope.operators.parsing import ingredient_mentions
from inciscope.schema import FEED_LINES, RAW_PRODUCTS
from tests import by_hand
from tests.support import assert_rows, create_df, write_dump

VALID_JSON_LINES = (
    '{"code":["1",true],"code":"5","brands":[-1.5e3,null],"quantity":{"a":"\\u00e9\\n"}}',
    '{"code":12,"product_name":"😀","ingredients":[{"text":"Aqua, [x]","rank":1},[]],"x":false}',
    '[{"code":"7"}, "a,{", [{"b":0.25}], {}]',
)
DEEPLY_NESTED_JSON = "[" * 20_000 + "]" * 20_000


def generate_mutated_lines(count):
    rng = random.Random(11)
    tokens = [
        *"{}[]\",:\\ 0-.ex'\t",
        "tru",
        "NaN",
        "Infinity",
        "/*",
        "+1",
        "01",
        "\\u12",
        "",
    ]
    for _ in range(count):
        line = rng.choice(VALID_JSON_LINES)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos] + rng.choice(tokens) + line[pos + rng.choice([0, 1, 1, 4]) :]
            )
        yield line


def create_feed_lines_df(spark, texts):
    return create_df(
        spark, FEED_LINES, [{"line_no": n, "line_text": t} for n, t in enumerate(texts)]
    )


@pytest.mark.parametrize(
    "keys", [(), feed.EDITABLE_FIELDS, ("product_name", *MENTION_FIELDS)]
)
def test_mutated_lines_are_validated_against_json_spec(spark, keys):
    texts = list(generate_mutated_lines(6000))
    validated_df = feed.validate_lines(create_feed_lines_df(spark, texts), *keys)
    expected = [
        (text, by_hand.status(text), by_hand.code(by_hand.load(text))) for text in texts
    ]
    assert_rows(validated_df.select("line_text", "status", "product_code"), expected)


def test_objects_are_extracted_verbatim_from_mutated_documents(spark):
    documents_df = create_feed_lines_df(spark, generate_mutated_lines(4000))
    extracted_df = documents_df.select(
        "line_text", extract_json_objects(col("line_text"))
    )
    for body, objects in extracted_df.collect():
        assert (objects is None) == (by_hand.load(body) is by_hand.MALFORMED), body
        expected = [
            item if isinstance(item, dict) else None
            for item in by_hand.parse_elements(body)
        ]
        assert [text and json.loads(text) for text in objects or []] == expected
        assert all(text in body for text in objects or [] if text)


def test_ingested_documents_preserve_numeric_precision(warehouse, tmp_path):
    record = (
        '{"code":"1", "n":[1e400,1e-400,12345678901234567890.5], "s":"\\ud800", "x":%s}'
        % DEEPLY_NESTED_JSON
    )
    ingest(
        warehouse, write_dump(tmp_path / "a.json", ["[7,", record, "]"]), "shop", "json"
    )
    assert_rows(
        warehouse.read(RAW_PRODUCTS).select("element_no", "raw_json"), [(2, record)]
    )


def test_length_and_nesting_depth_do_not_affect_validation(spark):
    members = [
        '"brands":' + DEEPLY_NESTED_JSON,
        '"brands":' + "9" * 1100,
        '"%s":1' % ("😀\\n" * 30_000),
    ]
    valid_lines = ['{%s,"code":"1"}' % member for member in members]
    malformed_lines = [
        valid_lines[0].replace("[]", "[x]"),
        valid_lines[2].replace('":1', '\\x":1'),
        DEEPLY_NESTED_JSON + "]",
    ]
    statuses = ["offered"] * 3 + ["malformed"] * 3 + ["not_an_object"] * 2
    validated_df = feed.validate_lines(
        create_feed_lines_df(
            spark,
            [
                *valid_lines,
                *malformed_lines,
                DEEPLY_NESTED_JSON,
                f'"{DEEPLY_NESTED_JSON}"',
            ],
        ),
        "brands",
    )
    assert_rows(validated_df.select("line_no", "status"), enumerate(statuses))


def test_oversized_records_are_parsed_and_excessive_blend_depth_raises(spark):
    blend = '{"text":"Aqua","ingredients":[' * 520 + "]}" * 520
    record = '{"product_name":"A","ingredients":[%s]}' % blend
    nested_df = create_df(spark, RAW_PRODUCTS, [(7, "s", "7", record)])
    assert_rows(ingredient_mentions(nested_df).select("inci_name"), [("Aqua",)])
    with pytest.raises(PySparkException, match="Raw product 7 nests over"):
        flatten_blends(nested_df)

    long_text_df = spark.sql(
        """SELECT concat('{"label":"', repeat('a', 21000000), '"}') AS text"""
    )
    length_df = feed.with_parsed_record(long_text_df, "text", "label").selectExpr(
        "length(record.label::string)"
    )
    assert_rows(length_df, [(21_000_000,)])


SYNTAX_ERROR_CASES = {
    '{"a":1,}': (8, "expected_key"),
    "{'a':1}": (2, "expected_key"),
    '{"a" 1}': (6, "expected_colon"),
    "[tru]": (5, "expected_value"),
    "[NaN]": (2, "expected_value"),
    "[1,]": (4, "expected_value"),
    "[1.e5]": (4, "expected_value"),
    "[1.5e+]": (7, "expected_value"),
    "[-x]": (3, "expected_value"),
    "[01]": (3, "expected_comma"),
    "[1.5.2]": (5, "expected_comma"),
    "[[] }": (5, "expected_comma"),
    "{} x": (4, "extra_data"),
    "truex": (5, "extra_data"),
    '  ["😀\\x"]': (5, "bad_string"),
    '{"\\u12g":1}': (7, "bad_string"),
    '["a\tb"]': (4, "bad_string"),
    '{"a":"b': (8, "cut_off"),
    "-": (2, "cut_off"),
    DEEPLY_NESTED_JSON[:-1]: (40_000, "cut_off"),
}


def test_diagnose_malformed_reports_error_position_and_type(spark, tmp_path):
    path = write_dump(
        tmp_path / "shop" / "a.jsonl.gz",
        ["{}", "", DEEPLY_NESTED_JSON, *SYNTAX_ERROR_CASES, *SYNTAX_ERROR_CASES],
    )
    expected = [
        ("a.jsonl.gz", line_no, "shop", text, *SYNTAX_ERROR_CASES[text])
        for line_no, text in enumerate([*SYNTAX_ERROR_CASES, *SYNTAX_ERROR_CASES], 4)
    ]
    assert_rows(diagnose_malformed(spark, path), expected)
