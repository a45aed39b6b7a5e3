"""Strict JSON parsing that preserves each value's JSON type.

Spark's parsers stop after the first value and ignore trailing text. To reject trailing text, the
input is parsed as the first element of an array whose second element is a sentinel: the input's
own hash, which the input cannot contain. The sentinel is parsed as the second element only if the
input was exactly one value.
"""

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    when,
)

from inciscope.functions.expressions import bind
from inciscope.functions.json_text import (
    UNLIMITED_DEPTH_OPTIONS,
    STRICT_JSON_OPTIONS,
    sentinel_hash,
    truncate_to_parser_limits,
)
from inciscope.functions.text import empty_to_null, strip


def use_standard_json(spark: SparkSession) -> None:
    """Configure the session for standards-compliant JSON parsing.

    By default, Spark rejects objects with duplicate keys instead of keeping the last value, and
    ignores syntax errors inside requested fields.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.json.enablePartialResults", "false")


def _wrap_with_sentinel(
    text: Column, sentinel: Column, prefix: str = "", suffix: str = ""
) -> Column:
    value = bind(strip(text), truncate_to_parser_limits)
    return concat(lit("["), value, lit("," + prefix), sentinel, lit(suffix + "]"))


def _unwrap_if_valid(pair: Column, actual: Column, expected: Column) -> Column:
    return when((size(pair) == 2) & (actual.cast("string") == expected), get(pair, 0))


def json_value(text: Column) -> Column:
    """Parse the text as a variant. Returns null unless it is exactly one valid JSON value."""
    sentinel = sentinel_hash(text)
    parsed = from_json(
        _wrap_with_sentinel(text, sentinel), "array<variant>", STRICT_JSON_OPTIONS
    )
    return bind(parsed, lambda pair: _unwrap_if_valid(pair, get(pair, 1), sentinel))


def json_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse the text into a struct with one variant field per key.

    Returns null unless the text is exactly one JSON object. Other keys are syntax-checked but not
    deserialized, which makes this cheaper than `json_value`.
    """
    sentinel = sentinel_hash(text)
    fields = ", ".join(f"`{key}`: variant" for key in (*keys, "_seal"))
    wrapped = _wrap_with_sentinel(text, sentinel, '{"_seal":', "}")
    parsed = from_json(wrapped, f"array<struct<{fields}>>", STRICT_JSON_OPTIONS)
    return bind(
        parsed, lambda pair: _unwrap_if_valid(pair, get(pair, 1)["_seal"], sentinel)
    )


def string_value(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def int_value(value: Column) -> Column:
    """Cast a variant to int if it is a JSON integer that fits in 32 bits, otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def first_non_empty_string(*values: Column) -> Column:
    """Return the first non-empty JSON string among the variants."""
    return coalesce(*(bind(string_value(value), empty_to_null) for value in values))


def text_field(record: Column, text: Column, key: str) -> Column:
    """Return a string or integer field of ``record = json_object(text, ...)`` as text, or null."""
    value = record[key]
    # Integers over 64 bits have the same types as fractions, so check the raw literal instead.
    raw_literal = from_json(strip(text), f"`{key}` string", UNLIMITED_DEPTH_OPTIONS)[
        key
    ]
    large_integer = bind(
        raw_literal, lambda number: when(number.rlike(r"^-?\d+\z"), number)
    )
    return bind(
        schema_of_variant(value),
        lambda dtype: when(dtype.isin("STRING", "BIGINT"), value.cast("string")).when(
            dtype.rlike("^(DECIMAL|DOUBLE)"), large_integer
        ),
    )
