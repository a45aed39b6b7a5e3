"""Validate and inspect JSON text of any length or nesting depth without deserializing it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    btrim,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    transform,
    when,
    xxhash64,
)

from inciscope.functions.expressions import bind, prefix_scan
from inciscope.functions.text import find_all_matches

# Spark parses values recursively, up to 1,000 levels, and rejects keys over 50,000 UTF-16 units.
MAX_DEPTH = 998
MAX_KEY_LENGTH = 25_000

_NO_LIMIT = str(2**31 - 1)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}
UNLIMITED_DEPTH_OPTIONS = STRICT_JSON_OPTIONS | {"maxNestingDepth": _NO_LIMIT}

_SPACE = " \t\n\r"
_STRING = r'"(?:[^"\\]++|\\.)*+"?+'
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY = rf'("{_CHARACTER}{{{MAX_KEY_LENGTH}}}+){_CHARACTER}*+(")(?=\s*+:)'
_BRACKET_SEGMENT = rf'(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]'
_MANY_BRACKETS = rf"^[\[{{](?:[^\[{{]*+[\[{{]){{{MAX_DEPTH}}}+"


def sentinel_hash(text: Column) -> Column:
    """Hash the text to get a numeric sentinel that the text itself cannot contain."""
    return xxhash64(text).cast("string")


def truncate_to_parser_limits(text: Column) -> Column:
    """Truncate stripped JSON text to Spark's parser limits without changing whether it is valid.

    Keys are cut to `MAX_KEY_LENGTH` characters, and containers deeper than `MAX_DEPTH` are emptied.
    """

    def truncate_segment(
        segment: Column, depth_before: Column, depth_after: Column
    ) -> Column:
        return when(depth_before <= MAX_DEPTH, segment).when(
            depth_after == MAX_DEPTH, segment.substr(-1, 1)
        )

    def truncate_depth(value: Column) -> Column:
        may_be_deep = value.rlike(_MANY_BRACKETS) & _is_valid(value)
        return when(
            may_be_deep, array_join(_map_segments(value, truncate_segment), "")
        ).otherwise(value)

    is_short = octet_length(text) <= 2 * MAX_DEPTH
    return when(is_short, text).otherwise(
        bind(_truncate_long_keys(text), truncate_depth)
    )


def is_too_deep(text: Column) -> Column:
    """Check whether stripped JSON text is nested more than `MAX_DEPTH` levels deep."""
    nesting_depth = array_max(
        _map_segments(text, lambda segment, depth_before, depth_after: depth_after)
    )
    return when(text.rlike(_MANY_BRACKETS), nesting_depth > MAX_DEPTH).otherwise(False)


def extract_json_objects(body: Column) -> Column:
    """Return the raw text of each element in a JSON array, with null for non-object elements.

    A non-array document is treated as a single-element array. Returns null for malformed JSON.
    """

    def mark_separators(
        segment: Column, depth_before: Column, depth_after: Column
    ) -> Column:
        # Valid JSON never contains NUL, so it can safely mark the top-level commas.
        delimited = replace(regexp_replace(segment, _STRING, "0"), lit(","), lit("\0"))
        return when(depth_before == 1, delimited).otherwise(segment)

    def extract_objects(value: Column) -> Column:
        array_text = when(value.startswith("["), value).otherwise(
            format_string("[%s]", value)
        )
        delimited = array_join(_map_segments(array_text, mark_separators), "")
        elements = find_all_matches(
            regexp_extract(delimited, r"(?s)^.(.*).\z", 1), r"[^\x00\s][^\x00]*+"
        )
        objects = transform(
            elements, lambda text: when(text.startswith("{"), btrim(text, lit(_SPACE)))
        )
        return when(bind(_truncate_long_keys(value), _is_valid), objects)

    return bind(btrim(body, lit(_SPACE)), extract_objects)


def _truncate_long_keys(text: Column) -> Column:
    truncated = regexp_replace(text, f"{_LONG_KEY}|({_STRING})", "$1$2$3")
    return when(octet_length(text) > MAX_KEY_LENGTH, truncated).otherwise(text)


def _is_valid(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    Only then can the parser skip it both as a field value and as the contents of an array.
    """
    sentinel = sentinel_hash(text)

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(prefix), text, lit(suffix + ',"seal":'), sentinel, lit("}")
        )
        return from_json(wrapped, "seal string", UNLIMITED_DEPTH_OPTIONS)[
            "seal"
        ].eqNullSafe(sentinel)

    return parses_when_wrapped('{"":', "") & parses_when_wrapped('{"":[', "]")


def _map_segments(
    text: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Split a JSON array or object after each bracket and apply ``func`` to each segment.

    ``func`` receives the segment and the nesting depths before and after it.
    """

    def transform_segments(segments: Column) -> Column:
        depth_deltas = transform(
            segments,
            lambda segment: when(
                segment.endswith("[") | segment.endswith("{"), 1
            ).otherwise(-1),
        )

        def apply_with_depths(depths: Column) -> Column:
            return transform(
                segments,
                lambda segment, i: func(
                    segment, _depth_at(depths, i - 1), _depth_at(depths, i)
                ),
            )

        return bind(prefix_scan(depth_deltas, size(segments)), apply_with_depths)

    return bind(find_all_matches(text, _BRACKET_SEGMENT), transform_segments)


def _depth_at(depths: Column, index: Column) -> Column:
    return coalesce(get(depths, index), lit(0))
