"""Column expressions that find and replace text spans (code point offsets, end exclusive).

Runtime is roughly linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from inciscope.functions.expressions import bind, named_struct, prefix_scan

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_match_spans(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    The pattern must not match the empty string. Offsets are computed from the lengths of the
    matches and of the gaps between them.
    """

    def make_span(value: Column, end: Column) -> Column:
        return named_struct(start=end - length(value), end=end, value=value)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(matches, prefix_scan(lengths, size(matches)), make_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, pattern, 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. With no spans, return the text unchanged, even if null.

    ``spans`` is an array column of structs with ``start`` and ``end``, sorted by start. Overlapping
    spans are merged, and the first of them determines the replacement.
    """

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def splice_span(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            preceding_text = slice_text(prev_end, span["start"])
            return when(
                span["start"] >= prev_end, concat(preceding_text, replacement(span))
            )

        trailing_text = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, splice_span), ""), trailing_text)

    max_ends = prefix_scan(
        transform(spans, lambda span: span["end"]), size(spans), greatest
    )
    # UTF-32 is fixed-width, so a slice can be taken without scanning the preceding characters.
    spliced = bind(
        encode(text, "UTF-32"),
        lambda utf32: bind(max_ends, lambda ends: rebuild_text(utf32, ends)),
    )
    return when(size(spans) > 0, spliced).otherwise(text)
