"""Extract each record's ingredient mentions into an array column, which avoids a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    forall,
    length,
    lit,
    regexp_extract,
    replace,
    size,
    transform,
    when,
)

from inciscope.functions.expressions import bind, named_struct
from inciscope.functions.json_values import first_non_empty_string, int_value
from inciscope.functions.names import MIN_NAME_LENGTH, NameRules
from inciscope.functions.text import find_all_matches, strip

# Record fields containing label text, and headings that start the ingredient list, by priority.
LABEL_TEXT_FIELDS = ("ingredients_text", "ingredients_text_xx", "ingredients_text_en")
_LIST_HEADINGS = ("ingredients?", "ingrédients?", "inci", "composition")

MENTION_FIELDS = ("ingredients", *LABEL_TEXT_FIELDS)

_ENTRIES = (
    "array<struct<text: variant, id: variant, percent_estimate: string, rank: variant>>"
)
_DECIMAL_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def structured_mentions(record: Column, rules: NameRules) -> Column:
    """Return a record's valid ``ingredients`` entries, or null if it is not an array of objects.

    Each has ``entry_no``, a cleaned ``inci_name``, ``percentage_estimated`` and ``rank``.
    """

    def build_mention(entry: Column, index: Column) -> Column:
        return named_struct(
            entry_no=index + 1,
            inci_name=bind(
                first_non_empty_string(entry["text"], entry["id"]), rules.clean
            ),
            percentage_estimated=bind(
                strip(entry["percent_estimate"]), _parse_percentage
            ),
            # Only a missing key is a SQL null; an explicit JSON null is a non-null variant.
            rank=when(entry["rank"].isNull(), index + 1).otherwise(
                int_value(entry["rank"])
            ),
            origin="structured",
        )

    entries = bind(
        record["ingredients"].try_cast(_ENTRIES),
        lambda parsed: when(forall(parsed, lambda entry: entry.isNotNull()), parsed),
    )
    return F.filter(
        transform(entries, build_mention),
        lambda mention: rules.is_valid(mention["inci_name"]),
    )


def label_text_mentions(record: Column, rules: NameRules) -> Column:
    """Return the valid items in a record's label text, with the schema of `structured_mentions`.

    Names are returned as printed on the label; cleaning is applied only for validation.
    """

    def build_mention(name: Column, index: Column) -> Column:
        return named_struct(
            entry_no=index + 1,
            inci_name=name,
            percentage_estimated=lit(None).cast("double"),
            rank=index + 1,
            origin="text",
        )

    label_text = first_non_empty_string(*(record[key] for key in LABEL_TEXT_FIELDS))
    names = transform(_split_items(_extract_after_heading(label_text)), _item_name)
    valid_names = F.filter(
        names, lambda name: (length(name) >= MIN_NAME_LENGTH) & rules.is_valid(name)
    )
    return transform(valid_names, build_mention)


def mentions(record: Column, rules: NameRules) -> Column:
    """Return the structured mentions if any, falling back to label text mentions. Never null."""
    structured = bind(
        structured_mentions(record, rules),
        lambda entries: when(size(entries) > 0, entries),
    )
    return coalesce(structured, label_text_mentions(record, rules), array())


def _parse_percentage(written: Column) -> Column:
    number = when(written.rlike(_DECIMAL_NUMBER), written.try_cast("double"))
    return bind(number, lambda percentage: when(percentage.between(0, 100), percentage))


def _extract_after_heading(label_text: Column) -> Column:
    """Return the text after the highest-priority heading found anywhere, or all of it if none."""
    heading_pattern = "|".join(rf".*?{heading}\s*[:/]" for heading in _LIST_HEADINGS)
    return regexp_extract(label_text, f"(?isU)^(?:{heading_pattern})?(.*)", 1)


def _split_items(text: Column) -> Column:
    """Split on each comma unless the next parenthesis is a closing one.

    A lookahead from every comma takes quadratic time on long labels. Instead, the text is split
    after each parenthesis, and commas in segments that end in ``)`` are escaped as ``,0``.
    """
    escaped = transform(
        find_all_matches(text, "[^()]*+[()]?"),
        lambda segment: replace(
            segment, lit(","), when(segment.endswith(")"), ",0").otherwise(", ")
        ),
    )
    items = find_all_matches(array_join(escaped, ""), "(?:[^,]++|,0)++")
    return transform(items, lambda item: replace(item, lit(",0"), lit(",")))


def _item_name(item: Column) -> Column:
    return btrim(regexp_extract(strip(item), r"^[^(\[{]*", 0), lit(" .,:;"))
