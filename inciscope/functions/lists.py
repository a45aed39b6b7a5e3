"""Clean free-text brand, category and country lists, and parse their stored format."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_count,
    sort_array,
    transform,
)

from inciscope.functions.expressions import bind
from inciscope.functions.text import (
    WORD_END,
    WORD_START,
    collapse_spaces,
    empty_to_null,
    find_all_matches,
    title_case,
)


@dataclass(frozen=True)
class ListRule:
    """Validation rule for the items of a free-text list.

    At least ``min_percent`` of an item's code points must be in the regex class ``characters``,
    and the lowercased item must not contain a match for the ``noise`` regex.
    """

    max_words: int
    min_percent: int
    characters: str = r"\p{L}"
    min_length: int = 1
    noise: str | None = None

    def keeps(self, item: Column) -> Column:
        length = F.length(item)
        other_char_count = regexp_count(item, lit(f"[^{self.characters}]"))
        is_valid = (
            (length >= self.min_length)
            & (regexp_count(item, lit(r"(?U)\S+")) <= self.max_words)
            & ((length - other_char_count) / length >= self.min_percent / 100)
        )
        return is_valid & ~lower(item).rlike(self.noise) if self.noise else is_valid


BRANDS = ListRule(max_words=5, min_percent=50, characters=r"\p{L}\p{N}")
CATEGORIES = ListRule(
    max_words=4, min_percent=60, noise=f"[°+]|{WORD_START}(?:ml|l|kg|g|c){WORD_END}"
)
COUNTRIES = ListRule(max_words=3, min_percent=70, min_length=3, noise=r"\p{Nd}")

LIST_RULES = {"brands": BRANDS, "categories": CATEGORIES, "countries": COUNTRIES}


def clean_list(text: Column, rule: ListRule) -> Column:
    """Title-case, deduplicate, sort and join the valid items with ``', '``; null if none remain."""
    items = find_all_matches(text, r"(?U)[^;,\s](?:[^;,]*[^;,\s])?")
    valid_items = transform(
        F.filter(items, rule.keeps), lambda item: title_case(collapse_spaces(item))
    )
    return bind(
        array_join(sort_array(array_distinct(valid_items)), ", "), empty_to_null
    )


def members(list_text: Column | str) -> Column:
    """Split a stored comma-separated list into distinct non-empty items; empty for null input."""
    return array_distinct(
        find_all_matches(coalesce(list_text, lit("")), "[^, ](?:[^,]*[^, ])?")
    )
