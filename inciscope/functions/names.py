"""Clean ingredient names and distinguish them from packaging text scanned along with them."""

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, regexp_extract, regexp_replace, when

from inciscope.functions.expressions import bind
from inciscope.functions.text import (
    WORD,
    WORD_CHARACTERS,
    WORD_END,
    WORD_START,
    collapse_spaces,
)

MIN_NAME_LENGTH = 3

# Headings and language tags that precede a name.
LABEL_PREFIXES = "ingredients?|ingrédients?|inci|fr"

# Fragments of addresses, directions and claims. Names containing one are treated as packaging text.
PACKAGING_KEYWORDS = (
    "fabriqué",
    "made in",
    "responsable",
    "distributeur",
    "tel",
    "tél",
    "apply",
    "massant",
    "usage",
    "mode d'emploi",
    "external",
    "enfants",
    "parabens",
    "alcohol",
    "silicone",
    "vaseline",
    "paraffin",
    "www.",
    "septona",
    "providence",
    "bouskoura",
    "exports",
    "crème",
    "krem",
    "crema",
    "hydratante",
    "producdtor",
    "производител",
    "дистрибутор",
    "beneficios",
    "consideraciones",
    "puede causar",
    "irritación",
    "sana s.a",
    "ste flower",
    "hatrielle",
    "loguy",
    "prd",
    "exp",
    "batch",
    "ingredien",
)

# Quantities, additive numbers and codes at the start of a word. They are removed in this order,
# as removing one can expose the next.
_NUMERIC_NOISE = (
    rf"\d+(?:\.\d+)?\s*(?:(?:ml|l|g|kg){WORD_END}|%(?={WORD}))",
    r"e\s*\d+",
    r"fr:\s*\d+",
    f"10ml{WORD_END}",
)

# Captures from the first to the last word character before any opening bracket.
_NAME_BODY = rf"^[^{WORD_CHARACTERS}(\[{{]*+([^(\[{{]*{WORD})"


@dataclass(frozen=True)
class NameRules:
    """Cleaning and validation rules for ingredient names.

    Existing dictionaries were built with the defaults, which are kept so that new mentions still
    match. They over-match: a prefix needs no separator (``Fragrance`` becomes ``agrance``) and
    keywords match as substrings (``Centella`` contains ``tel``). A new catalog can pass more
    precise rules.
    """

    prefixes: str = LABEL_PREFIXES
    keywords: tuple[str, ...] = PACKAGING_KEYWORDS

    def clean(self, text: Column) -> Column:
        """Remove a name's prefix, numeric noise, bracketed suffix and surrounding punctuation.

        Returns null if fewer than three code points remain.
        """
        name = regexp_replace(text, rf"(?iU)^\s*(?:{self.prefixes})[:/\s]*", "")
        for noise_pattern in _NUMERIC_NOISE:
            name = regexp_replace(name, f"(?iU){WORD_START}{noise_pattern}", "")
        name = collapse_spaces(regexp_extract(name, _NAME_BODY, 1))
        # Fast path: most names are already clean, so a single regex match lets them skip all steps.
        is_clean = text.rlike(
            rf"^(?!(?iU:{self.prefixes}))[A-Za-z]++(?: [A-Za-z]++)*+\z"
        )
        return bind(
            when(is_clean, text).otherwise(name),
            lambda cleaned: when(length(cleaned) >= MIN_NAME_LENGTH, cleaned),
        )

    def verdict(self, text: Column) -> Column:
        """Return ``valid`` or the rejection reason: ``empty``, ``keyword`` or ``few_letters``."""
        return bind(
            lower(self.clean(text)),
            lambda name: when(name.isNull(), "empty")
            .when(name.rlike(_build_alternation(self.keywords)), "keyword")
            .when(name.rlike("[a-z][^a-z]*+[a-z]"), "valid")
            .otherwise("few_letters"),
        )

    def is_valid(self, text: Column) -> Column:
        return self.verdict(text) == "valid"


DEFAULT_NAME_RULES = NameRules()


def _build_alternation(words: tuple[str, ...]) -> str:
    """Build a regex that matches any of the words.

    Java tries alternatives sequentially, so the words are grouped by first character.
    """
    branches = (
        f"{re.escape(first_char)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for first_char, group in itertools.groupby(
            sorted(words), key=lambda word: word[:1]
        )
    )
    return "|".join(branches) or "(?!)"
