"""Unicode-aware text expressions. Spark's ``trim`` and ``initcap`` only recognize ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    transform,
)

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Java's \w and \b treat combining marks as word characters, so use an explicit character class.
WORD_CHARACTERS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARACTERS}]"
# Lookbehind length is measured in UTF-16 code units, and a letter may be a surrogate pair.
WORD_START = f"(?<!{WORD}{{1,2}})"
WORD_END = f"(?!{WORD})"

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_LETTERS_AND_DIGITS = r"\p{L}\p{Nd}"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def find_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all regex matches. Prefer this to ``split``, which recompiles its regex per row."""
    return regexp_extract_all(text, lit(pattern), 0)


def collapse_spaces(text: Column | str) -> Column:
    """Replace each run of Unicode whitespace with a single space."""
    return regexp_replace(text, r"(?U)\s+", " ")


def title_case(text: Column | str) -> Column:
    """Capitalize each run of cased letters: ``l'eau anti-age`` becomes ``L'Eau Anti-Age``."""
    tokens = find_all_matches(text, f"[{_CASED}]+|[^{_CASED}]+")
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and keep only letters and digits, so that spelling variants share a key."""
    return regexp_replace(lower(name), f"[^{_LETTERS_AND_DIGITS}]+", "")


def distinct_words(name: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens in a name."""
    return array_distinct(find_all_matches(lower(name), f"[{_LETTERS_AND_DIGITS}]+"))
