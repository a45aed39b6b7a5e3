"""PII detection in text: contact details, account numbers and person names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    when,
)

from inciscope.functions.expressions import bind
from inciscope.llm.spans import find_match_spans

# Common given names by script and gender. A name's replacement is drawn from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Jane "
    "Jennifer Jessica Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Sarah Sophie Susan",
    (
        "latin",
        "male",
    ): "Andreas Bob Carlos Charles Daniel David Hans Jacques James John Joseph "
    "Juan Klaus Luis Michael Miguel Pablo Paul Peter Pierre Richard Robert Thomas William",
    ("cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    ("cyrillic", "male"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
# Name particles that may precede a surname.
PARTICLES = ("da", "de", "del", "den", "der", "di", "du", "la", "le", "van", "von")

# PII kinds identified by their digits alone, regardless of formatting.
NUMBER_KINDS = ("card", "national_id", "phone")

# Country codes by IBAN (ISO 13616) length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL CY HU PL",
    29: "BR EG QA UA",
    31: "MT",
}

_IBAN = r"(?=[A-Z]{2}\d{2})(?:%s)" % "|".join(
    rf"(?:{countries.replace(' ', '|')})(?: ?[A-Z0-9]){{{length - 2}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9a-f]{1,4}+"
# Global, unique local and link-local addresses with a non-zero hextet after the first.
_IPV6 = (
    r"(?i:(?=(?:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80):[0:]{0,34}+[1-9a-f])"
    rf"(?:{_HEXTET}(?::{_HEXTET}){{7}}|(?!(?::{{0,2}}{_HEXTET}){{8}})"
    rf"(?:{_HEXTET}:){{1,7}}:(?:{_HEXTET}(?::{_HEXTET}){{0,5}})?))(?!:++\p{{XDigit}}|\.\d)"
)
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}"
_EMAIL = rf"[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}._%+-]{{0,127}}+@(?:{_DOMAIN_LABEL}\.){{1,8}}\p{{L}}{{2,24}}"
_NUMBERS = {
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"(?<!\d\.)\d{15,16}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){8,13}",
}
_ALL_GIVEN = [name for names in GIVEN_NAMES.values() for name in names.split()]
_GIVEN = "(?:" + "|".join(_ALL_GIVEN) + ")"
_TITLE = "(?:" + "|".join(TITLES) + r")\.? "
_SURNAME = r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NAME_PART = (
    rf"(?:\p{{Lu}}\. ?|(?:{'|'.join(PARTICLES)}) ){{0,3}}(?!{_TITLE}){_SURNAME}{_END}"
)
# The leading lookahead is a cheap prefilter that skips the title and name lists for most words.
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? ){_START}"
    rf"(?:(?:{_TITLE}){{1,3}}|(?={_GIVEN} {_NAME_PART}))"
    rf"((?:{_GIVEN} ){{0,3}}{_NAME_PART}(?: (?!{_GIVEN} {_NAME_PART}){_NAME_PART})?)"
)


def mentions(text: Column) -> Column:
    """Return the PII spans in order, as structs of ``start``, ``end`` and ``value``.

    A person name is detected as titles or known given names followed by one or two capitalised
    words. Each word of the name, except initials and `PARTICLES`, is then matched anywhere in the
    same text, so "Smith" alone is detected given "Anna B. Smith". Card and account numbers are
    matched without validating their check digits.
    """
    names = array_join(regexp_extract_all(text, lit(_PERSON), 1), " ")
    name_words = array_distinct(regexp_extract_all(names, lit(_SURNAME), 0))
    static_pattern = (
        rf"{_EMAIL}|{_IBAN}|{_IPV6}|(?=[\d+(])(?:" + "|".join(_NUMBERS.values()) + ")"
    )
    alternatives = concat_ws("|", lit(static_pattern), name_words)
    pattern = concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}"))
    return bind(pattern, lambda bound_pattern: find_match_spans(text, bound_pattern))


def classify_pii(value: Column) -> Column:
    """Return the PII kind of a matched value."""
    kind = when(value.contains("@"), "email").when(value.rlike(f"^{_IBAN}$"), "iban")
    kind = kind.when(value.contains(":"), "ipv6_address")
    for name, pattern in _NUMBERS.items():
        kind = kind.when(value.rlike(f"^(?:{pattern})$"), name)
    return kind.when(value.isin(_ALL_GIVEN), "given_name").otherwise("surname")


def entity_key(value: Column, kind: Column) -> Column:
    """Return a canonical key for all variants of an entity. Phones use their last ten digits."""
    digits = regexp_replace(value, r"\D", "")
    return (
        when(kind == "phone", right(digits, lit(10)))
        .when(kind.isin(*NUMBER_KINDS), digits)
        .when(kind == "ipv6_address", _expand_ipv6(lower(value)))
        .otherwise(lower(replace(value, lit(" "))))
    )


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to all eight hextets and strip their leading zeros."""
    zeros = repeat(lit("0:"), 8 - regexp_count(address, lit(_HEXTET)))
    expanded = replace(address, lit("::"), concat(lit(":"), zeros))
    return regexp_replace(expanded, r"\b0+\B|:$", "")
