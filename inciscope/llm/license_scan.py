"""Rule-based licence detection using sentence matching.

The method is from German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (ASE 2010). Each text is converted to a sequence of sentence
identifiers, and ordered rules map runs of identifiers to licences. Runs in one pass with no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from inciscope.functions.expressions import bind
from inciscope.functions.text import empty_to_null
from inciscope.llm.corpus import text_or_empty
from inciscope.llm.license_rules import (
    LICENSE_CLASSES,
    CLAUSES,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCES,
    LicenseRule,
)
from inciscope.operators.rows import with_column_once

_OTHER = "Other"
# A full stop or question mark followed by whitespace (except in abbreviations), or a blank line.
_SENTENCE_END = r"[.?]\s(?<!\b(?is:v|co|corp|inc|ltd)\.\s)|\n[ \t\r]*\n"
_KEYWORD_PATTERN = "(?i)" + "|".join(LICENSE_KEYWORDS)
_PHRASE_PATTERNS = SENTENCES | CLAUSES
_KNOWN_PHRASE = r"\b(?:" + "|".join(_PHRASE_PATTERNS.values()) + r")\b"
_LEADING_CLAUSES = "^(?:(?:" + "|".join(CLAUSES) + ") ?)++"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect licences in each row's ``text`` and add the following columns.

    - ``license_sentences``: the identifiers of the recognised sentences, in order;
    - ``licenses``: the licences matched by the rules, sorted and deduplicated;
    - ``license_class``: the most restrictive class among them, or ``none``.

    A rule only matches consecutive sentences. "All rights reserved" directly before a licence is
    treated as part of that licence. A grant that matches no specific rule is reported as
    ``Unknown``.

    Rows are processed independently and all are returned, regardless of id. Null or empty text has
    no licence. Texts are scanned in full, without truncation.
    """
    output_columns = ("license_sentences", "licenses", "license_class")
    df = docs.drop(*output_columns).select(
        struct("*").alias("row"), text_or_empty().alias("text")
    )
    df = with_column_once(df, "sequence", _sentence_sequence(col("text")))
    df = with_column_once(df, "licenses", _apply_rules(col("sequence"), rules))
    rank_by_license = map_from_arrays(
        lit([rule.license for rule in rules]),
        lit([LICENSE_CLASSES.index(rule.license_class) for rule in rules]),
    )
    max_rank = array_max(transform("licenses", lambda name: rank_by_license[name]))
    return df.select(
        "row.*",
        regexp_extract_all("sequence", lit(rf"\b(?!{_OTHER}\b)\w+"), 0).alias(
            output_columns[0]
        ),
        "licenses",
        coalesce(get(lit(list(LICENSE_CLASSES)), max_rank), lit("none")).alias(
            output_columns[2]
        ),
    )


def normalise(sentence: Column) -> Column:
    """Lowercase, collapse punctuation to single spaces, and replace "licence" with "license"."""
    words = lower(trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")))
    return replace(words, lit("licence"), lit("license"))


def _sentence_sequence(text: Column) -> Column:
    """Return space-separated sentence identifiers, or "" if the text has no licence keyword."""

    def identify_sentence(sentence: Column) -> Column:
        phrase_ids = transform(
            regexp_extract_all(normalise(sentence), lit(_KNOWN_PHRASE), 0),
            _identify_phrase,
        )
        joined_ids = bind(
            regexp_replace(array_join(phrase_ids, " "), _LEADING_CLAUSES, ""),
            empty_to_null,
        )
        # Bullets and comment markers are not sentences, so they must not split a notice.
        fallback_id = when(sentence.rlike(r"\p{L}{2}"), _OTHER)
        return coalesce(when(sentence.rlike(_KEYWORD_PATTERN), joined_ids), fallback_id)

    sequence = array_join(transform(split(text, _SENTENCE_END), identify_sentence), " ")
    return when(text.rlike(_KEYWORD_PATTERN), sequence).otherwise("")


def _identify_phrase(wording: Column) -> Column:
    cases = (
        when(wording.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in _PHRASE_PATTERNS.items()
    )
    return coalesce(*cases)


def _apply_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    def match_rules(rewritten: Column) -> Column:
        for index, rule in enumerate(rules):
            pattern = rf"\b(?:AllRights )?(?:{rule.sequence})\b"
            rewritten = regexp_replace(rewritten, pattern, f"#{index}")
        return regexp_extract_all(rewritten, lit(r"#(\d+)"), 1)

    names = lit([rule.license for rule in rules])
    licenses = transform(
        bind(sequence, match_rules), lambda index: get(names, index.cast("int"))
    )
    return when(sequence != "", sort_array(array_distinct(licenses))).otherwise(array())
