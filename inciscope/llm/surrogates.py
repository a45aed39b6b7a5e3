"""Format-preserving pseudonymization of personal data (PII) with keyed surrogates.

Each distinct entity in the corpus maps to one surrogate, so mentions of the same entity stay
consistent. Surrogates are checked against each other and against the real values, and regenerated
on collision, so distinct entities stay distinct.
"""

import functools
import hashlib
import hmac

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    element_at,
    get,
    inline_outer,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract,
    repeat,
    reverse,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from inciscope.functions.expressions import bind, named_struct
from inciscope.llm.corpus import deduplicate_by_doc_id, run_steps, texts
from inciscope.llm.personal_data import (
    GIVEN_NAMES,
    NUMBER_KINDS,
    entity_key,
    classify_pii,
    mentions,
)
from inciscope.llm.spans import replace_spans
from inciscope.operators.joins import lookup_join
from inciscope.sources.scratch import materialize

# Maps each lowercase character class to its replacement alphabet.
_ALPHABETS = {
    r"[0-9]": "0123456789",
    r"[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    r"[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArmenian}": "աբգդեզթիլկմնոպսվտր",
    r"\p{IsGeorgian}": "აბგდევზთიკლმნოპრსტ",
    r"\p{IsHebrew}": "אבגדהוזחטילסעקרשת",
    r"\p{IsArabic}": "ابتجحدرزسشعفقكلمنهوي",
    r"\p{IsDevanagari}": "कखगचजटतदनपबमयरलवसह",
    r"\p{IsThai}": "กขคงจชดตทนบปพมยรลวส",
    r"\p{IsHangul}": "가나다라마바사아자민서수영우은준지현",
    r"\p{IsHiragana}": "あいうえおかきくけこさしたなはまみやらり",
    r"\p{IsKatakana}": "アイウエオカキクケコサシタナハマミヤラリ",
    r"\p{IsHan}": "山川田中林木本高平安文明正大小石金白",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Surname suffixes that indicate gender.
_GENDERED_ENDING = (
    r"(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|ová|sk[ia]|son|dóttir|ου|[οηα]ς)$"
)

# After this many consecutive collisions, a surrogate may be longer than the original value.
_DRAWS_PER_SHAPE = 4
_MAX_DRAWS = 48


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add a ``replacements`` column.

    ``replacements`` is an array of structs with ``start`` and ``end`` (code point offsets into the
    original text, end exclusive), ``kind`` and ``surrogate``. Surrogates preserve grouping,
    punctuation, case and script (thirteen supported, with Latin as the fallback), a name's gender,
    an email's top-level domain, an IBAN's country, an IPv6 address's first group and zero groups,
    and check digit validity. Output is deterministic for a given ``key`` and corpus. Treat the key,
    and query plans containing its digest, as being as sensitive as the data.

    Null, empty and PII-free texts are unchanged. Rows with a null id are dropped, and duplicate ids
    are deduplicated by keeping the greatest text.
    """
    docs = deduplicate_by_doc_id(docs.drop("replacements"))
    edits = run_steps(docs.sparkSession, lambda: _build_replacements(texts(docs), key))
    replacements = col("replacements")
    return docs.join(edits.hint("merge"), "doc_id", "left").withColumns(
        {
            "text": replace_spans(
                col("text"), replacements, lambda edit: edit["surrogate"]
            ),
            "replacements": coalesce(replacements, array()),
        }
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a ``surrogate``, unique within its kind, to distinct (``kind``, ``entity``) rows.

    Given names are rotated within their list. Other surrogates are generated and never match a real
    entity. Raises ValueError if a numeric kind has too many entities to find unused values.
    """
    is_given_name = col("kind") == "given_name"
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _build_name_rotation(key)[col("entity")]
        )
    ]
    pending = entities.filter(~is_given_name)
    reserved = pending.select("kind", col("entity").alias("surrogate"))
    candidate = _generate_candidate(hashlib.sha256(key.encode()).hexdigest())
    # Reserved values have a null entity, so they sort ahead of any colliding candidate.
    collision_window = Window.partitionBy("kind", "surrogate").orderBy("entity")
    for attempt in range(_MAX_DRAWS):
        candidates = pending.withColumn("attempt", lit(attempt)).select(
            "kind", "entity", candidate
        )
        ranked = materialize(
            candidates.unionByName(reserved, allowMissingColumns=True)
            .withColumn("granted", row_number().over(collision_window) == 1)
            .filter(col("entity").isNotNull())
        )
        assigned.append(ranked.filter("granted").drop("granted"))
        reserved = reserved.unionByName(assigned[-1].drop("entity"))
        pending = ranked.filter(~col("granted")).select("kind", "entity")
        if pending.isEmpty():
            return functools.reduce(DataFrame.unionByName, assigned)
    raise ValueError(f"No free surrogate was found for {pending.count()} entities")


def _build_replacements(corpus: DataFrame, key: str) -> DataFrame:
    value, kind = col("value"), col("kind")
    pii_mentions = materialize(
        corpus.select("doc_id", inline_outer(mentions(col("text"))))
        .filter(value.isNotNull())
        .withColumn("kind", classify_pii(value))
        .withColumn("entity", entity_key(value, kind))
    )
    surrogates = assign_surrogates(
        materialize(pii_mentions.select("kind", "entity").distinct()), key
    )
    join_key = concat_ws(":", "kind", "entity").alias("identity")
    formatted = _match_original_format(value, kind, col("surrogate"))
    edit = named_struct(
        start=col("start"), end=col("end"), kind=kind, surrogate=formatted
    )
    return (
        lookup_join(
            pii_mentions.select("*", join_key),
            surrogates.select(join_key, "surrogate"),
            "identity",
        )
        .select("doc_id", edit.alias("edit"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("edit")).alias("replacements"))
    )


def _build_name_rotation(key: str) -> Column:
    """Map each given name to the next one in its list, with each list ordered by HMAC."""

    def keyed_hash(name: str) -> bytes:
        return hmac.digest(key.encode(), name.encode(), "sha256")

    rotation = {}
    for names in GIVEN_NAMES.values():
        sorted_names = sorted(names.lower().split(), key=keyed_hash)
        rotation |= zip(sorted_names, sorted_names[1:] + sorted_names[:1])
    return map_from_arrays(lit(list(rotation)), lit(list(rotation.values())))


def _generate_candidate(secret: str) -> Column:
    """Generate a candidate ``surrogate`` from each row's ``kind``, ``entity`` and ``attempt``."""
    kind = col("kind")
    entity = col("entity")
    attempt = col("attempt")
    widening_level = (attempt / _DRAWS_PER_SHAPE).cast("int")

    def generate_from_seed(seed: Column) -> Column:
        def randomize_stem(suffix_pattern: str) -> Column:
            suffix = regexp_extract(entity, suffix_pattern, 0)
            stem = left(entity, length(entity) - length(suffix))
            return concat(
                _randomize_characters(
                    concat(repeat(lit("ba"), widening_level), stem), seed
                ),
                suffix,
            )

        def randomize_octet(digits: Column, index: Column) -> Column:
            width = when(widening_level == 0, length(digits)).otherwise(0)
            min_value = get(lit([0, 0, 10, 100]), width)
            range_size = get(lit([256, 10, 90, 156]), width)
            return (min_value + pmod(xxhash64(seed, index), range_size)).cast("string")

        def randomize_hextet(digits: Column, index: Column) -> Column:
            width = when(widening_level == 0, length(digits)).otherwise(4)
            min_value = element_at(lit([0x1, 0x10, 0x100, 0x1000]), width)
            group = lower(
                F.hex(min_value + pmod(xxhash64(seed, index), 15 * min_value))
            )
            return when((index == 0) | (digits == "0"), digits).otherwise(group)

        ipv4_address = array_join(transform(split(entity, r"\."), randomize_octet), ".")
        ipv6_address = array_join(transform(split(entity, ":"), randomize_hextet), ":")
        number = concat(
            left(entity, lit(1)), _randomize_characters(substr(entity, lit(2)), seed)
        )
        account = _randomize_characters(substr(entity, lit(5)), seed)
        return (
            when(kind == "email", randomize_stem(r"\.[^.]+$"))
            .when(kind == "surname", randomize_stem(_GENDERED_ENDING))
            .when(kind == "ip_address", ipv4_address)
            .when(kind == "ipv6_address", ipv6_address)
            .when(
                kind == "card",
                bind(number, lambda digits: _with_check_digit(digits, entity)),
            )
            .when(
                kind == "iban", bind(account, lambda bban: _format_iban(bban, entity))
            )
            .otherwise(number)
        )

    seed = sha2(concat_ws(":", lit(secret), kind, attempt, entity), 256)
    return bind(seed, generate_from_seed).alias("surrogate")


def _randomize_characters(template: Column, seed: Column) -> Column:
    """Replace each letter and digit with a pseudorandom one from the same character class."""

    def randomize_char(char: Column, index: Column) -> Column:
        position_hash = xxhash64(seed, index)
        replacements = (
            when(
                char.rlike(pattern),
                lit(alphabet).substr(pmod(position_hash, len(alphabet)) + 1, lit(1)),
            )
            for pattern, alphabet in _ALPHABETS.items()
        )
        return coalesce(*replacements, char)

    return array_join(transform(split(template, ""), randomize_char), "")


def _with_check_digit(digits: Column, original: Column) -> Column:
    """Replace the last digit so that the Luhn remainder matches the original's."""

    def luhn_sum(number: Column) -> Column:
        def luhn_value(digit: Column, index: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        values = transform(split(reverse(number), ""), luhn_value)
        return aggregate(values, lit(0), lambda total, value: total + value)

    payload = left(digits, length(digits) - 1)
    check_digit = pmod(luhn_sum(original) - luhn_sum(concat(payload, lit("0"))), 10)
    return concat(payload, check_digit.cast("string"))


def _format_iban(account: Column, original: Column) -> Column:
    """Build an IBAN for ``account`` with the original's country code and mod-97 remainder."""

    def mod97(*parts: Column) -> Column:
        def update_remainder(acc: Column, value: Column) -> Column:
            return (acc * when(value < 10, 10).otherwise(100) + value) % 97

        characters = split(concat(*parts), "")
        values = transform(
            characters, lambda character: conv(character, 36, 10).cast("int")
        )
        return aggregate(values, lit(0), update_remainder)

    country = left(original, lit(2))
    target_remainder = mod97(substr(original, lit(5)), left(original, lit(4)))
    check_digits = 2 + pmod(target_remainder - mod97(account, country, lit("02")), 97)
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _match_original_format(value: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the original mention's digit grouping or case."""

    def replace_digit(char: Column, index: Column) -> Column:
        remaining_digits = regexp_count(substr(value, index + 1), lit(r"\d"))
        is_replaced = char.rlike(r"\d") & (remaining_digits <= length(surrogate))
        return when(
            is_replaced, substr(surrogate, -remaining_digits, lit(1))
        ).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        is_uppercase = substr(value, index + 1, lit(1)).rlike(r"\p{Lu}")
        return when(is_uppercase, upper(char)).otherwise(char)

    def replace_iban_char(char: Column, index: Column) -> Column:
        position = regexp_count(left(value, index + 1), lit(r"\S"))
        return when(char == " ", char).otherwise(
            upper(substr(surrogate, position, lit(1)))
        )

    def replace_hextet(old: Column, index: Column) -> Column:
        groups = split(value, ":")
        position = when(index < array_position(groups, ""), index + 1)
        new = element_at(
            split(surrogate, ":"), position.otherwise(index - size(groups))
        )
        padded = concat(repeat(lit("0"), length(old) - length(new)), new)
        return (
            when(old == "", old)
            .when(value.rlike("[A-F]"), upper(padded))
            .otherwise(padded)
        )

    characters = (
        when(kind.isin(*NUMBER_KINDS), transform(split(value, ""), replace_digit))
        .when(kind == "iban", transform(split(value, ""), replace_iban_char))
        .otherwise(transform(split(surrogate, ""), match_case))
    )
    ipv6_address = array_join(transform(split(value, ":"), replace_hextet), ":")
    return when(kind == "ipv6_address", ipv6_address).otherwise(
        array_join(characters, "")
    )
