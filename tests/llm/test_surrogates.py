import ipaddress
import re
import unicodedata

import pytest

from inciscope.llm import queries
from inciscope.llm.personal_data import GIVEN_NAMES
from inciscope.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    column,
    corpus,
    get_executed_plan,
    generate_text,
)

# All people, addresses and numbers in this file are synthetic test data.
TEXTS = {
    1: "😀 Anna Smith wrote to Jo.Doe7@mail.example.org. Later Smith called +1 (415) 555-0134.",
    2: "Ms. Smith and John Smith use jo.doe7@mail.example.org or 415-555-0134, host 192.0.2.17.",
    3: "Cards 4111 1111 1111 1111, 4111111111111111 and 4111111111111112; id 000-12-3456.",
    4: "Ольга Петрова и Иван Петров. Μαρία Παπαδοπούλου.",
    5: "Smith is a trade. Pi is 3.141592653589793, version 1.2.3.4.5, on 2024-01-15 at 999.1.1.1.",
    6: "To GB82 WEST 1234 5698 7654 32 BY GB82WEST12345698765432, not BE00 1111 2222 3333 or DE12.",
    7: "用户@例子.中国 사용자@예시.한국 مستخدم@مثال.مصر Dr. Պետրոսյան",
    8: "Prof. Dr. Müller, Dr. Xavier Dupont, Emma B. Jones, Maria de la Cruz, Mr J.R. van Dijk.",
    9: "Juan Garcia Lopez told Mr Weber Paul Klein left. Plan B. The van de luxe of Lopez, Klein.",
}


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))


def luhn_remainder(number):
    digits = map(int, reversed(re.sub(r"\D", "", number)))
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
    )


def iban_remainder(iban):
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


@pytest.fixture(scope="module")
def replaced(spark):
    return collect_by_id(replace_personal_data(corpus(spark, TEXTS), "key"))


@pytest.fixture(scope="module")
def swaps(replaced):
    pairs = {
        (TEXTS[doc_id][edit.start : edit.end], edit.surrogate)
        for doc_id, row in replaced.items()
        for edit in row.replacements
    }
    assert len(dict(pairs)) == len(pairs) == len({surrogate for _, surrogate in pairs})
    return dict(pairs)


def test_replaces_only_pii_mentions(replaced, swaps):
    kinds = {
        doc_id: " ".join(edit.kind for edit in row.replacements)
        for doc_id, row in replaced.items()
    }
    assert kinds == {
        1: "given_name surname email surname phone",
        2: "surname given_name surname email phone ip_address",
        3: "card card card national_id",
        4: "given_name surname given_name surname given_name surname",
        5: "",
        6: "iban iban iban",
        7: "email email email surname",
        8: "surname surname surname given_name surname given_name surname surname",
        9: "given_name surname surname surname given_name surname surname surname",
    }
    assert all(original != surrogate for original, surrogate in swaps.items())
    for doc_id, text in TEXTS.items():
        for edit in reversed(replaced[doc_id].replacements):
            text = text[: edit.start] + edit.surrogate + text[edit.end :]
        assert replaced[doc_id].text == text


def test_entity_variants_share_surrogate_and_preserve_format(swaps):
    for first, second in [
        ("Jo.Doe7@mail.example.org", "jo.doe7@mail.example.org"),
        ("+1 (415) 555-0134", "415-555-0134"),
        ("4111 1111 1111 1111", "4111111111111111"),
    ]:
        assert (shape(swaps[first]), shape(swaps[second])) == (
            shape(first),
            shape(second),
        )
        assert (
            re.sub(r"\W", "", swaps[first])
            .lower()
            .endswith(re.sub(r"\W", "", swaps[second]))
        )
    assert swaps["jo.doe7@mail.example.org"].endswith(".org")
    assert shape(str(ipaddress.ip_address(swaps["192.0.2.17"]))) == "000.0.0.00"
    assert [
        luhn_remainder(swaps[f"411111111111111{check_digit}"]) for check_digit in (1, 2)
    ] == [0, 1]


def test_name_surrogates_preserve_gender_and_script(swaps):
    for name in ("Anna", "John", "Ольга", "Иван", "Μαρία"):
        assert any(
            {name, swaps[name]} <= set(names.split()) for names in GIVEN_NAMES.values()
        )
    assert re.fullmatch("[A-Z][a-z]{4}", swaps["Smith"])
    assert re.fullmatch("[А-Я][а-я]{3}ова", swaps["Петрова"])
    assert re.fullmatch("[А-Я][а-я]{3}ов", swaps["Петров"])
    assert re.fullmatch("[Α-Ω][α-ω]{9}ου", swaps["Παπαδοπούλου"])


def test_multi_word_names_are_fully_replaced(replaced):
    def get_unchanged_words(doc_id):
        output_words = re.findall(r"\w+", replaced[doc_id].text)
        return " ".join(
            word for word in re.findall(r"\w+", TEXTS[doc_id]) if word in output_words
        )

    assert get_unchanged_words(8) == "Prof Dr Dr B de la Mr J R van"
    assert get_unchanged_words(9) == "told Mr left Plan B The van de luxe of"


def test_ipv6_surrogates_are_valid_and_preserve_format(spark):
    texts = {
        1: "2001:db8::8a2e:7334, [2001:0DB8:0:0:0:0:8A2E:7334]:80, 2001:db8:1:2:3:4:5::, fe80::1.",
        2: "At 12:30:45 feed::add, ::1, fe80::, 2001::::1, 2001:1:2:3:4::5:6:7 and 2001::abcde.",
    }
    actual = collect_by_id(replace_personal_data(corpus(spark, texts), "key"))
    edits = actual[1].replacements
    assert [edit.kind for edit in edits] == ["ipv6_address"] * 4
    for edit in edits:
        original = texts[1][edit.start : edit.end]
        surrogate = edit.surrogate
        assert ipaddress.ip_address(original) != ipaddress.ip_address(surrogate)
        assert (surrogate[:5], re.sub(r"\w", "0", surrogate)) == (
            original[:5],
            re.sub(r"\w", "0", original),
        )
    compressed, padded = (edit.surrogate for edit in edits[:2])
    assert ipaddress.ip_address(compressed) == ipaddress.ip_address(padded)
    assert (compressed, padded) == (compressed.lower(), padded.upper())
    assert actual[2].text == texts[2]


def test_generated_letters_preserve_unicode_script(swaps):
    def get_scripts(value):
        return [unicodedata.name(character).split()[0] for character in value]

    for original in swaps.keys() - set(" ".join(GIVEN_NAMES.values()).split()):
        assert get_scripts(swaps[original]) == get_scripts(original)


def test_iban_surrogates_preserve_country_grouping_and_validity(swaps):
    valid = "GB82 WEST 1234 5698 7654 32"
    invalid = "BE00 1111 2222 3333"
    assert swaps[valid].replace(" ", "") == swaps[valid.replace(" ", "")]
    assert iban_remainder(valid) == 1 != iban_remainder(invalid)
    for original in (valid, invalid):
        assert (swaps[original][:2], shape(swaps[original])) == (
            original[:2],
            shape(original),
        )
        assert iban_remainder(swaps[original]) == iban_remainder(original)


def test_surrogates_are_deterministic_per_key(spark, replaced):
    repartitioned_df = replace_personal_data(corpus(spark, TEXTS).repartition(3), "key")
    assert "Python" not in get_executed_plan(
        repartitioned_df
    ) and "Arrow" not in get_executed_plan(repartitioned_df)
    assert collect_by_id(repartitioned_df) == replaced
    other_key_rows = collect_by_id(
        replace_personal_data(corpus(spark, TEXTS), "another key")
    )
    assert all(
        other_key_rows[doc_id].text != replaced[doc_id].text for doc_id in (1, 2, 3, 4)
    )


def test_resolves_collisions_even_when_format_space_is_exhausted(spark):
    names = [
        ("surname", consonant + vowel)
        for consonant in "bcdfghjklmnprstvwz"
        for vowel in "aeiou"
    ]
    hosts = [("ip_address", ".".join(str(number))) for number in range(1000, 3000)]
    hosts += [
        ("ipv6_address", f"fe80:0:0:0:0:0:0:{number:x}") for number in range(1, 16)
    ]
    entities_df = spark.createDataFrame(names + hosts, "kind string, entity string")
    surrogates = {
        row.entity: row.surrogate
        for row in assign_surrogates(entities_df, "key").collect()
    }
    assert len(set(surrogates.values())) == len(surrogates) == len(names + hosts)
    assert not surrogates.keys() & surrogates.values()


def test_handles_edge_case_rows_long_text_column_name_collisions_and_empty_input(spark):
    long_text = f"{generate_text(1, 20)} a@example.com " * 5000
    extra_columns = ("kind", "value", "start", "entity", "surrogate", "replacements")
    docs_df = corpus(spark, EDGE_CASE_ROWS + [(9, long_text)] * 2, extra_columns)
    actual = collect_by_id(replace_personal_data(docs_df, ""))
    expected_text = long_text.replace(
        "a@example.com", actual[9].replacements[0].surrogate
    )
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == EDGE_CASE_DOCUMENTS | {9: expected_text}
    assert actual[3].replacements == [] and actual[9].kind == "kind"
    assert replace_personal_data(corpus(spark, []), "").isEmpty()


def test_query_replaces_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|(?:\d+\.){3}\d+|\(\d{3}\) \d{3}-\d{4}"
    )
    actual = collect_by_id(queries.pseudonymised_texts(spark, sample_dir))
    for doc_id, text in column(sample_dir, "documents", "doc_id", "text").items():
        pii_values = pii_pattern.findall(text)
        assert actual[doc_id].n_replaced == len(pii_values)
        assert not any(value in actual[doc_id].text for value in pii_values)
        assert pii_pattern.split(actual[doc_id].text) == pii_pattern.split(text)
