import random

from inciscope.llm import queries
from inciscope.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    read_ledger,
    redact_secrets,
    scan_secrets,
)
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    column,
    corpus,
    get_executed_plan,
    sha256,
)
from tests.support import assert_rows

# All credentials in this file are fake test values.
HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


def test_base_rules_match_reference(spark, tmp_path):
    rng = random.Random(2)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "abcde",
        "abcdef",
    ]
    parts += [
        HEX_SECRET,
        HEX_SECRET[:23],
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:19],
        "😀",
        "é",
        "\n",
        "secret=",
        "apikey: '",
    ]
    texts = {
        doc_id: "".join(rng.choices(parts, k=rng.randint(0, 25)))
        for doc_id in range(1500)
    }
    texts |= {-1: "secret: token: abcdefgh", -2: f"é {HEX_SECRET} " * 20_000}
    scanned_df = scan_secrets(corpus(spark, texts), str(tmp_path), BASE_RULES)
    assert "Python" not in get_executed_plan(
        scanned_df
    ) and "Arrow" not in get_executed_plan(scanned_df)
    for doc_id, row in collect_by_id(scanned_df).items():
        assert list(map(tuple, row.secrets)) == by_hand.secrets(texts[doc_id])


def test_incremental_scan_processes_only_new_blobs_and_rule_versions(spark, tmp_path):
    def run_scan(file_versions, rules):
        files_df = spark.createDataFrame(
            file_versions, "path string, commit int, text string"
        )
        existing_entries = read_ledger(spark, str(tmp_path)).collect()
        rows = scan_secrets(
            files_df, str(tmp_path), rules, ("path", "commit")
        ).collect()
        new_entries = [
            row
            for row in read_ledger(spark, str(tmp_path)).collect()
            if row not in existing_entries
        ]
        kinds = {
            (row.path, row.commit): [secret.kind for secret in row.secrets]
            for row in rows
        }
        return sorted(len(row.rule_versions) for row in new_entries), kinds

    history = [
        ("a", 1, f"pin 1234 {HEX_SECRET}"),
        ("a", 2, "clean"),
        ("copy", 1, f"pin 1234 {HEX_SECRET}"),
    ]
    expected = {("a", 1): ["hex"], ("a", 2): [], ("copy", 1): ["hex"]}
    assert run_scan(history, BASE_RULES) == ([3, 3], expected)
    assert run_scan(history, BASE_RULES) == ([], expected)

    history += [("moved", 3, f"pin 1234 {HEX_SECRET}"), ("b", 3, AWS_ACCESS_KEY)]
    expected |= {("moved", 3): ["hex"], ("b", 3): ["access"]}
    assert run_scan(history, BASE_RULES) == ([3], expected)

    rule_counts, kinds = run_scan(
        history, [*BASE_RULES, SecretRule("pin", r"pin \d{4}")]
    )
    assert rule_counts == [1, 1, 1] and kinds["moved", 3] == ["pin", "hex"]
    assert run_scan(history, [*BASE_RULES, SecretRule("pin", r"pin \d{5}")]) == (
        [1, 1, 1],
        expected,
    )


def test_redacts_additional_formats_and_merges_overlapping_matches(spark, tmp_path):
    expected = {
        f'😀 token = "{HEX_SECRET}" end': '😀 <SECRET>" end',
        f"{AWS_ACCESS_KEY}﻿ and {HEX_SECRET}": "<SECRET>﻿ and <SECRET>",
        "see https://user:hunter2@example.com/": "see https://<SECRET>@example.com/",
        "-----BEGIN PRIVATE KEY-----\nTWFkZSB1cA==\n-----END PRIVATE KEY-----!": "<SECRET>!",
        f"a ghp_{'X' * 36} b xoxb-{'X' * 12} c AIza{'X' * 35}": "a <SECRET> b <SECRET> c <SECRET>",
        f"eyJ{'X' * 9}.eyJ{'X' * 9}.{'X' * 20} sk_live_{'X' * 20}": "<SECRET> <SECRET>",
        "the token of a secret garden": "the token of a secret garden",
        f"é {HEX_SECRET} " * 20_000: "é <SECRET> " * 20_000,
    }
    redacted_df = redact_secrets(
        scan_secrets(corpus(spark, enumerate(expected)), str(tmp_path))
    )
    assert_rows(redacted_df, enumerate(expected.values()))


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark, tmp_path):
    extra_columns = ("blob_id", "hits", "holder", "row", "_key", "secrets")
    rows = EDGE_CASE_ROWS + [(5, HEX_SECRET), (5, HEX_SECRET), (None, HEX_SECRET)]
    expected = [
        (*row, *extra_columns[:-1], [("hex", 0, 32)] if row[1] == HEX_SECRET else [])
        for row in rows
    ]
    assert_rows(
        scan_secrets(corpus(spark, rows, extra_columns), str(tmp_path)), expected
    )
    assert scan_secrets(corpus(spark, []), str(tmp_path / "new")).isEmpty()


def test_secret_findings_query_matches_reference(spark, sample_dir):
    expected = []
    for doc_id, text in column(sample_dir, "documents", "doc_id", "text").items():
        findings = by_hand.secrets(text)
        counts = (
            [kind for kind, *_ in findings].count(name)
            for name in ("assign", "access", "hex")
        )
        spans = ",".join("%s:%d:%d" % secret for secret in findings)
        expected.append((doc_id, *counts, sha256(spans), spans))
    assert_rows(queries.secret_findings(spark, sample_dir), expected)
