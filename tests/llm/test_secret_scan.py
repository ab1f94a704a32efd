"""Tests for secret scanning. All credentials in this module are fake."""

import re
from dataclasses import replace
from hashlib import sha256
from random import Random

from playmart.llm import queries
from playmart.llm.corpus import read_table
from playmart.llm.secret_scan import BASE_RULES, RULES, read_ledger, scan_secrets
from tests.helpers import sort_rows, rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"

# Each rule is (kind, regex, capture group to check, minimum length of that group).
REFERENCE_RULES = (
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
HEX = "0123456789abcdef" * 2


def brute_force(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_scan_secrets_matches_brute_force(spark, tmp_path, large_plans):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\U0001f511",
    ]
    fragments += ["AKIA", "ABCDEFGH", "abcdef012345", "x"]
    rng = Random(0)
    input_rows = [
        *((doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(500)),
        *EDGE_CASE_ROWS,
        (600, "token=token: swallowed"),
        (601, f"{LONG_TEXT} secret={HEX}"),
        (602, f"{HEX} " * 20_000),
    ]
    result_df = scan_secrets(
        create_documents_df(spark, input_rows), str(tmp_path), rules=BASE_RULES
    )
    assert rows(result_df) == sort_rows(
        (doc_id, brute_force(text)) for doc_id, text in input_rows
    )


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    def scan(versions, rules=BASE_RULES):
        versions_df = spark.createDataFrame(
            versions, "file string, commit int, text string"
        )
        findings = rows(
            scan_secrets(versions_df, str(tmp_path), ("file", "commit"), rules)
        )
        return findings, read_ledger(spark, str(tmp_path)).count()

    secret = "password=hunter22"
    spans = [("assign", 0, 17)]
    history = [("a", 1, secret), ("a", 2, "mended"), ("copy", 2, secret)]
    assert scan(history) == ([("a", 1, spans), ("a", 2, []), ("copy", 2, spans)], 6)
    assert scan([("b", 3, secret)]) == ([("b", 3, spans)], 6)
    assert scan([*history, ("b", 4, "new")])[1] == 9
    stricter_rules = (replace(BASE_RULES[0], min_length=9), *BASE_RULES[1:])
    assert scan(history, stricter_rules) == (
        [("a", 1, []), ("a", 2, []), ("copy", 2, [])],
        11,
    )


def test_extended_rules_detect_private_keys_url_passwords_and_jwts(spark, tmp_path):
    input_rows = [
        (1, "-----BEGIN MADE UP PRIVATE KEY-----"),
        (2, "see db://someone:invented@host/x and https://host:8080/a@b"),
        (3, f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 20} " + "eyJ" * 50_000),
    ]
    result_rows = rows(
        scan_secrets(create_documents_df(spark, input_rows), str(tmp_path), rules=RULES)
    )
    kinds = [[finding.kind for finding in findings] for _, findings in result_rows]
    assert kinds == [["private_key"], ["url_password"], ["web_token"]]


def test_secret_findings_match_brute_force_on_full_corpus(spark, corpus_dir):
    def summarize_findings(text: str) -> tuple:
        spans = brute_force(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES)
        return *counts, sha256(serialized.encode()).hexdigest(), serialized

    docs = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    assert rows(queries.secret_findings(spark, corpus_dir)) == [
        (doc_id, *summarize_findings(text)) for doc_id, text in docs
    ]
