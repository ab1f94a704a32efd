from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.corpus import read_table
from playmart.llm.license_templates import MIT_TEXT, LICENSE_TEMPLATES
from playmart.llm.licenses import LicenseScanner, scan_licenses
from playmart.llm.patience import align_words, longest_increasing_subsequence
from tests.helpers import sort_rows, rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
)

SCANNER = LicenseScanner(LICENSE_TEMPLATES, 0.8)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)
SEQUENCES = st.lists(st.sampled_from("abcdefg"), max_size=14)


@HYPOTHESIS_SETTINGS
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(values):
    result = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert result == sorted(result) and tuple(result) in combinations(
        values, len(result)
    )
    assert all(
        list(longer) != sorted(longer)
        for longer in combinations(values, len(result) + 1)
    )


@HYPOTHESIS_SETTINGS
@given(SEQUENCES, SEQUENCES)
def test_align_words_pairs_equal_words_in_order(text, template):
    pairs = align_words(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
    assert bool(pairs) == bool(set(text) & set(template))
    assert len(align_words(text, text)) == len(text)


def test_align_words_matches_repeated_words_between_anchors():
    text = "the x the cat the dog".split()
    template = "the cat the dog".split()
    assert align_words(text, template) == [(2, 0), (3, 1), (4, 2), (5, 3)]


def test_each_template_matches_only_its_own_license():
    for template in LICENSE_TEMPLATES:
        matches = SCANNER.scan(f"Of the sort. {template.text}\nAnd the rest.")
        assert [(match.license, match.coverage) for match in matches] == [
            (template.license, 1.0)
        ]


def test_detects_edited_and_rewrapped_license_with_offsets():
    edited = (
        MIT_TEXT.strip()
        .upper()
        .replace("\n", "\n * ")
        .replace("AUTHORS", "MADE-UP FIRM")
    )
    prefix = "İ \U0001f3b5 " + generate_prose(Random(1), 300) + "\n"
    [match] = SCANNER.scan(f"{prefix}{edited} {generate_prose(Random(2), 300)}")
    assert match[:3] == ("MIT", len(prefix), len(prefix + edited) - 1)
    assert 0.95 < match.coverage < 1


@pytest.mark.parametrize(
    "notice", ["Released under the MIT License. ", MIT_TEXT], ids=len
)
def test_matches_every_occurrence_of_repeated_notice(notice):
    assert [match.coverage for match in SCANNER.scan(notice * 5)] == [1.0] * 5


def test_ignores_scattered_words_shuffled_words_and_unknown_licenses():
    shuffled = MIT_TEXT.split()
    Random(3).shuffle(shuffled)
    scattered = " and so on ".join("Released under the MIT License".split())
    for text in (
        " ".join(shuffled),
        scattered,
        "Released under the Invented License. MIT",
    ):
        assert SCANNER.scan(text) == []


def test_scan_licenses_handles_edge_case_rows(spark):
    offset = len(LONG_TEXT)
    result_df = scan_licenses(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} all rights reserved")]
        )
    )
    matched_row = (
        1,
        [("LicenseRef-all-rights-reserved", offset + 1, offset + 20, 1.0)],
    )
    unmatched_rows = ((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)
    assert rows(result_df, "doc_id", "matches") == sort_rows(
        [matched_row, *unmatched_rows]
    )


def test_license_findings_match_substring_search(spark, corpus_dir):
    licenses = {
        "under the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-all-rights-reserved",
    }
    docs = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    expected = {
        (doc_id, licenses[phrase])
        for doc_id, text in docs
        for phrase in licenses
        if phrase in text
    }
    findings_df = queries.license_findings(spark, corpus_dir)
    assert findings_df.count() == len(docs)
    assert len(expected) > 20
    assert (
        set(rows(findings_df.filter("n_matches > 0"), "doc_id", "license")) == expected
    )
