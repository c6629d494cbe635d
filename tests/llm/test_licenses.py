"""Tests for license rule matching and the resolution of overlapping detections."""

import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from covercast.llm import queries
from covercast.llm.license_rules import RULES
from covercast.llm.licenses import LicenseScanner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_document_texts,
)

SCANNER = LicenseScanner(RULES)
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General\n * Public License": ["agpl"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-sa",
    ],
    "See https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "Use the MIT license or the Apache license, then the MIT license again": [
        "apache",
        "mit",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "This file is not licensed under the MIT License.": [],
    "Submit licenses; a permit license; the émit license; mit licenseé": [],
}


def get_scan_outcomes(text):
    return [
        (label, start, end, outcome)
        for _, label, start, end, outcome in SCANNER.scan(text.encode())[3]
    ]


def reference_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for label, phrase in PHRASES.items()
        for pos, word in enumerate(words)
        if phrase.startswith(word)
        and words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_notices_get_expected_labels():
    assert {
        text: SCANNER.scan(f"{generate_text(1)} {text} {generate_text(2)}".encode())[1]
        for text in NOTICES
    } == NOTICES


def test_detection_nested_in_stronger_match_is_marked_contained():
    assert get_scan_outcomes("A lesser general public license") == [
        ("lgpl", 1, 5, "kept"),
        ("gpl", 2, 5, "contained"),
    ]


def test_partial_overlap_keeps_higher_priority_detection():
    assert get_scan_outcomes("SPDX-License-Identifier: MIT License") == [
        ("mit", 0, 4, "kept"),
        ("mit", 3, 5, "outranked"),
    ]


def test_keyword_prefilter_does_not_skip_matching_rules():
    for rule_index, rule in enumerate(RULES):
        alphabet = sorted({"x", " ", *re.sub(r"[!-/:-`{-~]", "", rule.pattern)})

        @settings(
            max_examples=6,
            deadline=None,
            database=None,
            derandomize=True,
            phases=[Phase.generate],
        )
        @given(st.from_regex(rule.pattern, fullmatch=True, alphabet=alphabet))
        def assert_rule_matches(example):
            assert rule_index in [
                detection[0] for detection in SCANNER.scan(example.encode())[3]
            ], rule

        assert_rule_matches()


def test_query_reports_all_base_phrase_occurrences(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        "MIT-license " * 20_000,
        *read_document_texts(sample_dir),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(queries.license_scan(spark, str(tmp_path)))
    assert [tuple(row)[1:6] for row in rows] == [reference_scan(text) for text in texts]
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )
