"""Tests for license scanning, using a brute-force reference. The notices are synthetic."""

import random
import re

import pytest

from tests.llm.corpora import run_reference_sql
from tests.support.compare import assert_rows, executed_plan
from weekbeat.llm.license_rules import RULES, LicenseRule
from weekbeat.llm.license_scan import WORD_PATTERN, scan_licenses
from weekbeat.llm.queries import license_findings

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Please submit license plates; permit licenses too.": [],
    "ÉMIT LICENSE and MİT license": [],
    "Licensed under the Apache License, Version 2.0": ["apache", "apache-2.0"],
    "GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Permission is hereby granted,\n * free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Alle Rechte vorbehalten. Parts are GPLv2.": ["all-rights-reserved", "gpl-2.0"],
}


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate random text matching a rule's pattern, expanding the innermost groups first."""

    def expand_match(match: re.Match) -> str:
        choices = (
            match["group"].split("|")
            if match["group"]
            else match["set"] or match["letter"]
        )
        repeats = rng.randint(0, 1) if match["repeat"] == "?" else 1
        return rng.choice([choice for choice in choices if choice != "-"]) * repeats

    text = f"(?:{pattern})".replace(r"\S+", "any")
    atom_pattern = (
        r"(?:\(\?:(?P<group>[^()[?]*)\)|\[(?P<set>[^]]*)\]|(?P<letter>[\w ])(?=\?))"
        r"(?P<repeat>\?|\{[\d,]*\})?"
    )
    while text != (expanded := re.sub(atom_pattern, expand_match, text)):
        text = expanded
    return text


def brute_force_detections(text: str) -> list[tuple]:
    normalized = " ".join(re.findall(WORD_PATTERN, text.encode().lower().decode()))
    spans = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def contains(outer: tuple, inner: tuple) -> bool:
        encloses = outer[0] <= inner[0] and inner[1] <= outer[1]
        return encloses and (outer[:2] != inner[:2] or outer[2] < inner[2])

    def suppresses(span: tuple, other: tuple) -> bool:
        return span[0] <= other[1] and other[0] <= span[1] and span[2] < other[2]

    outermost = [
        span for span in spans if not any(contains(other, span) for other in spans)
    ]
    unsuppressed = [
        span
        for span in outermost
        if not any(suppresses(other, span) for other in outermost)
    ]
    return sorted((*span, span not in unsuppressed) for span in spans)


def test_base_license_mentions_match_reference_sql(spark, corpus_dir):
    findings = license_findings(spark, corpus_dir)

    assert_rows(
        findings.drop("labels", "score"),
        run_reference_sql(corpus_dir, "base_license_mentions"),
    )


def test_scan_assigns_most_specific_and_base_labels(documents_of):
    results = (
        scan_licenses(documents_of(enumerate(NOTICES))).orderBy("doc_id").collect()
    )

    assert [row.labels for row in results] == list(NOTICES.values())
    assert all(
        0.8 <= row.score <= 1 if row.labels else row.score == 0 for row in results
    )


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(0)

    assert len(RULES) > 200
    for rule in RULES:
        for text in {generate_matching_text(rule.pattern, rng) for _ in range(40)}:
            assert re.fullmatch(rule.pattern, text), rule
            assert set(rule.keywords.split()) & set(text.split()), (rule, text)


def test_detections_match_brute_force_reference(documents_of):
    rng = random.Random(0)
    rule_samples = ([rule, *rng.sample(RULES, 4)] for rule in RULES)
    texts = [
        ", ".join(generate_matching_text(rule.pattern, rng) for rule in rules)
        for rules in rule_samples
    ]

    for row in scan_licenses(documents_of(enumerate(texts))).collect():
        actual = [
            (*detection[:3], detection.suppressed) for detection in row.detections
        ]
        assert actual == brute_force_detections(texts[row.doc_id]), texts[row.doc_id]


@pytest.mark.parametrize(
    "text, labels", [("a b c", ["first"]), ("b c", ["second"]), ("z a b", ["longer"])]
)
def test_containment_takes_precedence_over_rule_priority(documents_of, text, labels):
    patterns = {"first": "a b", "second": "b c", "twin": "b c", "longer": "z a b"}
    rules = [
        LicenseRule(label, "b", pattern, 1.0) for label, pattern in patterns.items()
    ]

    assert scan_licenses(documents_of([(1, text)]), rules).first().labels == labels


def test_counts_all_mentions_in_large_duplicate_rows_without_python_udfs(documents_of):
    scan_df = scan_licenses(documents_of([(1, "MIT-license; " * 20_000)] * 2))

    counts_df = scan_df.selectExpr(
        "n_words", "size(detections)", "array_max(detections.first_word)"
    )

    assert_rows(counts_df, [(40_000, 20_000, 39_998)] * 2)
    plan = executed_plan(counts_df)
    assert not re.search("Python|Arrow", plan) and plan.count("Exchange") == 1
