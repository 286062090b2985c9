"""Tests for licence scanning, using synthetic notices."""

import re

from tallyward.llm.license_rules import RULES, Rule
from tallyward.llm.license_scan import scan_licenses
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License": ["lgpl"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3 or later": ["agpl-3.0-or-later"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "all-rights-reserved",
    ],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "MIT license or the 3-clause BSD license": ["mit", "bsd-3-clause"],
    "Licensed under the Frobnitz terms": ["unknown"],
    "Tous droits réservés": ["all-rights-reserved"],
    "Kaffee mit Milch, a driving license, submit licenses, an apache helicopter": [],
}


def detections(spark, texts, rules=RULES):
    rows = (
        scan_licenses(make_documents_df(spark, texts), rules)
        .orderBy("doc_id")
        .collect()
    )
    return [row.detections for row in rows]


def test_selects_most_specific_rule(spark):
    labels = [
        [match.label for match in matches]
        for matches in detections(spark, list(LICENSE_NOTICES))
    ]
    assert dict(zip(LICENSE_NOTICES, labels)) == LICENSE_NOTICES


def test_rule_patterns_are_unique_and_contain_their_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    for rule in RULES:
        assert re.search(rf"\b{rule.keyword}\b", rule.pattern), rule
        assert re.compile(rule.pattern).groups == 0, rule


def test_overlap_resolution_matches_brute_force(spark):
    patterns = [
        "w0",
        "w0 w1",
        "w1 w0",
        "w0 (?:w1 ){1,4}w2",
        "w2 w0 \\S+",
        "w0 w1",
        "w0 w0",
    ]
    rules = [Rule("x", "w0", pattern, i % 2, 0.5) for i, pattern in enumerate(patterns)]
    texts = [random_text(seed, 120, vocabulary=3) for seed in range(20)]

    def scan_brute_force(text):
        matches = [
            (match.start() // 3, match.end() // 3, i, rule.priority)
            for i, rule in enumerate(rules)
            for match in re.finditer(f" {rule.pattern}(?= )", f" {text} ")
        ]
        for start, end, rule, priority in sorted(matches):
            outranked = any(
                s < end and start < e and p > priority for s, e, _, p in matches
            )
            contained = any(
                p == priority
                and s <= start
                and end <= e
                and (s, -e, r) < (start, -end, rule)
                for s, e, r, p in matches
            )
            if not outranked and not contained:
                yield start, end, rule

    actual = [
        [match[:3] for match in matches] for matches in detections(spark, texts, rules)
    ]
    assert actual == [list(scan_brute_force(text)) for text in texts]


def test_finds_all_notices_in_long_text(spark):
    (matches,) = detections(spark, ["x y MIT License. " * 30_000])
    assert [match.start for match in matches] == list(range(2, 120_000, 4))


def test_handles_edge_case_texts_duplicates_and_empty_input(spark):
    assert detections(spark, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)
    licenses_df = scan_licenses(
        make_documents_df(spark, [(None, None), (1, "a b"), (1, "a b")])
    )
    assert collect_sorted_rows(licenses_df) == [
        (None, 0, [], []),
        (1, 2, [], []),
        (1, 2, [], []),
    ]
    assert detections(spark, []) == []


def test_plan_has_no_shuffles_or_python_udfs(spark, data_root):
    plan = physical_plan(
        scan_licenses(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    )
    assert not re.search("Exchange|EvalPython|MapIn", plan)
