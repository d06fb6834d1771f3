import re

from riskweave.llm import queries, sql
from riskweave.llm.license_rules import RULES, LicenseRule
from riskweave.llm.licenses import find_license_mentions, scan_licenses
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    make_documents_df,
    normalize_rows,
    generate_text,
    collect_sorted_tuples,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "The GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "Under the GNU General\nPublic License, version 3. Or the MIT license.": [
        "gpl-3.0",
        "mit",
    ],
    "Copyright (c) 2019 Nobody. All rights reserved.": [
        "copyright-notice",
        "all-rights-reserved",
    ],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "Wir fahren mit dem Zug. Submit license plates, cc bye.": [],
}


def make_matching_text(pattern):
    """Build text matching a rule's pattern, taking last alternatives and omitting optional parts."""
    pattern = (
        re.sub(r"\[(.)[^\]]*\]", r"\1", pattern)
        .replace(r"\S+", "word")
        .replace(r"\d", "1")
    )
    while "(" in pattern:
        pattern = re.sub(r"\([^()]*\)(\?|\{0,\d+\})", "", pattern)
        pattern = re.sub(
            r"\((?:[^()]*\|)?([^()|]*)\)(\{1,\d+\}|(?![?{]))", r"\1", pattern
        )
    return re.sub(r".\?", "", pattern)


def test_keeps_most_specific_match(spark):
    mentions_df = find_license_mentions(make_documents_df(spark, enumerate(NOTICES)))
    labels = [
        (doc_id, label)
        for doc_id, _, label in sorted(
            collect_sorted_tuples(mentions_df, "doc_id", "first", "label")
        )
    ]
    assert labels == [
        (doc_id, label)
        for doc_id, expected in enumerate(NOTICES.values())
        for label in expected
    ]


def test_every_rule_passes_its_prefilter_and_can_be_selected(spark):
    assert len(RULES) > 200
    mentions_df = find_license_mentions(
        make_documents_df(
            spark, enumerate(make_matching_text(rule.pattern) for rule in RULES)
        )
    )
    assert collect_sorted_tuples(mentions_df, "doc_id", "label") == [
        (doc_id, rule.label) for doc_id, rule in enumerate(RULES)
    ]


def test_containment_takes_precedence_over_rule_priority(spark):
    patterns = {
        "inner": "b",
        "strong": "c d",
        "twin": "c d",
        "weak": "a b c",
        "apart": "e",
    }
    rules = [
        LicenseRule(label, pattern[0], pattern, 0.5)
        for label, pattern in patterns.items()
    ]
    mentions_df = find_license_mentions(
        make_documents_df(spark, [(1, "a b c d e"), (2, "a b c; b")]), rules
    )
    assert collect_sorted_tuples(mentions_df, "doc_id", "first", "last", "label") == [
        (1, 2, 3, "strong"),
        (1, 4, 4, "apart"),
        (2, 0, 2, "weak"),
        (2, 3, 3, "inner"),
    ]


def test_summarizes_edge_case_rows(spark):
    long_text = generate_text(1, 50_000) + " MIT_License," * 20_000
    rows = [
        (1, "é CC-BY-SA, éapache license"),
        (1, "é CC-BY-SA, éapache license"),
        (2, long_text),
    ]
    summary_df = scan_licenses(make_documents_df(spark, rows + EDGE_CASE_ROWS))
    expected = [(1, 6, 1, 1, 1, "cc-by", "cc-by,cc-by-sa", 0.7)] * 2
    expected.append((2, 90_000, 20_000, 50_000, 89_998, "mit", "mit", 0.6))
    for doc_id, text in normalize_rows(EDGE_CASE_ROWS):
        words = re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text)
        expected.append((doc_id, len(words), 0, None, None, "", "", 0.0))
    assert collect_sorted_tuples(summary_df) == sorted(expected)
    assert not re.search("Python|Pandas|InArrow", physical_plan(summary_df))


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, medium_dir):
    summary_df = queries.license_scan(spark, medium_dir)
    assert_agrees_with_sql(summary_df, sql.BASE_LICENSE_PHRASES, medium_dir)
