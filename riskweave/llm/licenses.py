"""Detect and locate mentions of licenses and usage terms in text.

Each text is split into words, and only rules whose keyword appears are evaluated, so most texts
skip rule matching entirely. Implemented using only DataFrame operations.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    desc,
    every,
    explode_outer,
    flatten,
    from_json,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from riskweave.llm.documents import to_text_rows
from riskweave.llm.expressions import ascii_lower, let, indices_where
from riskweave.llm.license_rules import RULES, LicenseRule

WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULE_SCHEMA = "struct<priority int, label string, pattern string, confidence double, base boolean>"

# A generated row id distinguishes duplicate rows. It is nondeterministic, but task retries are
# safe because rows are shuffled by doc_id alone.
_ROW_KEY_COLS = ["doc_id", "row"]


def _rules_by_keyword(rules: Sequence[LicenseRule]) -> Column:
    """Build a constant keyword-to-rules map from one JSON string to avoid thousands of literals."""
    rule_map: dict[str, list[dict]] = {}
    for priority, rule in enumerate(rules):
        whole_word_pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        entry = {"priority": priority, **rule._asdict(), "pattern": whole_word_pattern}
        rule_map.setdefault(entry.pop("keyword"), []).append(entry)
    return from_json(lit(json.dumps(rule_map)), f"map<string, array<{RULE_SCHEMA}>>")


def _find_rule_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of rules whose keyword appears, with first and last word indices."""
    rule_map = _rules_by_keyword(rules)
    keywords = lit(sorted({rule.keyword for rule in rules})).cast("array<string>")
    candidate_rules = flatten(
        transform(array_intersect(words, keywords), lambda word: rule_map[word])
    )

    def match_rule(rule: Column) -> Column:
        # Words never contain angle brackets, so they can safely mark match boundaries.
        marked_words = split(
            regexp_replace(concat_ws(" ", words), rule["pattern"], "<$0>"), " "
        )
        rule_fields = [
            rule[name].alias(name)
            for name in ("priority", "label", "confidence", "base")
        ]
        return let(
            marked_words,
            lambda tokens: zip_with(
                indices_where(tokens, lambda word: word.startswith("<")),
                indices_where(tokens, lambda word: word.endswith(">")),
                lambda first, last: struct(
                    first.alias("first"), last.alias("last"), *rule_fields
                ),
            ),
        )

    return flatten(transform(candidate_rules, match_rule))


def _resolve_matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match, with ``stands`` true if it is accepted after overlap resolution.

    A text with no matches yields one row with null match fields.
    """
    words = array_remove(split(ascii_lower(col("text")), WORD_SEPARATOR_PATTERN), "")
    scan_result = let(
        words,
        lambda tokens: struct(
            size(tokens).alias("n_words"),
            _find_rule_matches(tokens, rules).alias("all"),
        ),
    )
    matches = (
        to_text_rows(docs)
        .select("doc_id", inline(array(scan_result)))
        .withColumn("row", monotonically_increasing_id())
        .select(*_ROW_KEY_COLS, "n_words", inline_outer("all"))
        .repartition("doc_id")
    )
    span_window = Window.partitionBy(*_ROW_KEY_COLS).orderBy(
        "first", desc("last"), "priority"
    )
    prev_max_end = F.max("last").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_outermost = coalesce(col("last") > prev_max_end, lit(True))
    matched_words = matches.withColumn(
        "claim", when(is_outermost, col("priority"))
    ).withColumn("word", explode_outer(sequence("first", "last")))
    has_top_priority = col("claim") == F.min("claim").over(
        Window.partitionBy(*_ROW_KEY_COLS, "word")
    )
    flagged_words = matched_words.withColumn(
        "wins", coalesce(has_top_priority, lit(False))
    )
    return flagged_words.groupBy(*matches.columns).agg(every("wins").alias("stands"))


def find_license_mentions(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Return ``doc_id``, ``label``, ``confidence``, ``first`` and ``last`` per accepted match.

    Nested matches are suppressed, so "CC BY-NC 4.0" is not also reported as "CC BY". A remaining
    match is dropped if it overlaps one from a higher-priority rule. ``first`` and ``last`` are
    zero-based word indices.
    """
    accepted_matches = _resolve_matches(docs, rules).filter("stands")
    return accepted_matches.select("doc_id", "label", "confidence", "first", "last")


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and a summary of :func:`find_license_mentions` per row.

    Words are ASCII-lowercased runs of digits, letters and non-ASCII characters. Base rule matches
    are reported even when suppressed: ``n_base`` is their count, ``first_word`` and ``last_word``
    their minimum and maximum start indices (null if there are none), and ``base_labels`` their
    labels. ``labels`` also includes the labels of accepted matches; both lists are sorted and
    comma-separated. ``score`` is the highest confidence among reported matches, or 0.

    A null or empty text has no words and empty labels. Duplicate rows each produce a result, and
    rows with a null id are dropped.
    """
    is_base = col("base")
    is_reported = col("base") | col("stands")

    def collect_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    grouped_matches = _resolve_matches(docs, rules).groupBy(*_ROW_KEY_COLS)
    return grouped_matches.agg(
        F.max("n_words").cast("long").alias("n_words"),
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("first"))).cast("long").alias("first_word"),
        F.max(when(is_base, col("first"))).cast("long").alias("last_word"),
        collect_labels(is_base).alias("base_labels"),
        collect_labels(is_reported).alias("labels"),
        F.max(when(is_reported, col("confidence")).otherwise(0.0)).alias("score"),
    ).drop("row")
