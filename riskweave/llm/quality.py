"""Quality filters for short or repetitive texts and per-host boilerplate lines.

Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riskweave.llm.documents import (
    restore_document_schema,
    skew_join,
    materialize_to_parquet,
    to_text_rows,
)
from riskweave.llm.expressions import (
    let,
    split_lines,
    collapse_whitespace,
    trim_whitespace,
    remove_lines,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    host_column: str = "source"
    # Base checks: minimum word count and maximum percentage of words in repeated n-grams.
    min_words: int = 10
    max_repeat_percent: int = 20
    # A line is removed if its document frequency within a host exceeds this.
    max_line_documents: int = 25
    # To cover small hosts, a line is also removed if it exceeds both of these thresholds.
    max_line_share: float = 0.1
    min_line_documents: int = 4
    # A document with removed lines is marked depleted if the remainder is below either threshold.
    min_remaining_chars: int = 40
    min_remaining_share: float = 0.2


def compute_text_signals(text: Column) -> Column:
    """Return a struct of quality signals computed from the text alone.

    ``word_chars`` counts the characters in words, ``n_dup_lines`` the non-blank lines that duplicate
    an earlier one, and ``n_repeat_words`` the words covered by repeated word 5-grams.
    """
    non_blank_lines = F.filter(
        split_lines(text), lambda line: trim_whitespace(line) != ""
    )

    def build_signals(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicate_items),
            "n_repeat_words": _count_words_in_repeated_windows(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), build_signals)


def _count_duplicate_items(items: Column) -> Column:
    return F.size(items) - F.size(array_distinct(items))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = (
                get(sorted_entries, index + step)["window"] for step in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return aggregate(gaps, lit(0), lambda acc, gap: acc + least(gap, size))

    def count_repeated_words(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        word_count = let(
            let(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(_count_duplicate_items(ngrams) > 0, word_count).otherwise(0)

    size = lit(WINDOW_WORDS)
    positions = sequence(lit(1), F.size(words) - size + 1)
    all_ngrams = transform(
        positions, lambda start: concat_ws(" ", F.slice(words, start, size))
    )
    return when(F.size(words) > size, let(all_ngrams, count_repeated_words)).otherwise(
        0
    )


def _find_boilerplate_lines(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return boilerplate line numbers and their total length for each affected host and text.

    Document frequency counts distinct texts, so copies of one page do not turn its lines into
    boilerplate. Those copies are left to deduplication.
    """
    page_keys = ["host", "text_hash"]
    exploded = df.select(
        *page_keys, posexplode(split_lines(col("text"))).alias("number", "line")
    )
    line = trim_whitespace(col("line"))
    normalized = regexp_replace(lower(collapse_whitespace(line)), "[0-9]+", "0")
    lines = materialize_to_parquet(
        exploded.filter(line != "").select(
            *page_keys,
            "number",
            xxhash64(normalized).alias("line_hash"),
            length("line").alias("chars"),
        )
    )
    page_counts = (
        lines.select(*page_keys)
        .distinct()
        .groupBy("host")
        .agg(F.count("*").alias("on_host"))
    )
    doc_freq = col("holders")
    candidates = (
        lines.select(*page_keys, "line_hash")
        .distinct()
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("holders"))
        .filter(doc_freq > min(rules.min_line_documents, rules.max_line_documents))
    )
    boilerplate = skew_join(candidates, page_counts, ["host"]).filter(
        (doc_freq > rules.max_line_documents)
        | (doc_freq > rules.max_line_share * col("on_host"))
    )
    return (
        skew_join(lines, boilerplate.select("host", "line_hash"), ["host", "line_hash"])
        .select(*page_keys, "number", "chars")
        .distinct()
        .groupBy(*page_keys)
        .agg(
            collect_list("number").alias("removed"),
            F.sum("chars").alias("removed_chars"),
        )
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Apply the quality rules to each row and remove per-host boilerplate lines.

    Returns ``doc_id``, the :func:`compute_text_signals` fields for the original text,
    ``base_failed``, ``n_removed_lines``, ``depleted``, ``kept``, the cleaned ``text`` and ``other``.
    Lines are compared after normalizing case, whitespace and numbers. Blank lines are preserved.
    Rows with a null host are grouped as one host. Null or empty texts have no words and fail.
    Duplicate rows each get the same result, and rows without an id are dropped.
    """
    host = xxhash64(col("other").getField(rules.host_column)).alias("host")
    text_df = to_text_rows(docs).select("*", host)
    text = col("text")
    signals_df = text_df.select(
        "*",
        length(replace(text, lit("\n"))).alias("chars"),
        inline(array(compute_text_signals(text))),
    )
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    min_chars = greatest(
        lit(rules.min_remaining_chars), rules.min_remaining_share * col("chars")
    )
    depleted = coalesce(col("chars") - col("removed_chars") < min_chars, lit(False))
    return skew_join(
        signals_df,
        _find_boilerplate_lines(text_df, rules),
        ["host", "text_hash"],
        "left",
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_lines"),
        depleted.alias("depleted"),
        remove_lines(text, col("removed")).alias("text"),
        "other",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with boilerplate removed."""
    return restore_document_schema(assess_quality(docs, rules).filter("kept"), docs)
