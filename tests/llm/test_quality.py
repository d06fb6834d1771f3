import re

from riskweave.llm import queries, sql
from riskweave.llm.quality import QualityRules, assess_quality, drop_low_quality
from tests.helpers import physical_plan
from tests.llm.corpus import (
    assert_agrees_with_sql,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
)

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_computes_signals_for_edge_case_texts(spark):
    phrase = "a b c d e"
    filler = " ".join(f"{number:02}" for number in range(40))
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \n \n ": (0, 0, 0, 0, 0, True),
        "é🙂 #<\n\nx\n\nx\nx ": (5, 7, 2, 1, 0, True),
        "a a a a a": (5, 5, 0, 0, 0, True),
        "a a a a a a": (6, 6, 0, 0, 6, True),
        f"{phrase} {filler} {phrase}": (50, 90, 0, 0, 10, False),
        f"{phrase} {filler[3:]} {phrase}": (49, 88, 0, 0, 10, True),
        f"{phrase} A b c d e": (10, 10, 0, 0, 0, False),
        "to and fro\n" * 40_000: (120_000, 320_000, 0, 39_999, 120_000, True),
    }
    rows = [*enumerate(cases), (3, "a a a a a"), (None, "no id")]
    quality_df = assess_quality(make_documents_df(spark, rows))
    assert collect_sorted_tuples(quality_df, "doc_id", *SIGNAL_COLUMNS) == sorted(
        (doc_id, *cases[text]) for doc_id, text in rows[:-1]
    )
    assert not re.search("Python|Pandas|InArrow", physical_plan(quality_df))


def test_counts_lines_per_host_and_drops_mostly_boilerplate_documents(spark):
    def make_menu_line(page):
        return f"Home  about us | shop and contact, page {page} of our site"

    rows = [
        (doc_id, f"{generate_text(doc_id, 30)}\n\n{make_menu_line(doc_id)}", None)
        for doc_id in range(3)
    ]
    rows += [
        (3, f"{make_menu_line(3).upper()}\nSold out.", None),
        (4, make_menu_line(4), "elsewhere"),
    ]
    rows += [(doc_id, generate_text("copied", 30), "mirror") for doc_id in range(5, 11)]
    docs_df = make_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df, QualityRules(max_line_documents=3))
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id", "text", "source") == [
        *((doc_id, f"{generate_text(doc_id, 30)}\n", None) for doc_id in range(3)),
        *rows[4:],
    ]


def test_detects_small_host_boilerplate_by_document_fraction(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)}\nfooter", "small") for doc_id in range(5)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 20) + "\nfooter" * (doc_id < 105), "large")
        for doc_id in range(100, 160)
    ]
    quality_df = assess_quality(make_documents_df(spark, rows))
    assert collect_sorted_tuples(quality_df.where("n_removed_lines > 0"), "doc_id") == [
        (doc_id,) for doc_id in range(5)
    ]


def test_handles_empty_input(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql_and_keeps_nearly_all_documents_passing_base_rules(
    spark, medium_dir
):
    quality_df = queries.quality_rules(spark, medium_dir)
    assert_agrees_with_sql(quality_df, sql.TEXT_SIGNALS, medium_dir)
    flags = collect_sorted_tuples(quality_df, "base_failed", "kept")
    assert (True, True) not in flags
    assert flags.count((False, False)) < 0.01 * flags.count((False, True))
