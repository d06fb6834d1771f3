import re

from riskweave.llm import queries, sql
from riskweave.llm.line_dedup import LineIndex, drop_repeated_lines, hash_lines
from tests.helpers import physical_plan
from tests.llm.corpus import (
    assert_agrees_with_sql,
    make_documents_df,
    collect_sorted_tuples,
)

FOOTER = "é" * 39 + "x"
RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "text")


def test_handles_thresholds_ties_and_edge_case_rows(spark):
    short_line = FOOTER[1:]
    rare_line = "Only four documents hold this line, which is not enough."
    rows = [(doc_id, f"{short_line}\n{FOOTER}\n{rare_line}") for doc_id in (1, 1, 2, 3)]
    rows += [
        (4, f"\t{FOOTER[:-1]}X \r\n{short_line}\n{rare_line}\n"),
        (9, f"{FOOTER}\n{short_line}\n{FOOTER}"),
    ]
    rows += [
        (5, FOOTER.upper()),
        (6, None),
        (7, ""),
        (8, f"{FOOTER}\n" * 30_000),
        (None, rare_line),
    ]
    result_df = drop_repeated_lines(make_documents_df(spark, rows))
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        *((doc_id, 3, 1, f"{short_line}\n{rare_line}") for doc_id in (1, 1, 2, 3)),
        (4, 4, 1, f"{short_line}\n{rare_line}\n"),
        (5, 1, 0, FOOTER.upper()),
        (6, 1, 0, ""),
        (7, 1, 0, ""),
        (8, 30_001, 30_000, ""),
        (9, 3, 0, f"{FOOTER}\n{short_line}\n{FOOTER}"),
    ]
    assert not re.search("Python|Pandas|InArrow", physical_plan(result_df))


def test_index_compacts_runs_by_level_and_ignores_replayed_batch(spark, tmp_path):
    levels = []
    for batch_id in (0, 1, 1, 2, 3):
        index = LineIndex(spark, tmp_path, buckets=2, fan_in=2)
        index.add(hash_lines(make_documents_df(spark, [(batch_id, FOOTER)])), batch_id)
        levels.append(list(index.runs.levels.values()))
    assert levels == [[0], [1], [1], [1, 0], [2]]
    assert collect_sorted_tuples(index.runs.read(), "n_documents", "keep_id") == [
        (4, 0)
    ]

    fifth_doc_df = drop_repeated_lines(
        make_documents_df(spark, [(50, f"own\n{FOOTER}")]), index, batches=1
    )
    assert collect_sorted_tuples(fifth_doc_df, *RESULT_COLUMNS) == [(50, 2, 1, "own")]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, medium_dir):
    assert_agrees_with_sql(
        queries.line_dedup(spark, medium_dir), sql.REPEATED_LINES, medium_dir
    )
