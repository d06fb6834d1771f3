from riskweave.llm import queries, sql
from riskweave.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_text_digests,
)
from tests.helpers import physical_plan
from tests.llm.corpus import (
    assert_agrees_with_sql,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        (5, "a  b"),
        (3, "a\t\nb"),
        (3, "a\t\nb"),
        (4, " a b"),
        (6, "A b"),
        (None, "a b"),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            (2, None),
            (1, ""),
            (7, long_text),
            (8, long_text + "."),
            (9, long_text),
        ],
    )
    assert collect_sorted_tuples(find_exact_duplicates(docs_df), *RESULT_COLUMNS) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 3, 3, False),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 7, 2, False),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "digest") == [
        (doc_id, "extra") for doc_id in (1, 3, 4, 6, 7, 8)
    ]


def test_reopened_index_deduplicates_against_earlier_batches(spark, tmp_path):
    find_exact_duplicates(
        make_documents_df(spark, [(10, "old"), (11, "older")]),
        DigestIndex(spark, tmp_path, 3),
    )
    next_batch_df = make_documents_df(spark, [(1, "old"), (2, "new"), (3, "new")])
    index = DigestIndex(spark, tmp_path)
    results = collect_sorted_tuples(
        find_exact_duplicates(next_batch_df, index), *RESULT_COLUMNS
    )
    assert results == [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert (index.runs.buckets, list(index.runs.levels.values())) == (3, [1])
    assert collect_sorted_tuples(index.runs.read(), "keep_id") == [(2,), (10,), (11,)]


def test_sort_merge_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    digests_df = compute_text_digests(
        spark.range(20).selectExpr("id AS doc_id", "string(id) AS text")
    )
    index = DigestIndex(spark, tmp_path, buckets=3)
    index.add(digests_df.filter("doc_id < 5"))
    index.add(digests_df.filter("doc_id < 12"))
    unseen_df = index.runs.unseen(digests_df)
    plan = physical_plan(unseen_df)
    assert (plan.count("SortMergeJoin"), plan.count("Bucketed: true")) == (2, 2)
    assert plan.count("Exchange") == 1
    assert unseen_df.count() == 8


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, medium_dir):
    assert_agrees_with_sql(
        queries.exact_dedup(spark, medium_dir), sql.EXACT_DUPLICATES, medium_dir
    )
