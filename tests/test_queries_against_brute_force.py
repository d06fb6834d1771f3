"""Test feature queries and master tables against a row-by-row reference on dirty data."""

import pytest

from riskweave.operators.profile import null_counts
from riskweave.queries import applications, bureau, master, previous, repayment
from riskweave.sources.warehouse import Warehouse
from tests.brute_force import relations
from tests.helpers import assert_same_rows, to_records

RELATIONS = {
    applications.application_affordability: "master_train",
    applications.application_age_employment: "master_train",
    bureau.bureau_loan_debt_ratios: "bureau_loans",
    bureau.bureau_loan_features: "bureau_loans",
    bureau.bureau_portfolio_mix: "bureau_applicants",
    bureau.bureau_timeline: "bureau_applicants",
    bureau.bureau_exposure: "bureau_applicants",
    bureau.bureau_overdue: "bureau_applicants",
    bureau.bureau_ratio_summary: "bureau_applicants",
    repayment.card_totals_and_costs: "cards",
    repayment.card_features: "cards",
    repayment.pos_loan_features: "pos",
    repayment.instalment_loan_features: "instalments",
    previous.previous_loan_economics: "previous_loans",
    previous.previous_timeline: "previous_applicants",
    previous.previous_financials: "previous_applicants",
    previous.previous_applicant_features: "previous_applicants",
}


def assert_matches_relation(result_df, data_dir, relation):
    assert_same_rows(
        result_df, relations(data_dir)[relation].values(), result_df.columns[:1]
    )


@pytest.mark.parametrize("query", RELATIONS, ids=lambda query: query.__name__)
def test_query_matches_brute_force(spark, odd_dir, query):
    assert_matches_relation(query(spark, odd_dir), odd_dir, RELATIONS[query])


@pytest.mark.parametrize(
    ("query", "table", "relation", "width"),
    [
        (
            bureau.bureau_applicant_features,
            "bureau_applicant_features",
            "bureau_applicants",
            101,
        ),
        (
            previous.previous_loan_features,
            "previous_loan_features",
            "previous_loans",
            87,
        ),
        (master.build_master_train, "master_train_all", "master_train", 276),
        (master.build_master_test, "master_test_all", "master_test", 275),
    ],
)
def test_stored_table_and_overview(
    spark, medium_dir, tmp_path, query, table, relation, width
):
    overview_df = query(spark, medium_dir, str(tmp_path))
    stored_df = Warehouse(spark, tmp_path).read(table)
    assert len(stored_df.columns) == width
    assert_matches_relation(stored_df, medium_dir, relation)
    assert_matches_relation(overview_df, medium_dir, relation)


def test_master_tables_share_schema_and_match_brute_force(odd_inputs, odd_dir):
    train_df = odd_inputs.master_train
    test_df = odd_inputs.master_test
    assert [
        column for column in train_df.dtypes if column[0] != "target"
    ] == test_df.dtypes
    assert_matches_relation(train_df, odd_dir, "master_train")
    assert_matches_relation(test_df, odd_dir, "master_test")


def test_master_null_counts(spark, odd_dir):
    rows = relations(odd_dir)["master_train"].values()
    column_stats = to_records(master.master_null_counts(spark, odd_dir))
    assert [column["position"] for column in column_stats] == list(range(1, 277))
    types = {column["data_type"] for column in column_stats}
    assert types == {"bigint", "int", "double", "string", "boolean"}
    for column in column_stats:
        assert column["row_count"] == len(rows)
        assert column["null_count"] == sum(
            row[column["column_name"]] is None for row in rows
        )


def test_published_views_replace_existing_views(spark, odd_dir):
    spark.range(3).createOrReplaceTempView("v_bb_agg")
    view_stats = to_records(master.publish_feature_views(spark, odd_dir))
    assert {row["view_name"]: row["column_count"] for row in view_stats} == {
        "v_bb_agg": 16,
        "v_join_b_branch": 53,
        "v_agg_b_join_bb_agg": 101,
        "v_pos_cash_agg": 17,
        "v_installments_agg": 22,
        "v_credit_card_agg": 26,
        "v_join_pa_branch": 87,
        "v_pa_branch_agg": 41,
    }
    cards_df = spark.sql("SELECT * FROM v_credit_card_agg")
    assert_matches_relation(cards_df, odd_dir, "cards")
    card_stats = [
        row for row in view_stats if row.pop("view_name") == "v_credit_card_agg"
    ]
    assert_same_rows(card_stats, null_counts(cards_df), ["column_name"])
