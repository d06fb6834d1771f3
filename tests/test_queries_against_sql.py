"""Test that queries return the same columns, types and rows as their SQL equivalents."""

import pytest

from riskweave.queries import (
    applications,
    audits,
    bureau,
    metrics,
    preparation,
    previous,
    repayment,
)
from riskweave.queries.sql import load_statement
from tests.helpers import assert_matches_sql

KEYS = {
    applications.external_score_stats: "sk_id_curr",
    bureau.bureau_status_history: "sk_id_bureau",
    bureau.bureau_loan_status_rates: "sk_id_bureau",
    bureau.bureau_history_totals: "sk_id_curr",
    bureau.bureau_penalty_summary: "sk_id_curr",
    bureau.bureau_rate_summary: "sk_id_curr",
    bureau.bureau_flag_summary: "sk_id_curr",
    bureau.applicant_bureau_delinquency: "source sk_id_curr",
    repayment.pos_history_and_latest: "sk_id_prev",
    repayment.pos_term_changes: "sk_id_prev",
    repayment.pos_delinquency: "sk_id_prev",
    repayment.consolidate_payments: "sk_id_prev num_instalment_number",
    repayment.instalment_schedule_changes: "sk_id_prev",
    repayment.instalment_payment_amounts: "sk_id_prev",
    repayment.instalment_timeliness: "sk_id_prev",
    repayment.card_history_and_delinquency: "sk_id_prev",
    repayment.card_limits: "sk_id_prev",
    repayment.card_cash_withdrawals: "sk_id_prev",
    previous.previous_outcomes: "sk_id_curr",
    previous.applicant_pos_rollup: "sk_id_curr",
    previous.applicant_instalment_rollup: "sk_id_curr",
    previous.applicant_card_rollup: "sk_id_curr",
    audits.key_integrity_audit: "child_table",
    preparation.category_dictionary: "feature value",
    preparation.encode_with_train_dictionary: "sk_id_curr",
    metrics.pr_curve: "score_name flagged_rows",
    metrics.average_precision: "score_name",
    metrics.roc_auc: "score_name",
    metrics.best_f1_threshold: "score_name",
}


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("query", KEYS, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    sql = load_statement(query.__name__)
    assert_matches_sql(query(spark, data_dir), sql, data_dir, KEYS[query].split())
