"""Test boundary values and null handling in feature definitions against hand-computed results."""

import pytest

from riskweave.features import (
    application,
    bureau_loans,
    cards,
    instalments,
    pos,
    previous_loans,
)
from riskweave.features.history import HistoryFeatures, build_master_table
from riskweave.sources.tables import COLUMN_TYPES, TABLE_NAMES, RawTables
from tests.helpers import assert_values, only, to_records


def table(spark, name, columns="", rows=()):
    """Build a raw table from the given columns. Other columns default to 1 for IDs, else null."""
    types = COLUMN_TYPES[name]
    defaults = {column: 1 if column.startswith("sk_id") else None for column in types}
    casts = {"bigint": int, "double": float, "string": str}
    typed_rows = [
        [
            value if value is None else casts[types[column]](value)
            for column, value in row.items()
        ]
        for row in (
            defaults | dict(zip(columns.split(), row, strict=True)) for row in rows
        )
    ]
    return spark.createDataFrame(typed_rows, ", ".join(map(" ".join, types.items())))


def test_bureau_balance_features_at_period_boundaries(spark):
    history = zip((0, -1, -5, -6, -11, -12, -13, -20), "102354XC")
    balances_df = table(spark, "bureau_balance", "months_balance status", history)
    loan_df = bureau_loans.build_loan_features(
        table(spark, "bureau", rows=[()]),
        bureau_loans.summarize_monthly_balances(balances_df),
    )
    expected = {
        "bb_record_count": 8,
        "bb_history_span_mon": 21,
        "bb_no_mon_in_dpd": 5,
        "bb_no_mon_in_dpd_30_plus": 4,
        "bb_no_mon_written_off_or_severe": 1,
        "bb_max_dpd": 5,
        "bb_dpd_penalty_sum": 117,
        "bb_recency_dpd_penalty_sum": 1 + 2 / 5 + 8 / 6 + 80 / 11 + 26 / 12,
        "bb_frac_mon_in_dpd": 5 / 8,
        "bb_frac_mon_in_dpd_last_6m": 2 / 6,
        "bb_frac_mon_in_dpd_last_12m": 4 / 8,
    }
    assert_values(only(loan_df), expected)


def test_invalid_statuses_do_not_count_as_delinquent(spark):
    balances_df = table(
        spark, "bureau_balance", "status", zip(["c", " 1", "01", "6", "", None])
    )
    expected = {
        "bb_record_count": 6,
        "bb_max_dpd": 0,
        "bb_no_mon_closed": 0,
        "bb_latest_mon": None,
    }
    assert_values(only(bureau_loans.summarize_monthly_balances(balances_df)), expected)


def test_pos_loan_summary(spark):
    columns = "months_balance cnt_instalment cnt_instalment_future sk_dpd name_contract_status"
    snapshots = [
        (-25, 12, 12, 121, "Active"),
        (-24, 12, 11, 91, "Active"),
        (-12, 10, 5, 31, "Active"),
        (-6, None, 2, 30, "Active"),
        (-1, 10, None, 0, "Completed"),
    ]
    expected = {
        "pos_cnt_instalment_mean": 11,
        "pos_count_term_change": 1,
        "pos_loan_sum_dpd": 273,
        "pos_loan_dpd_severity_score": 12,
        "pos_loan_dpd_recency_penalty_score": 6,
        "pos_past_due_last_12m_flag": 1,
        "pos_latest_contract_status": "Completed",
        "pos_latest_instalments_future": 2,
    }
    loan_df = pos.loan_summary(table(spark, "pos_cash_balance", columns, snapshots))
    assert_values(only(loan_df), expected)


def test_split_missed_and_excess_payments(spark):
    columns = """num_instalment_number num_instalment_version days_instalment days_entry_payment
        amt_instalment amt_payment"""
    rows = [
        (1, 1, -90, -95, 100, 100),
        (2, 1, -60, -62, 100, 40),
        (2, 1, -60, -50, 100, 60),
        (3, 2, -30, None, 100, None),
        (4, 2, -1, -1, 100, 150),
    ]
    expected = {
        "inst_total_installments": 4,
        "inst_total_required_amount": 400,
        "inst_total_amount_outstanding": 50,
        "inst_avg_payment_ratio": 0.875,
        "inst_num_underpayments": 1,
        "inst_num_exact_payments": 2,
        "inst_num_overpayments": 1,
        "inst_num_late_payments": 1,
        "inst_num_on_time_or_early_payments": 2,
        "inst_max_days_late": 10,
        "inst_avg_days_early": 1.25,
        "inst_num_version_changes": 1,
    }
    loan_df = instalments.build_loan_summary(
        table(spark, "installments_payments", columns, rows)
    )
    assert_values(only(loan_df), expected)


@pytest.mark.parametrize(
    ("due", "paid"),
    [
        (0.3, [0.1, 0.2]),
        (1.0001, [1.00005]),
        (-1.0001, [-1.00005]),
        (2.0, [1.00004, 1.00004]),
        (98765432109.87, [98765432109.0, 0.29, 0.58]),
        (1e30, [1e30]),
        (0.0001, [9e33, 0.0001, -9e33]),
    ],
)
def test_payments_are_summed_as_decimals_with_scale_four(spark, due, paid):
    rows = [(due, amount) for amount in paid]
    payments_df = table(
        spark, "installments_payments", "amt_instalment amt_payment", rows
    )
    assert only(instalments.consolidate(payments_df))["payment_difference"] == 0


def test_card_summary(spark):
    columns = """months_balance amt_credit_limit_actual amt_balance sk_dpd cnt_drawings_atm_current
        amt_receivable_principal amt_recivable amt_total_receivable"""
    statements = [
        (-3, 1000, 500, 0, None, 480, 500, 500),
        (-2, 2000, 2400, 45, 2, 2300, 2400, 2425),
        (-1, 0, 100, None, 1, None, 100, 100),
    ]
    expected = {
        "cc_dpd_penalty_score": 7,
        "cc_num_limit_changes": 2,
        "cc_flag_limit_increase_ever": 1,
        "cc_max_utilization": 1.2,
        "cc_frac_atm_draws": 1.0,
        "cc_sum_interest_costs": 120,
        "cc_sum_late_costs": 25,
        "cc_ever_late_fees": 1,
    }
    card_df = cards.build_card_summary(
        table(spark, "credit_card_balance", columns, statements)
    )
    assert_values(only(card_df), expected)


def test_awarded_credit_ratio_is_one_when_requested_amount_is_zero(spark):
    previous_df = table(
        spark, "previous_application", "amt_application amt_credit", [(0, 500)]
    )
    expected = {"pa_awarded_credit_ratio": 1, "pa_awarded_credit_diff": -500}
    assert_values(only(previous_loans.loan_features(previous_df)), expected)


def test_days_employed_sentinel_is_flagged_as_anomaly(spark):
    applications_df = table(
        spark, "application_train", "days_employed days_birth", [(365243, 0)]
    )
    expected = {
        "flag_employed_anomaly": 1,
        "years_employed": None,
        "ratio_life_employed": 0,
    }
    assert_values(
        only(application.with_application_features(applications_df)), expected
    )


def test_external_scores(spark):
    scores = [
        (0.2, None, 0.6),
        (None, 0.3, None),
        (None,) * 3,
        (0.1,) * 3,
        (0.1, 0.2, 0.3),
    ]
    columns = " ".join(application.EXTERNAL_SCORES)
    applications_df = table(
        spark, "application_train", columns, [*scores, (0.3, 0.2, 0.1)]
    )
    actual = [
        (
            row["ext_sources_null_count"],
            row["ext_sources_mean"],
            row["ext_sources_variance"],
        )
        for row in to_records(application.with_application_features(applications_df))
    ]
    assert actual[0] == pytest.approx((1, 0.4, 0.08))
    assert actual[1:3] == [(2, 0.3, None), (3, None, None)]
    assert actual[3][2] == 0
    assert actual[4] == actual[5]


def test_missing_history_is_null_and_balances_roll_up_to_loan_owner(spark):
    tables = {name: table(spark, name) for name in TABLE_NAMES} | {
        "bureau": table(spark, "bureau", "sk_id_curr", [(2,)]),
        "previous_application": table(
            spark, "previous_application", "sk_id_curr", [(2,)]
        ),
        "pos_cash_balance": table(
            spark,
            "pos_cash_balance",
            "sk_id_prev sk_id_curr sk_dpd",
            [(1, 1, 40), (9, 2, 99)],
        ),
    }
    applications_df = table(spark, "application_train", "sk_id_curr", [(1,), (2,)])
    bureau, previous = HistoryFeatures(RawTables(spark, tables.get)).per_applicant
    no_history, with_history = to_records(
        build_master_table(applications_df, bureau, previous).orderBy("sk_id_curr")
    )
    assert [no_history[name] for name in bureau.columns[1:] + previous.columns[1:]] == [
        None
    ] * 140
    expected = {
        "b_total_loans": 1,
        "bb_total_months_tracked": None,
        "bb_any_balance_history_available": 0,
        "pos_global_worst_dpd": 40,
        "inst_global_total_installments": None,
    }
    assert_values(with_history, expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_small_underpayments_on_large_loan_sum_exactly(spark, partitions):
    payments_df = spark.range(0, 200_000, 1, partitions).selectExpr(
        "1L AS sk_id_prev",
        "1L AS sk_id_curr",
        "id AS num_instalment_number",
        *(
            f"1D AS {name}"
            for name in (
                "num_instalment_version",
                "days_instalment",
                "days_entry_payment",
            )
        ),
        "(5e11 + id * 37) / 1e4 AS amt_instalment",
        "(5e11 + id * 37 - int(id % 1000 = 0)) / 1e4 AS amt_payment",
    )
    single_row_tables = RawTables(spark, lambda name: table(spark, name, rows=[()]))
    history = HistoryFeatures(
        single_row_tables.replacing(installments_payments=payments_df)
    )
    assert (
        history.instalment_loans.select("inst_total_amount_outstanding").first()[0]
        == 0.02
    )
    assert (
        history.previous_applicants.select("inst_global_total_outstanding").first()[0]
        == 0.02
    )


def test_large_offsetting_amounts_cancel_exactly_per_applicant(spark):
    amounts = [(1, 1, 3e15, None), (1, 2, 0.00005, None), (2, 1, 0.0001, 3e15)]
    columns = "sk_id_prev num_instalment_number amt_instalment amt_payment"
    tables = RawTables(spark, lambda name: table(spark, name)).replacing(
        previous_application=table(
            spark, "previous_application", "sk_id_prev", [(1,), (2,)]
        ),
        installments_payments=table(spark, "installments_payments", columns, amounts),
    )
    result_df = HistoryFeatures(tables).previous_applicants.select(
        "inst_global_total_outstanding"
    )
    assert result_df.first()[0] == 0.0002
