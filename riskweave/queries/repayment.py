"""Loan-level queries on this lender's point-of-sale (POS)/cash, instalment and card histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.features import cards, instalments, pos
from riskweave.keys import APPLICANT_ID, PREVIOUS_LOAN_ID
from riskweave.operators.rollup import join_summaries, aggregate_by_key
from riskweave.sources.tables import read_table


def pos_history_and_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history length, latest status and remaining instalments per POS/cash loan."""
    snapshots_df = read_table(spark, data_dir, "pos_cash_balance")
    return aggregate_by_key(
        snapshots_df, PREVIOUS_LOAN_ID, pos.history_and_status_features()
    )


def pos_term_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repayment term and number of term changes per POS/cash loan."""
    snapshots_df = read_table(spark, data_dir, "pos_cash_balance")
    terms_df = aggregate_by_key(
        snapshots_df, PREVIOUS_LOAN_ID, pos.term_length_features()
    )
    return join_summaries(
        terms_df, PREVIOUS_LOAN_ID, pos.count_term_changes(snapshots_df)
    )


def pos_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each POS/cash loan's delinquency by severity and recency."""
    snapshots_df = read_table(spark, data_dir, "pos_cash_balance")
    return aggregate_by_key(snapshots_df, PREVIOUS_LOAN_ID, pos.delinquency_features())


def pos_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 15 features per POS/cash loan."""
    return pos.loan_summary(read_table(spark, data_dir, "pos_cash_balance"))


def consolidate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per instalment, with amount due, amount paid and days late."""
    payments_df = read_table(spark, data_dir, "installments_payments")
    return instalments.consolidate(payments_df).drop("payment_rows")


def instalment_schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repayment schedule version changes per loan."""
    loans_df = instalment_loan_features(spark, data_dir)
    return loans_df.select(
        PREVIOUS_LOAN_ID, APPLICANT_ID, *instalments.SCHEDULE_CHANGE_COLS
    )


def instalment_payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amounts due with amounts paid per loan."""
    payments_df = read_table(spark, data_dir, "installments_payments")
    loans_df = instalments.build_loan_summary(payments_df, with_schedule=False)
    return loans_df.select(PREVIOUS_LOAN_ID, *instalments.PAYMENT_AMOUNT_COLS)


def instalment_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late and early payment statistics per loan."""
    payments_df = read_table(spark, data_dir, "installments_payments")
    loans_df = instalments.build_loan_summary(payments_df, with_schedule=False)
    return loans_df.select(PREVIOUS_LOAN_ID, *instalments.TIMELINESS_COLS)


def instalment_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 20 repayment features per loan."""
    loans_df = instalments.build_loan_summary(
        read_table(spark, data_dir, "installments_payments")
    )
    return loans_df.drop(instalments.OUTSTANDING_UNITS)


def card_history_and_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history span, delinquency penalty and latest status per card."""
    statements_df = read_table(spark, data_dir, "credit_card_balance")
    return aggregate_by_key(
        statements_df, PREVIOUS_LOAN_ID, cards.history_and_delinquency_features()
    )


def card_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit limit, limit changes and peak utilization per card."""
    statements_df = read_table(spark, data_dir, "credit_card_balance")
    features = cards.utilization_features()
    changes_df = cards.count_limit_changes(statements_df)
    *limit_cols, max_utilization_col = features
    joined_df = join_summaries(
        aggregate_by_key(statements_df, PREVIOUS_LOAN_ID, features),
        PREVIOUS_LOAN_ID,
        changes_df,
    )
    return joined_df.select(
        PREVIOUS_LOAN_ID, *limit_cols, *changes_df.columns[1:], max_utilization_col
    )


def card_cash_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cash withdrawals per card."""
    statements_df = read_table(spark, data_dir, "credit_card_balance")
    return aggregate_by_key(
        statements_df, PREVIOUS_LOAN_ID, cards.cash_withdrawal_features()
    )


def card_totals_and_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending, repayments, and implied interest and late fees per card."""
    statements_df = read_table(spark, data_dir, "credit_card_balance")
    return aggregate_by_key(
        statements_df, PREVIOUS_LOAN_ID, cards.spending_and_cost_features()
    )


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 24 features per card."""
    return cards.build_card_summary(read_table(spark, data_dir, "credit_card_balance"))
