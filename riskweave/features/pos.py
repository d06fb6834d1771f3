"""Loan-level features for point-of-sale (POS) and cash loans, aggregated from monthly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from riskweave.functions.aggregates import (
    any_flag,
    latest_value,
    row_count,
    named_aggregates,
    sum_or_zero,
)
from riskweave.functions.scalar import flag, bucketize, total
from riskweave.keys import APPLICANT_ID, PREVIOUS_LOAN_ID
from riskweave.operators.changes import CHANGES, EVER_CHANGED, count_changes_by_period
from riskweave.operators.rollup import Features, join_summaries, aggregate_by_key

MONTH_COL = "months_balance"
TERM_COL = "cnt_instalment"

# Lookback window start offsets. A past-due month scores one recency point per window it falls in.
RECENCY_HORIZONS = (-6, -12, -24)


def history_and_status_features() -> Features:
    """Return history length and the latest known contract status and remaining instalments."""
    return {
        APPLICANT_ID: F.max(APPLICANT_ID),
        "pos_cash_total_records": row_count(),
        **named_aggregates(
            MONTH_COL,
            min="pos_cash_months_balance_min",
            max="pos_cash_months_balance_max",
        ),
        "pos_latest_contract_status": latest_value("name_contract_status", MONTH_COL),
        "pos_latest_instalments_future": latest_value(
            "cnt_instalment_future", MONTH_COL
        ),
    }


def term_length_features() -> Features:
    """Return the maximum and mean repayment term."""
    return named_aggregates(
        TERM_COL, max="pos_cnt_instalment_max", avg="pos_cnt_instalment_mean"
    )


def delinquency_features() -> Features:
    """Return delinquency severity and recency features. A null DPD is treated as not past due."""
    is_past_due = col("sk_dpd") > 0
    past_due_month = when(is_past_due, col(MONTH_COL))
    recency_points = total(
        flag(past_due_month >= window_start) for window_start in RECENCY_HORIZONS
    )
    return {
        **named_aggregates("sk_dpd", max="pos_loan_max_dpd", sum="pos_loan_sum_dpd"),
        "pos_loan_max_dpd_def": F.max("sk_dpd_def"),
        "pos_loan_dpd_severity_score": sum_or_zero(
            when(is_past_due, bucketize("sk_dpd"))
        ),
        "pos_past_due_last_12m_flag": any_flag(past_due_month >= -12),
        "pos_loan_dpd_recency_penalty_score": F.sum(recency_points),
    }


def count_term_changes(snapshots_df: DataFrame) -> DataFrame:
    """Count each loan's term changes between consecutive snapshots."""
    return count_changes_by_period(
        snapshots_df, PREVIOUS_LOAN_ID, MONTH_COL, TERM_COL
    ).select(
        PREVIOUS_LOAN_ID,
        col(CHANGES).alias("pos_count_term_change"),
        col(EVER_CHANGED).alias("pos_flag_term_ever_changed"),
    )


def loan_summary(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per loan with all 15 features."""
    loans_df = aggregate_by_key(
        snapshots_df,
        PREVIOUS_LOAN_ID,
        history_and_status_features(),
        term_length_features(),
        delinquency_features(),
    )
    return join_summaries(loans_df, PREVIOUS_LOAN_ID, count_term_changes(snapshots_df))
