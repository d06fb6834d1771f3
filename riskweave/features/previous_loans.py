"""Loan-level features for previous applications to this lender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskweave.functions.scalar import (
    flag,
    nullify_date_sentinel,
    safe_divide,
    days_to_years,
)
from riskweave.keys import PREVIOUS_LOAN_ID
from riskweave.operators.rollup import Features, join_summaries, extend

# The rejection reason recorded on applications that were not rejected.
NOT_REJECTED = "XAP"


def loan_economics_features() -> Features:
    """Return expressions for credit ratios, expected cost, schedule overruns and outcome flags.

    The awarded credit and loan-to-value ratios default to 1.0 (granted in full) when there is no
    requested amount or goods price to divide by.
    """
    credit_amount = col("amt_credit")
    expected_repayment = col("amt_annuity") * col("cnt_payment")
    last_due = nullify_date_sentinel("days_last_due")
    return {
        "pa_awarded_credit_diff": col("amt_application") - credit_amount,
        "pa_awarded_credit_ratio": safe_divide(
            credit_amount, "amt_application", default=1.0
        ),
        "pa_loan_to_value_ratio": safe_divide(
            credit_amount, "amt_goods_price", default=1.0
        ),
        "pa_total_expected_repayment": expected_repayment,
        "pa_expected_interest_cost": expected_repayment - credit_amount,
        "pa_annuity_to_credit_ratio": safe_divide("amt_annuity", credit_amount),
        "pa_days_prolonged": last_due
        - nullify_date_sentinel("days_last_due_1st_version"),
        "pa_days_termination_delay": nullify_date_sentinel("days_termination")
        - last_due,
        "pa_years_since_decision": days_to_years("days_decision"),
        "pa_is_rejected_flag": flag(col("code_reject_reason") != NOT_REJECTED),
        "pa_has_down_payment_flag": flag(col("amt_down_payment") > 0),
    }


def loan_features(
    previous_application_df: DataFrame, *history_dfs: DataFrame
) -> DataFrame:
    """Add loan economics features to each previous application and join its history summaries.

    The applicant id comes from the application, even if the history rows have a different one.
    """
    return join_summaries(
        extend(previous_application_df, loan_economics_features()),
        PREVIOUS_LOAN_ID,
        *history_dfs,
    )
