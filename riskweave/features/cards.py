"""Card-level features aggregated from monthly credit card statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from riskweave.functions.aggregates import (
    any_flag,
    latest_value,
    row_count,
    named_aggregates,
    sum_or_zero,
)
from riskweave.functions.scalar import (
    DPD_BUCKET_UPPER_BOUNDS,
    positive_part,
    safe_divide,
    bucketize,
)
from riskweave.keys import APPLICANT_ID, PREVIOUS_LOAN_ID
from riskweave.operators.changes import (
    CHANGES,
    EVER_CHANGED,
    EVER_INCREASED,
    count_changes_by_period,
)
from riskweave.operators.rollup import Features, join_summaries, aggregate_by_key

MONTH_COL = "months_balance"
CREDIT_LIMIT_COL = "amt_credit_limit_actual"
STATUS_COL = "name_contract_status"

MAX_DPD_BUCKET = len(DPD_BUCKET_UPPER_BOUNDS) + 1


def history_and_delinquency_features() -> Features:
    """Return history span, delinquency penalty and latest contract status features.

    Cards are scored more strictly than POS loans: only statements with exactly 0 days past due
    (DPD) have no penalty, and a null DPD is assigned to the highest bucket.
    """
    dpd = col("sk_dpd")
    penalty = when(dpd == 0, 0).otherwise(coalesce(bucketize(dpd), lit(MAX_DPD_BUCKET)))
    return {
        APPLICANT_ID: F.max(APPLICANT_ID),
        "cc_credit_length_months": row_count(),
        **named_aggregates(
            MONTH_COL, min="cc_month_oldest", max="cc_month_most_recent"
        ),
        "cc_dpd_penalty_score": F.sum(penalty),
        "cc_max_dpd": F.max(dpd),
        "cc_max_dpd_def": F.max("sk_dpd_def"),
        "cc_current_status": latest_value(STATUS_COL, MONTH_COL),
    }


def utilization_features() -> Features:
    """Return credit limit and peak utilization features. Utilization is 0 unless limit > 0."""
    utilization = when(
        col(CREDIT_LIMIT_COL) > 0, safe_divide("amt_balance", CREDIT_LIMIT_COL)
    ).otherwise(0.0)
    return {
        **named_aggregates(CREDIT_LIMIT_COL, avg="cc_avg_limit", max="cc_max_limit"),
        "cc_max_utilization": F.max(utilization),
    }


def cash_withdrawal_features() -> Features:
    """Return the ATM withdrawal flag, total count and rate per statement with a non-null month."""
    withdrawal_count = col("cnt_drawings_atm_current")
    total_withdrawals = sum_or_zero(withdrawal_count)
    return {
        "cc_flag_atm_draw_ever": any_flag(withdrawal_count > 0),
        "cc_sum_atm_draws": total_withdrawals,
        "cc_frac_atm_draws": safe_divide(total_withdrawals, count(MONTH_COL)),
    }


def spending_and_cost_features() -> Features:
    """Aggregate spending, repayments, and interest and fees derived from the receivable amounts."""
    principal = col("amt_receivable_principal")
    principal_and_interest = col("amt_recivable")
    fees = positive_part(col("amt_total_receivable") - principal_and_interest)
    return {
        "cc_total_sum_repaid": sum_or_zero("amt_payment_total_current"),
        "cc_total_amount_ever_due": sum_or_zero("amt_inst_min_regularity"),
        "cc_total_amount_spent": sum_or_zero("amt_drawings_current"),
        "cc_total_receivable": F.sum(principal_and_interest),
        "cc_total_receivable_principal": F.sum(principal),
        "cc_sum_interest_costs": F.sum(
            positive_part(principal_and_interest - principal)
        ),
        "cc_sum_late_costs": F.sum(fees),
        "cc_ever_late_fees": any_flag(greatest(fees, "sk_dpd_def") > 0),
    }


def count_limit_changes(statements_df: DataFrame) -> DataFrame:
    """Count each card's credit limit changes between consecutive statements and flag increases."""
    return count_changes_by_period(
        statements_df, PREVIOUS_LOAN_ID, MONTH_COL, CREDIT_LIMIT_COL
    ).withColumnsRenamed(
        {
            CHANGES: "cc_num_limit_changes",
            EVER_CHANGED: "cc_flag_limit_change_ever",
            EVER_INCREASED: "cc_flag_limit_increase_ever",
        }
    )


def build_card_summary(statements_df: DataFrame) -> DataFrame:
    """Return one row per card with all 24 features."""
    feature_groups = (
        history_and_delinquency_features(),
        utilization_features(),
        cash_withdrawal_features(),
        spending_and_cost_features(),
    )
    cards_df = aggregate_by_key(statements_df, PREVIOUS_LOAN_ID, *feature_groups)
    return join_summaries(
        cards_df, PREVIOUS_LOAN_ID, count_limit_changes(statements_df)
    )
