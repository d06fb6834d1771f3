"""Loan-level features for loans from other lenders, as reported by a credit bureau."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    when,
)

from riskweave.functions.aggregates import row_count, period_span
from riskweave.functions.scalar import flag, null_to_zero, safe_divide
from riskweave.keys import BUREAU_LOAN_ID
from riskweave.operators.rollup import (
    Features,
    join_summaries,
    extend,
    aggregate_by_key,
)

# Monthly status codes: closed, unknown, paid on time, and five days-past-due (DPD) levels.
CLOSED, UNKNOWN, CLEAN = "C", "X", "0"
DPD_STATUSES = ("1", "2", "3", "4", "5")

# Penalty per month, indexed by DPD level from 0 (not past due) to 5.
DPD_PENALTY_WEIGHTS = (0.0, 1.0, 2.0, 8.0, 26.0, 80.0)


def status_history_features() -> Features:
    """Aggregate a loan's monthly rows into history span, status counts and DPD penalties."""
    status = col("status")
    month = col("months_balance")
    dpd_level = when(status.isin(*DPD_STATUSES), status.try_cast("int")).otherwise(0)
    penalty = get(lit(list(DPD_PENALTY_WEIGHTS)), dpd_level)
    is_past_due = dpd_level > 0
    return {
        "bb_record_count": row_count(),
        "bb_earliest_mon": F.min(month),
        "bb_latest_mon": F.max(month),
        "bb_history_span_mon": period_span(month),
        "bb_no_mon_closed": count_if(status == CLOSED),
        "bb_no_mon_unknown": count_if(status == UNKNOWN),
        "bb_no_mon_clean": count_if(status == CLEAN),
        "bb_no_mon_in_dpd": count_if(is_past_due),
        "bb_no_mon_in_dpd_30_plus": count_if(dpd_level > 1),
        "bb_no_mon_written_off_or_severe": count_if(dpd_level == len(DPD_STATUSES)),
        "bb_no_mon_in_dpd_last_6m": count_if(is_past_due & (month > -6)),
        "bb_no_mon_in_dpd_last_12m": count_if(is_past_due & (month > -12)),
        "bb_max_dpd": F.max(dpd_level),
        "bb_dpd_penalty_sum": F.sum(penalty),
        "bb_recency_dpd_penalty_sum": F.sum(
            coalesce(safe_divide(penalty, F.abs(month)), penalty)
        ),
    }


def debt_ratios() -> Features:
    """Return a loan's outstanding and overdue debt ratios, related flags and term features."""
    credit = col("amt_credit_sum")
    debt = col("amt_credit_sum_debt")
    overdue = col("amt_credit_sum_overdue")
    scheduled_end = col("days_credit_enddate")
    repaid_or_undrawn = credit - null_to_zero(debt)
    return {
        "b_frac_debt_remaining": safe_divide(debt, credit),
        "b_amount_paid_or_not_os": repaid_or_undrawn,
        "b_frac_paid_or_not_os": safe_divide(repaid_or_undrawn, credit),
        "b_frac_debt_remaining_is_overdue": safe_divide(overdue, debt),
        "b_frac_total_per_payment": safe_divide("amt_annuity", credit),
        "b_tot_scheduled_length": scheduled_end - col("days_credit"),
        "b_diff_pred_actual_end_date": col("days_enddate_fact") - scheduled_end,
        "b_has_current_debt": flag(debt > 0),
        "b_is_currently_overdue": flag(greatest("credit_day_overdue", overdue) > 0),
    }


def status_rates() -> Features:
    """Convert status counts to rates and flags. Loans without history get null rates and 0 flags.

    The 6- and 12-month rates divide by the lookback length, or by the history length if shorter.
    """
    month_count = col("bb_record_count")
    denominators = {
        "in_dpd": month_count,
        "in_dpd_30_plus": month_count,
        "in_dpd_last_6m": least(month_count, lit(6)),
        "in_dpd_last_12m": least(month_count, lit(12)),
        "clean": month_count,
        "unknown": month_count,
        "closed": month_count,
    }
    flag_to_count_col = {
        "bb_has_historical_dpd": "bb_no_mon_in_dpd",
        "bb_has_closed": "bb_no_mon_closed",
        "bb_has_unknown": "bb_no_mon_unknown",
        "bb_has_written_off_or_severe": "bb_no_mon_written_off_or_severe",
        "bb_has_any_balance_history": "bb_record_count",
    }
    rates = {
        f"bb_frac_mon_{status}": safe_divide(f"bb_no_mon_{status}", denominator)
        for status, denominator in denominators.items()
    }
    return rates | {
        name: flag(col(count_col) > 0) for name, count_col in flag_to_count_col.items()
    }


def summarize_monthly_balances(bureau_balance_df: DataFrame) -> DataFrame:
    """Aggregate monthly balances to one row per loan. Supports batch and streaming input."""
    return aggregate_by_key(
        bureau_balance_df, BUREAU_LOAN_ID, status_history_features()
    )


def build_loan_features(
    bureau_df: DataFrame, monthly_summary_df: DataFrame
) -> DataFrame:
    """Enrich every bureau loan with :func:`summarize_monthly_balances` output, ratios and flags."""
    return extend(
        join_summaries(bureau_df, BUREAU_LOAN_ID, monthly_summary_df),
        debt_ratios(),
        status_rates(),
    )
