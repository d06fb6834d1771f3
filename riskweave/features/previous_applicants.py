"""The 40 applicant-level features aggregated from previous applications and their loan histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from riskweave.features.instalments import OUTSTANDING_UNITS
from riskweave.functions.aggregates import (
    latest_value,
    ratio_of_sums,
    row_count,
    named_aggregates,
)
from riskweave.functions.scalar import flag, from_money_units
from riskweave.keys import APPLICANT_ID, PREVIOUS_LOAN_ID
from riskweave.operators.rollup import Features, join_summaries, aggregate_by_key

DECISION_DAYS_COL = "days_decision"


def outcome_features() -> Features:
    """Return approval and rejection aggregates. On a same-day tie, the highest id is the latest."""
    status = col("name_contract_status")
    is_rejected = col("pa_is_rejected_flag")
    is_approved = flag(status == "Approved")
    return {
        "pa_total_prev_apps": row_count(),
        "pa_count_approved": F.sum(is_approved),
        "pa_count_rejected": F.sum(is_rejected),
        "pa_count_down_payments": F.sum("pa_has_down_payment_flag"),
        "pa_approval_ratio": avg(is_approved),
        "pa_most_recent_app_status": latest_value(
            status, DECISION_DAYS_COL, PREVIOUS_LOAN_ID
        ),
        "pa_most_recent_app_was_rejected": latest_value(
            is_rejected, DECISION_DAYS_COL, PREVIOUS_LOAN_ID
        ),
    }


def timeline_features() -> Features:
    """Return aggregates for application recency, frequency and maximum schedule overruns."""
    in_last_year = col(DECISION_DAYS_COL) >= -365
    is_rejected = col("pa_is_rejected_flag") == 1
    return {
        **named_aggregates(
            DECISION_DAYS_COL,
            max="pa_days_since_newest_app",
            min="pa_days_since_oldest_app",
        ),
        "pa_count_apps_last_1yr": count_if(in_last_year),
        "pa_count_rejects_last_1yr": count_if(in_last_year & is_rejected),
        "pa_max_days_prolonged": F.max("pa_days_prolonged"),
        "pa_max_days_termination_delay": F.max("pa_days_termination_delay"),
    }


def financial_features() -> Features:
    """Return aggregates for requested credit, awarded credit and expected interest."""
    return {
        "pa_global_amt_requested": F.sum("amt_application"),
        "pa_global_amt_awarded": F.sum("amt_credit"),
        "pa_global_awarded_to_requested_ratio": ratio_of_sums(
            "amt_credit", "amt_application"
        ),
        **named_aggregates(
            "pa_expected_interest_cost",
            sum="pa_global_expected_interest_cost",
            max="pa_max_expected_interest_cost",
        ),
    }


def pos_rollup() -> Features:
    """Return delinquency and term change aggregates across point-of-sale and cash loans."""
    return {
        "pos_global_worst_dpd": F.max("pos_loan_max_dpd"),
        "pos_global_sum_dpd": F.sum("pos_loan_sum_dpd"),
        "pos_global_worst_severity_score": F.max("pos_loan_dpd_severity_score"),
        "pos_global_recency_penalty_score": F.sum("pos_loan_dpd_recency_penalty_score"),
        "pos_any_past_due_last_12m": F.max("pos_past_due_last_12m_flag"),
        "pos_any_term_change_ever": F.max("pos_flag_term_ever_changed"),
    }


def instalment_rollup() -> Features:
    """Return repayment behaviour aggregates across loans."""
    return {
        "inst_global_total_installments": F.sum("inst_total_installments"),
        "inst_global_payment_ratio": ratio_of_sums(
            "inst_total_paid_amount", "inst_total_required_amount"
        ),
        "inst_global_total_outstanding": from_money_units(F.sum(OUTSTANDING_UNITS)),
        "inst_global_total_late_payments": F.sum("inst_num_late_payments"),
        "inst_global_total_underpayments": F.sum("inst_num_underpayments"),
        "inst_global_worst_days_late": F.max("inst_max_days_late"),
        "inst_global_avg_days_late": ratio_of_sums(
            "inst_total_days_late", "inst_num_late_payments"
        ),
        "inst_global_max_version_changes": F.max("inst_num_version_changes"),
    }


def card_rollup() -> Features:
    """Return utilisation, delinquency and spending aggregates across credit cards."""
    return {
        "cc_global_max_utilization": F.max("cc_max_utilization"),
        "cc_any_atm_draw_ever": F.max("cc_flag_atm_draw_ever"),
        "cc_global_worst_dpd": F.max("cc_max_dpd"),
        "cc_global_worst_dpd_penalty": F.max("cc_dpd_penalty_score"),
        "cc_global_total_late_costs": F.sum("cc_sum_late_costs"),
        "cc_any_late_fees_ever": F.max("cc_ever_late_fees"),
        "cc_global_total_spent": F.sum("cc_total_amount_spent"),
        "cc_global_spend_to_repay_ratio": ratio_of_sums(
            "cc_total_amount_spent", "cc_total_sum_repaid"
        ),
    }


def applicant_features(loans_df: DataFrame) -> DataFrame:
    """Aggregate :func:`riskweave.features.previous_loans.loan_features` to one row per applicant.

    Application columns are aggregated separately, so only their ids go through the history joins.
    """
    application_agg_df = aggregate_by_key(
        loans_df,
        APPLICANT_ID,
        outcome_features(),
        timeline_features(),
        financial_features(),
    )
    history_agg_df = aggregate_by_key(
        loans_df, APPLICANT_ID, pos_rollup(), instalment_rollup(), card_rollup()
    )
    return join_summaries(application_agg_df, APPLICANT_ID, history_agg_df)
