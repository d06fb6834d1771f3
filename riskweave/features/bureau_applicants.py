"""The 100 applicant-level features aggregated from bureau loans (loans from other lenders)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if

from riskweave.functions.aggregates import row_count, named_aggregates, sum_where
from riskweave.keys import APPLICANT_ID
from riskweave.operators.rollup import Features, join_summaries, aggregate_by_key

# Suffixes of the loan-level monthly status rate columns, bb_frac_mon_<name>.
STATUS_RATE_NAMES = (
    "in_dpd",
    "in_dpd_30_plus",
    "in_dpd_last_6m",
    "in_dpd_last_12m",
    "clean",
    "unknown",
    "closed",
)


def _category_counts(column: str, others: str, **categories: str) -> Features:
    """Return a count per category, plus a count named ``others`` for all other non-null values."""
    value = col(column)
    counts = {
        name: count_if(value == category) for name, category in categories.items()
    }
    return counts | {others: count_if(~value.isin(*categories.values()))}


def portfolio_mix_features() -> Features:
    """Return loan counts (total, by status and by type) and the distinct currency count."""
    status_counts = _category_counts(
        "credit_active",
        b_active_loans="Active",
        b_closed_loans="Closed",
        others="b_other_status_loans",
    )
    type_counts = _category_counts(
        "credit_type",
        b_credit_card_loans="Credit card",
        b_consumer_loans="Consumer credit",
        others="b_other_loan_types",
    )
    currency_count = count_distinct("credit_currency")
    return {
        "b_total_loans": row_count(),
        **status_counts,
        "b_unique_currencies": currency_count,
        **type_counts,
    }


def timeline_features() -> Features:
    """Aggregate loan start, last update, scheduled end and actual end dates, and term lengths."""
    scheduled_end = col("days_credit_enddate")
    return {
        **named_aggregates(
            "days_credit",
            max="b_days_since_latest_app",
            min="b_days_since_oldest_app",
            avg="b_avg_days_since_app",
        ),
        **named_aggregates(
            "days_credit_update",
            max="b_days_since_latest_update",
            avg="b_avg_days_since_update",
        ),
        **named_aggregates(
            scheduled_end,
            max="b_latest_expected_end_date",
            min="b_earliest_expected_end_date",
        ),
        "b_count_expected_end_date_future": count_if(scheduled_end > 0),
        "b_count_expected_end_date_past": count_if(scheduled_end < 0),
        **named_aggregates(
            "days_enddate_fact",
            max="b_latest_actual_end_date",
            min="b_earliest_actual_end_date",
            avg="b_avg_actual_end_date",
        ),
        **named_aggregates(
            "b_tot_scheduled_length",
            sum="b_total_scheduled_length",
            avg="b_avg_scheduled_length",
            max="b_max_scheduled_length",
            min="b_min_scheduled_length",
        ),
        **named_aggregates(
            "b_diff_pred_actual_end_date",
            max="b_max_diff_pred_actual_end_date",
            avg="b_avg_diff_pred_actual_end_date",
        ),
    }


def exposure_features() -> Features:
    """Aggregate credit amounts, outstanding debt, credit limits and annuities."""
    return {
        **named_aggregates(
            "amt_credit_sum",
            sum="b_total_credit_sum",
            max="b_max_credit_sum",
            avg="b_avg_credit_sum",
        ),
        **named_aggregates(
            "amt_credit_sum_debt",
            sum="b_total_current_debt",
            max="b_max_current_debt",
            min="b_min_current_debt",
            avg="b_avg_current_debt",
        ),
        **named_aggregates(
            "amt_credit_sum_limit",
            sum="b_total_credit_limit",
            max="b_max_credit_limit",
            avg="b_avg_credit_limit",
        ),
        "b_max_annuity": F.max("amt_annuity"),
        "b_current_active_annuity": sum_where(
            "amt_annuity", col("credit_active") == "Active"
        ),
        **named_aggregates(
            "b_amount_paid_or_not_os",
            sum="b_total_amount_paid_or_not_os",
            avg="b_avg_amount_paid_or_not_os",
        ),
    }


def overdue_features() -> Features:
    """Aggregate current and peak overdue amounts, current days overdue and loan extensions."""
    return {
        **named_aggregates(
            "amt_credit_sum_overdue",
            sum="b_total_current_overdue_amt",
            max="b_max_current_overdue_amt",
        ),
        **named_aggregates(
            "amt_credit_max_overdue",
            max="b_worst_max_overdue_amt_ever",
            sum="b_total_max_overdue_amt_ever",
        ),
        **named_aggregates(
            "credit_day_overdue",
            max="b_max_days_overdue_current",
            sum="b_total_days_overdue_current",
        ),
        **named_aggregates(
            "cnt_credit_prolong",
            sum="b_total_prolongations",
            avg="b_avg_prolongations",
            max="b_max_prolongations",
        ),
    }


def ratio_summary() -> Features:
    """Return mean and maximum debt ratios. Loans are weighted equally, regardless of size."""
    return {
        **named_aggregates(
            "b_frac_debt_remaining",
            avg="b_avg_frac_debt_remaining",
            max="b_max_frac_debt_remaining",
        ),
        **named_aggregates(
            "b_frac_paid_or_not_os",
            avg="b_avg_frac_paid_or_not_os",
            max="b_max_frac_paid_or_not_os",
        ),
        **named_aggregates(
            "b_frac_debt_remaining_is_overdue",
            max="b_max_frac_debt_remaining_is_overdue",
            avg="b_avg_frac_debt_remaining_is_overdue",
        ),
        "b_avg_frac_total_per_payment": avg("b_frac_total_per_payment"),
    }


def history_totals() -> Features:
    """Aggregate the length of the monthly balance history and the months in each status."""
    statuses = ("closed", "unknown", "clean", *STATUS_RATE_NAMES[:4])
    return {
        **named_aggregates(
            "bb_record_count",
            sum="bb_total_months_tracked",
            avg="bb_avg_months_tracked",
        ),
        "bb_oldest_balance_month": F.min("bb_earliest_mon"),
        "bb_most_recent_balance_month": F.max("bb_latest_mon"),
        **named_aggregates(
            "bb_history_span_mon",
            max="bb_longest_history_span",
            avg="bb_avg_history_span",
        ),
        **{
            f"bb_total_mon_{status}": F.sum(f"bb_no_mon_{status}")
            for status in statuses
        },
        "bb_total_mon_severe_default": F.sum("bb_no_mon_written_off_or_severe"),
    }


def penalty_summary() -> Features:
    """Return maximum and total delinquency penalties, with and without recency weighting."""
    return {
        "bb_worst_dpd_level_ever": F.max("bb_max_dpd"),
        **named_aggregates(
            "bb_dpd_penalty_sum",
            max="bb_worst_dpd_penalty_score",
            sum="bb_total_dpd_penalty_score",
        ),
        **named_aggregates(
            "bb_recency_dpd_penalty_sum",
            max="bb_worst_recent_penalty_score",
            sum="bb_total_recent_penalty_score",
        ),
    }


def rate_summary() -> Features:
    """Return the mean and maximum of each monthly status rate. Loans are weighted equally."""
    return {
        f"bb_{agg_name}_frac_mon_{rate_name}": agg_func(f"bb_frac_mon_{rate_name}")
        for agg_name, agg_func in (("avg", avg), ("max", F.max))
        for rate_name in STATUS_RATE_NAMES
    }


def flag_summary() -> Features:
    """Aggregate loan-level debt, delinquency and status flags into any-loan flags and counts."""
    return {
        **named_aggregates(
            "b_has_current_debt",
            max="b_any_current_debt",
            sum="b_count_loans_with_debt",
        ),
        **named_aggregates(
            "b_is_currently_overdue",
            max="b_any_currently_overdue",
            sum="b_count_loans_currently_overdue",
        ),
        **named_aggregates(
            "bb_has_historical_dpd",
            max="bb_any_historical_dpd",
            sum="bb_count_loans_with_historical_dpd",
        ),
        "bb_any_closed_history": F.max("bb_has_closed"),
        "bb_any_unknown_history": F.max("bb_has_unknown"),
        **named_aggregates(
            "bb_has_written_off_or_severe",
            max="bb_any_severe_default",
            sum="bb_count_loans_severe_default",
        ),
        "bb_any_balance_history_available": F.max("bb_has_any_balance_history"),
    }


def build_applicant_features(loans_df: DataFrame) -> DataFrame:
    """Aggregate :func:`riskweave.features.bureau_loans.build_loan_features` by applicant.

    Three separate aggregations shuffle less data than a single one. Only the last needs the join to
    the monthly summary, and only for a few columns. The distinct count is computed on its own
    because it would force all other aggregates through a second shuffle.
    """
    bureau_aggs = (
        portfolio_mix_features()
        | timeline_features()
        | exposure_features()
        | overdue_features()
        | ratio_summary()
    )
    balance_aggs = (
        history_totals() | penalty_summary() | rate_summary() | flag_summary()
    )
    output_cols = [APPLICANT_ID, *bureau_aggs, *balance_aggs]
    distinct_aggs = {"b_unique_currencies": bureau_aggs.pop("b_unique_currencies")}
    base_df, *other_dfs = (
        aggregate_by_key(loans_df, APPLICANT_ID, aggs)
        for aggs in (distinct_aggs, bureau_aggs, balance_aggs)
    )
    return join_summaries(base_df, APPLICANT_ID, *other_dfs).selectExpr(*output_cols)
