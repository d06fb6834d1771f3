"""Repayment features, built by aggregating payments by instalment and then by loan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from riskweave.functions.aggregates import row_count, named_aggregates, sum_or_zero
from riskweave.functions.scalar import (
    flag,
    from_money_units,
    positive_part,
    safe_divide,
    to_money_units,
)
from riskweave.keys import APPLICANT_ID, PREVIOUS_LOAN_ID
from riskweave.operators.changes import (
    CHANGES,
    EVER_CHANGED,
    Merge,
    count_changes_in_sequence,
)
from riskweave.operators.rollup import extend, aggregate_by_key

INSTALMENT_NUMBER_COL = "num_instalment_number"
INSTALMENT_KEY = (PREVIOUS_LOAN_ID, INSTALMENT_NUMBER_COL)

# Outstanding balance in fixed-point money units. Not a feature, but needed for applicant totals.
OUTSTANDING_UNITS = "outstanding_units"

SCHEDULE_CHANGE_COLS = (
    "inst_is_credit_card",
    "inst_has_version_changed",
    "inst_num_version_changes",
    "inst_max_installment_version",
)
PAYMENT_AMOUNT_COLS = (
    "inst_total_installments",
    "inst_total_required_amount",
    "inst_total_paid_amount",
    "inst_total_amount_outstanding",
    "inst_max_payment_difference",
    "inst_min_payment_difference",
    "inst_avg_payment_ratio",
    "inst_num_underpayments",
    "inst_num_exact_payments",
    "inst_num_overpayments",
)
TIMELINESS_COLS = (
    "inst_num_late_payments",
    "inst_num_on_time_or_early_payments",
    "inst_max_days_late",
    "inst_total_days_late",
    "inst_max_days_early",
    "inst_avg_days_early",
)


def _aggregate_by_instalment(payments_df: DataFrame) -> DataFrame:
    """Aggregate payments by loan and instalment number, keeping the fixed-point amount columns."""
    money_unit_cols = {
        "required_units": to_money_units("amt_instalment"),
        "paid_units": to_money_units("amt_payment"),
    }
    aggs = {
        APPLICANT_ID: F.max(APPLICANT_ID),
        "payment_rows": row_count(),
        "inst_version": F.max("num_instalment_version"),
        "due_date": F.max("days_instalment"),
        **named_aggregates(
            "days_entry_payment", max="actual_paid_date", min="first_paid_date"
        ),
        "required_units": F.max("required_units"),
        "paid_units": sum_or_zero("paid_units"),
    }
    required_units = col("required_units")
    paid_units = col("paid_units")
    due_date = col("due_date")
    paid_date = col("actual_paid_date")
    derived_cols = {
        "required_amount": from_money_units(required_units),
        "actual_paid_amount": from_money_units(paid_units),
        "days_past_due": paid_date - due_date,
        "days_before_due": due_date - paid_date,
        "payment_difference": from_money_units(paid_units - required_units),
        "payment_ratio": safe_divide(
            paid_units.cast("double"), required_units.cast("double")
        ),
    }
    return extend(
        aggregate_by_key(extend(payments_df, money_unit_cols), INSTALMENT_KEY, aggs),
        derived_cols,
    )


def consolidate(payments_df: DataFrame) -> DataFrame:
    """Merge partial payments into one row per instalment, with days late and payment difference.

    Rows are grouped by loan and instalment number, regardless of schedule version. A loan's rows
    with a null instalment number form a single group. Supports batch and streaming input.
    """
    return _aggregate_by_instalment(payments_df).drop("required_units", "paid_units")


def _loan_aggregation_specs() -> dict[str, tuple[Merge, Column]]:
    """Map each loan-level column to its aggregate function and per-instalment input expression."""
    version = col("inst_version")
    payment_diff = col("payment_difference")
    dpd = col("days_past_due")
    payment_ratio = col("payment_ratio")
    days_late = positive_part(dpd)
    days_early = positive_part("days_before_due")
    return {
        APPLICANT_ID: (F.max, col(APPLICANT_ID)),
        "inst_is_credit_card": (F.max, flag(version == 0)),
        "inst_max_installment_version": (F.max, version),
        "inst_total_installments": (F.sum, flag(isnotnull(INSTALMENT_NUMBER_COL))),
        "instalments": (F.sum, lit(1)),
        "required_units": (F.sum, col("required_units")),
        "paid_units": (F.sum, col("paid_units")),
        "inst_max_payment_difference": (F.max, payment_diff),
        "inst_min_payment_difference": (F.min, payment_diff),
        "shares_paid": (F.sum, payment_ratio),
        "shares_known": (F.sum, flag(payment_ratio.isNotNull())),
        "inst_num_underpayments": (F.sum, flag(payment_diff < 0)),
        "inst_num_exact_payments": (F.sum, flag(payment_diff == 0)),
        "inst_num_overpayments": (F.sum, flag(payment_diff > 0)),
        "inst_num_late_payments": (F.sum, flag(dpd > 0)),
        "inst_num_on_time_or_early_payments": (F.sum, flag(dpd <= 0)),
        "inst_max_days_late": (F.max, days_late),
        "inst_total_days_late": (F.sum, days_late),
        "inst_max_days_early": (F.max, days_early),
        "days_early": (F.sum, days_early),
    }


def build_loan_summary(payments_df: DataFrame, with_schedule: bool = True) -> DataFrame:
    """Return one row per loan with all 20 features and ``OUTSTANDING_UNITS``.

    Schedule change features require ordering each loan's instalments. Pass ``with_schedule=False``
    to omit them and avoid that shuffle.
    """
    instalments_df = _aggregate_by_instalment(payments_df)
    agg_specs = _loan_aggregation_specs()
    required_units = col("required_units")
    paid_units = col("paid_units")
    derived_cols = {
        "inst_total_required_amount": from_money_units(required_units),
        "inst_total_paid_amount": from_money_units(paid_units),
        "inst_total_amount_outstanding": from_money_units(required_units - paid_units),
        OUTSTANDING_UNITS: required_units - paid_units,
        "inst_avg_payment_ratio": safe_divide("shares_paid", "shares_known"),
        "inst_avg_days_early": safe_divide("days_early", "instalments"),
    }
    if with_schedule:
        loans_df = count_changes_in_sequence(
            instalments_df,
            PREVIOUS_LOAN_ID,
            INSTALMENT_NUMBER_COL,
            "inst_version",
            agg_specs,
        )
        loans_df = loans_df.withColumnsRenamed(
            {
                CHANGES: "inst_num_version_changes",
                EVER_CHANGED: "inst_has_version_changed",
            }
        )
    else:
        aggs = {name: agg_func(expr) for name, (agg_func, expr) in agg_specs.items()}
        loans_df = aggregate_by_key(instalments_df, PREVIOUS_LOAN_ID, aggs)
    schedule_cols = SCHEDULE_CHANGE_COLS if with_schedule else ()
    return extend(loans_df, derived_cols).select(
        PREVIOUS_LOAN_ID,
        APPLICANT_ID,
        *schedule_cols,
        *PAYMENT_AMOUNT_COLS,
        *TIMELINESS_COLS,
        OUTSTANDING_UNITS,
    )
