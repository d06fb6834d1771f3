"""Loan-level and applicant-level queries on credit bureau loans from other lenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.features import bureau_applicants, bureau_loans
from riskweave.features.history import HistoryFeatures
from riskweave.keys import APPLICANT_ID, BUREAU_LOAN_ID, SOURCE
from riskweave.operators.rollup import (
    Features,
    join_summaries,
    extend,
    named,
    aggregate_by_key,
)
from riskweave.plans.master import BUREAU_FEATURES
from riskweave.queries import overviews
from riskweave.sources.tables import read_table, read_tables
from riskweave.sources.warehouse import Warehouse


def _aggregate_loans(
    spark: SparkSession, data_dir: str, feature_group: Features
) -> DataFrame:
    loans_df = extend(read_table(spark, data_dir, "bureau"), bureau_loans.debt_ratios())
    return aggregate_by_key(loans_df, APPLICANT_ID, feature_group)


def _aggregate_loans_with_history(
    spark: SparkSession, data_dir: str, *feature_groups: Features
) -> DataFrame:
    return aggregate_by_key(
        bureau_loan_features(spark, data_dir), APPLICANT_ID, *feature_groups
    )


def bureau_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's history span, monthly status counts and delinquency penalties."""
    return bureau_loans.summarize_monthly_balances(
        read_table(spark, data_dir, "bureau_balance")
    )


def bureau_loan_debt_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's debt ratios, durations and current risk flags."""
    bureau_df = read_table(spark, data_dir, "bureau")
    return bureau_df.select(
        BUREAU_LOAN_ID, APPLICANT_ID, *named(bureau_loans.debt_ratios())
    )


def bureau_loan_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly status rates and flags per loan, including loans with no monthly history."""
    loans_df = read_table(spark, data_dir, "bureau")
    joined_df = join_summaries(
        loans_df, BUREAU_LOAN_ID, bureau_status_history(spark, data_dir)
    )
    return joined_df.select(BUREAU_LOAN_ID, *named(bureau_loans.status_rates()))


def bureau_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's raw columns with its monthly summary and all ratios and flags."""
    return HistoryFeatures(read_tables(spark, data_dir)).bureau_loans


def bureau_portfolio_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's loans by status, currency and type."""
    return _aggregate_loans(spark, data_dir, bureau_applicants.portfolio_mix_features())


def bureau_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the timing of loan origination, reporting, maturity and closure per applicant."""
    return _aggregate_loans(spark, data_dir, bureau_applicants.timeline_features())


def bureau_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each applicant's credit, outstanding debt and annuities with other lenders."""
    return _aggregate_loans(spark, data_dir, bureau_applicants.exposure_features())


def bureau_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's current and maximum overdue amounts and days, and prolongations."""
    return _aggregate_loans(spark, data_dir, bureau_applicants.overdue_features())


def bureau_ratio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's mean and worst debt ratios."""
    return _aggregate_loans(spark, data_dir, bureau_applicants.ratio_summary())


def bureau_history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's history length and number of months in each status."""
    return _aggregate_loans_with_history(
        spark, data_dir, bureau_applicants.history_totals()
    )


def bureau_penalty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's maximum and total delinquency penalties."""
    return _aggregate_loans_with_history(
        spark, data_dir, bureau_applicants.penalty_summary()
    )


def bureau_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's mean and maximum fraction of months in each status."""
    return _aggregate_loans_with_history(
        spark, data_dir, bureau_applicants.rate_summary()
    )


def bureau_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's risk flags and counts of flagged loans."""
    return _aggregate_loans_with_history(
        spark, data_dir, bureau_applicants.flag_summary()
    )


def bureau_applicant_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all 100 applicant-level bureau features and return an overview."""
    features_df = HistoryFeatures(read_tables(spark, data_dir)).bureau_applicants
    stored_df = Warehouse(spark, output).write(BUREAU_FEATURES, features_df)
    return stored_df.selectExpr(*overviews.BUREAU_APPLICANT_COLUMNS)


def applicant_bureau_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delinquency severity and recency per current applicant, or nulls without history."""
    agg_exprs = (
        bureau_applicants.portfolio_mix_features()
        | bureau_applicants.history_totals()
        | bureau_applicants.penalty_summary()
    )
    feature_cols = (
        "b_total_loans",
        "bb_worst_dpd_level_ever",
        "bb_total_mon_in_dpd_last_12m",
        "bb_total_recent_penalty_score",
    )
    delinquency_df = _aggregate_loans_with_history(
        spark, data_dir, {name: agg_exprs[name] for name in feature_cols}
    )
    applicants_df = read_tables(spark, data_dir).applicants()
    return join_summaries(applicants_df, APPLICANT_ID, delinquency_df).select(
        SOURCE, APPLICANT_ID, *feature_cols
    )
