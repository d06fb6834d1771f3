"""Queries on previous applications to this lender, per application and per applicant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.features import instalments, previous_applicants, previous_loans
from riskweave.features.history import HistoryFeatures
from riskweave.keys import APPLICANT_ID, PREVIOUS_LOAN_ID
from riskweave.operators.rollup import Features, named, aggregate_by_key
from riskweave.queries import overviews, repayment
from riskweave.sources.tables import read_table, read_tables
from riskweave.sources.warehouse import Warehouse


def _aggregate_by_applicant(
    spark: SparkSession, data_dir: str, features: Features, *summary_dfs: DataFrame
) -> DataFrame:
    applications_df = read_table(spark, data_dir, "previous_application")
    return aggregate_by_key(
        previous_loans.loan_features(applications_df, *summary_dfs),
        APPLICANT_ID,
        features,
    )


def previous_loan_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's awarded credit ratio, expected cost, term overruns and outcome."""
    applications_df = read_table(spark, data_dir, "previous_application")
    return applications_df.select(
        PREVIOUS_LOAN_ID, APPLICANT_ID, *named(previous_loans.loan_economics_features())
    )


def previous_loan_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write previous applications with their three history summaries, and return an overview."""
    loans_df = HistoryFeatures(read_tables(spark, data_dir)).previous_loans
    saved_df = Warehouse(spark, output).write("previous_loan_features", loans_df)
    return saved_df.selectExpr(*overviews.PREVIOUS_LOAN_COLUMNS)


def previous_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approvals, rejections and the latest application status per applicant."""
    return _aggregate_by_applicant(
        spark, data_dir, previous_applicants.outcome_features()
    )


def previous_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application and rejection timing and the longest term overruns per applicant."""
    return _aggregate_by_applicant(
        spark, data_dir, previous_applicants.timeline_features()
    )


def previous_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requested credit, awarded credit and expected interest per applicant."""
    return _aggregate_by_applicant(
        spark, data_dir, previous_applicants.financial_features()
    )


def applicant_pos_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delinquency and term changes on point-of-sale and cash loans per applicant."""
    loans_df = repayment.pos_loan_features(spark, data_dir)
    return _aggregate_by_applicant(
        spark, data_dir, previous_applicants.pos_rollup(), loans_df
    )


def applicant_instalment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repayment completeness and timeliness per applicant."""
    loans_df = instalments.build_loan_summary(
        read_table(spark, data_dir, "installments_payments")
    )
    return _aggregate_by_applicant(
        spark, data_dir, previous_applicants.instalment_rollup(), loans_df
    )


def applicant_card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit card utilization, delinquency and spending per applicant."""
    cards_df = repayment.card_features(spark, data_dir)
    return _aggregate_by_applicant(
        spark, data_dir, previous_applicants.card_rollup(), cards_df
    )


def previous_applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 40 previous-application features per applicant."""
    return HistoryFeatures(read_tables(spark, data_dir)).previous_applicants
