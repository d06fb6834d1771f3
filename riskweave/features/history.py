"""Assemble loan-level and applicant-level features from six history tables into a master table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from riskweave.features import (
    bureau_applicants,
    bureau_loans,
    cards,
    instalments,
    pos,
    previous_applicants,
    previous_loans,
)
from riskweave.features.application import with_application_features
from riskweave.keys import APPLICANT_ID
from riskweave.operators.rollup import join_summaries
from riskweave.runtime import run_concurrently
from riskweave.sources.tables import RawTables


class HistoryFeatures:
    """The eight feature DataFrames derived from the raw tables. All are lazy; no rows are read.

    Opening a table blocks on reading its schema, so independent branches are built concurrently.
    """

    def __init__(self, tables: RawTables) -> None:
        self._tables = tables

    @cached_property
    def bureau_months(self) -> DataFrame:
        return bureau_loans.summarize_monthly_balances(self._tables["bureau_balance"])

    @cached_property
    def bureau_loans(self) -> DataFrame:
        return bureau_loans.build_loan_features(
            self._tables["bureau"], self.bureau_months
        )

    @cached_property
    def bureau_applicants(self) -> DataFrame:
        return bureau_applicants.build_applicant_features(self.bureau_loans)

    @cached_property
    def pos_loans(self) -> DataFrame:
        return pos.loan_summary(self._tables["pos_cash_balance"])

    @cached_property
    def instalment_loans(self) -> DataFrame:
        return self._exact_instalment_loans.drop(instalments.OUTSTANDING_UNITS)

    @cached_property
    def _exact_instalment_loans(self) -> DataFrame:
        return instalments.build_loan_summary(self._tables["installments_payments"])

    @cached_property
    def cards(self) -> DataFrame:
        return cards.build_card_summary(self._tables["credit_card_balance"])

    @cached_property
    def previous_loans(self) -> DataFrame:
        return self._exact_previous_loans.drop(instalments.OUTSTANDING_UNITS)

    @cached_property
    def _exact_previous_loans(self) -> DataFrame:
        loan_summary_dfs = run_concurrently(
            self._tables.spark,
            lambda: self.pos_loans,
            lambda: self._exact_instalment_loans,
            lambda: self.cards,
        )
        return previous_loans.loan_features(
            self._tables["previous_application"], *loan_summary_dfs
        )

    @cached_property
    def previous_applicants(self) -> DataFrame:
        return previous_applicants.applicant_features(self._exact_previous_loans)

    @property
    def per_loan(self) -> list[DataFrame]:
        """The four loan-level summaries that all other feature DataFrames depend on."""
        return [
            self.bureau_months,
            self.pos_loans,
            self._exact_instalment_loans,
            self.cards,
        ]

    @property
    def per_applicant(self) -> list[DataFrame]:
        """The two applicant-level DataFrames that are joined into the master table."""
        return run_concurrently(
            self._tables.spark,
            lambda: self.bureau_applicants,
            lambda: self.previous_applicants,
        )

    def publish(self) -> list[str]:
        """Create or replace a temp view for each feature DataFrame and return the view names."""
        views = {
            "v_bb_agg": self.bureau_months,
            "v_join_b_branch": self.bureau_loans,
            "v_agg_b_join_bb_agg": self.bureau_applicants,
            "v_pos_cash_agg": self.pos_loans,
            "v_installments_agg": self.instalment_loans,
            "v_credit_card_agg": self.cards,
            "v_join_pa_branch": self.previous_loans,
            "v_pa_branch_agg": self.previous_applicants,
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)


def build_master_table(
    applications_df: DataFrame, *applicant_feature_dfs: DataFrame
) -> DataFrame:
    """Add row-level features to each application and join the applicant's history features."""
    return join_summaries(
        with_application_features(applications_df), APPLICANT_ID, *applicant_feature_dfs
    )
