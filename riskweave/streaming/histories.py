"""Streaming queries that maintain the per-loan history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweave.features import bureau_loans, cards, instalments
from riskweave.functions.aggregates import latest_value, row_count
from riskweave.keys import BUREAU_LOAN_ID, PREVIOUS_LOAN_ID
from riskweave.operators.rollup import join_summaries, make_key_filter, aggregate_by_key
from riskweave.sources.warehouse import Warehouse
from riskweave.streaming.endpoints import start_upserting

BUREAU_STATUS = "bureau_status"
INSTALMENTS = "instalments"
CARD_MONTHS = "card_months"
CARD_LIMITS = "card_limit_changes"


def track_bureau_status(
    months: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert one delinquency summary per bureau loan from a ``bureau_balance`` stream."""
    summary_df = bureau_loans.summarize_monthly_balances(months)
    return start_upserting(
        summary_df, [BUREAU_LOAN_ID], warehouse, BUREAU_STATUS, interval
    )


def track_instalments(
    payments: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per instalment from an ``installments_payments`` stream."""
    consolidated_df = instalments.consolidate(payments)
    return start_upserting(
        consolidated_df, instalments.INSTALMENT_KEY, warehouse, INSTALMENTS, interval
    )


def track_card_limits(
    statements: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each card's limit changes and status from a ``credit_card_balance`` stream.

    A late-arriving month can add or remove a change, so a running count per card is not enough.
    State is one small row per card, month and limit, which distributes even a heavily skewed card
    across the cluster. The cards affected by each micro-batch are recomputed from those rows.
    """
    grain = [PREVIOUS_LOAN_ID, cards.MONTH_COL, cards.CREDIT_LIMIT_COL]
    monthly_df = aggregate_by_key(
        statements,
        grain,
        {"statements": row_count(), cards.STATUS_COL: F.max(cards.STATUS_COL)},
    )

    def upsert_card_summaries(
        batch_warehouse: Warehouse, changed_months: DataFrame
    ) -> None:
        affected_ids = changed_months.select(PREVIOUS_LOAN_ID).distinct()
        history_df = batch_warehouse.read(CARD_MONTHS, make_key_filter(affected_ids))
        status_aggs = {
            "cc_credit_length_months": F.sum("statements"),
            "cc_current_status": latest_value(cards.STATUS_COL, cards.MONTH_COL),
        }
        summaries = aggregate_by_key(
            history_df, PREVIOUS_LOAN_ID, status_aggs
        ), cards.count_limit_changes(history_df)
        batch_warehouse.upsert(
            CARD_LIMITS,
            join_summaries(affected_ids, PREVIOUS_LOAN_ID, *summaries),
            [PREVIOUS_LOAN_ID],
        )

    return start_upserting(
        monthly_df, grain, warehouse, CARD_MONTHS, interval, then=upsert_card_summaries
    )
