"""Merge late-arriving history into stored master tables, recomputing only affected applicants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskweave.features.history import HistoryFeatures, build_master_table
from riskweave.keys import APPLICANT_ID
from riskweave.operators.rollup import join_summaries, union_all
from riskweave.plans.master import HISTORY_TABLES, MASTER_TEST, MASTER_TRAIN
from riskweave.runtime import checkpoint, map_concurrently
from riskweave.sources.tables import (
    COLUMN_TYPES,
    HISTORY_PARENT_TABLES,
    LOAN_KEYS,
    RawTables,
    conform_schema,
)
from riskweave.sources.warehouse import Warehouse

SOURCE_TABLE_BY_MASTER = {
    MASTER_TRAIN: "application_train",
    MASTER_TEST: "application_test",
}


def refresh_masters(
    tables: RawTables,
    warehouse: Warehouse,
    batch_id: str,
    late_batch: Mapping[str, DataFrame],
) -> DataFrame:
    """Apply a batch of late monthly and payment rows, and return the affected applicant IDs.

    ``tables`` are the raw tables without any late rows. The batch is persisted under ``batch_id``,
    so later refreshes include it and reapplying it is idempotent. Affected applicants are
    recomputed from their full history and upserted into each existing master table, and into the
    stored history features used for streaming lookups.
    """
    spark = warehouse.spark
    target_tables = list(
        filter(warehouse.exists, (*SOURCE_TABLE_BY_MASTER, *HISTORY_TABLES))
    )
    if not target_tables:
        raise FileNotFoundError(f"No master table to refresh in {warehouse.root}")
    if not late_batch or not HISTORY_PARENT_TABLES.keys() >= late_batch.keys():
        raise ValueError(
            f"A late delivery holds rows of one or more of {list(HISTORY_PARENT_TABLES)}"
        )

    def append_late_rows(name: str) -> tuple[str, DataFrame]:
        conformed_df = conform_schema(late_batch[name], COLUMN_TYPES[name])
        return name, warehouse.append(f"late_{name}", batch_id, conformed_df)

    affected_ids_df = checkpoint(
        _find_affected_applicants(
            tables, dict(map_concurrently(spark, append_late_rows, late_batch))
        )
    )
    history_dfs = HistoryFeatures(
        with_late_rows(tables, warehouse).narrowed_to(affected_ids_df)
    ).per_applicant
    if len(target_tables) > 1:
        history_dfs = map_concurrently(spark, checkpoint, history_dfs)
    for name in target_tables:
        if name in SOURCE_TABLE_BY_MASTER:
            updates_df = build_master_table(
                tables[SOURCE_TABLE_BY_MASTER[name]], *history_dfs
            )
        else:
            updates_df = history_dfs[HISTORY_TABLES.index(name)]
        warehouse.upsert(
            name,
            updates_df.join(affected_ids_df, APPLICANT_ID, "left_semi"),
            [APPLICANT_ID],
        )
    return affected_ids_df


def mark_refreshed(master_df: DataFrame, affected_ids_df: DataFrame) -> DataFrame:
    """Add a ``refreshed`` flag that is true for applicants returned by :func:`refresh_masters`."""
    flagged_df = join_summaries(
        master_df, APPLICANT_ID, affected_ids_df.withColumn("refreshed", lit(True))
    )
    return flagged_df.fillna(False, "refreshed")


def with_late_rows(tables: RawTables, warehouse: Warehouse) -> RawTables:
    """The tables together with every late delivery that the warehouse has taken in."""
    table_names = (
        name for name in HISTORY_PARENT_TABLES if warehouse.exists(f"late_{name}")
    )
    return tables.replacing(
        **{
            name: tables[name].unionByName(warehouse.read(f"late_{name}"))
            for name in table_names
        }
    )


def _find_affected_applicants(
    tables: RawTables, late_batch: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the IDs of applicants whose loans have late rows. Rows matching no loan are ignored."""
    applicant_id_dfs = []
    for parent, loan_key in LOAN_KEYS.items():
        loan_id_dfs = [
            df.select(loan_key)
            for name, df in late_batch.items()
            if HISTORY_PARENT_TABLES[name] == parent
        ]
        if loan_id_dfs:
            loans_df = tables[parent].join(
                union_all(loan_id_dfs).distinct(), loan_key, "left_semi"
            )
            applicant_id_dfs.append(loans_df.select(APPLICANT_ID))
    return union_all(applicant_id_dfs).distinct()
