"""Data quality checks on the raw tables, run before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskweave.keys import APPLICANT_ID
from riskweave.operators.arrays import create_small_dataframe
from riskweave.operators.integrity import audit_link
from riskweave.operators.profile import describe_tables, preview, profile_columns
from riskweave.operators.rollup import union_with_label
from riskweave.runtime import map_concurrently
from riskweave.sources.tables import HISTORY_PARENT_TABLES, LOAN_KEYS, RawTables
from riskweave.sources.warehouse import Warehouse

PROFILE = "source_profile"
PREVIEWS = "source_previews"


def profile_tables(tables: RawTables, warehouse: Warehouse) -> DataFrame:
    """Write a column profile and a ten-row preview of every table, and return the profile."""
    previews = map_concurrently(
        warehouse.spark, lambda name: preview(tables[name]), tables
    )
    preview_rows = ((name, row) for name, rows in zip(tables, previews) for row in rows)
    reports = {
        PROFILE: describe_tables(tables, profile_columns, "table_name"),
        PREVIEWS: create_small_dataframe(
            warehouse.spark, preview_rows, "table_name string, row_json string"
        ),
    }
    return warehouse.write_all(reports)[0]


def audit_keys(tables: RawTables) -> DataFrame:
    """Audit each child table's referential integrity on the join keys used by the aggregations."""
    applicants_df = tables.applicants()
    audits = {
        name: audit_link(tables[name], applicants_df, APPLICANT_ID)
        for name in LOAN_KEYS
    }
    for name, parent in HISTORY_PARENT_TABLES.items():
        owner_col = APPLICANT_ID if APPLICANT_ID in tables[name].columns else None
        audits[name] = audit_link(
            tables[name], tables[parent], LOAN_KEYS[parent], owner_col
        )
    return union_with_label(audits, "child_table")
