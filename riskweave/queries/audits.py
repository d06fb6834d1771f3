"""Queries that profile the raw tables and check referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.profile import describe_tables, table_shape
from riskweave.plans.audit import audit_keys, profile_tables
from riskweave.sources.tables import read_tables
from riskweave.sources.warehouse import Warehouse


def source_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each raw table."""
    return describe_tables(read_tables(spark, data_dir), table_shape, "table_name")


def profile_source_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each raw column's type, null count, distinct count and min/max, plus table previews."""
    return profile_tables(read_tables(spark, data_dir), Warehouse(spark, output))


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphans, childless parents, duplicates, owner mismatches and skew per child table."""
    return audit_keys(read_tables(spark, data_dir))
