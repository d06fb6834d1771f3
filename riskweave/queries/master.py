"""Queries that build the master tables and publish the underlying feature views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.features.history import HistoryFeatures
from riskweave.operators.profile import describe_tables, null_counts
from riskweave.plans.master import MASTER_TEST, write_master, build_master_df
from riskweave.queries import overviews
from riskweave.runtime import cached, checkpoint
from riskweave.sources.tables import read_tables
from riskweave.sources.warehouse import Warehouse


def build_master_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all labelled applications with their 154 derived features and return an overview."""
    master_df = write_master(read_tables(spark, data_dir), Warehouse(spark, output))
    return master_df.selectExpr(*overviews.MASTER_TRAIN_COLUMNS)


def build_master_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all unlabelled applications with the same features as train and return an overview."""
    tables = read_tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    master_df = write_master(
        tables, warehouse, source="application_test", output=MASTER_TEST
    )
    return master_df.selectExpr(*overviews.MASTER_TEST_COLUMNS)


def master_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each column in the training master table."""
    null_counts_df = null_counts(build_master_df(read_tables(spark, data_dir)))
    return null_counts_df.select(
        "column_name", "position", "data_type", "row_count", "null_count"
    )


def publish_feature_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight feature DataFrames as SQL views, then read each by name and profile it.

    Three views depend on each history summary, so the summaries are cached during profiling.
    """
    history = HistoryFeatures(read_tables(spark, data_dir))
    views = {name: spark.table(name) for name in history.publish()}
    with cached(*history.per_loan):
        null_counts_df = checkpoint(describe_tables(views, null_counts, "view_name"))
    return null_counts_df.select(
        "view_name", "column_name", "row_count", "column_count", "null_count"
    )
