"""Build the master tables, which have one wide row per application."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskweave.features.history import HistoryFeatures, build_master_table
from riskweave.keys import APPLICANT_ID, SOURCE, TARGET
from riskweave.sources.csv import load_csv_folder
from riskweave.sources.tables import RawTables, align_to_train_schema
from riskweave.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MASTER_TRAIN = "master_train_all"
MASTER_TEST = "master_test_all"
BUREAU_FEATURES = "bureau_applicant_features"
PREVIOUS_FEATURES = "previous_applicant_features"
HISTORY_TABLES = (BUREAU_FEATURES, PREVIOUS_FEATURES)


def build_master_df(tables: RawTables, source: str = "application_train") -> DataFrame:
    """Build the lazily evaluated master DataFrame for the applications in ``source``.

    Unlabelled applications must have all training columns except the label. They account for a
    small fraction of the history, so it is filtered to those applicants before aggregation.
    """
    applications_df = tables[source]
    if TARGET not in applications_df.columns:
        applications_df = align_to_train_schema(
            applications_df, tables["application_train"]
        )
        tables = tables.narrowed_to(applications_df.select(APPLICANT_ID))
    return build_master_table(applications_df, *HistoryFeatures(tables).per_applicant)


def write_master(
    tables: RawTables,
    warehouse: Warehouse,
    source: str = "application_train",
    output: str = MASTER_TRAIN,
) -> DataFrame:
    """Create or replace ``output`` from the ``source`` applications and return the stored table."""
    return warehouse.write(output, build_master_df(tables, source))


def write_train_test_masters(
    tables: RawTables, warehouse: Warehouse, history: HistoryFeatures | None = None
) -> tuple[DataFrame, DataFrame]:
    """Create or replace the train and test master tables, computing and writing each row once."""
    history = history or HistoryFeatures(tables)
    combined_df = build_master_table(tables.applications(), *history.per_applicant)
    train_cols = [name for name in combined_df.columns if name != SOURCE]
    outputs = {
        MASTER_TRAIN: (col(SOURCE) == "train", train_cols),
        MASTER_TEST: (
            col(SOURCE) == "test",
            [name for name in train_cols if name != TARGET],
        ),
    }
    train_df, test_df = warehouse.write_split(combined_df, outputs)
    return train_df, test_df


def store_history_features(tables: RawTables, warehouse: Warehouse) -> list[DataFrame]:
    """Write the two applicant-level feature tables that incoming applications are joined to."""
    sorted_dfs = (
        df.sortWithinPartitions(APPLICANT_ID)
        for df in HistoryFeatures(tables).per_applicant
    )
    return warehouse.write_all(dict(zip(HISTORY_TABLES, sorted_dfs)))


def csv_to_masters(
    csv_dir: object, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Build both master tables from a CSV directory and publish every layer for SQL queries."""
    loaded_tables = load_csv_folder(csv_dir, warehouse)
    tables = RawTables(warehouse.spark, warehouse.read)
    history = HistoryFeatures(tables)
    history.publish()
    train_df, test_df = write_train_test_masters(tables, warehouse, history)
    for name, master_df in (MASTER_TRAIN, train_df), (
        MASTER_TEST,
        align_to_train_schema(test_df, train_df),
    ):
        logger.info(
            "%s: %d rows, %d columns", name, master_df.count(), len(master_df.columns)
        )
    warehouse.publish(*loaded_tables, MASTER_TRAIN, MASTER_TEST)
    return train_df, test_df
