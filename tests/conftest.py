from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskweave.plans.inputs import ModelInputs
from riskweave.runtime import build_session
from riskweave.sources.tables import HISTORY_PARENT_TABLES, TABLE_NAMES, read_tables
from riskweave.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("riskweave-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """A dirty copy of the small dataset, with injected nulls and duplicate rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    rng = np.random.default_rng(7)
    for name in TABLE_NAMES:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        row_indices = np.arange(len(table))
        if name in HISTORY_PARENT_TABLES:
            row_indices = np.append(
                row_indices, rng.choice(row_indices, len(row_indices) // 4)
            )
        table = table.take(rng.permutation(row_indices))
        for index, column in enumerate(table.column_names):
            if column != "target" and not column.startswith("sk_id"):
                null_mask = pa.array(rng.random(len(table)) < 0.12)
                table = table.set_column(
                    index, column, pc.if_else(null_mask, None, table[column])
                )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def odd_inputs(spark, odd_dir, tmp_path_factory) -> ModelInputs:
    """Train and test master tables built from the dirty dataset."""
    master_warehouse = Warehouse(spark, tmp_path_factory.mktemp("odd-masters"))
    return ModelInputs.build(read_tables(spark, odd_dir), master_warehouse)


@pytest.fixture(scope="session")
def medium_inputs(spark, medium_dir, tmp_path_factory) -> ModelInputs:
    """Master tables with enough loan defaults to train a model."""
    master_warehouse = Warehouse(spark, tmp_path_factory.mktemp("medium-masters"))
    return ModelInputs.build(read_tables(spark, medium_dir), master_warehouse)
