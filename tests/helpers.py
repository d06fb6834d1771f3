"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskweave.sources.tables import TABLE_NAMES

Rows = DataFrame | Iterable[Mapping]


def to_records(rows: Rows) -> list[dict]:
    return (
        rows.toArrow().to_pylist()
        if isinstance(rows, DataFrame)
        else list(map(dict, rows))
    )


def only(rows: Rows) -> dict:
    (row,) = to_records(rows)
    return row


def assert_values(actual: Mapping, expected: Mapping, tolerance: float = 1e-9) -> None:
    """Assert that ``actual`` contains the ``expected`` values, ignoring extra keys."""

    def values_match(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, int | float):
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        return actual_value == expected_value

    mismatches = {
        name: (actual[name], value)
        for name, value in expected.items()
        if not values_match(actual[name], value)
    }
    assert not mismatches


def assert_same_rows(actual: Rows, expected: Rows, key: Sequence[str]) -> None:
    """Assert that the rows match in any order, comparing only the columns in ``actual``."""

    def sort_by_key(rows: Rows) -> list[dict]:
        return sorted(
            to_records(rows), key=lambda row: [(row[c] is None, row[c]) for c in key]
        )

    for actual_row, expected_row in zip(
        sort_by_key(actual), sort_by_key(expected), strict=True
    ):
        assert_values(actual_row, {name: expected_row[name] for name in actual_row})


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, key: Sequence[str]
) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), key)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
