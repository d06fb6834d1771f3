"""Test column profiles against statistics computed outside Spark."""

import json

import pyarrow.parquet as pq
import pytest

from riskweave.operators.profile import profile_columns
from riskweave.queries import audits
from riskweave.sources.tables import TABLE_NAMES
from riskweave.sources.warehouse import Warehouse
from tests.helpers import assert_values, to_records


def test_source_profile(spark, odd_dir, tmp_path):
    profile = to_records(audits.profile_source_tables(spark, odd_dir, str(tmp_path)))
    column_stats = {(row["table_name"], row["column_name"]): row for row in profile}
    shapes = {
        row[0]: row[1:] for row in audits.source_table_shapes(spark, odd_dir).collect()
    }
    previews = Warehouse(spark, tmp_path).read("source_previews").collect()
    for name in TABLE_NAMES:
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        assert shapes[name] == table.shape
        preview_cols = [
            list(json.loads(row)) for table_name, row in previews if table_name == name
        ]
        assert preview_cols == [table.column_names] * 10
        cols_by_null_count = sorted(
            table.column_names, key=lambda column: -table[column].null_count
        )
        for rank, column in enumerate(cols_by_null_count, start=1):
            row, values = (
                column_stats.pop((name, column)),
                table[column].drop_null().to_pylist(),
            )
            is_text = row["data_type"] == "string"
            suffix, unused_suffix = (
                ("text", "number") if is_text else ("number", "text")
            )
            expected = {
                "null_rank": rank,
                "null_percentage": 100 * table[column].null_count / len(table),
                f"min_{suffix}": min(values),
                f"max_{suffix}": max(values),
                f"min_{unused_suffix}": None,
            }
            assert_values(row, expected)
            assert row["approx_unique"] == pytest.approx(
                len(set(values)), rel=0.1, abs=2
            )
    assert not column_stats


@pytest.mark.parametrize("exact", [False, True])
def test_distinct_count_includes_empty_strings_and_excludes_nulls(spark, exact):
    df = spark.createDataFrame(
        [("", None), ("a", None)], "`odd.name` string, unset double"
    )
    text_stats, all_null_stats = to_records(
        profile_columns(df, exact).orderBy("column_name")
    )
    assert_values(text_stats, {"approx_unique": 2, "min_text": "", "null_rank": 2})
    assert_values(
        all_null_stats, {"approx_unique": 0, "min_number": None, "null_percentage": 100}
    )
