"""Column-level data profiling with a single scan per table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from riskweave.functions.aggregates import row_count
from riskweave.functions.scalar import safe_divide
from riskweave.functions.sql_text import quoted, text_literal
from riskweave.operators.rollup import named, union_with_label, aggregate_by_key

# Builds the SQL aggregate expression for one column statistic.
Measure = Callable[[StructField], str]

# A HyperLogLog sketch with 2^13 registers estimates distinct counts with about 1% error.
SKETCH_BITS = 13


def make_measure(template: str, result_type: str, *column_types: type) -> Measure:
    """Build a measure from a SQL aggregate template, with ``{0}`` as the column placeholder.

    If ``column_types`` are given, the measure is null for columns of any other type.
    """

    def build_sql(field: StructField) -> str:
        is_supported = not column_types or isinstance(field.dataType, column_types)
        expr = template.format(quoted(field.name)) if is_supported else "NULL"
        return f"CAST({expr} AS {result_type})"

    return build_sql


NULL_COUNT = make_measure("count(1) - count({0})", "BIGINT")
EXACT_DISTINCT = make_measure("count(DISTINCT {0})", "BIGINT")
APPROX_DISTINCT = make_measure(
    f"hll_sketch_estimate(hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {SKETCH_BITS}))",
    "BIGINT",
)


def compute_column_statistics(table: DataFrame, **measures: Measure) -> DataFrame:
    """Return one row per column with its name, position, type, measures and the table's shape."""

    def build_struct_sql(position: int, field: StructField) -> str:
        exprs = [
            f"{text_literal(field.name)} AS column_name",
            f"{position} AS position",
            f"{text_literal(field.dataType.simpleString())} AS data_type",
            *(f"{measure(field)} AS {name}" for name, measure in measures.items()),
        ]
        return f"struct({', '.join(exprs)})"

    fields = table.schema.fields
    structs_sql = ", ".join(
        build_struct_sql(i, field) for i, field in enumerate(fields, start=1)
    )
    stats_df = table.selectExpr(
        "count(1) AS row_count", f"array({structs_sql}) AS columns"
    )
    return stats_df.selectExpr(
        "inline(columns)", "row_count", f"{len(fields)} AS column_count"
    )


def null_counts(table: DataFrame) -> DataFrame:
    """Return the data type and exact null count of each column."""
    return compute_column_statistics(table, null_count=NULL_COUNT)


def profile_columns(table: DataFrame, exact_distinct: bool = False) -> DataFrame:
    """Return each column's null count, distinct count, min and max, ranked by most nulls."""
    measures = {
        "approx_unique": EXACT_DISTINCT if exact_distinct else APPROX_DISTINCT,
        "min_number": make_measure("min({0})", "DOUBLE", NumericType, BooleanType),
        "max_number": make_measure("max({0})", "DOUBLE", NumericType, BooleanType),
        "min_text": make_measure("min({0})", "STRING", StringType),
        "max_text": make_measure("max({0})", "STRING", StringType),
    }
    # row_count is constant, so there is one window partition. It holds only one row per column.
    rank_window = Window.partitionBy("row_count").orderBy(
        desc("null_count"), "position"
    )
    null_stats = {
        "null_percentage": safe_divide(col("null_count") * 100.0, "row_count"),
        "null_rank": row_number().over(rank_window),
    }
    base_cols = "column_name", "row_count", "column_count", "data_type", "null_count"
    stats_df = compute_column_statistics(table, null_count=NULL_COUNT, **measures)
    return stats_df.select(*base_cols, *named(null_stats), *measures)


def columns_by_type(table: DataFrame) -> DataFrame:
    """Return the column count, column names (in code point order) and null count per data type."""
    aggs = {
        "column_count": row_count().cast("int"),
        "column_names": sort_array(collect_list("column_name")),
        "null_cells": F.sum("null_count"),
    }
    return aggregate_by_key(null_counts(table), "data_type", aggs)


def table_shape(table: DataFrame) -> DataFrame:
    return table.selectExpr(
        "count(1) AS row_count", f"{len(table.columns)} AS column_count"
    )


def describe_tables(
    tables: Mapping[str, DataFrame],
    describe: Callable[[DataFrame], DataFrame],
    label_col: str,
) -> DataFrame:
    """Apply ``describe`` to each table and union the results, with table names in ``label_col``."""
    return union_with_label(
        {name: describe(table) for name, table in tables.items()}, label_col
    )


def preview(table: DataFrame, num_rows: int = 10) -> list[str]:
    """Return up to ``num_rows`` arbitrary rows as JSON, scanning only the partitions needed."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return [text for (text,) in table.select(row_json).take(num_rows)]
