"""Referential integrity checks between a child table and its parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from riskweave.functions.aggregates import row_count, sum_or_zero, sum_where
from riskweave.functions.scalar import null_to_zero
from riskweave.operators.rollup import aggregate_by_key


def audit_link(
    child_df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    owner_col: str | None = None,
) -> DataFrame:
    """Return one row of exact counts: orphans, childless parents, duplicates and max rows per key.

    ``owner_col`` names a column that should match between a child row and its parent. The tables
    are unioned instead of joined, so skewed keys are partially aggregated before each shuffle.
    """
    key_cols = [join_key, owner_col] if owner_col else [join_key]
    distinct_df = aggregate_by_key(child_df, child_df.columns, {"_rows": row_count()})
    counts_df = distinct_df.selectExpr(
        *key_cols, "_rows", "1L AS _distinct", "false AS _is_parent"
    )
    counts_df = counts_df.union(parent_df.selectExpr(*key_cols, "0L", "0L", "true"))

    num_rows = col("_rows")
    is_parent = col("_is_parent")
    aggs = {
        "_rows": F.sum(num_rows),
        "_distinct": F.sum("_distinct"),
        "_is_parent": F.max(is_parent),
    }
    if owner_col:
        counts_df = aggregate_by_key(counts_df, key_cols, aggs)
    per_key_df = aggregate_by_key(
        counts_df, join_key, aggs, {"_unmatched": sum_where(num_rows, ~is_parent)}
    )

    owner_mismatches = (
        null_to_zero(sum_where("_unmatched", is_parent)) if owner_col else lit(None)
    )
    metrics = {
        "child_rows": sum_or_zero(num_rows),
        "orphan_rows": null_to_zero(sum_where(num_rows, ~is_parent)),
        "childless_parents": count_if(num_rows == 0),
        "repeated_rows": sum_or_zero(num_rows - col("_distinct")),
        "max_rows_per_key": null_to_zero(F.max(num_rows)),
        "wrong_owner_rows": owner_mismatches.cast("bigint"),
    }
    return aggregate_by_key(per_key_df, [], metrics)
