"""Scalable running totals for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from riskweave.functions.scalar import null_to_zero
from riskweave.operators.rollup import Features, extend, named, aggregate_by_key

ROWS_PER_RANGE = 100_000
MAX_RANGES = 8192
SAMPLES_PER_RANGE = 200


def fits_one_range(max_group_size: int | None) -> bool:
    """Return whether all groups are known to be small enough to skip range partitioning."""
    return max_group_size is not None and max_group_size <= ROWS_PER_RANGE


def compute_range_bounds(rows: DataFrame, column: str) -> list[float]:
    """Return approximate quantile bounds for a numeric column, or none if one range is enough."""
    row_count = rows.count()
    num_ranges = min(math.ceil(row_count / ROWS_PER_RANGE), MAX_RANGES)
    if num_ranges <= 1:
        return []
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    sample_df = rows.sample(
        min(1.0, SAMPLES_PER_RANGE * num_ranges / row_count), seed=0
    )
    return sorted(
        filter(
            math.isfinite,
            set(sample_df.approxQuantile(column, probabilities, 0.25 / num_ranges)),
        )
    )


def add_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    bounds: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add a cumulative sum, ``running_<col>``, and a group total, ``total_<col>``, per value column.

    ``group_cols`` and the numeric ``order_col`` must be non-null and form a unique key. A window
    over a whole group would run in a single task, so sums are computed within the ranges defined
    by ``bounds`` and offset by the totals of the preceding ranges. The bounds affect only
    parallelism, not the result.
    """
    sort_order = desc if descending else asc

    def cumulative_window(partition_cols: Sequence[str], sort_col: str) -> WindowSpec:
        ordered_window = Window.partitionBy(*partition_cols).orderBy(
            sort_order(sort_col)
        )
        return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def sum_over_window(prefix: str, window: WindowSpec) -> Features:
        return {f"{prefix}_{name}": F.sum(name).over(window) for name in value_cols}

    total_exprs = sum_over_window("total", Window.partitionBy(*group_cols))
    if not bounds:
        return extend(
            rows,
            sum_over_window("running", cumulative_window(group_cols, order_col)),
            total_exprs,
        )

    range_keys = [*group_cols, "_range"]
    splits = [-math.inf, *bounds, math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_range"
    ).transform(rows)
    bucketed_df = bucketed_df.withColumn("_range", col("_range").cast("int"))
    partial_sums_df = extend(
        bucketed_df,
        sum_over_window("running", cumulative_window(range_keys, order_col)),
    )

    range_totals_df = aggregate_by_key(
        bucketed_df, range_keys, {name: F.sum(name) for name in value_cols}
    )
    offset_exprs = sum_over_window(
        "_before",
        cumulative_window(group_cols, "_range").rowsBetween(
            Window.unboundedPreceding, -1
        ),
    )
    offsets_df = range_totals_df.select(*range_keys, *named(offset_exprs, total_exprs))
    running_exprs = {
        f"running_{name}": col(f"running_{name}") + null_to_zero(f"_before_{name}")
        for name in value_cols
    }
    return (
        partial_sums_df.join(offsets_df, range_keys)
        .withColumns(running_exprs)
        .drop("_range", *offset_exprs)
    )
