"""Quantiles and split candidates for each column, computed from all rows without sampling.

Values are bucketed into a histogram by the leading bits of each double, with 128 cells per power of
two. Counts can be summed in any order, so results do not depend on partitioning, and even mostly
null columns are covered. Cells that are too coarse are recounted on a finer grid.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.arrays import Batches, map_batches, to_matrix

# Number of low-order bits of a double dropped in each pass. The last pass uses full precision.
GRID_SHIFTS = (45, 36, 27, 18, 9, 0)

CELL_DTYPE = np.dtype([("lowest", "f8"), ("highest", "f8"), ("rows", "i8")])


def find_split_candidates(
    df: DataFrame, num_cols: int, max_candidates: int, categorical: Collection[int] = ()
) -> tuple[list[np.ndarray], list[int]]:
    """Return sorted split candidates and non-null counts for each column in the ``values`` array.

    Columns at ``categorical`` indices, or with at most ``max_candidates`` distinct values, keep all
    their values. Others get up to ``max_candidates`` quantiles, including all very frequent values.
    """

    def is_high_frequency(cells: np.ndarray) -> np.ndarray:
        return 2 * max_candidates * cells["rows"] > cells["rows"].sum()

    histograms = _refine_cells(
        df, num_cols, max_candidates, categorical, is_high_frequency
    )
    candidates = [
        (
            cells["highest"].copy()
            if col_idx in categorical or len(cells) <= max_candidates
            else _quantiles(cells, max_candidates)
        )
        for col_idx, cells in enumerate(histograms)
    ]
    return candidates, [int(cells["rows"].sum()) for cells in histograms]


def exact_quantiles(
    df: DataFrame, num_cols: int, num_groups: int, categorical: Collection[int] = ()
) -> list[np.ndarray]:
    """Return exact quantile cut points for each column in the ``values`` array.

    Cut point k is the smallest value with a cumulative frequency of at least ``k / num_groups``,
    for ``0 < k < num_groups``. Columns at ``categorical`` indices, or with at most ``num_groups``
    distinct values, return all their distinct values instead.
    """

    def find_quantile_indices(cells: np.ndarray) -> np.ndarray:
        cum_counts = np.cumsum(cells["rows"])
        return np.searchsorted(
            cum_counts * num_groups, np.arange(1, num_groups) * cum_counts[-1]
        )

    histograms = _refine_cells(
        df,
        num_cols,
        num_groups,
        categorical,
        lambda cells: np.isin(range(len(cells)), find_quantile_indices(cells)),
    )
    return [
        (
            cells["highest"].copy()
            if col_idx in categorical or len(cells) <= num_groups
            else cells["highest"][find_quantile_indices(cells)]
        )
        for col_idx, cells in enumerate(histograms)
    ]


def _refine_cells(
    df: DataFrame,
    num_cols: int,
    max_exact_cells: int,
    categorical: Collection[int],
    should_refine: Callable[[np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Build a sorted histogram per column, subdividing selected cells until each holds one value.

    ``should_refine`` selects the cells. All cells are refined in ``categorical`` columns and in
    columns with at most ``max_exact_cells`` cells.
    """
    histograms = [np.empty(0, CELL_DTYPE) for _ in range(num_cols)]
    pending = dict.fromkeys(
        range(num_cols), np.array([(-np.inf, np.inf, 0)], CELL_DTYPE)
    )
    for shift in GRID_SHIFTS:
        if not pending:
            break
        for col_idx, refined_cells in _count_cells(df, pending, shift).items():
            cells = np.concatenate([histograms[col_idx], refined_cells])
            cells = cells[np.argsort(cells["lowest"])]
            is_coarse = cells["lowest"] < cells["highest"]
            if col_idx not in categorical and len(cells) > max_exact_cells:
                is_coarse &= should_refine(cells)
            histograms[col_idx], pending[col_idx] = cells[~is_coarse], cells[is_coarse]
        pending = {col_idx: cells for col_idx, cells in pending.items() if len(cells)}
    return histograms


def _count_cells(
    df: DataFrame, ranges_by_col: Mapping[int, np.ndarray], shift: int
) -> dict[int, np.ndarray]:
    """Return the non-empty histogram cells within the given value ranges of each column."""

    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            matrix = to_matrix(batch["values"])
            for col_idx, ranges in ranges_by_col.items():
                values = np.sort(matrix[:, col_idx]) + 0.0
                ranges_started = np.searchsorted(ranges["lowest"], values, "right")
                values = values[
                    ranges_started > np.searchsorted(ranges["highest"], values, "left")
                ]
                cells, starts, counts = np.unique(
                    values.view(np.int64) >> shift,
                    return_index=True,
                    return_counts=True,
                )
                columns = [
                    np.full(len(cells), col_idx),
                    cells,
                    values[starts],
                    values[starts + counts - 1],
                ]
                if len(cells):
                    yield pa.record_batch(
                        [*columns, counts], names=["place", "cell", *CELL_DTYPE.names]
                    )

    schema = "place long, cell long, lowest double, highest double, rows long"
    merged = (
        map_batches(df.select("values"), count_batches, schema)
        .groupBy("place", "cell")
        .agg(
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.sum("rows").alias("rows"),
        )
        .toArrow()
    )
    col_indices = merged["place"].to_numpy()
    cells = np.empty(len(merged), CELL_DTYPE)
    for name in CELL_DTYPE.names:
        cells[name] = merged[name].to_numpy()
    return {col_idx: cells[col_indices == col_idx] for col_idx in ranges_by_col}


def _quantiles(cells: np.ndarray, limit: int) -> np.ndarray:
    """Select up to ``limit`` quantiles, capping counts so that no single value dominates them."""
    cum_counts = np.cumsum(np.minimum(cells["rows"], cells["rows"].sum() // limit + 1))
    indices = np.searchsorted(
        cum_counts, np.arange(1, limit + 1) * cum_counts[-1] / (limit + 1)
    )
    return cells["highest"][np.unique(indices)]
