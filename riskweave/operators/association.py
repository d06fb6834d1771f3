"""Cramer's V between two sets of columns, using contingency tables computed in one pass."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.functions.sql_text import number_array
from riskweave.operators.arrays import sum_over_batches, to_matrix
from riskweave.operators.landmarks import exact_quantiles
from riskweave.runtime import checkpoint

QUANTILE_GROUPS = 10
MIN_CRAMERS_V = 1e-4


@dataclass(frozen=True)
class Association:
    """Cramer's V for a pair of columns, with the number of non-empty groups in each.

    ``strength`` is None if either column has fewer than two groups.
    """

    first: str
    second: str
    first_groups: int
    second_groups: int
    strength: float | None


def compute_associations(
    df: DataFrame,
    first_cols: Sequence[str],
    second_cols: Sequence[str],
    categorical: Collection[str] = (),
) -> Iterator[Association]:
    """Compute Cramer's V between each of ``first_cols`` and each of ``second_cols``, over all rows.

    Nulls form their own group. ``categorical`` columns and those with at most ten distinct values
    get one group per value. Other columns are binned into exact deciles, keeping ties together.
    """
    names = [*first_cols, *second_cols]
    values_df = checkpoint(df.select(number_array(names).alias("values")))
    categorical_indices = {i for i, name in enumerate(names) if name in categorical}
    bin_edges = exact_quantiles(
        values_df, len(names), QUANTILE_GROUPS, categorical_indices
    )
    sizes = [len(edges) + 2 for edges in bin_edges]
    split = len(first_cols)
    first_offsets = np.cumsum([0, *sizes[:split]])
    second_offsets = np.cumsum([0, *sizes[split:]])

    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        columns = zip(bin_edges, to_matrix(batch["values"]).T)
        groups = np.array(
            [
                ~np.isnan(values) * (np.searchsorted(edges, values) + 1)
                for edges, values in columns
            ]
        )
        first_indices = groups[:split] + first_offsets[:-1, np.newaxis]
        for block, second in zip(
            np.split(counts, second_offsets[1:-1]), groups[split:]
        ):
            flat_indices = (second * block.shape[1] + first_indices).ravel()
            block += np.bincount(flat_indices, minlength=block.size).reshape(
                block.shape
            )

    counts = sum_over_batches(
        values_df, (second_offsets[-1], first_offsets[-1]), accumulate
    )
    for second, block in zip(second_cols, np.split(counts, second_offsets[1:-1])):
        for first, crosstab in zip(first_cols, np.split(block.T, first_offsets[1:-1])):
            non_empty = crosstab[crosstab.any(axis=1)][:, crosstab.any(axis=0)]
            yield Association(first, second, *non_empty.shape, _cramers_v(non_empty))


def _cramers_v(counts: np.ndarray) -> float | None:
    if min(counts.shape) < 2:
        return None
    observed = counts / counts.sum()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0))
    strength = math.sqrt(
        ((observed - expected) ** 2 / expected).sum() / (min(counts.shape) - 1)
    )
    return min(strength, 1.0) if strength >= MIN_CRAMERS_V else 0.0
