"""Aggregation of log-loss gradients by leaf, feature and bin for many trees in one Spark job."""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
from pyspark import RDD

from riskweave.functions.draws import uniform_array
from riskweave.modeling.blocks import Block, LogOdds, SplitRules, ScoredSplit, kept
from riskweave.modeling.training_set import SplitCounts
from riskweave.modeling.trees import sigmoid
from riskweave.operators.sampling import TRAIN

# Clip log-odds to this magnitude when computing gradients so every row has a nonzero Hessian.
MAX_LOG_ODDS = 10.0

# If the tasks' histograms exceed this total size, merge them on the executors before collecting.
MAX_COLLECTED_BYTES = 64 * 2**20

# Features share a joint histogram as long as it averages this many rows per bin combination.
ROWS_PER_JOINT_CELL = 3

# Indices of the histogram statistics: negative gradient sum, Hessian sum and row count.
PULL, CURVATURE, ROWS = range(3)

ScoredBlock = tuple[Block, LogOdds]


@dataclass(frozen=True)
class HistogramRequest:
    """A request for the histograms of selected ``leaves`` of a tree, over its sampled rows.

    Gradients are computed from the saved log-odds of ``model`` plus the ``unsaved`` trees.
    """

    model: int
    unsaved: Sequence[SplitRules]
    tree: SplitRules
    leaves: Sequence[int]
    places: np.ndarray
    bin_counts: np.ndarray
    sample: tuple[str, int]
    row_fraction: float


@dataclass(frozen=True)
class SparseHistograms:
    """Compact task output: downcast row counts, and sums for non-empty histogram cells only."""

    rows: np.ndarray
    pull: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray) -> SparseHistograms:
        row_counts = sums[:, ROWS].astype(np.min_scalar_type(sums[:, ROWS].max()))
        cells = np.flatnonzero(row_counts > 0)
        return cls(
            row_counts, sums[:, PULL].take(cells), sums[:, CURVATURE].take(cells)
        )


def _merge_histograms(parts: Iterable[SparseHistograms]) -> np.ndarray:
    """Merge partial histograms into a dense array indexed by leaf, statistic and cell."""
    total = None
    for part in parts:
        if total is None:
            total = np.zeros((3, *part.rows.shape), np.int64)
        cells = np.flatnonzero(part.rows > 0)
        np.add.at(total[PULL].ravel(), cells, part.pull.view(np.int64))
        np.add.at(total[CURVATURE].ravel(), cells, part.curvature.view(np.int64))
        total[ROWS] += part.rows.astype(np.int64)
    return total.swapaxes(0, 1)


def gradient_scale_factor(counts: SplitCounts) -> float:
    """Return the largest fixed-point gradient scale that keeps all totals exact in a double.

    Exact sums make the trees independent of how the rows are partitioned.
    """
    return 2.0 ** (52 - counts.rows(TRAIN).bit_length())


@contextmanager
def sampled_blocks(
    pairs: RDD[ScoredBlock], request: HistogramRequest
) -> Iterator[RDD[ScoredBlock]]:
    """Cache one tree's sampled rows and features, with the unsaved trees added to the log-odds.

    Each tree level then reads only a fraction of the bins, without resampling or rescoring rows.
    """

    def sample_block(pair: ScoredBlock) -> ScoredBlock:
        block, log_odds = pair
        masked_log_odds = _mask_unsampled_log_odds(block, log_odds, [request])[
            request.model
        ]
        rows = np.flatnonzero(~np.isnan(masked_log_odds))
        return block.only(rows, request.places.tolist()), {
            request.model: masked_log_odds[rows]
        }

    sampled_rdd = kept(pairs.map(sample_block))
    try:
        yield sampled_rdd
    finally:
        sampled_rdd.unpersist()


def sampled_log_odds(
    train: ScoredSplit, requests: Iterable[HistogramRequest]
) -> AbstractContextManager[RDD[ScoredBlock]]:
    """Sample and score rows once for all levels of multiple trees, which share the binned data.

    Trees grown together for the same model use the same row sample.
    """
    model_requests = list({request.model: request for request in requests}.values())
    return train.rescored(
        lambda block, log_odds: _mask_unsampled_log_odds(
            block, log_odds, model_requests
        )
    )


def _mask_unsampled_log_odds(
    block: Block, saved_log_odds: LogOdds, requests: Sequence[HistogramRequest]
) -> LogOdds:
    """Return each tree's starting log-odds, with NaN for rows outside its sample."""
    samples = {request.sample for request in requests}
    draws = {sample: uniform_array(block.ids, *sample) for sample in samples}
    log_odds = {}
    for request in requests:
        is_sampled = draws[request.sample] < request.row_fraction
        masked = np.where(is_sampled, saved_log_odds[request.model], np.nan)
        log_odds[request.model] = block.add_trees(
            masked, request.unsaved, np.flatnonzero(is_sampled)
        )
    return log_odds


def histograms(
    pairs: RDD[ScoredBlock], counts: SplitCounts, requests: Sequence[HistogramRequest]
) -> list[np.ndarray]:
    """Compute one histogram array per request, indexed by leaf, statistic and cell.

    The cell axis concatenates the features' bins. ``pairs`` must come from
    :func:`sampled_blocks` or :func:`sampled_log_odds`.
    """
    pos_weight = counts.pos_weight
    scale = gradient_scale_factor(counts)
    partials = pairs.mapPartitions(
        lambda partition: _build_partition_histograms(
            partition, requests, pos_weight, scale
        )
    )
    num_cells = sum(
        len(request.leaves) * int(request.bin_counts.sum()) for request in requests
    )
    if 3 * 8 * num_cells * partials.getNumPartitions() > MAX_COLLECTED_BYTES:
        partials = partials.reduceByKey(
            lambda *parts: SparseHistograms.of(_merge_histograms(parts)), len(requests)
        )
    parts_by_request: list[list[SparseHistograms]] = [[] for _ in requests]
    for request_idx, part in partials.collect():
        parts_by_request[request_idx].append(part)
    return list(map(_merge_histograms, parts_by_request))


def _build_partition_histograms(
    pairs: Iterable[ScoredBlock],
    requests: Sequence[HistogramRequest],
    pos_weight: float,
    scale: float,
) -> Iterator[tuple[int, SparseHistograms]]:
    _exclude_modules_from_gc()
    totals: dict[int, np.ndarray] = {}
    for block, log_odds in pairs:
        for request_idx, request in enumerate(requests):
            rows = np.flatnonzero(~np.isnan(log_odds[request.model]))
            sums = _build_block_histograms(
                block, log_odds[request.model], rows, request, pos_weight, scale
            )
            totals[request_idx] = (
                sums + totals[request_idx] if request_idx in totals else sums
            )
    for request_idx, sums in totals.items():
        yield request_idx, SparseHistograms.of(sums)


@cache
def _exclude_modules_from_gc() -> None:
    """Freeze existing objects so the garbage collector skips imported modules.

    Workers collect garbage after each task, and scanning modules takes longer than a short task.
    """
    gc.collect()
    gc.freeze()


def _build_block_histograms(
    block: Block,
    log_odds: np.ndarray,
    sampled_rows: np.ndarray,
    request: HistogramRequest,
    pos_weight: float,
    scale: float,
) -> np.ndarray:
    rows_by_leaf = block.by_leaf(request.tree, sampled_rows)
    groups = [rows_by_leaf[leaf] for leaf in request.leaves]
    rows = np.concatenate(groups)
    num_leaves = len(groups)
    leaf_idx = np.repeat(np.arange(num_leaves), list(map(len, groups)))
    prob = sigmoid(log_odds[rows].clip(-MAX_LOG_ODDS, MAX_LOG_ODDS))
    target = block.target[rows]
    weight = np.where(target, pos_weight * scale, scale)
    # Pack the negative gradient and Hessian into a complex number to sum both in one pass.
    grad_hess = np.rint(weight * (target - prob)) + 1j * np.ceil(
        weight * prob * (1 - prob)
    )

    feature_indices = request.places.tolist()
    bin_counts = request.bin_counts.tolist()
    ends = list(accumulate(bin_counts))
    sums = np.empty((num_leaves, ends[-1]), complex)
    row_counts = np.empty((num_leaves, ends[-1]), np.int64)
    max_cells = max(len(rows) // ROWS_PER_JOINT_CELL, num_leaves * max(bin_counts))
    leaf_idx = leaf_idx.astype(np.min_scalar_type(max_cells))
    for bundle in _bundle_features(
        bin_counts, len(rows) // (ROWS_PER_JOINT_CELL * num_leaves)
    ):
        cell_idx, num_cells = leaf_idx, num_leaves
        for index in bundle:
            cell_idx = cell_idx * bin_counts[index] + block.columns[
                feature_indices[index]
            ].take(rows)
            num_cells *= bin_counts[index]
        cell_idx = cell_idx.astype(np.intp)
        joint_sums = np.zeros(num_cells, complex)
        np.add.at(joint_sums, cell_idx, grad_hess)
        for joint, marginals in (joint_sums, sums), (
            np.bincount(cell_idx, minlength=num_cells),
            row_counts,
        ):
            for index in bundle[:-1]:
                joint = joint.reshape(num_leaves, bin_counts[index], -1)
                marginals[:, ends[index] - bin_counts[index] : ends[index]] = joint.sum(
                    axis=2
                )
                joint = joint.sum(axis=1)
            index = bundle[-1]
            marginals[:, ends[index] - bin_counts[index] : ends[index]] = joint.reshape(
                num_leaves, -1
            )
    return np.stack(
        (sums.real, sums.imag, row_counts), axis=1, dtype=np.int64, casting="unsafe"
    )


def _bundle_features(bin_counts: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group features into bundles, each aggregated into a joint histogram in one pass.

    Each feature's histogram is then a marginal of its bundle's joint histogram.
    """
    bundles: list[list[int]] = []
    num_cells = math.inf
    for index in sorted(range(len(bin_counts)), key=bin_counts.__getitem__):
        num_cells *= bin_counts[index]
        if num_cells > max_cells:
            bundles.append([])
            num_cells = bin_counts[index]
        bundles[-1].append(index)
    return bundles
