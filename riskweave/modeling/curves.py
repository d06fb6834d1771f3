"""Average precision after each boosting round, and early stopping based on it."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD

from riskweave.modeling.blocks import (
    Block,
    LogOdds,
    SplitRules,
    ScoredSplit,
    unbatch_rdd,
)
from riskweave.modeling.settings import BoosterSettings
from riskweave.modeling.trees import Tree, sigmoid

# Round the metric so floating-point noise from distributed sums does not count as an improvement.
CURVE_DIGITS = 12

# Each round's scores are ranked in ranges of about this many rows, with several ranges per task.
ROWS_PER_RANGE = 250_000
RANGES_PER_TASK = 16
SAMPLES_PER_RANGE = 50

# With multiple ranges, scores are quantized to this many grid cells per row for the first shuffle.
CELLS_PER_ROW = 8

# Columns of a levels table, which has one row per distinct score: the score's bit pattern
# (which preserves sort order), its row count and its default count.
SCORE, ROWS, DEFAULTS = range(3)

# An integer table as (compressed bytes, shape).
PackedTable = tuple[bytes, tuple[int, int]]
# Range is (curve point index, range index). Sender is (partition index, block index).
Range = Sender = tuple[int, int]
# One block's slice of a range: its levels table, and its row and default counts above the range.
RangeSlice = tuple[np.ndarray, tuple[int, int]]
SlicesBySender = dict[Sender, tuple[PackedTable, tuple[int, int]]]


def precision_curves(
    split: ScoredSplit, trees: Mapping[int, Sequence[Tree]]
) -> dict[int, list[float]]:
    """Return each model's exact average precision after each added tree, or 0 with no defaults.

    All models and rounds are evaluated together. Each block counts its rows per distinct score,
    then shuffles a compressed slice to each score range along with the totals above that range.
    The low bits of a score rarely affect its rank, so for large splits they are fetched only
    where they could.
    """
    if not split.defaults:
        return {model: [0.0] * len(new_trees) for model, new_trees in trees.items()}
    rules = {model: split.rules(new_trees) for model, new_trees in trees.items()}
    point_models = [model for model, new_trees in trees.items() for _ in new_trees]
    bounds, low_bits = _compute_score_ranges(split, rules, len(point_models))

    def iter_range_slices(
        block: Block, log_odds: LogOdds
    ) -> Iterator[tuple[Range, RangeSlice]]:
        for point, scores in enumerate(_staged_scores(block, log_odds, rules)):
            for range_idx, range_slice in enumerate(
                _split_by_score_range(scores, block.target, bounds[point])
            ):
                yield (point, range_idx), range_slice

    def quantize_partition(
        partition_idx: int, pairs: Iterable[tuple[Block, LogOdds]]
    ) -> Iterator[tuple]:
        for block_idx, pair in enumerate(pairs):
            for key, (levels, counts_above) in iter_range_slices(*pair):
                levels[:, SCORE] = np.diff(levels[:, SCORE] >> low_bits[key], prepend=0)
                yield key, ((partition_idx, block_idx), (_pack(levels), counts_above))

    num_ranges = math.ceil(len(point_models) * split.row_count / ROWS_PER_RANGE)
    num_tasks = max(
        min(num_ranges, split.pairs.context.defaultParallelism),
        num_ranges // RANGES_PER_TASK,
    )
    slices = (
        split.pairs.mapPartitionsWithIndex(quantize_partition)
        .groupByKey(num_tasks)
        .mapValues(dict)
    )
    if low_bits.any():
        responses = _ask_for_low_bits(split.pairs, slices, iter_range_slices, low_bits)
        joined = slices.join(responses.groupByKey(num_tasks).mapValues(dict), num_tasks)
        range_sums = joined.map(
            lambda item: (item[0], _precision_sum(*item[1], low_bits[item[0]]))
        )
    else:
        range_sums = slices.mapValues(
            lambda exact_slices: _precision_sum(exact_slices, {}, 0)
        )
    sums_by_point: list[list[float]] = [[] for _ in point_models]
    for (point, _), range_sum in range_sums.collect():
        sums_by_point[point].append(range_sum)
    curves: dict[int, list[float]] = {model: [] for model in trees}
    for model, partial_sums in zip(point_models, sums_by_point):
        curves[model].append(
            round(math.fsum(partial_sums) / split.defaults, CURVE_DIGITS)
        )
    return curves


def _staged_scores(
    block: Block,
    start: LogOdds,
    trees: Mapping[int, Sequence[SplitRules]],
    stride: int = 1,
) -> Iterator[np.ndarray]:
    rows = np.arange(0, len(block.ids), stride)
    for model, new_trees in trees.items():
        log_odds = start[model]
        for tree in new_trees:
            log_odds = block.add_trees(log_odds, [tree], rows)
            yield sigmoid(log_odds[rows])


def _compute_score_ranges(
    split: ScoredSplit, trees: Mapping[int, Sequence[SplitRules]], num_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each round's range boundaries and the number of low bits to drop in each range.

    These only balance and reduce the work; any choice gives the same sums.
    """
    num_ranges = math.ceil(split.row_count / ROWS_PER_RANGE)
    if num_ranges <= 1:
        return np.empty((num_points, 0)), np.zeros((num_points, 1), np.int64)
    stride = max(ROWS_PER_RANGE // SAMPLES_PER_RANGE, 1)
    samples = split.pairs.map(
        lambda pair: np.array(list(_staged_scores(*pair, trees, stride)))
    )
    edges = np.quantile(
        np.hstack(samples.collect()), np.linspace(0, 1, num_ranges + 1), axis=1
    )
    edges = np.sort(edges.T)
    cell_widths = np.diff(edges.view(np.int64)) / (CELLS_PER_ROW * ROWS_PER_RANGE)
    return edges[:, 1:-1], np.log2(np.maximum(cell_widths, 1)).astype(np.int64)


def _split_by_score_range(
    scores: np.ndarray, target: np.ndarray, bounds: np.ndarray
) -> Iterator[RangeSlice]:
    values, rows = np.unique(scores, return_counts=True)
    defaults = np.bincount(
        np.searchsorted(values, scores[target]), minlength=len(values)
    )
    levels = np.column_stack([values.view(np.int64), rows, defaults])
    counts_above = len(scores), int(defaults.sum())
    for start, end in pairwise([0, *np.searchsorted(values, bounds), len(values)]):
        counts_above = counts_above[0] - int(rows[start:end].sum()), counts_above[
            1
        ] - int(defaults[start:end].sum())
        yield levels[start:end], counts_above


def _pack(table: np.ndarray) -> PackedTable:
    """Byte-shuffle and compress a table. Counts and deltas are small, so high bytes compress well."""
    return (
        pa.compress(table.view(np.uint8).T.tobytes(), "zstd", asbytes=True),
        table.shape,
    )


def _unpack(content: bytes, shape: tuple[int, int]) -> np.ndarray:
    table = np.empty(shape, np.int64)
    if len(table):
        byte_planes = np.frombuffer(
            pa.decompress(content, table.nbytes, "zstd"), np.uint8
        )
        table.view(np.uint8)[:] = byte_planes.reshape(-1, len(table)).T
    return table


def _unpack_score_levels(pieces: SlicesBySender) -> tuple[np.ndarray, np.ndarray]:
    """Decode and concatenate one range's levels tables, also returning each block's end offset."""
    tables = [_unpack(*packed) for packed, _ in pieces.values()]
    for levels in tables:
        levels[:, SCORE] = levels[:, SCORE].cumsum()
    return np.concatenate(tables), np.cumsum(list(map(len, tables)))


def _is_rounding_sensitive(levels: np.ndarray) -> np.ndarray:
    """Flag the levels where quantization could change a default's rank.

    This happens when a grid cell contains multiple levels and at least one default.
    """
    _, cell_idx, cell_sizes = np.unique(
        levels[:, SCORE], return_inverse=True, return_counts=True
    )
    return ((cell_sizes > 1) & (np.bincount(cell_idx, levels[:, DEFAULTS]) > 0))[
        cell_idx
    ]


def _ask_for_low_bits(
    pairs: RDD[tuple[Block, LogOdds]],
    pieces: RDD[tuple[Range, SlicesBySender]],
    shares: Callable[[Block, LogOdds], Iterator[tuple[Range, RangeSlice]]],
    low_bits: np.ndarray,
) -> RDD[tuple[Range, tuple[Sender, PackedTable]]]:
    """Fetch the low bits of each range's rounding-sensitive levels by rescoring every block."""

    def build_requests(
        item: tuple[Range, SlicesBySender],
    ) -> Iterator[tuple[Sender, tuple[Range, PackedTable]]]:
        key, slices = item
        levels, end_offsets = _unpack_score_levels(slices)
        for sender, is_sensitive in zip(
            slices, np.split(_is_rounding_sensitive(levels), end_offsets)
        ):
            deltas = np.diff(np.flatnonzero(is_sensitive), prepend=0)
            yield sender, (key, _pack(deltas.reshape(-1, 1)))

    def group_by_block(
        requests: Iterable[tuple[Sender, tuple[Range, PackedTable]]],
    ) -> list[tuple]:
        grouped: dict[Sender, dict[Range, PackedTable]] = {}
        for sender, (key, deltas) in requests:
            grouped.setdefault(sender, {})[key] = deltas
        return sorted(grouped.items())

    def build_responses(
        item: tuple,
    ) -> Iterator[tuple[Range, tuple[Sender, PackedTable]]]:
        pair, (sender, block_requests) = item
        for key, (levels, _) in shares(*pair):
            score_bits = levels[_unpack(*block_requests[key]).cumsum(), SCORE]
            yield key, (sender, _pack(score_bits.reshape(-1, 1) % (1 << low_bits[key])))

    requests = pieces.flatMap(build_requests).partitionBy(
        pairs.getNumPartitions(), itemgetter(0)
    )
    return pairs.zip(unbatch_rdd(requests.mapPartitions(group_by_block))).flatMap(
        build_responses
    )


def _precision_sum(
    pieces: SlicesBySender, responses: Mapping[Sender, PackedTable], low_bits: int
) -> float:
    """Sum the precision at each default's score within one range."""
    levels, _ = _unpack_score_levels(pieces)
    if low_bits:
        levels[:, SCORE] <<= low_bits
        remainders = np.concatenate([_unpack(*responses[sender]) for sender in pieces])
        levels[_is_rounding_sensitive(levels), SCORE] += remainders.ravel()
    rows_above, defaults_above = np.sum(
        [counts_above for _, counts_above in pieces.values()], axis=0
    )
    _, rank = np.unique(-levels[:, SCORE], return_inverse=True)
    rows = np.bincount(rank, levels[:, ROWS])
    defaults = np.bincount(rank, levels[:, DEFAULTS])
    return float(
        np.sum(
            defaults
            * ((defaults_above + defaults.cumsum()) / (rows_above + rows.cumsum()))
        )
    )


def best_rounds(curve: Sequence[float]) -> list[int]:
    """Return the best round so far (1-based) at each round, choosing the earliest on ties."""
    best: list[int] = []
    for round_no, value in enumerate(curve, start=1):
        best.append(best[-1] if best and value <= curve[best[-1] - 1] else round_no)
    return best


def stopping_round(curve: Sequence[float], settings: BoosterSettings) -> int | None:
    """Return the round at which training stops for this validation curve, or None to continue."""
    for round_no, best_round in enumerate(best_rounds(curve), start=1):
        if (
            round_no - best_round >= settings.patience
            or round_no >= settings.max_rounds
        ):
            return round_no
    return None
