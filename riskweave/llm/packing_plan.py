"""Build a sequence packing plan from a histogram of chunk lengths.

Uses the non-negative least squares packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Its input size, and therefore its cost, depends on the sequence length
rather than the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# Each entry is (chunk lengths packed into one sequence, number of such sequences).
PackingPlan = list[tuple[tuple[int, ...], int]]

# There are about capacity**2 / 12 patterns, so longer sequences use a coarser grid.
MAX_GRID_SIZE = 2048
SOLVER_STEPS = 120


def enumerate_patterns(capacity: int) -> np.ndarray:
    """List all ways to fill ``capacity`` with up to 3 lengths, as ascending zero-padded columns."""
    short, middle = np.meshgrid(
        np.arange(capacity // 3 + 1), np.arange(capacity // 2 + 1)
    )
    long = capacity - short - middle
    is_ascending = (short <= middle) & (middle <= long)
    return np.stack([short[is_ascending], middle[is_ascending], long[is_ascending]])


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = SOLVER_STEPS
) -> np.ndarray:
    """Fit non-negative pattern counts that best reproduce the length ``histogram``.

    Squared errors are weighted by inverse frequency. The multiplicative update of Daube-Witherspoon
    and Muehllehner (1986) reduces the loss at every step and keeps all counts non-negative.
    """
    weights = 1 / np.maximum(histogram, 1)
    weights[0] = 0
    target = (weights * histogram)[patterns].sum(axis=0)
    pattern_counts = np.ones(patterns.shape[1])
    for _ in range(steps):
        fitted_histogram = sum(
            np.bincount(lengths, pattern_counts, len(histogram)) for lengths in patterns
        )
        pattern_counts *= target / np.maximum(
            (weights * fitted_histogram)[patterns].sum(axis=0), 1e-300
        )
    return pattern_counts


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Pack ``histogram[n]`` chunks of each length n into sequences of ``len(histogram) - 1``."""
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    plan = _allocate_fitted_patterns(remaining, capacity)
    return plan + pack_best_fit_decreasing(remaining, capacity)


def _allocate_fitted_patterns(remaining: list[int], capacity: int) -> PackingPlan:
    """Allocate available chunks to the fitted patterns, decrementing ``remaining`` in place."""
    bucket_width = -(-capacity // MAX_GRID_SIZE)
    grid_size = capacity // bucket_width
    length_buckets = [[]] + [
        [
            length
            for length in range((i - 1) * bucket_width + 1, i * bucket_width + 1)
            if remaining[length]
        ]
        for i in range(1, grid_size + 1)
    ]
    histogram = np.array(
        [sum(remaining[length] for length in bucket) for bucket in length_buckets],
        float,
    )
    patterns = enumerate_patterns(grid_size)
    patterns = patterns[:, ((histogram[patterns] > 0) | (patterns == 0)).all(axis=0)]
    # Round the cumulative sum to carry fractions forward, so that many small counts still add up.
    pattern_counts = np.diff(
        np.rint(np.cumsum(fit_pattern_counts(patterns, histogram))), prepend=0
    ).astype(int)

    plan = []
    for pattern, target_count in zip(
        patterns.T[pattern_counts > 0].tolist(),
        pattern_counts[pattern_counts > 0].tolist(),
    ):
        buckets = [length_buckets[i] for i in reversed(pattern) if i]
        while target_count and all(buckets):
            lengths = tuple(bucket[-1] for bucket in buckets)
            count = min(
                target_count,
                *(remaining[length] // lengths.count(length) for length in lengths),
            )
            if count:
                plan.append((lengths, count))
                target_count -= count
            for length in lengths:
                remaining[length] -= count
            for bucket, length in zip(buckets, lengths):
                if remaining[length] < lengths.count(length) and bucket[-1:] == [
                    length
                ]:
                    bucket.pop()
    return plan


def pack_best_fit_decreasing(histogram: list[int], capacity: int) -> PackingPlan:
    """Run best-fit decreasing bin packing, updating sequences with the same pattern in bulk."""
    bins_by_free_space: dict[int, PackingPlan] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(lengths: tuple[int, ...], count: int, free_space: int) -> None:
        if count:
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((lengths, count))

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_fit_index = bisect_left(free_spaces, length)
            if best_fit_index < len(free_spaces):
                free_space = free_spaces[best_fit_index]
                lengths, available_bins = bins_by_free_space[free_space].pop()
                if not bins_by_free_space[free_space]:
                    del free_spaces[best_fit_index]
            else:
                free_space, lengths, available_bins = capacity, (), remaining
            chunks_per_bin = min(free_space // length, remaining)
            count = min(available_bins, remaining // chunks_per_bin)
            add_bins(
                lengths + (length,) * chunks_per_bin,
                count,
                free_space - length * chunks_per_bin,
            )
            if lengths:
                add_bins(lengths, available_bins - count, free_space)
            remaining -= count * chunks_per_bin
    return [
        entry for free_space in free_spaces for entry in bins_by_free_space[free_space]
    ]
