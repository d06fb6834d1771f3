"""Tree growth for boosted models, with one Spark job per level across all trees.

Under log loss, a Newton step is a weighted regression: the target is the negative gradient divided
by the Hessian, and the weight is the Hessian. Spark aggregates gradients and Hessians by leaf,
feature and bin, and each node takes the split that most reduces that regression's squared error.
Histograms are built only for nodes that can still be split within the leaf limit, and only for the
smaller of two siblings: the other is derived by subtraction from the parent's histogram.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from riskweave.modeling.binning import MAX_BIN_EDGES, BinnedFeature
from riskweave.modeling.blocks import SplitRules, ScoredSplit
from riskweave.modeling.histograms import (
    CURVATURE,
    PULL,
    ROWS,
    HistogramRequest,
    histograms,
    sampled_blocks,
    sampled_log_odds,
    gradient_scale_factor,
)
from riskweave.modeling.settings import BoosterSettings
from riskweave.modeling.training_set import TrainingSet
from riskweave.modeling.trees import Tree
from riskweave.operators.sampling import TRAIN

BIN_UPPER_SENTINEL = MAX_BIN_EDGES + 2

# Split scores within this relative tolerance differ only by rounding error and count as tied.
GAIN_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TreeSpec:
    """The settings, feature subset and row sample used to grow one tree."""

    settings: BoosterSettings
    places: tuple[int, ...]
    sample: tuple[str, int]
    leaf_minimum: int


def get_splittable_feature_indices(data: TrainingSet) -> list[int]:
    """Return the indices of non-constant features; empty if the training split lacks either class."""
    if not 0 < data.counts.defaults(TRAIN) < data.counts.rows(TRAIN):
        return []
    return [
        feature_idx
        for feature_idx, feature in enumerate(data.features)
        if len(feature.landmarks) + feature.has_missing > 1
    ]


def grow_trees(
    places: Sequence[int],
    data: TrainingSet,
    settings: BoosterSettings,
    rounds_done: int,
) -> list[TreeSpec]:
    """Create specs for a model's next trees, each sampling from the feature indices in ``places``.

    No rows are read until :func:`grow_trees_from_specs`, where multiple models share data passes.
    """
    num_trees = min(settings.trees_per_gradient, settings.max_rounds - rounds_done)
    rng = np.random.default_rng([settings.seed, rounds_done])
    subset_size = math.ceil(settings.feature_fraction * len(places))
    feature_subsets = (
        sorted(rng.permutation(places)[:subset_size].tolist()) for _ in range(num_trees)
    )
    sample = settings.sample(rounds_done)
    min_leaf_rows = settings.leaf_minimum(data.counts.total)
    return [
        TreeSpec(settings, tuple(subset), sample, min_leaf_rows)
        for subset in feature_subsets
    ]


def grow_trees_from_specs(
    train: ScoredSplit,
    data: TrainingSet,
    specs: Sequence[tuple[int, TreeSpec]],
    pending_trees: Mapping[int, Sequence[SplitRules]],
) -> list[Tree]:
    """Grow one tree per spec.

    Gradients are computed from each model's log-odds in ``train`` plus its ``pending_trees``.
    """
    builders = [_TreeBuilder(model, spec, data) for model, spec in specs]
    root_requests = [
        builder.request(train, pending_trees[builder.model])
        for builder in builders
        if builder.wanted
    ]
    # A single tree shares no data passes, so it only needs to read its own sample.
    single_tree = len(root_requests) == 1
    with (
        sampled_blocks(train.pairs, *root_requests)
        if single_tree
        else sampled_log_odds(train, root_requests)
    ) as pairs:
        while active := [builder for builder in builders if builder.wanted]:
            requests = [builder.request(train, []) for builder in active]
            for builder, leaf_histograms in zip(
                active, histograms(pairs, data.counts, requests)
            ):
                builder.extend(leaf_histograms)
    return [builder.tree for builder in builders]


class _SplitCandidates:
    """Candidate splits for a set of features, each a prefix of an ordering of one feature's bins.

    An ordered feature with missing values has two orderings, missing first and missing last, so
    each split learns which side they go to. Categories are sorted by their Newton step in the node.
    """

    def __init__(
        self, features: Sequence[BinnedFeature], root_histogram: np.ndarray
    ) -> None:
        self.features = features
        self.occupied = root_histogram[ROWS] > 0
        bin_counts = np.array([feature.bin_count for feature in features])
        self.first_cells = np.cumsum(bin_counts) - bin_counts
        nullable_indices = [
            feature_idx
            for feature_idx, feature in enumerate(features)
            if feature.has_missing
            and not feature.categorical
            and len(feature.landmarks) > 1
        ]
        self.owners = np.array([*range(len(features)), *nullable_indices])
        self.starts = np.cumsum(bin_counts[self.owners]) - bin_counts[self.owners]
        self.order = np.repeat(np.arange(len(self.owners)), bin_counts[self.owners])
        offsets = np.arange(len(self.order)) - self.starts[self.order]
        cell_features = self.owners[self.order]
        missing_last = self.order >= len(features)
        self.cells = (
            self.first_cells[cell_features]
            + (offsets + missing_last) % bin_counts[cell_features]
        )
        self.codes = np.flatnonzero(
            np.array([feature.categorical for feature in features])[cell_features]
        )

    def best(
        self, histogram: np.ndarray, sums: np.ndarray, min_leaf_rows: int
    ) -> tuple | None:
        """Return the best split's feature index, left bins and left sums (the first on ties)."""
        cells = self.cells.copy()
        category_sums = histogram[:, self.codes]
        steps = np.where(
            category_sums[ROWS] > 0,
            category_sums[PULL] / np.maximum(category_sums[CURVATURE], 1),
            np.inf,
        )
        cells[self.codes] = self.codes[np.lexsort((steps, self.order[self.codes]))]
        # Each ordering covers all the node's rows, so subtracting its totals resets the running sum.
        left_sums = histogram.take(cells, axis=1)
        left_sums[:, self.starts[1:]] -= sums[:, np.newaxis]
        left_sums = left_sums.cumsum(axis=1)
        eligible = np.flatnonzero(
            np.minimum(left_sums[ROWS], sums[ROWS] - left_sums[ROWS]) >= min_leaf_rows
        )
        neg_gradient, hessian = left_sums[:ROWS].take(eligible, axis=1).astype(float)
        scores = neg_gradient**2 / hessian + (sums[PULL] - neg_gradient) ** 2 / (
            sums[CURVATURE] - hessian
        )
        score_cutoff = scores.max(initial=0) * (1 - GAIN_TOLERANCE)
        if score_cutoff * sums[CURVATURE] <= float(sums[PULL]) ** 2:
            return None
        end = eligible[np.argmax(scores >= score_cutoff)]
        ordering = self.order[end]
        feature_idx = self.owners[ordering]
        bins = cells[self.starts[ordering] : end + 1] - self.first_cells[feature_idx]
        if not self.features[feature_idx].categorical:
            bins = np.arange(bins[0], self._halfway_to_next(feature_idx, bins[-1]) + 1)
        return feature_idx, bins, left_sums[:, end].copy()

    def _halfway_to_next(self, feature_idx: int, last_bin: int) -> int:
        """Return the last left bin, grouping bins with no sampled rows with the nearest non-empty bin."""
        offset = self.first_cells[feature_idx]
        bin_count = self.features[feature_idx].bin_count
        occupied_above = np.flatnonzero(
            self.occupied[offset + last_bin + 1 : offset + bin_count]
        )
        next_bin = (
            last_bin + 1 + occupied_above[0]
            if len(occupied_above)
            else BIN_UPPER_SENTINEL
        )
        return min((last_bin + next_bin) // 2, bin_count - 1)


class _Node:
    """A node's gradient statistics, regularized Newton step and resulting loss reduction."""

    def __init__(
        self, sums: np.ndarray, depth: int, settings: BoosterSettings, scale: float
    ) -> None:
        neg_gradient, hessian, self.rows = sums.tolist()
        neg_gradient = math.copysign(
            max(abs(neg_gradient) / scale - settings.l1_penalty, 0.0), neg_gradient
        )
        self.step = neg_gradient / max(
            hessian / scale + settings.l2_penalty, math.ulp(1.0)
        )
        self.sums, self.depth, self.benefit = sums, depth, neg_gradient * self.step
        # (gain, feature index, left bins, left child, right child), if the gain is positive.
        self.split: tuple | None = None
        # Retained from split selection until both children have been evaluated.
        self.histogram: np.ndarray | None = None


class _TreeBuilder:
    """Builds ``tree`` level by level until ``wanted`` has no more leaves awaiting histograms."""

    def __init__(self, model: int, spec: TreeSpec, data: TrainingSet) -> None:
        self.model = model
        self.sprout = spec
        self.settings = spec.settings
        self.features = [data.features[feature_idx] for feature_idx in spec.places]
        self.bin_counts = np.array([feature.bin_count for feature in self.features])
        self.units = gradient_scale_factor(data.counts)
        self.tree = Tree.of([(0, [], 0, 0, 0.0, 0)])
        # Maps the node ID of each leaf awaiting a histogram to its parent.
        self.wanted: dict[int, _Node | None] = {0: None} if spec.places else {}

    def request(
        self, train: ScoredSplit, pending_trees: Sequence[SplitRules]
    ) -> HistogramRequest:
        leaf_args = *train.rules([self.tree]), list(self.wanted)
        feature_args = np.array(self.sprout.places), self.bin_counts
        sample_args = self.sprout.sample, self.settings.row_fraction
        return HistogramRequest(
            self.model, pending_trees, *leaf_args, *feature_args, *sample_args
        )

    def extend(self, leaf_histograms: np.ndarray) -> None:
        """Grow the tree using the histograms of the requested leaves."""
        for parent, histogram in zip(self.wanted.values(), leaf_histograms):
            if parent is None:
                self.cuts = _SplitCandidates(self.features, histogram)
                self.root = self._node(
                    histogram[:, : self.bin_counts[0]].sum(axis=1), 0
                )
                self._choose_split(self.root, histogram)
            else:
                smaller, larger = sorted(
                    parent.split[-2:], key=lambda child: child.rows
                )
                self._choose_split(smaller, histogram)
                self._choose_split(larger, parent.histogram - histogram)
                parent.histogram = None
        self._prune()

    def _node(self, sums: np.ndarray, depth: int) -> _Node:
        return _Node(sums, depth, self.settings, self.units)

    def _may_split(self, node: _Node) -> bool:
        return (
            node.depth < self.settings.max_depth
            and node.rows >= 2 * self.sprout.leaf_minimum
        )

    def _choose_split(self, node: _Node, histogram: np.ndarray) -> None:
        if not self._may_split(node):
            return
        if best_split := self.cuts.best(histogram, node.sums, self.sprout.leaf_minimum):
            feature_idx, left_bins, left_sums = best_split
            left, right = (
                self._node(sums, node.depth + 1)
                for sums in (left_sums, node.sums - left_sums)
            )
            gain = left.benefit + right.benefit - node.benefit
            if gain > 0:
                node.split = (
                    gain,
                    self.sprout.places[feature_idx],
                    left_bins,
                    left,
                    right,
                )
                node.histogram = histogram

    def _prune(self) -> None:
        """Rebuild the tree from the root using known splits, highest gain first, up to the leaf limit.

        A pruned split is never selected later, since deeper levels only add competing candidates.
        """
        nodes: list[tuple] = []
        frontier: list[tuple] = []
        max_nodes, self.wanted = 2 * self.settings.num_leaves - 1, {}

        def add_node(node: _Node) -> int:
            node_id = len(nodes)
            value = self.settings.learning_rate * node.step
            nodes.append((0, [], node_id, node_id, value, node.rows))
            if node.split:
                heapq.heappush(frontier, (-node.split[0], node_id, node))
            return node_id

        add_node(self.root)
        while frontier and len(nodes) < max_nodes:
            _, node_id, node = heapq.heappop(frontier)
            _, feature_idx, left_bins, left, right = node.split
            children = add_node(left), add_node(right)
            nodes[node_id] = (feature_idx, left_bins, *children, *nodes[node_id][4:])
            is_expandable = node.histogram is not None and len(nodes) < max_nodes
            if is_expandable and (self._may_split(left) or self._may_split(right)):
                self.wanted[children[right.rows < left.rows]] = node
        self.tree = Tree.of(nodes)
