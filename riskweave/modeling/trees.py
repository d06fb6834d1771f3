"""Fitted decision trees stored as arrays for vectorized batch scoring on executors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from riskweave.functions.sql_text import number_array
from riskweave.modeling.binning import BIN, BinnedFeature, to_bins
from riskweave.operators.arrays import to_matrix


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * log_odds))


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as per-node arrays, with the root first and parents before children.

    A row goes to the ``left`` child if its bin for ``feature`` is in ``left_bins``. A leaf is its
    own child and adds ``value`` to the log-odds. ``rows`` is the training row count at each node.
    """

    feature: np.ndarray
    left_bins: tuple[np.ndarray, ...]
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, nodes: Iterable[Sequence]) -> Tree:
        """Build a tree from one record per node, with values in dataclass field order."""
        feature, left_bins, *other_fields = zip(*nodes)
        left_bins = tuple(np.array(bins, dtype=BIN) for bins in left_bins)
        return cls(np.array(feature), left_bins, *map(np.array, other_fields))

    def __len__(self) -> int:
        return len(self.feature)

    def is_leaf(self, node: int) -> bool:
        return self.left[node] == node

    def goes_left(self, num_bins: int) -> np.ndarray:
        """Return a node-by-bin mask of which of the first ``num_bins`` bins are routed left."""
        nodes = np.repeat(np.arange(len(self)), list(map(len, self.left_bins)))
        bins = np.concatenate(self.left_bins)
        left_mask = np.zeros((len(self), num_bins), dtype=bool)
        left_mask[nodes[bins < num_bins], bins[bins < num_bins]] = True
        return left_mask

    def summed_upwards(self, leaf_values: np.ndarray) -> np.ndarray:
        """Sum the leaf values in each node's subtree. The last axis is indexed by node."""
        totals = leaf_values[..., : len(self)].copy()
        for node in reversed(range(len(self))):
            if not self.is_leaf(node):
                totals[..., node] = (
                    totals[..., self.left[node]] + totals[..., self.right[node]]
                )
        return totals

    @cached_property
    def depth(self) -> int:
        depths = np.zeros(len(self), dtype=int)
        for node in np.flatnonzero(self.left != np.arange(len(self))):
            depths[self.left[node]] = depths[self.right[node]] = depths[node] + 1
        return int(depths.max())

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of a binned matrix."""
        num_rows, num_features = bins.shape
        flat_bins = bins.ravel()
        row_offsets = np.arange(num_rows) * num_features
        num_bins = int(bins.max(initial=0)) + 1
        child = np.where(
            self.goes_left(num_bins), self.left[:, None], self.right[:, None]
        ).ravel()
        node = np.zeros(num_rows, dtype=np.intp)
        for _ in range(self.depth):
            node = child[node * num_bins + flat_bins[row_offsets + self.feature[node]]]
        return node


def add_trees(
    log_odds: np.ndarray, trees: Iterable[Tree], bins: np.ndarray
) -> np.ndarray:
    """Add each tree's output to the log-odds, in order so that results are exactly reproducible."""
    for tree in trees:
        log_odds = log_odds + tree.value[tree.leaves_of(bins)]
    return log_odds


@dataclass(frozen=True)
class Booster:
    """A fitted boosting model with initial log-odds and one tree per boosting round."""

    features: tuple[BinnedFeature, ...]
    intercept: float
    trees: tuple[Tree, ...]

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def first_rounds(self, num_rounds: int) -> Booster:
        return replace(self, trees=self.trees[:num_rounds])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        return add_trees(np.full(len(bins), self.intercept), self.trees, bins)

    def probability(self) -> Column:
        """Predict the probability of default from the feature columns of a model matrix."""

        @arrow_udf("double")
        def predict(values: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(self.log_odds(to_bins(self.features, to_matrix(values))))
            )

        return predict(number_array(self.feature_names))

    def log_odds_from_bins(self) -> Column:
        """Predict the log-odds of default from the ``bins`` of this model's training set."""

        @arrow_udf("double")
        def predict(bins: pa.Array) -> pa.Array:
            return pa.array(self.log_odds(to_matrix(bins)))

        return predict("bins")

    def probability_from_bins(self) -> Column:
        """Predict the probability of default from the ``bins`` of this model's training set."""

        @arrow_udf("double")
        def predict(bins: pa.Array) -> pa.Array:
            return pa.array(sigmoid(self.log_odds(to_matrix(bins))))

        return predict("bins")
