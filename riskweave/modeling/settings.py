"""Hyperparameters for training a boosted model."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column

from riskweave.functions.draws import DEFAULT_SEED, uniform
from riskweave.keys import APPLICANT_ID

MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class BoosterSettings:
    """Hyperparameters, all saved with the model. Defaults match the standard credit default model.

    Each tree is grown on a ``feature_fraction`` of the features and a ``row_fraction`` of the
    training rows. Rows are resampled every ``resample_every`` rounds. A tree may grow
    ``spare_depth`` levels deeper than a balanced tree, and is then pruned to its best ``num_leaves``
    leaves. For tables with fewer than ``full_leaf_minimum_from`` rows, ``min_leaf_rows`` is scaled
    down proportionally. Training stops at ``max_rounds``, or after ``patience`` rounds without an
    improvement in validation average precision.

    By default, gradients are recomputed after every tree. For faster exploratory runs, increase
    ``trees_per_gradient``: that many trees then share the same gradients, row sample and Spark
    jobs, at some cost in model quality.
    """

    learning_rate: float = 0.01
    num_leaves: int = 31
    min_leaf_rows: int = 250
    feature_fraction: float = 0.5
    row_fraction: float = 0.5
    resample_every: int = 5
    l1_penalty: float = 0.1
    l2_penalty: float = 1.0
    max_rounds: int = 500
    patience: int = 15
    spare_depth: int = 3
    full_leaf_minimum_from: int = 25_000
    trees_per_gradient: int = 1
    seed: int = DEFAULT_SEED

    @property
    def max_depth(self) -> int:
        balanced_depth = math.ceil(math.log2(self.num_leaves))
        return min(
            balanced_depth + self.spare_depth, self.num_leaves - 1, MAX_TREE_DEPTH
        )

    def leaf_minimum(self, row_count: int) -> int:
        scale = min(1.0, row_count / max(self.full_leaf_minimum_from, 1))
        return max(1, math.ceil(self.min_leaf_rows * scale))

    def sample_number(self, rounds_done: int) -> int:
        """Return the index of the row sample used for the next tree."""
        return (
            rounds_done - rounds_done % self.trees_per_gradient
        ) // self.resample_every

    def sample(self, rounds_done: int) -> tuple[str, int]:
        """Return the salt and seed for the next tree's row sample."""
        return f"rows/{self.sample_number(rounds_done)}", self.seed

    def is_sampled(self, rounds_done: int) -> Column:
        """Return a boolean column marking the training applicants sampled for the next tree."""
        return uniform(APPLICANT_ID, *self.sample(rounds_done)) < self.row_fraction
