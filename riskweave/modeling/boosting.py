"""Class-weighted gradient boosting with log loss and early stopping on average precision.

MLlib's ``GBTClassifier`` cannot resume a fit, stops only on its own loss and has no leaf penalties,
so the boosting loop is implemented here (see :mod:`riskweave.modeling.growth` for the trees).
Multiple models train together, sharing the passes for tree growth, evaluation and checkpointing.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa

from riskweave.modeling.blocks import SplitRules, ScoredSplit, scored_part
from riskweave.modeling.curves import best_rounds, precision_curves, stopping_round
from riskweave.modeling.growth import (
    grow_trees_from_specs,
    grow_trees,
    get_splittable_feature_indices,
)
from riskweave.modeling.settings import BoosterSettings
from riskweave.modeling.training_set import SplitCounts, TrainingSet
from riskweave.modeling.trees import Booster, Tree
from riskweave.operators.arrays import sum_over_batches, to_matrix
from riskweave.operators.sampling import TRAIN, VALID
from riskweave.runtime import map_concurrently, run_concurrently

# Maps the current validation curves to each model's final round, or None to continue training.
StoppingRule = Callable[
    [Sequence[Sequence[float]], Sequence[BoosterSettings]], Sequence[int | None]
]

# After this many rounds, new trees are evaluated and applied to the cached log-odds.
# Stopping rules still check every round, and trees past the stopping round are discarded.
CHECKPOINT_EVERY_TREES = 7

# Models train in up to this many groups. While one selects its splits, the others use the cluster.
MAX_CONCURRENT_GROUPS = 3


@dataclass(frozen=True)
class FitResult:
    """A completed fit, with all boosting rounds and the validation average precision after each."""

    settings: BoosterSettings
    all_rounds: Booster
    curve: tuple[float, ...]

    @property
    def best_round(self) -> int:
        return best_rounds(self.curve)[-1]

    @property
    def best_ap(self) -> float:
        return max(self.curve)

    @property
    def booster(self) -> Booster:
        """The model truncated to its best round."""
        return self.all_rounds.first_rounds(self.best_round)


def stop_each_on_its_own(
    curves: Sequence[Sequence[float]], settings: Sequence[BoosterSettings]
) -> list[int | None]:
    return list(map(stopping_round, curves, settings))


def fit_many(
    data: TrainingSet,
    settings: Sequence[BoosterSettings],
    stopping_rule: StoppingRule = stop_each_on_its_own,
) -> list[FitResult]:
    """Fit one model per entry in ``settings``, with the same results as fitting each separately."""
    spark = data.rows.sparkSession
    intercept = _intercept(data.counts)
    trees: list[list[Tree]] = [[] for _ in settings]
    curves: list[list[float]] = [[] for _ in settings]

    with (
        scored_part(data, TRAIN, len(settings), intercept) as train,
        scored_part(data, VALID, len(settings), intercept) as valid,
    ):

        def train_rounds(due: Mapping[int, range]) -> Mapping[int, list[Tree]]:
            train.catch_up({model: trees[model] for model in due})
            groups = filter(
                None,
                (
                    dict([*due.items()][offset::MAX_CONCURRENT_GROUPS])
                    for offset in range(MAX_CONCURRENT_GROUPS)
                ),
            )
            return ChainMap(
                *map_concurrently(
                    spark, partial(_grow_next_trees, train, data, settings), groups
                )
            )

        def evaluate(models: Sequence[int]) -> dict[int, list[float]]:
            valid.catch_up(
                {model: trees[model][: len(curves[model])] for model in models}
            )
            pending_trees = {
                model: trees[model][len(curves[model]) :] for model in models
            }
            return precision_curves(valid, pending_trees) if pending_trees else {}

        while None in (last_rounds := stopping_rule(curves, settings)):
            active = [model for model, end in enumerate(last_rounds) if end is None]
            to_evaluate = [
                model for model in active if len(trees[model]) > len(curves[model])
            ]
            # With few active models, overlap training and evaluation to avoid idle cores.
            to_train = (
                [] if to_evaluate and len(active) > MAX_CONCURRENT_GROUPS else active
            )
            due = {
                model: rounds
                for model in to_train
                if (
                    rounds := _get_pending_rounds(
                        len(trees[model]), curves[model], settings[model]
                    )
                )
            }
            new_trees, new_scores = run_concurrently(
                spark, partial(train_rounds, due), partial(evaluate, to_evaluate)
            )
            for model in active:
                trees[model] += new_trees.get(model, [])
                curves[model] += new_scores.get(model, [])

    return [
        FitResult(
            params,
            Booster(data.features, intercept, tuple(ensemble[:end])),
            tuple(curve[:end]),
        )
        for params, ensemble, curve, end in zip(settings, trees, curves, last_rounds)
    ]


def with_train_counts(booster: Booster, data: TrainingSet) -> Booster:
    """Return the model with node counts over all training rows instead of each tree's sample."""
    max_nodes = max(map(len, booster.trees))

    def add_leaf_counts(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        bins = to_matrix(batch["bins"])
        for counts, tree in zip(totals, booster.trees):
            counts += np.bincount(tree.leaves_of(bins), minlength=max_nodes)

    totals = sum_over_batches(
        data.part(TRAIN).select("bins"),
        (len(booster.trees), max_nodes),
        add_leaf_counts,
    )
    trees_with_counts = zip(booster.trees, totals.astype(np.int64))
    trees = tuple(
        replace(tree, rows=tree.summed_upwards(counts))
        for tree, counts in trees_with_counts
    )
    return replace(booster, trees=trees)


def _grow_next_trees(
    train: ScoredSplit,
    data: TrainingSet,
    settings: Sequence[BoosterSettings],
    due: Mapping[int, range],
) -> dict[int, list[Tree]]:
    """Grow trees for the pending rounds in ``due``, batching each round across models."""
    feature_indices = get_splittable_feature_indices(data)
    new_trees: dict[int, list[Tree]] = {model: [] for model in due}
    pending_rules: dict[int, list[SplitRules]] = {model: [] for model in due}
    while tree_specs := [
        (model, spec)
        for model, rounds in due.items()
        if len(new_trees[model]) < len(rounds)
        for spec in grow_trees(
            feature_indices, data, settings[model], rounds[len(new_trees[model])]
        )
    ]:
        for (model, _), tree in zip(
            tree_specs, grow_trees_from_specs(train, data, tree_specs, pending_rules)
        ):
            new_trees[model].append(tree)
            pending_rules[model] += train.rules([tree])
    return new_trees


def _get_pending_rounds(
    n_completed: int, curve: Sequence[float], settings: BoosterSettings
) -> range:
    """Return the next rounds to train, up to the next checkpoint or the earliest possible stop."""
    best_round = max(best_rounds(curve), default=1)
    earliest_stop = min(best_round + settings.patience, settings.max_rounds)
    return range(
        n_completed,
        min(n_completed + CHECKPOINT_EVERY_TREES, max(earliest_stop, len(curve) + 1)),
    )


def _intercept(counts: SplitCounts) -> float:
    """Return 0, since classes are weighted equally, or smoothed log-odds if there is one class."""
    defaults = counts.defaults(TRAIN)
    non_defaults = counts.rows(TRAIN) - defaults
    return (
        0.0
        if defaults and non_defaults
        else math.log((defaults + 1) / (non_defaults + 1))
    )
