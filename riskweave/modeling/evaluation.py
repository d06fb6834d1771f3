"""Model evaluation and tree size tuning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskweave.keys import APPLICANT_ID, TARGET
from riskweave.modeling.blocks import scored_part
from riskweave.modeling.boosting import FitResult, fit_many, with_train_counts
from riskweave.modeling.curves import best_rounds, precision_curves
from riskweave.modeling.explain import compute_feature_importances
from riskweave.modeling.settings import BoosterSettings
from riskweave.modeling.training_set import TrainingSet
from riskweave.modeling.trees import Booster
from riskweave.operators.arrays import create_small_dataframe
from riskweave.operators.ranking import ranking_metrics
from riskweave.operators.sampling import TRAIN, VALID
from riskweave.runtime import checkpoint

DEFAULT_TREE_SIZES = (31, 63, 127)

# Decision threshold used when the validation split has no defaults to tune one on.
FALLBACK_THRESHOLD = 0.5


@dataclass(frozen=True)
class Metrics:
    """Unweighted ranking metrics for one data split. Undefined metrics are None."""

    scored_rows: int = 0
    defaults: int = 0
    non_defaults: int = 0
    average_precision: float | None = None
    roc_auc: float | None = None
    threshold: float | None = None
    best_f1: float | None = None
    precision: float | None = None
    recall: float | None = None
    flagged_rows: int | None = None
    true_positives: int | None = None


@dataclass(frozen=True)
class Evaluation:
    """A fitted model and its dataset. Evaluation results are computed lazily."""

    data: TrainingSet
    fit: FitResult

    @cached_property
    def scores(self) -> DataFrame:
        """The probability of default for every labelled applicant, with its label and split."""
        probability = self.fit.booster.probability_from_bins().alias("probability")
        return checkpoint(
            self.data.rows.select(
                APPLICANT_ID, col(TARGET).cast("bigint"), "part", probability
            )
        )

    def metrics_of(self, split: str) -> Metrics:
        split_df = self.scores.filter(col("part") == split)
        scored_df = split_df.selectExpr(
            "part", "probability AS score", f"{TARGET} = 1 AS label"
        )
        row = (
            ranking_metrics(scored_df, ["part"], self.data.counts.rows(split))
            .drop("part")
            .first()
        )
        return Metrics(**row.asDict()) if row else Metrics()

    @cached_property
    def metrics(self) -> Metrics:
        return self.metrics_of(VALID)

    @property
    def threshold(self) -> float:
        """The probability threshold that maximizes F1 on the validation split."""
        return (
            FALLBACK_THRESHOLD
            if self.metrics.threshold is None
            else self.metrics.threshold
        )

    @cached_property
    def explainable(self) -> Booster:
        """The model at its best round, with the node row counts required for SHAP values."""
        return with_train_counts(self.fit.booster, self.data)

    @cached_property
    def importance(self) -> dict[str, float]:
        return compute_feature_importances(self.explainable, self.data)

    def learning_curve(self) -> DataFrame:
        """Return the training and validation average precision after each completed round."""
        model = self.fit.all_rounds
        valid_curve = self.fit.curve
        final_best = self.fit.best_round
        with scored_part(self.data, TRAIN, 1, model.intercept) as train:
            train_curve = precision_curves(train, {0: model.trees})[0]
        points = enumerate(
            zip(train_curve, valid_curve, best_rounds(valid_curve)), start=1
        )
        rows = (
            (
                round_no,
                train_ap,
                valid_ap,
                valid_curve[best - 1],
                round_no - best,
                round_no == final_best,
            )
            for round_no, (train_ap, valid_ap, best) in points
        )
        schema = """round_no int, train_ap double, valid_ap double, best_so_far double,
            rounds_since_best int, is_best boolean"""
        return create_small_dataframe(self.data.rows.sparkSession, rows, schema)


def fit_model(
    data: TrainingSet, settings: BoosterSettings = BoosterSettings()
) -> Evaluation:
    """Fit one model on the training split, with early stopping on the validation split."""
    return Evaluation(data, *fit_many(data, [settings]))


def sweep_tree_sizes(
    data: TrainingSet,
    base_settings: BoosterSettings = BoosterSettings(),
    sizes: Sequence[int] = DEFAULT_TREE_SIZES,
) -> list[Evaluation]:
    """Fit one model per tree size, smallest first, using the same data split and class weight."""
    settings = [
        replace(base_settings, num_leaves=num_leaves) for num_leaves in sorted(sizes)
    ]
    return [Evaluation(data, fit) for fit in fit_many(data, settings)]


def select_best_model(candidates: Sequence[Evaluation]) -> Evaluation:
    """Return the candidate with the highest validation average precision (the first on ties)."""
    return max(candidates, key=lambda candidate: candidate.fit.best_ap)


def tune_tree_size(
    data: TrainingSet, base_settings: BoosterSettings = BoosterSettings()
) -> Evaluation:
    return select_best_model(sweep_tree_sizes(data, base_settings))
