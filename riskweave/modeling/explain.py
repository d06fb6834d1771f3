"""Exact SHAP values for the model's log-odds, and feature importances derived from them.

A split on a feature outside the coalition weights its branches by their fractions of training rows,
as in Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree Ensembles"
(2018). Rows are explained within their partitions; only one total per feature and task is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, expr, inline, lit

from riskweave.functions.sql_text import number_array, text_literal
from riskweave.keys import APPLICANT_ID
from riskweave.modeling.binning import max_bin_count, to_bins
from riskweave.modeling.training_set import TrainingSet
from riskweave.modeling.trees import Booster, Tree
from riskweave.operators.arrays import (
    Batches,
    map_batches,
    create_small_dataframe,
    sum_over_batches,
    to_lists,
    to_matrix,
)
from riskweave.operators.sampling import VALID

TOP_FEATURES = 19

# Maps each feature on a root-to-leaf path to (mask of matching bins, fraction of matching rows).
Path = dict[int, tuple[np.ndarray, float]]


def _iter_leaf_paths(tree: Tree, bin_count: int) -> Iterator[tuple[float, Path]]:
    """Yield each leaf's value and the conditions on its path from the root."""
    goes_left = tree.goes_left(bin_count)
    stack: list[tuple[int, Path]] = [(0, {})]
    while stack:
        node, path = stack.pop()
        if tree.is_leaf(node):
            yield tree.value[node], path
            continue
        feature = tree.feature[node]
        bin_mask, fraction = path.get(feature, (True, 1.0))
        branches = {
            tree.left[node]: goes_left[node],
            tree.right[node]: ~goes_left[node],
        }
        for child, branch_mask in branches.items():
            condition = (
                bin_mask & branch_mask,
                fraction * tree.rows[child] / tree.rows[node],
            )
            stack.append((child, path | {feature: condition}))


@cache
def _build_quadrature_grid(
    conditions: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all patterns of satisfied conditions, and Gauss-Legendre points and weights on [0, 1]."""
    patterns = (np.arange(2**conditions) >> np.arange(conditions)[:, np.newaxis]) & 1
    points, weights = np.polynomial.legendre.leggauss((conditions + 1) // 2)
    return patterns, (points + 1) / 2, weights / 2


def _compute_shapley_weights(fractions: np.ndarray) -> np.ndarray:
    """Compute each condition's Shapley value for a unit leaf, per pattern of satisfied conditions.

    The probability of reaching the leaf is a product with one factor per condition: 0 or 1 if its
    feature is in the coalition, and its row fraction otherwise. Shapley weighting is equivalent to
    including each other feature with probability t, for t uniform on [0, 1]. The result is a
    low-degree polynomial in t, which a few quadrature points integrate exactly.
    """
    patterns, points, weights = _build_quadrature_grid(len(fractions))
    effect = patterns - fractions[:, np.newaxis]
    factors = fractions[:, np.newaxis, np.newaxis] + effect[:, :, np.newaxis] * points
    return effect * ((factors.prod(axis=0) / factors) @ weights)


def compute_shap_values(booster: Booster, bins: np.ndarray) -> np.ndarray:
    """Compute the SHAP value of every feature for each row of a binned matrix."""
    columns = np.ascontiguousarray(bins.T, dtype=np.intp)
    shap_values = np.zeros(columns.shape)
    bin_count = max_bin_count(booster.features)
    for tree in booster.trees:
        for value, path in _iter_leaf_paths(tree, bin_count):
            if not path:
                continue
            pattern = sum(
                (bin_mask * (1 << bit))[columns[feature]]
                for bit, (feature, (bin_mask, _)) in enumerate(path.items())
            )
            contributions = value * _compute_shapley_weights(
                np.array([fraction for _, fraction in path.values()])
            )
            for feature, by_pattern in zip(path, contributions):
                shap_values[feature] += by_pattern[pattern]
    return shap_values.T


def base_value(booster: Booster) -> float:
    """Return the SHAP base value: the mean log-odds over the training rows."""
    bin_count = max_bin_count(booster.features)
    weighted_values = (
        value * math.prod(fraction for _, fraction in path.values())
        for tree in booster.trees
        for value, path in _iter_leaf_paths(tree, bin_count)
    )
    return booster.intercept + math.fsum(weighted_values)


def explain(booster: Booster, features_df: DataFrame) -> DataFrame:
    """Return SHAP contributions, with one row per applicant and feature.

    An applicant's contributions and ``base_value`` sum to ``log_odds``.
    """

    def add_contributions(batches: Batches) -> Batches:
        for batch in batches:
            bins = to_bins(booster.features, to_matrix(batch["feature_value"]))
            batch = batch.append_column(
                "contribution", to_lists(compute_shap_values(booster, bins))
            )
            yield batch.append_column("log_odds", pa.array(booster.log_odds(bins)))

    values_df = features_df.select(
        APPLICANT_ID, number_array(booster.feature_names).alias("feature_value")
    )
    schema = f"""{APPLICANT_ID} long, feature_value array<double>, contribution array<double>,
        log_odds double"""
    names = expr(f"array({', '.join(map(text_literal, booster.feature_names))})")
    return (
        map_batches(values_df, add_contributions, schema)
        .withColumn("feature", names)
        .select(
            APPLICANT_ID,
            inline(arrays_zip("feature", "feature_value", "contribution")),
            lit(base_value(booster)).alias("base_value"),
            "log_odds",
        )
    )


def compute_feature_importances(
    booster: Booster, data: TrainingSet
) -> dict[str, float]:
    """Compute each feature's mean absolute SHAP value over the full validation split."""

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        totals += np.abs(compute_shap_values(booster, to_matrix(batch["bins"]))).sum(
            axis=0
        )

    totals = sum_over_batches(
        data.part(VALID).select("bins"), [len(booster.features)], accumulate
    )
    return dict(
        zip(booster.feature_names, (totals / max(data.counts.rows(VALID), 1)).tolist())
    )


def summarize_feature_effects(booster: Booster, data: TrainingSet) -> DataFrame:
    """Summarize which feature values raise or lower predicted risk over the full validation split.

    Returns one row per feature and non-empty bin, with its applicant count and mean contribution.
    """
    num_features = len(booster.features)
    bin_count = max_bin_count(booster.features)

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        bins = to_matrix(batch["bins"])
        cell_idx = (np.arange(num_features) * bin_count + bins).ravel()
        for total, weights in zip(
            totals, (None, compute_shap_values(booster, bins).ravel())
        ):
            total += np.bincount(cell_idx, weights, total.size).reshape(total.shape)

    valid_df = data.part(VALID).select("bins")
    counts, sums = sum_over_batches(valid_df, (2, num_features, bin_count), accumulate)
    rows = (
        (
            feature.name,
            bin_idx,
            feature.describe_bin(bin_idx),
            int(count),
            total / count,
        )
        for feature, feature_counts, feature_sums in zip(booster.features, counts, sums)
        for bin_idx, (count, total) in enumerate(zip(feature_counts, feature_sums))
        if count
    )
    schema = "feature string, bin int, covers string, applicants long, mean_contribution double"
    return create_small_dataframe(valid_df.sparkSession, rows, schema)


def build_importance_table(
    spark: SparkSession, importance: Mapping[str, float], top_n: int = TOP_FEATURES
) -> DataFrame:
    """Rank features by importance, breaking ties by name, and flag the first ``top_n``."""
    ranked = sorted(importance, key=lambda name: (-importance[name], name))
    rows = (
        (name, importance[name], rank, rank <= top_n)
        for rank, name in enumerate(ranked, 1)
    )
    schema = "feature string, importance double, importance_rank int, is_top boolean"
    return create_small_dataframe(spark, rows, schema)
