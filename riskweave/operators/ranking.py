"""Ranking metrics for binary classifiers: precision, recall, AP, ROC AUC and best F1.

Each function takes a DataFrame with a numeric ``score`` and a boolean ``label``, and evaluates each
group of the ``by`` columns separately. Rows with a null score are excluded. A threshold flags all
rows scoring at or above it, so ties are flagged together. Passing ``max_group_size``, if known, can
save a pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from riskweave.functions.aggregates import ratio_of_sums, row_count, sum_or_zero
from riskweave.functions.scalar import safe_divide
from riskweave.operators.rollup import Features, extend, aggregate_by_key
from riskweave.operators.running import (
    fits_one_range,
    compute_range_bounds,
    add_running_totals,
)
from riskweave.runtime import checkpoint

# Avoids division by zero in F1 when precision and recall are both 0.
F1_EPSILON = 1e-9

GRID_STEPS = 2**14


def _accumulate_threshold_counts(
    counts_df: DataFrame, by: Sequence[str], bounds: Sequence[float]
) -> DataFrame:
    """Compute running totals, precision and recall from per-threshold row and positive counts."""
    cumulative_df = add_running_totals(
        counts_df, by, "threshold", ["rows", "positives"], bounds, descending=True
    ).withColumnsRenamed(
        {"running_rows": "flagged_rows", "running_positives": "true_positives"}
    )
    rates = {
        "precision": safe_divide("true_positives", "flagged_rows"),
        "recall": safe_divide("true_positives", "total_positives"),
    }
    return extend(cumulative_df, rates)


def _threshold_count_aggregates() -> Features:
    return {"rows": row_count(), "positives": count_if("label")}


def _compute_threshold_counts(
    scored_df: DataFrame, by: Sequence[str], max_group_size: int | None
) -> DataFrame:
    scored_df = scored_df.filter(isnotnull("score")).withColumnRenamed(
        "score", "threshold"
    )
    counts_df = aggregate_by_key(
        scored_df, [*by, "threshold"], _threshold_count_aggregates()
    )
    if fits_one_range(max_group_size):
        return _accumulate_threshold_counts(counts_df, by, ())
    # Range partitioning reads the counts several times. Checkpoint to avoid expensive rescoring.
    counts_df = checkpoint(counts_df)
    return _accumulate_threshold_counts(
        counts_df, by, compute_range_bounds(counts_df, "threshold")
    )


def _pair_fraction(pair_count: Column) -> Column:
    """Sum ``pair_count`` over thresholds and divide by the number of positive-negative pairs."""
    positives = F.sum("positives").cast("double")
    return safe_divide(F.sum(pair_count), positives * (F.sum("rows") - positives))


def _average_precision() -> Features:
    weighted_precision = col("positives") * col("precision")
    return {"average_precision": ratio_of_sums(weighted_precision, "positives")}


def _auc_aggregates() -> Features:
    positives = col("positives")
    negatives = col("rows") - positives
    return {
        "scored_rows": sum_or_zero("rows"),
        "defaults": sum_or_zero(positives),
        "non_defaults": sum_or_zero(negatives),
        **_average_precision(),
        "roc_auc": _pair_fraction(negatives * (col("true_positives") - positives / 2)),
    }


def pr_curve(
    scored_df: DataFrame, by: Sequence[str] = (), max_group_size: int | None = None
) -> DataFrame:
    """Compute exact precision and recall at every distinct score."""
    return _compute_threshold_counts(scored_df, by, max_group_size).select(
        *by, "flagged_rows", "threshold", "true_positives", "precision", "recall"
    )


def average_precision(
    scored_df: DataFrame, by: Sequence[str] = (), max_group_size: int | None = None
) -> DataFrame:
    """Sum precision weighted by the increase in recall, without interpolation or binning."""
    return aggregate_by_key(
        _compute_threshold_counts(scored_df, by, max_group_size),
        by,
        _average_precision(),
    )


def ranking_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), max_group_size: int | None = None
) -> DataFrame:
    """Compute exact average precision, ROC AUC and the best-F1 threshold, one row per group.

    ROC AUC counts a tied pair as half. Ties in F1 are broken by the lowest threshold. Undefined
    metrics are null.
    """
    precision = col("precision")
    recall = col("recall")
    f1 = 2 * precision * recall / (precision + recall + F1_EPSILON)
    metric_cols = ["precision", "recall", "flagged_rows", "true_positives"]
    candidate = struct(
        f1.alias("best_f1"), -col("threshold"), "threshold", *metric_cols
    )
    best_f1_agg = {"best": F.max(when(recall.isNotNull(), candidate))}
    auc_aggs = _auc_aggregates()
    return aggregate_by_key(
        _compute_threshold_counts(scored_df, by, max_group_size),
        by,
        auc_aggs,
        best_f1_agg,
    ).select(
        *by,
        *auc_aggs,
        *(f"best.{name}" for name in ("threshold", "best_f1", *metric_cols)),
    )


def approx_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), tolerance: float = 0.005
) -> DataFrame:
    """Estimate AP and ROC AUC within ``tolerance``, usually with one scan and no full sort.

    Scores in [0, 1] are counted in fixed-width bins, so each task shuffles a few thousand rows.
    Only the order within a bin is lost, and its best and worst cases bound the error. Falls back to
    exact metrics if any group's bound exceeds the tolerance, e.g. for tightly clustered scores.
    """
    scored_df = scored_df.filter(isnotnull("score"))
    score_bin = floor(least(greatest("score", lit(0.0)), lit(1.0)) * GRID_STEPS)
    mixed_scores_agg = {"mixed": F.min("score") < F.max("score")}
    binned_df = scored_df.withColumn("threshold", score_bin)
    cumulative_df = _accumulate_threshold_counts(
        aggregate_by_key(
            binned_df,
            [*by, "threshold"],
            _threshold_count_aggregates(),
            mixed_scores_agg,
        ),
        by,
        (),
    )

    positives = col("positives")
    true_positives = col("true_positives")
    flagged = col("flagged_rows")
    negatives = col("rows") - positives
    ambiguous_positives = when(col("mixed"), positives).otherwise(0).cast("double")
    best_precision = safe_divide(true_positives, flagged - negatives)
    worst_precision = safe_divide(
        true_positives - positives + 1, flagged - positives + 1
    )
    error_bound = greatest(
        safe_divide(
            F.sum(ambiguous_positives * (best_precision - worst_precision)),
            F.sum(positives),
        ),
        _pair_fraction(ambiguous_positives * negatives / 2),
        lit(0.0),
    )
    auc_aggs = _auc_aggregates()
    estimates_df = checkpoint(
        aggregate_by_key(
            cumulative_df, by, auc_aggs, {"certain": error_bound <= tolerance}
        )
    )
    if estimates_df.filter("NOT certain").isEmpty():
        return estimates_df.drop("certain")
    return ranking_metrics(scored_df, by).select(*by, *auc_aggs)
