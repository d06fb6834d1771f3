"""Queries that evaluate the three external scores as baseline predictors of default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskweave.features.application import EXTERNAL_SCORES
from riskweave.keys import TARGET
from riskweave.operators import ranking
from riskweave.operators.arrays import create_small_dataframe
from riskweave.sources.tables import read_table

SCORE_NAME = "score_name"


def _load_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load risk scores as ``1 - score``, since a higher external score means lower risk."""
    train_df = read_table(spark, data_dir, "application_train")
    return train_df.unpivot(TARGET, list(EXTERNAL_SCORES), SCORE_NAME, "value").select(
        SCORE_NAME, (1 - col("value")).alias("score"), (col(TARGET) == 1).alias("label")
    )


def _add_missing_score_rows(metrics_df: DataFrame) -> DataFrame:
    """Ensure every external score has a metrics row, even if all its values are null."""
    score_names_df = create_small_dataframe(
        metrics_df.sparkSession, zip(EXTERNAL_SCORES), f"{SCORE_NAME} string"
    )
    return score_names_df.join(metrics_df, SCORE_NAME, "left").fillna(
        0, ["scored_rows", "defaults", "non_defaults"]
    )


def _exact_metrics(spark: SparkSession, data_dir: str, *metric_cols: str) -> DataFrame:
    metrics_df = ranking.ranking_metrics(
        _load_risk_scores(spark, data_dir), [SCORE_NAME]
    )
    return _add_missing_score_rows(metrics_df).select(SCORE_NAME, *metric_cols)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold of each external score."""
    return ranking.pr_curve(_load_risk_scores(spark, data_dir), [SCORE_NAME])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision of each external score."""
    return _exact_metrics(
        spark, data_dir, "scored_rows", "defaults", "average_precision"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve of each external score."""
    return _exact_metrics(spark, data_dir, "defaults", "non_defaults", "roc_auc")


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each external score."""
    metric_cols = (
        "threshold",
        "best_f1",
        "precision",
        "recall",
        "flagged_rows",
        "true_positives",
    )
    return _exact_metrics(spark, data_dir, *metric_cols)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate each external score's average precision and ROC AUC to within 0.005."""
    estimates_df = ranking.approx_ranking_metrics(
        _load_risk_scores(spark, data_dir), [SCORE_NAME]
    )
    return _add_missing_score_rows(estimates_df).selectExpr(
        SCORE_NAME,
        "scored_rows",
        "defaults",
        "average_precision AS approx_average_precision",
        "roc_auc AS approx_roc_auc",
    )
