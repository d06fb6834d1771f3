"""Queries that train, evaluate, explain, tune and apply the credit default model."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from riskweave.keys import APPLICANT_ID, TARGET
from riskweave.modeling.evaluation import (
    Evaluation,
    Metrics,
    select_best_model,
    fit_model,
    sweep_tree_sizes,
)
from riskweave.modeling.explain import (
    summarize_feature_effects,
    explain,
    build_importance_table,
)
from riskweave.modeling.scorer import Scorer
from riskweave.modeling.tuning import search
from riskweave.operators.arrays import create_small_dataframe
from riskweave.operators.ranking import ranking_metrics
from riskweave.operators.rollup import (
    Features,
    join_summaries,
    extend,
    named,
    union_with_label,
)
from riskweave.operators.sampling import HOLDOUT, TRAIN, VALID, assign_split
from riskweave.plans import training
from riskweave.plans.scoring import score_applications
from riskweave.queries.preparation import build_model_inputs
from riskweave.runtime import map_concurrently


def _validation_rows(df: DataFrame) -> DataFrame:
    return df.filter(assign_split(APPLICANT_ID) == VALID)


def _literal_columns(data_type: str, **values: float | None) -> Features:
    return {name: lit(value).cast(data_type) for name, value in values.items()}


def _metrics_if_both_classes(metrics: Metrics) -> Metrics:
    return metrics if metrics.defaults and metrics.non_defaults else Metrics()


def fit_default_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the standard model on all features, and score every labelled applicant."""
    return fit_model(build_model_inputs(spark, data_dir, output).training_set()).scores


def learning_curve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the standard model's average precision per boosting round, until early stopping."""
    return fit_model(
        build_model_inputs(spark, data_dir, output).training_set()
    ).learning_curve()


def explain_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return feature contributions to the standard model's log-odds per validation applicant."""
    inputs = build_model_inputs(spark, data_dir, output)
    return explain(
        fit_model(inputs.training_set()).explainable, _validation_rows(inputs.train)
    )


def feature_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all features by their mean absolute contribution to the standard model."""
    evaluation = fit_model(build_model_inputs(spark, data_dir, output).training_set())
    return build_importance_table(spark, evaluation.importance)


def feature_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize how each feature's values affect the standard model's predicted default risk."""
    training_set = build_model_inputs(spark, data_dir, output).training_set()
    return summarize_feature_effects(fit_model(training_set).explainable, training_set)


def tree_size_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the standard model at three tree sizes and flag the best on the validation split."""
    candidates = sweep_tree_sizes(
        build_model_inputs(spark, data_dir, output).training_set()
    )
    best_model = select_best_model(candidates)

    def build_summary_row(candidate: Evaluation) -> tuple:
        fit = candidate.fit
        valid_metrics = candidate.metrics
        train_ap = candidate.metrics_of(TRAIN).average_precision or 0.0
        rounds = fit.best_round, len(fit.curve)
        metrics = train_ap, fit.best_ap, valid_metrics.roc_auc
        valid_counts = valid_metrics.scored_rows, valid_metrics.defaults
        return (
            fit.settings.num_leaves,
            *valid_counts,
            *rounds,
            *metrics,
            candidate is best_model,
        )

    schema = """leaves int, valid_rows long, valid_defaults long, best_round int, rounds_run int,
        train_ap double, valid_ap double, valid_auc double, chosen boolean"""
    return create_small_dataframe(
        spark, map_concurrently(spark, build_summary_row, candidates), schema
    )


def train_and_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the all-features baseline, and return its validation scores and metrics."""
    baseline = training.train_baseline(build_model_inputs(spark, data_dir, output))
    metrics = asdict(_metrics_if_both_classes(baseline.metrics))
    metric_names = (
        "average_precision",
        "roc_auc",
        "threshold",
        "best_f1",
        "precision",
        "recall",
    )
    return extend(
        _validation_rows(baseline.scores).drop("part"),
        {"flagged": col("probability") >= baseline.threshold},
        _literal_columns(
            "int",
            leaves=baseline.fit.settings.num_leaves,
            best_round=baseline.fit.best_round,
        ),
        _literal_columns("double", pos_weight=baseline.data.counts.pos_weight),
        _literal_columns("double", **{name: metrics[name] for name in metric_names}),
    )


def hyperparameter_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run 30 tuning trials on non-protected features and return learning curves and outcomes."""
    return search(
        build_model_inputs(spark, data_dir, output).fair_training_set()
    ).to_table(spark)


def tune_and_save_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune and save a model, and score the validation split before and after reloading it."""
    inputs = build_model_inputs(spark, data_dir, output)
    tuned = training.tune_and_save(inputs, inputs.fair_training_set())
    study = tuned.study
    best_model = tuned.winner
    settings = tuned.study.best_settings
    scorer = Scorer.load(spark, inputs.warehouse.root)
    reloaded_scores_df = scorer.score(_validation_rows(inputs.master_train))
    comparison_df = join_summaries(
        _validation_rows(best_model.scores).drop("part"),
        APPLICANT_ID,
        reloaded_scores_df.selectExpr(
            APPLICANT_ID, "probability AS reloaded_probability"
        ),
    )
    return extend(
        comparison_df,
        _literal_columns("int", trials=len(study.trials), best_trial=study.best_trial),
        _literal_columns("double", learning_rate=settings.learning_rate),
        _literal_columns(
            "int", num_leaves=settings.num_leaves, best_round=best_model.fit.best_round
        ),
        _literal_columns(
            "double", average_precision=best_model.metrics.average_precision
        ),
    )


def score_new_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a model without protected attributes, and write its scores for all new applications."""
    inputs = build_model_inputs(spark, data_dir, output, with_test=True)
    training.train_fair_model(inputs)
    return score_applications(inputs.master_test, inputs.warehouse)


def default_model_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save a pruned, fair, tuned model from raw tables, and compare the five stages."""
    return training.build_default_model(
        build_model_inputs(spark, data_dir, output, with_test=True)
    )


def stage_holdout_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline with a 20% holdout split for an unbiased evaluation of each stage.

    Returns every applicant's score per stage, with that stage's validation and holdout metrics.
    Holdout rows are classified using the threshold selected on the validation split.
    """
    inputs = replace(
        build_model_inputs(spark, data_dir, output, with_test=True), holdout_share=0.2
    )
    stages = training.fit_stages(inputs)
    is_default = col(TARGET) == 1

    def build_stage_report(numbered_stage: tuple[int, Evaluation]) -> DataFrame:
        stage_no, stage = numbered_stage
        valid, holdout = (
            _metrics_if_both_classes(stage.metrics_of(split))
            for split in (VALID, HOLDOUT)
        )
        precision = recall = f1 = None
        if valid.defaults and holdout.defaults:
            is_flagged = (col("part") == HOLDOUT) & (
                col("probability") >= valid.threshold
            )
            counts_df = stage.scores.filter(is_flagged).select(
                count("*"), count_if(is_default)
            )
            flagged_count, true_positives = counts_df.first()
            precision = true_positives / max(flagged_count, 1)
            recall = true_positives / holdout.defaults
            f1 = 2 * true_positives / (flagged_count + holdout.defaults)
        stage_cols = _literal_columns(
            "int", stage_no=stage_no, n_features=len(stage.data.features)
        )
        return extend(
            stage.scores.select(*named(stage_cols), "*"),
            _literal_columns(
                "double", valid_ap=valid.average_precision, threshold=valid.threshold
            ),
            _literal_columns(
                "double",
                holdout_ap=holdout.average_precision,
                holdout_auc=holdout.roc_auc,
            ),
            _literal_columns(
                "double",
                holdout_precision=precision,
                holdout_recall=recall,
                holdout_f1=f1,
            ),
        )

    reports = map_concurrently(
        spark, build_stage_report, enumerate(stages.values(), start=1)
    )
    return union_with_label(dict(zip(stages, reports)), "stage")


def export_model_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a model without protected attributes, and export its trees as a table of nodes."""
    inputs = build_model_inputs(spark, data_dir, output)
    return training.export_trees(inputs, training.train_fair_model(inputs).data)


def logistic_baseline_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return log-odds and validation metrics for the tree model and a logistic regression."""

    def add_validation_metrics(scores_df: DataFrame) -> DataFrame:
        validation_df = _validation_rows(scores_df).selectExpr(
            "part", "log_odds AS score", f"{TARGET} = 1 AS label"
        )
        row = ranking_metrics(validation_df, ["part"]).drop("part").first()
        metrics = _metrics_if_both_classes(
            Metrics(**row.asDict()) if row else Metrics()
        )
        return extend(
            scores_df,
            _literal_columns(
                "double",
                average_precision=metrics.average_precision,
                roc_auc=metrics.roc_auc,
            ),
        )

    scores_by_model = training.fit_trees_and_logistic(
        build_model_inputs(spark, data_dir, output)
    )
    return union_with_label(
        {name: add_validation_metrics(df) for name, df in scores_by_model.items()},
        "model",
    )
