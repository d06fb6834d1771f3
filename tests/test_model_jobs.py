"""End-to-end tests of the modelling jobs from raw tables, evaluated on held-out applicants."""

from dataclasses import replace

import numpy as np
import pytest
from riskweave.modeling.settings import BoosterSettings
from riskweave.queries import modeling
from riskweave.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import assert_values

MIN_AUC = 0.55


def test_default_model_scores_every_applicant(spark, medium_dir):
    scores = modeling.fit_default_model(spark, medium_dir).toPandas()
    valid = scores[scores.part == "valid"]
    assert scores.sk_id_curr.nunique() == len(scores) == 2000
    assert scores.probability.between(0, 1).all()
    assert brute_force.roc_auc(valid.probability, valid.target) > MIN_AUC


def test_learning_curve_ends_at_early_stopping_round(spark, odd_dir):
    curve = modeling.learning_curve(spark, odd_dir).toPandas()
    assert list(curve.round_no) == list(range(1, len(curve) + 1))
    assert (curve.best_so_far == curve.valid_ap.cummax()).all()
    assert (
        list(curve.index[curve.is_best])
        == [curve.valid_ap.idxmax()]
        == [len(curve) - 16]
    )
    assert list(curve.index[curve.rounds_since_best == 15]) == [len(curve) - 1]


def test_sweep_selects_smallest_tree_size_with_best_ap(spark, odd_dir):
    sweep = modeling.tree_size_sweep(spark, odd_dir).toPandas()
    assert list(sweep.leaves) == [31, 63, 127]
    assert list(sweep.index[sweep.chosen]) == [sweep.valid_ap.idxmax()]
    assert (sweep.rounds_run == sweep.best_round + 15).all()


def test_importances_and_effects_match_aggregated_contributions(spark, medium_dir):
    contribs = modeling.explain_predictions(spark, medium_dir).toPandas()
    by_applicant = contribs.groupby("sk_id_curr")
    assert (by_applicant.feature.nunique() == 274).all()
    total = by_applicant.contribution.sum() + by_applicant.base_value.first()
    np.testing.assert_allclose(total, by_applicant.log_odds.first(), atol=1e-9)

    ranked = (
        modeling.feature_importance(spark, medium_dir).toPandas().set_index("feature")
    )
    mean_abs_contrib = contribs.contribution.abs().groupby(contribs.feature).mean()
    np.testing.assert_allclose(
        ranked.importance, mean_abs_contrib[ranked.index], atol=1e-12
    )
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance["flag_mobil"] == 0
    )
    assert ranked.index[ranked.is_top].str.startswith("ext_source").any()

    effects = (
        modeling.feature_effects(spark, medium_dir)
        .where("covers = 'missing'")
        .toPandas()
    )
    null_effects = (
        contribs[contribs.feature_value.isna()].groupby("feature").contribution.mean()
    )
    np.testing.assert_allclose(
        effects.mean_contribution, null_effects[effects.feature], atol=1e-12
    )


def test_search_reports_thirty_trials(spark, odd_dir):
    trials = modeling.hyperparameter_search(spark, odd_dir).toPandas()
    complete = trials[trials.state == "complete"]
    assert list(trials.trial) == list(range(30)) and list(complete.trial[:5]) == list(
        range(5)
    )
    assert (trials.best_ap == trials.curve.map(max)).all()
    assert (complete.curve.map(len) == complete.best_round + 15).all()
    assert (trials.curve[trials.state == "pruned"].map(len) > 20).all()
    assert list(trials.index[trials.is_best]) == [complete.best_ap.idxmax()]


def test_tuned_model_scores_the_same_after_loading(spark, odd_dir, tmp_path):
    scores = modeling.tune_and_save_model(spark, odd_dir, str(tmp_path)).toPandas()
    best = Warehouse(spark, tmp_path).read("tuning_trials").where("is_best").first()
    assert (scores.probability == scores.reloaded_probability).all()
    refit_ap = brute_force.average_precision(scores.probability, scores.target)
    assert refit_ap == pytest.approx(best.best_ap)
    assert_values(
        scores.iloc[0], {"best_trial": best.trial, "best_round": best.best_round}
    )


def traverse_tree(nodes, matrix, row_mask, node_id=0):
    """Traverse a tree's node table, yielding each node and a mask of the rows that reach it."""
    node = nodes[node_id]
    yield node, row_mask
    if node.feature is not None:
        values = matrix[node.feature].astype(float)
        matches_split = (
            values <= node.threshold
            if node.left_codes is None
            else values.isin(node.left_codes)
        )
        left_mask = np.where(values.isna(), node.missing_left, matches_split)
        yield from traverse_tree(nodes, matrix, row_mask & left_mask, node.left_id)
        yield from traverse_tree(nodes, matrix, row_mask & ~left_mask, node.right_id)


def test_logistic_scores_match_saved_coefficients(
    spark, medium_dir, medium_inputs, tmp_path
):
    scores = modeling.logistic_baseline_comparison(spark, medium_dir, str(tmp_path))
    scores = scores.orderBy("sk_id_curr").toPandas()
    matrix = medium_inputs.train.orderBy("sk_id_curr").toPandas().astype(float)
    log_odds = 0
    for feature, term, code, weight in (
        Warehouse(spark, tmp_path).read("logistic_coefficients").collect()
    ):
        values = matrix[feature or "target"]
        term_values = {
            "intercept": 1,
            "slope": values.fillna(0),
            "missing": values.isna(),
            "code": values == code,
        }
        log_odds = log_odds + weight * term_values[term]
    np.testing.assert_allclose(
        log_odds, scores.log_odds[scores.model == "logistic"], atol=1e-8
    )
    for model in "trees", "logistic":
        valid = scores[(scores.model == model) & (scores.part == "valid")]
        assert valid.roc_auc.iloc[0] == pytest.approx(
            brute_force.roc_auc(valid.log_odds, valid.target)
        )
        assert valid.roc_auc.iloc[0] > MIN_AUC
