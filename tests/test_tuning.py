"""Tests for early stopping and pruning rules, using synthetic learning curves."""

from statistics import median

from hypothesis import settings

from riskweave.modeling.curves import best_rounds, stopping_round
from riskweave.modeling.settings import BoosterSettings

BASE_SETTINGS = BoosterSettings(max_rounds=60)


def test_tied_score_is_not_an_improvement():
    assert best_rounds([0.1, 0.3, 0.3, 0.2, 0.4]) == [1, 2, 2, 2, 5]
    assert stopping_round([0.1] + [0.3] * 15, BASE_SETTINGS) is None
    assert stopping_round([0.1] + [0.3] * 16 + [0.9], BASE_SETTINGS) == 17
    assert stopping_round(range(100), BASE_SETTINGS) == 60


def simulate_sequential_trials(curves):
    completed = []
    for curve in curves:
        for round_num in range(1, len(curve) + 1):
            best = max(curve[:round_num])
            if round_num == 60 or round_num - (curve.index(best) + 1) == 15:
                completed.append(curve[:round_num])
                break
            prior_scores = [
                other[round_num - 1] for other in completed if len(other) >= round_num
            ]
            if (
                len(completed) >= 5
                and round_num > 20
                and prior_scores
                and best < median(prior_scores)
            ):
                break
        yield round_num
