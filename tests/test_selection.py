"""Tests for feature selection rules, using synthetic inputs."""

import numpy as np
import pytest
from riskweave.selection.probes import (
    evaluate_against_noise,
    compute_noise_thresholds,
    probe_kinds,
)
from riskweave.selection.protected import (
    PROTECTED_NAMES,
    exclude_protected,
    warn_unmatched_protected_names,
)


def test_noise_threshold_is_interpolated_quantile_per_kind():
    probes = probe_kinds()
    count_probes = (name for name, kind in probes.items() if kind == "count")
    importance = dict.fromkeys(probes, 0.0) | dict(zip(count_probes, [1, 2, 3, 4, 14]))
    expected_thresholds = {"continuous": 0, "categorical": 0, "boolean": 0, "count": 12}
    assert compute_noise_thresholds(importance, probes) == pytest.approx(
        expected_thresholds
    )

    kinds = {"unused": "boolean", "weak": "boolean", "loans": "count"}
    decisions = evaluate_against_noise(
        importance | {"unused": 0, "weak": 0.01, "loans": 11}, kinds
    )
    assert [decision.feature for decision in decisions if not decision.dropped] == [
        "weak"
    ]


def test_missing_probe_raises():
    importance = dict.fromkeys(list(probe_kinds())[1:], 0.0)
    with pytest.raises(ValueError, match="probe_continuous_gaussian_0"):
        evaluate_against_noise(importance, {})


def test_protected_names_match_by_suffix_only():
    protected = ["flats_avg", "age_in_years", "def_30_cnt_social_circle"]
    allowed = ["b_avg_credit_sum", "reg_city_not_work_city", "ext_source_1"]
    assert exclude_protected(protected + allowed) == allowed


def test_unmatched_protected_name_logs_warning(caplog):
    assert warn_unmatched_protected_names(PROTECTED_NAMES[1:]) == ["code_gender"]
    assert "code_gender" in caplog.text
