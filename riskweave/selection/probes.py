"""Noise probes: random columns whose importance sets the selection threshold for real features.

Tree models favour high-cardinality features, so each feature is compared with probes of the
same kind.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from riskweave.functions.draws import DEFAULT_SEED, gaussian, poisson, uniform
from riskweave.keys import APPLICANT_ID
from riskweave.operators.rollup import extend
from riskweave.preparation.matrices import BOOLEAN, CATEGORICAL, CONTINUOUS, COUNT

PROBES_PER_KIND = 5
PROBE_CATEGORIES = 5
PROBE_COUNT_MEAN = 5.0

# A feature's importance must exceed this quantile of the probe importances for its kind.
NOISE_QUANTILE = 0.95

# Probe name prefixes by feature kind. If a kind has two, its probes alternate between them.
_PROBE_PREFIXES = {
    CONTINUOUS: ("probe_continuous_gaussian", "probe_continuous_uniform"),
    CATEGORICAL: ("probe_categorical",),
    BOOLEAN: ("probe_boolean",),
    COUNT: ("probe_count_poisson",),
}


def probe_kinds(per_kind: int = PROBES_PER_KIND) -> dict[str, str]:
    """Map each probe name to its feature kind."""
    return {
        f"{prefixes[i % len(prefixes)]}_{i}": kind
        for kind, prefixes in _PROBE_PREFIXES.items()
        for i in range(per_kind)
    }


def _noise_column(name: str, kind: str, seed: int) -> Column:
    if kind == COUNT:
        return poisson(APPLICANT_ID, name, PROBE_COUNT_MEAN, seed)
    if kind == CATEGORICAL:
        return (uniform(APPLICANT_ID, name, seed) * PROBE_CATEGORIES).cast("int")
    if kind == BOOLEAN:
        return uniform(APPLICANT_ID, name, seed) < 0.5
    return (gaussian if "gaussian" in name else uniform)(APPLICANT_ID, name, seed).cast(
        "float"
    )


def with_probes(
    df: DataFrame, per_kind: int = PROBES_PER_KIND, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the probe columns. Values are deterministic per applicant across runs and tables."""
    return extend(
        df,
        {n: _noise_column(n, kind, seed) for n, kind in probe_kinds(per_kind).items()},
    )


@dataclass(frozen=True)
class NoiseTestResult:
    feature: str
    is_probe: bool
    kind: str
    importance: float
    threshold: float
    dropped: bool


def compute_noise_thresholds(
    importance: Mapping[str, float],
    probes: Mapping[str, str],
    quantile: float = NOISE_QUANTILE,
) -> dict[str, float]:
    """Compute each kind's threshold as a linearly interpolated quantile of probe importances."""
    missing = [name for name in probes if name not in importance]
    if missing:
        raise ValueError(f"The model was fitted without the probes {missing}")
    return {
        kind: float(
            np.quantile([importance[n] for n in probes if probes[n] == kind], quantile)
        )
        for kind in _PROBE_PREFIXES
    }


def evaluate_against_noise(
    importance: Mapping[str, float],
    kinds: Mapping[str, str],
    per_kind: int = PROBES_PER_KIND,
) -> list[NoiseTestResult]:
    """Evaluate every feature and probe. Only features above their kind's threshold are kept."""
    probes = probe_kinds(per_kind)
    thresholds = compute_noise_thresholds(importance, probes)
    return [
        NoiseTestResult(
            feature=name,
            is_probe=name in probes,
            kind=kind,
            importance=importance[name],
            threshold=thresholds[kind],
            dropped=name in probes or importance[name] <= thresholds[kind],
        )
        for name, kind in {**kinds, **probes}.items()
    ]
