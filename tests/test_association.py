"""Test exact decile binning and Cramér's V against a pandas reference."""

import numpy as np
import pandas as pd
import pytest

from riskweave.operators.association import compute_associations


def assign_groups(values: pd.Series, is_categorical: bool) -> pd.Series:
    values = values.astype(float)
    if not is_categorical and values.nunique() > 10:
        values = 10 * (values.rank(method="min") - 1) // values.count()
    return values.fillna(np.inf)


def expected_association(pdf, first_col, second_col, categorical_cols=()):
    counts = pd.crosstab(
        *(
            assign_groups(pdf[name], name in categorical_cols)
            for name in (first_col, second_col)
        )
    ).to_numpy()
    if min(counts.shape) < 2:
        return *counts.shape, None
    phi_squared = (
        counts**2 / np.outer(counts.sum(axis=1), counts.sum(axis=0))
    ).sum() - 1
    return *counts.shape, pytest.approx(
        np.sqrt(max(phi_squared, 0) / (min(counts.shape) - 1)), abs=1e-7
    )


def test_deciles_are_exact_for_clustered_tied_and_negative_values(spark):
    base = np.random.default_rng(2).normal(size=3001)
    pdf = pd.DataFrame(
        {
            "crowded": 1e9 + base / 100,
            "tied": np.where(base > 0.3, np.nan, base.round(1) * (base < -0.5)),
            "code": (base * 9).round().astype(int),
            "empty": np.nan,
            "other": np.sin(base * 2),
        }
    )
    for actual in compute_associations(
        spark.createDataFrame(pdf), list(pdf)[:-1], ["other"], ["code"]
    ):
        expected = expected_association(pdf, actual.first, "other", ["code"])
        assert (actual.first_groups, actual.second_groups, actual.strength) == expected
