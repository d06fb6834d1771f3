"""Deterministic samples and splits, derived from a unique key and independent of row order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from riskweave.functions.draws import DEFAULT_SEED, uniform

TRAIN = "train"
VALID = "valid"
HOLDOUT = "holdout"
VALID_FRACTION = 0.2


def assign_split(
    key: str,
    valid_share: float = VALID_FRACTION,
    holdout_share: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign each row independently to the train, validation or holdout split.

    The validation split drives early stopping, feature selection and tuning, so its metrics are
    optimistic. ``holdout_share`` reserves rows whose labels are not used by any of those steps.
    """
    random_value = uniform(key, "split", seed)
    is_valid_or_holdout = random_value < valid_share + holdout_share
    return (
        when(random_value < valid_share, VALID)
        .when(is_valid_or_holdout, HOLDOUT)
        .otherwise(TRAIN)
    )


def sample_exact(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Selects the rows with the smallest random values. Each task pre-filters its rows, so the final
    sort processes only slightly more than ``size`` rows regardless of the number of tasks.
    """
    row_count = df.count()
    if row_count <= size:
        return df
    random_value = uniform(key, "sample", seed)
    fraction = (size + 6 * math.sqrt(size) + 10) / row_count
    while df.filter(random_value < fraction).count() < size:
        fraction *= 2
    return df.filter(random_value < fraction).orderBy(random_value, key).limit(size)
