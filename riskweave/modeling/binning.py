"""Discretise features into small integer bins, computed once and reused across fits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MISSING_BIN = 0
# An ordered feature has up to 63 bins for non-missing values.
MAX_BIN_EDGES = 62

BIN, BINS_TYPE = np.int16, "array<smallint>"


@dataclass(frozen=True)
class BinnedFeature:
    """A feature and its bin edges or category codes (``landmarks``). Bin 0 holds missing values.

    An ordered feature has one bin per upper edge and one above the last edge. A categorical feature
    has one bin per code in the training split and one for unseen codes. ``has_missing`` indicates
    whether the feature is missing in any training row.
    """

    name: str
    categorical: bool
    landmarks: np.ndarray
    has_missing: bool = True

    def __post_init__(self) -> None:
        if self.bin_count > np.iinfo(BIN).max:
            raise ValueError(
                f"{self.name} has {len(self.landmarks)} codes, too many for a category"
            )

    @property
    def bin_count(self) -> int:
        return len(self.landmarks) + 2

    def bins_of(self, values: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.landmarks, values)
        if self.categorical:
            indices[~np.isin(values, self.landmarks)] = len(self.landmarks)
        return np.where(np.isnan(values), MISSING_BIN, indices + 1)

    def describe_bin(self, bin_index: int) -> str:
        """Return a human-readable description of the values in a bin."""
        if bin_index == MISSING_BIN:
            return "missing"
        low, high = [-np.inf, *self.landmarks, np.inf][bin_index - 1 : bin_index + 1]
        if self.categorical:
            return f"code {high:.0f}" if np.isfinite(high) else "other codes"
        return f"above {low:.7g} up to {high:.7g}"


def max_bin_count(features: Sequence[BinnedFeature]) -> int:
    return max((feature.bin_count for feature in features), default=2)


def to_bins(features: Sequence[BinnedFeature], values: np.ndarray) -> np.ndarray:
    """Bin a matrix with one column per feature and NaN for missing values."""
    bins = np.empty(values.shape, dtype=BIN)
    for index, feature in enumerate(features):
        bins[:, index] = feature.bins_of(values[:, index])
    return bins
