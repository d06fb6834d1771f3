"""PartEnum signatures for exact set-similarity joins, based on Arasu, Ganti and Kaushik (2006).

Similar sets have a small Hamming distance. Elements are hash-partitioned into *groups*, and each
group into *parts*. There are enough groups that similar sets must differ by at most ``errors``
elements in at least one group. Each combination of all but ``errors`` parts of a group yields a
signature, the hash of the set's elements in those parts, so similar sets share at least one
signature. The number of groups scales with set size, in power-of-two size bands.

Prefix filtering reduces the number of signatures emitted. Signatures are globally ordered, rarest
first, and each set emits only a prefix long enough that any similar set must match part of it. Both
sets then emit their first common signature, while empty parts and boilerplate are pruned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np

from riskweave.llm.hashing import combine_hashes, mix64
from riskweave.llm.ragged import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

SPARE_GROUPS = 16
EMPTY_PART_RARITY = 255


class Signatures(NamedTuple):
    """The flattened signatures of multiple sets, with per-set offsets.

    ``spent`` is the minimum Hamming distance that invalidates all of the set's earlier signatures.
    """

    hashes: np.ndarray
    spent: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``percent``."""

    percent: int = 75
    parts: int = 3
    errors: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        if not 0 <= self.errors < self.parts or math.comb(self.parts, self.errors) > 10:
            raise ValueError("parts and errors must give 1 to 10 signatures per group")

    def slack(self, sizes: np.ndarray, shared_counts: np.ndarray) -> np.ndarray:
        """Return the Hamming budget left if only ``shared_counts`` elements occur in other sets."""
        return shared_counts * (100 - self.percent) // self.percent - (
            sizes - shared_counts
        )

    def sign(
        self,
        elements: np.ndarray,
        frequencies: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> Signatures:
        """Compute each set's signatures from the ``elements`` that may also occur in other sets.

        ``sizes`` are the full set sizes. An element must have the same frequency in every set. Two
        sets are matched in the size band of the larger one, so signatures are generated for every
        band that could contain a similar set.
        """
        shared_counts = np.diff(offsets)
        min_band, max_band = (
            np.frexp(size)[1] for size in (sizes, sizes * 100 // self.percent)
        )
        band_counts = (max_band - min_band + 1).astype(np.int64)
        set_ids = np.repeat(np.arange(len(sizes)), band_counts)
        element_indices = concat_ranges(offsets[set_ids], shared_counts[set_ids])
        rarities = np.minimum(4 * np.log2(frequencies), EMPTY_PART_RARITY - 1).astype(
            np.uint8
        )
        hashes, prefix_costs, band_offsets = self._sign_in_bands(
            elements[element_indices],
            rarities[element_indices],
            lengths_to_offsets(shared_counts[set_ids]),
            concat_ranges(min_band, band_counts),
            self.slack(sizes, shared_counts)[set_ids],
        )
        return Signatures(
            hashes, prefix_costs, band_offsets[lengths_to_offsets(band_counts)]
        )

    def _sign_in_bands(
        self,
        elements: np.ndarray,
        rarities: np.ndarray,
        offsets: np.ndarray,
        bands: np.ndarray,
        slack: np.ndarray,
    ) -> Signatures:
        # Use twice the groups the band's largest set needs, leaving room to prune signatures.
        group_counts = (
            2 * self.slack(2**bands, 2**bands) // (self.errors + 1) + SPARE_GROUPS
        )
        group_offsets = lengths_to_offsets(group_counts)
        set_ids = offsets_to_parent_indices(offsets)
        part_ids = (
            elements % (group_counts * self.parts).astype(np.uint64)[set_ids]
        ).astype(np.int64)
        part_ids += self.parts * group_offsets[set_ids]
        part_hashes = np.zeros((group_offsets[-1], self.parts), np.uint64)
        part_rarities = np.full(part_hashes.shape, EMPTY_PART_RARITY, np.uint8)
        np.add.at(part_hashes.ravel(), part_ids, mix64(elements))
        np.minimum.at(part_rarities.ravel(), part_ids, rarities)

        choices = np.array(self._choices)
        set_ids = offsets_to_parent_indices(group_offsets)[:, None]
        group_ids = np.arange(len(set_ids))[:, None] - group_offsets[set_ids]
        slots = bands[set_ids] << 48 | np.arange(len(choices)) << 40 | group_ids
        hashes = combine_hashes(mix64(slots), part_hashes[:, choices].sum(axis=2))
        signature_rarities = part_rarities[:, choices].min(axis=2)

        order_in_group = np.argsort(signature_rarities, axis=1, kind="stable")
        min_distances = self._differences_to_spoil[
            np.cumsum(1 << order_in_group, axis=1)
        ]
        costs = np.empty_like(min_distances)
        np.put_along_axis(
            costs, order_in_group, np.diff(min_distances, axis=1, prepend=0), axis=1
        )

        # Column-major order sorts signatures by choice, then group, which breaks ties in rarity.
        order = np.argsort((set_ids << 8 | signature_rarities).T.ravel(), kind="stable")
        bounds = group_offsets * len(choices)
        set_ids = offsets_to_parent_indices(bounds)
        cum_costs = lengths_to_offsets(costs.T.ravel()[order])
        prefix_costs = cum_costs[:-1] - cum_costs[bounds[set_ids]]
        in_prefix = prefix_costs <= slack[set_ids]
        return Signatures(
            hashes.T.ravel()[order[in_prefix]],
            prefix_costs[in_prefix],
            lengths_to_offsets(in_prefix)[bounds],
        )

    @cached_property
    def _choices(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.parts), self.parts - self.errors))

    @cached_property
    def _differences_to_spoil(self) -> np.ndarray:
        """Minimum hitting set size, in parts, for each bitmask of a group's signatures."""
        min_parts = np.full(2 ** len(self._choices), self.errors + 1)
        masks = np.arange(len(min_parts))
        for count in range(self.errors, -1, -1):
            for changed_parts in map(set, combinations(range(self.parts), count)):
                hits = [
                    bool(changed_parts.intersection(choice)) for choice in self._choices
                ]
                hit_mask = sum(hit << bit for bit, hit in enumerate(hits))
                min_parts[masks & ~hit_mask == 0] = count
        return min_parts
