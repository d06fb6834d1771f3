"""Suffix sampling that preserves every repeat, using the minimisers of Roberts et al. (2004).

A *window* is a fixed-length substring of one text. Its *anchor* (minimiser) is its k-mer with the
smallest hash. Identical windows have the same anchor at the same offset, and adjacent windows
usually share an anchor, so a small number of suffixes covers all windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskweave.llm.hashing import combine_hashes
from riskweave.llm.ragged import concat_ranges, run_start_mask
from riskweave.llm.string_merge import prefix_mask

# An offset within a chunk of this size fits in the low 16 bits of a 32-bit hash.
SCAN_CHUNK_BYTES = 2**16


class Anchors(NamedTuple):
    """Anchor positions and the range of consecutive windows that each anchor covers."""

    places: np.ndarray
    first_windows: np.ndarray
    window_counts: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> Anchors:
        return Anchors(*(column[indexer] for column in self))

    def unfolded(self) -> Anchors:
        """Expand the ranges so that each window is its own anchor."""
        windows = concat_ranges(self.first_windows, self.window_counts)
        return Anchors(windows, windows, np.ones_like(windows))


def find_anchors(
    content: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Anchors:
    """Find the anchors of all windows that do not cross a text boundary."""
    anchor_positions = np.full(len(content), -1, np.int32)
    for start in range(
        0, len(content) - window_size + 1, SCAN_CHUNK_BYTES - window_size + 1
    ):
        positions = _min_hash_per_window(
            content[start : start + SCAN_CHUNK_BYTES], window_size, anchor_size
        )
        anchor_positions[start : start + len(positions)] = positions + start
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    anchor_positions[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1
    run_starts = np.flatnonzero(run_start_mask(anchor_positions))
    anchors = Anchors(
        anchor_positions[run_starts].astype(np.int64),
        run_starts,
        np.diff(run_starts, append=len(anchor_positions)),
    )
    return anchors.select(anchors.places >= 0)


def _min_hash_per_window(
    chunk: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return each window's anchor position, computing hashes and then minima by span doubling."""
    hashes, span = chunk.astype(np.uint32), 1
    while step := min(span, anchor_size - span):
        hashes = hashes[:-step] * np.uint32(0x9E3779B1 + 0x2C6 * span) + hashes[step:]
        span += step
    hashes = hashes * np.uint32(0x85EBCA6B) & 0xFFFF0000 | np.arange(
        len(hashes), dtype=np.uint32
    )
    while step := min(span - anchor_size + 1, window_size - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes & 0xFFFF


def extract_strings(
    content: np.ndarray, positions: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Extract the substrings starting at ``positions`` as zero-padded matrix rows."""
    strings = sliding_window_view(np.pad(content, (0, width)), width)[positions]
    return strings * prefix_mask(lengths, width)


def hash_strings(content: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    words = extract_strings(
        content, positions, np.array([length]), length + -length % 8
    ).view("<u8")
    hashes = np.zeros(len(positions), np.uint64)
    for column in words.T:
        hashes = combine_hashes(hashes, column)
    return hashes
