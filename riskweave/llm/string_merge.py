"""Front coding and LCP-aware k-way merging for sorted runs of short strings.

A run is a byte matrix with one zero-padded string per row, plus the string lengths. Its *LCP array*
holds the length of each string's longest common prefix with its predecessor. The merge uses the LCP
loser tree of Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

EXHAUSTED = -1


def pad_strings(data: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Unpack concatenated strings into a zero-padded matrix with one string per row."""
    strings = np.zeros((len(lengths), width), np.uint8)
    strings[prefix_mask(lengths, width)] = data
    return strings


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.uint8) < lengths.astype(np.uint8)[:, None]


def sort_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and sorted rows of column-stacked byte vectors and matrices."""
    stacked = np.column_stack(columns)
    rows = stacked.view(f"S{stacked.shape[1]}").ravel()
    order = np.argsort(rows, kind="stable")
    return order, rows[order]


def lcp_array(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    min_lengths = np.minimum(lengths, np.roll(lengths, 1))
    return np.minimum(mismatches.argmax(axis=1), min_lengths).astype(np.uint8)


def front_code(
    strings: np.ndarray, lengths: np.ndarray, lcps: np.ndarray
) -> np.ndarray:
    """Concatenate the strings, omitting the prefix that each shares with its predecessor."""
    width = strings.shape[1]
    return strings[prefix_mask(lengths, width) & ~prefix_mask(lcps, width)]


def front_decode(
    suffixes: bytes, lengths: Sequence[int], lcps: Sequence[int]
) -> list[bytes]:
    strings, string, offset = [], b"", 0
    for length, lcp in zip(lengths, lcps):
        string = string[:lcp] + suffixes[offset : (offset := offset + length - lcp)]
        strings.append(string)
    return strings


def merge_runs(
    strings: Sequence[bytes], lcps: Sequence[int], offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge non-empty sorted runs starting at ``offsets``; return the sort order and LCP array.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner.
    Along the path of the last output string, all LCPs are relative to that string. The longer LCP
    therefore wins without a string comparison, and ties are compared starting at the LCP offset.
    """

    def compare(left: int, right: int, prefix_len: int) -> tuple[int, int, int]:
        """Return the winner, loser and LCP of two strings known to share ``prefix_len`` bytes."""
        left_suffix = strings[left][prefix_len:]
        right_suffix = strings[right][prefix_len:]
        if left_suffix == right_suffix:
            return left, right, prefix_len + len(left_suffix)
        for left_byte, right_byte in zip(left_suffix, right_suffix):
            if left_byte != right_byte:
                return (
                    (left, right, prefix_len)
                    if left_byte < right_byte
                    else (right, left, prefix_len)
                )
            prefix_len += 1
        return (
            (left, right, prefix_len)
            if len(left_suffix) < len(right_suffix)
            else (right, left, prefix_len)
        )

    n_runs = len(offsets) - 1
    if not n_runs:
        return [], []
    winners = [0] * n_runs + list(offsets[:-1])
    losers, loser_lcps = [0] * n_runs, [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node], loser_lcps[node] = compare(
            *winners[2 * node : 2 * node + 2], 0
        )

    leaf_parents = np.repeat(
        (np.arange(n_runs) + n_runs) // 2, np.diff(offsets)
    ).tolist()
    input_lcps = [*lcps, EXHAUSTED]
    for end in offsets:
        input_lcps[end] = EXHAUSTED

    order, merged_lcps = [], []
    current, lcp = winners[1], 0
    while lcp != EXHAUSTED:
        order.append(current)
        merged_lcps.append(lcp)
        node = leaf_parents[current]
        current += 1
        lcp = input_lcps[current]
        while node:
            node_lcp = loser_lcps[node]
            if node_lcp > lcp:
                losers[node], current = current, losers[node]
                loser_lcps[node], lcp = lcp, node_lcp
            elif node_lcp == lcp != EXHAUSTED:
                current, losers[node], loser_lcps[node] = compare(
                    current, losers[node], lcp
                )
            node >>= 1
    return order, merged_lcps
