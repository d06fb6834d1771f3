"""Repeatable random draws.

A draw is a hash of the row's key, a seed and a purpose. Unlike ``rand()`` it is the same under any
partitioning or row order and when a lost task is rerun. Different purposes give independent draws.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, log, sqrt

from riskweave.functions.sql_text import quoted, text_literal

DEFAULT_SEED = 42
_FRACTION_BITS = 52

# The seed that ``xxhash64`` starts from, and the five primes of the XXH64 specification.
_HASH_SEED = 42
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def _uniform_sql(key: str, purpose: str, seed: int) -> str:
    stream = text_literal(f"{seed}:{purpose}")
    bits = (
        f"shiftrightunsigned(xxhash64({quoted(key)}, {stream}), {64 - _FRACTION_BITS})"
    )
    return f"(({bits} + 0.5D) / {2**_FRACTION_BITS}D)"


def uniform(key: str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Uniform between 0 and 1, both excluded."""
    return expr(_uniform_sql(key, purpose, seed))


def uniform_array(
    keys: np.ndarray, purpose: str, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """The draws of :func:`uniform` for 64-bit keys that a task holds as an array."""
    start = np.full(len(keys), _HASH_SEED + _P5 + 8, np.uint64)
    of_keys = _avalanche(_xxh64_consume_word(start, keys.view(np.uint64)))
    bits = _xxh64_text(f"{seed}:{purpose}".encode(), of_keys) >> (64 - _FRACTION_BITS)
    return (bits.view(np.int64) + 0.5) / 2**_FRACTION_BITS


def gaussian(key: str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Standard normal, by the Box-Muller transform."""
    radius = sqrt(log(uniform(key, f"{purpose}/radius", seed)) * -2.0)
    return radius * cos(uniform(key, f"{purpose}/angle", seed) * math.tau)


def poisson(key: str, purpose: str, mean: float, seed: int = DEFAULT_SEED) -> Column:
    """Poisson with a small mean, by inverting its distribution function."""
    negligible_from = math.ceil(mean + 10 * math.sqrt(mean) + 10)
    masses = (
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in range(negligible_from)
    )
    draw = _uniform_sql(key, purpose, seed)
    cases = (
        f"WHEN {draw} <= {up_to!r}D THEN {n}"
        for n, up_to in enumerate(accumulate(masses))
    )
    return expr(f"CASE {' '.join(cases)} ELSE {negligible_from} END")


def _rotate_left(state: np.ndarray, bits: int) -> np.ndarray:
    return (state << bits) | (state >> (64 - bits))


def _xxh64_round(state: np.ndarray | int, word: np.ndarray) -> np.ndarray:
    return _rotate_left(state + word * _P2, 31) * _P1


def _xxh64_consume_word(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _rotate_left(state ^ _xxh64_round(0, word), 27) * _P1 + _P4


def _avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ (state >> 33)) * _P2
    state = (state ^ (state >> 29)) * _P3
    return state ^ (state >> 32)


def _xxh64_text(text: bytes, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of one text under many seeds."""

    def words(size: int, after: int, count: int = 1) -> np.ndarray:
        start = len(text) - len(text) % after
        end = len(text) - len(text) % (size * count)
        return (
            np.frombuffer(text[start:end], f"<u{size}")
            .astype(np.uint64)
            .reshape(-1, count, 1)
        )

    state = seeds + _P5
    if len(text) >= 32:
        lanes = np.stack([seeds + _P1 + _P2, seeds + _P2, seeds, seeds - _P1])
        for stripe in words(8, len(text) + 1, 4):
            lanes = _xxh64_round(lanes, stripe)
        state = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
        for lane in lanes:
            state = (state ^ _xxh64_round(0, lane)) * _P1 + _P4
    state = state + len(text)
    for (word,) in words(8, 32):
        state = _xxh64_consume_word(state, word)
    for (word,) in words(4, 8):
        state = _rotate_left(state ^ (word * _P1), 23) * _P2 + _P3
    for (word,) in words(1, 4):
        state = _rotate_left(state ^ (word * _P5), 11) * _P1
    return _avalanche(state)
