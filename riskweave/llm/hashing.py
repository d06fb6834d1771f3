"""Vectorized 64-bit hashing of words and word sequences over batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from riskweave.llm.ragged import lengths_to_offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one item."""
    return mix64(prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + item_hashes)


def hash_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it.

    Texts are ASCII-lowercased and split on ASCII whitespace.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
