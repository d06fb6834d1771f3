"""SentencePiece encoding and decoding for BPE vocabularies.

Each word starts as single characters. Adjacent pairs that form a piece go into a priority queue,
highest score first and leftmost on ties, and each merge enqueues its two new adjacent pairs. Every
word encoded here is validated against the ``sentencepiece`` library, as is one full text per batch.
A model that segments differently, such as a unigram model, fails the job instead of producing
incorrect ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from riskweave.llm.ragged import (
    to_binary_array,
    flatten,
    to_list_array,
    slice_batches,
    iter_chunk_bounds,
)
from riskweave.llm.tokenizing import (
    WordCache,
    broadcast_vocabulary,
    sanitize_utf8_texts,
)

WHITESPACE_MARKER = "▁"
TEXT_BYTES_PER_BATCH = 2 * 2**20
IDS_PER_BATCH = 2**20

# A private-use character that never merges, used to separate words within a single library call.
BOUNDARY_SENTINEL = "\U0010fffd"
WORDS_PER_CHECK = 32


class LibraryMismatchError(RuntimeError):
    """Raised when the codec's output differs from that of the ``sentencepiece`` library."""


def merge_symbols(word: str, costs: dict[str, float]) -> list[str]:
    """Split a word into pieces using BPE merges. ``costs`` maps each piece to its negated score."""
    symbols, size = list(word), len(word)
    prev = list(range(-1, size))
    pairs = [
        (costs.get(word[left : left + 2]), left, left + 1, left + 2)
        for left in prev[1:-1]
    ]
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, left, right, end = heappop(heap)
        if not symbols[left] or len(symbols[right]) != end - right:
            continue  # Stale entry: one of the symbols was merged after the pair was enqueued.
        symbols[left], symbols[right], prev[end] = word[left:end], "", left
        if left and (cost := costs.get(word[prev[left] : end])) is not None:
            heappush(heap, (cost, prev[left], left, end))
        if end < size:
            stop = end + len(symbols[end])
            if (cost := costs.get(word[left:stop])) is not None:
                heappush(heap, (cost, left, end, stop))
    return [symbol for symbol in symbols if symbol]


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays with a model that has byte fallback."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("The model has no byte fallback")

        all_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._ids = {
            processor.id_to_piece(piece_id).replace(WHITESPACE_MARKER, " "): piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }

        bytes_by_id = {
            piece_id: piece.encode() for piece, piece_id in self._ids.items()
        }
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece_bytes in map(list, bytes_by_id.values()):
            can_split[piece_bytes[:-1], piece_bytes[1:]] = False
        self._cache = WordCache(can_split, self._encode_words)
        self._opening_ids, self._fence_ids = processor.encode(
            BOUNDARY_SENTINEL
        ), self._encode_word(BOUNDARY_SENTINEL)

        # Map special tokens to an invalid UTF-8 byte so that decoding falls back to the library.
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self._spellings = pa.array(
            [bytes_by_id.get(piece_id, b"\xff") for piece_id in all_ids]
        )
        self._prefix = (
            processor.normalize("a").replace(WHITESPACE_MARKER, " ").removesuffix("a")
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        raw_texts = texts.to_pylist()
        normalized = [
            self._library.normalize(text).replace(WHITESPACE_MARKER, " ")
            for text in raw_texts
        ]
        ids, offsets = self._cache.encode(pa.array(normalized, pa.string()))
        _check_matches_library(
            raw_texts[0], ids[: offsets[1]].tolist(), self._library.encode(raw_texts[0])
        )
        return to_list_array(ids.astype(np.int32), offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        data, piece_offsets = flatten(self._spellings.take(ids.flatten()))
        offsets = ids.offsets.to_numpy()
        byte_strings = to_binary_array(
            data, piece_offsets[offsets - offsets[0]]
        ).to_pylist()
        decoded = [
            self._text(text_bytes, row_ids)
            for text_bytes, row_ids in zip(byte_strings, ids)
        ]
        _check_matches_library(decoded[0], decoded[0], self._library_text(ids[0]))
        return pa.array(decoded, pa.string())

    def _text(self, text_bytes: bytes, ids: pa.ListScalar) -> str:
        """Decode a row, using the library for special tokens, invalid UTF-8 and leading spaces."""
        try:
            text = text_bytes.decode().removeprefix(self._prefix)
        except UnicodeDecodeError:
            return self._library_text(ids)
        starts_with_space_byte = len(ids) and ids[0].as_py() == self._byte_ids[ord(" ")]
        return (
            self._library_text(ids)
            if starts_with_space_byte or text.startswith(" ")
            else text
        )

    def _library_text(self, ids: pa.ListScalar) -> str:
        return self._library.decode(ids.values.to_numpy().tolist()) if len(ids) else ""

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(words), WORDS_PER_CHECK):
            batch = words[start : start + WORDS_PER_CHECK]
            delimited_ids = self._opening_ids.copy()
            for word in batch:
                ids = self._encode_word(word)
                delimited_ids += ids + self._fence_ids
                yield ids
            delimited_text = BOUNDARY_SENTINEL.join(["", *batch, ""])
            _check_matches_library(
                delimited_text, delimited_ids, self._library.encode(delimited_text)
            )

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for piece in merge_symbols(word, self._costs):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids


def _check_matches_library(text: str, actual: object, expected: object) -> None:
    if actual != expected:
        raise LibraryMismatchError(
            f"The sentencepiece library differs on {text[:80]!r}"
        )


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> SentencePieceCodec:
    """Return the per-worker codec, so that its word cache is reused across tasks."""
    return SentencePieceCodec(model)


def encode_pieces(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``ids`` without BOS or EOS tokens.

    If ``decode`` is set, also return the ``decoded`` text in the same pass. Null or empty texts have
    no ids. Duplicate rows are encoded independently, and rows without an id are dropped.
    """

    def encode_batch(
        codec: SentencePieceCodec, batch: pa.RecordBatch
    ) -> Iterator[dict]:
        for chunk in slice_batches([batch], "text", TEXT_BYTES_PER_BATCH):
            ids = codec.encode(chunk["text"])
            decoded = {"decoded": codec.decode(ids)} if decode else {}
            yield {"doc_id": chunk["doc_id"], "ids": ids, **decoded}

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return _map_with_codec(sanitize_utf8_texts(docs), model_file, encode_batch, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null token ids are skipped."""

    def decode_batch(
        codec: SentencePieceCodec, batch: pa.RecordBatch
    ) -> Iterator[dict]:
        for start, stop in iter_chunk_bounds(
            batch["ids"].offsets.to_numpy(), IDS_PER_BATCH
        ):
            chunk = batch.slice(start, stop - start)
            yield {"doc_id": chunk["doc_id"], "text": codec.decode(chunk["ids"])}

    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    rows = encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    return _map_with_codec(rows, model_file, decode_batch, "doc_id long, text string")


def _map_with_codec(
    rows: DataFrame,
    model_file: str,
    process_batch: Callable[[SentencePieceCodec, pa.RecordBatch], Iterator[dict]],
    schema: str,
) -> DataFrame:
    model = broadcast_vocabulary(rows.sparkSession, model_file)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                pa.record_batch, process_batch(piece_codec(model.value), batch)
            )

    return rows.mapInArrow(process_partition, schema)
