"""A file format for token ids: fixed-width bit-packed blocks followed by an index.

All numbers are little-endian. A file contains these sections, in order:

===============  ==============================================================================
blocks           ``block_ids`` ids each (the last may hold fewer), ``bits`` bits per id, least
                 significant bit first, padded to a byte boundary
block offsets    int64: the byte offset of each block, then the end offset of the last block
document ids     int64, ascending
document starts  int64: the token offset of each document, then the total token count
trailer          int64 ids, int64 documents, uint32 ``block_ids``, uint32 ``bits``, 8 bytes magic
===============  ==============================================================================
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np

from riskweave.llm.ragged import lengths_to_offsets

MAGIC = b"RWTOKEN1"
TRAILER = struct.Struct("<qqII8s")
IDS_PER_BLOCK = 2**16

# A group of eight fields is byte-aligned at any bit width, so each lane has a fixed shift.
LANES = 8


def required_bit_width(max_id: int) -> int:
    return max(1, max_id.bit_length())


def pack_bits(token_ids: np.ndarray, bits: int) -> bytes:
    if len(token_ids) and int(token_ids.max()) >> bits:
        raise ValueError(f"Id {token_ids.max()} does not fit in {bits} bits")
    groups = np.pad(token_ids, (0, -len(token_ids) % LANES)).reshape(-1, LANES)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bits, 8)
        field = (groups[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte in range(-(-(shift + bits) // 8)):
            packed[:, first_byte + byte] |= field[:, byte]
    return packed.tobytes()[: -(-len(token_ids) * bits // 8)]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    num_groups = -(-count // LANES)
    padded = packed.ljust((num_groups + 1) * bits + 8, b"\0")
    token_ids = np.empty((num_groups, LANES), "<u4")
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(num_groups, "<u8", padded, offset=first_byte, strides=bits)
        token_ids[:, lane] = words >> shift & (1 << bits) - 1
    return token_ids.ravel()[:count]


class ShardWriter:
    """Streaming writer for one shard file. Documents must be added in ascending id order."""

    def __init__(
        self, sink: BinaryIO, bits: int, block_ids: int = IDS_PER_BLOCK
    ) -> None:
        self.n_tokens = 0
        self._sink = sink
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, "<u4")
        self._block_sizes: list[int] = []
        self._doc_ids = [np.empty(0, np.int64)]
        self._lengths = [np.empty(0, np.int64)]

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(offsets))
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate((self._pending, token_ids))
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> np.ndarray:
        """Flush the last block, write the index and trailer, and return the document ids."""
        if len(self._pending):
            self._write_block()
        doc_ids = np.concatenate(self._doc_ids)
        lengths = np.concatenate(self._lengths)
        for section in (
            lengths_to_offsets(np.array(self._block_sizes)),
            doc_ids,
            lengths_to_offsets(lengths),
        ):
            self._sink.write(section.astype("<i8").tobytes())
        self._sink.write(
            TRAILER.pack(
                self.n_tokens, len(doc_ids), self._block_ids, self._bits, MAGIC
            )
        )
        return doc_ids

    def _write_block(self) -> None:
        block = pack_bits(self._pending[: self._block_ids], self._bits)
        self._pending = self._pending[self._block_ids :]
        self._sink.write(block)
        self._block_sizes.append(len(block))


class ShardReader:
    """Random-access reader for a seekable shard file. Reads only the index and requested blocks."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        trailer_offset = source.seek(0, 2) - TRAILER.size
        trailer = self._read(max(trailer_offset, 0), TRAILER.size)
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("Not a complete token file")
        self.n_tokens, num_docs, self._block_ids, self.bits, _ = TRAILER.unpack(trailer)
        num_blocks = -(-self.n_tokens // self._block_ids)
        index_bytes = 8 * (num_blocks + 1 + 2 * num_docs + 1)
        index = np.frombuffer(
            self._read(trailer_offset - index_bytes, index_bytes), "<i8"
        )
        sections = np.split(index, [num_blocks + 1, num_blocks + 1 + num_docs])
        self._block_offsets, self.doc_ids, self.doc_starts = sections

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"{start}:{stop} is not within {self.n_tokens} ids")
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(block_index)
            for block_index in range(first_block, -(-stop // self._block_ids))
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            offset : offset + stop - start
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Read a document's token ids, using the first match if ``doc_id`` is duplicated."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(*self.doc_starts[doc_index : doc_index + 2].tolist())

    def _block(self, block_index: int) -> np.ndarray:
        start, end = self._block_offsets[block_index : block_index + 2].tolist()
        count = min(self._block_ids, self.n_tokens - block_index * self._block_ids)
        return unpack_bits(self._read(start, end - start), self.bits, count)

    def _read(self, start: int, size: int) -> bytes:
        self._source.seek(start)
        return self._source.read(size)
