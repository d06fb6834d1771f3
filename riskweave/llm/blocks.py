"""Partitioning of documents into bounded-size blocks, and corpus-wide counting of their keys.

Words, shingles and suffixes outnumber documents by hundreds to one. As Spark rows, they would
produce shuffle files several times the size of the corpus. Instead, each block pre-aggregates its
keys and sends a single row of packed arrays per reducer. Counts are partially aggregated along
multi-hop :mod:`routes <riskweave.llm.routes>`, so each reducer receives a bounded number of rows,
even for a hot key that makes up a third of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from riskweave.llm.ragged import to_binary_array, flatten, run_start_mask
from riskweave.llm.routes import MultiHopRouter
from riskweave.runtime import ship_package

BLOCK_BYTES = 4 * 2**20
ROW_OVERHEAD_BYTES = 64

# Most counts are small, so each is encoded as one byte. Counts >= this marker also get an int64.
COUNT_OVERFLOW_MARKER = 255
TOTALS_SCHEMA = "reducer long, block long, small binary, large binary"
COUNTS_SCHEMA = f"{TOTALS_SCHEMA}, keys binary"


def assign_block_id(num_blocks: int) -> Column:
    """Assign a block by hashing only ``doc_id``, so the result is stable across task retries."""
    return pmod(xxhash64(col("doc_id").cast("long")), lit(num_blocks)).alias("block")


@dataclass(frozen=True)
class DocumentBlocks:
    """Rows with ``doc_id`` and ``text``, hash-partitioned into ``count`` blocks.

    All passes within a query plan reuse the same shuffle of the texts.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        ship_package(docs_df.sparkSession)
        total_bytes = (
            docs_df.select(F.sum(octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0]
            or 1
        )
        num_blocks = math.ceil(total_bytes / block_bytes)
        return cls(docs_df.select("*", assign_block_id(num_blocks)), num_blocks)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: object) -> DataFrame:
        """Apply ``func`` to each block, with its rows sorted by ``doc_id`` and ``text``."""
        return self.rows.groupBy("block").applyInArrow(
            lambda block: func(_sort_documents(block)), schema
        )

    def apply_with(
        self,
        side_input_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: object,
    ) -> DataFrame:
        """Cogroup the documents with ``side_input_df`` by block and apply ``func`` to each pair.

        A block that appears only in the side input is passed as an empty table.
        """
        cogrouped = self.rows.groupBy("block").cogroup(side_input_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, side_input: func(_sort_documents(block), side_input), schema
        )


def _sort_documents(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def group_by_destination(destinations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and group offsets of a sorted array of destinations."""
    run_starts = np.flatnonzero(run_start_mask(destinations))
    return destinations[run_starts].astype(np.int64), np.append(
        run_starts, len(destinations)
    )


def get_block_id(block: pa.Table) -> int:
    """Return the block id used to route responses, or 0 for an empty block, which sends nothing."""
    return block["block"][0].as_py() if len(block) else 0


@dataclass(frozen=True)
class DistributedCounter:
    """Sums the counts of hashed keys across blocks and sends each block the totals for its keys.

    A key is identified by its reducer and another ``key_bytes`` bytes of its hash. The number of
    reducers scales with the number of blocks, so the collision probability per key is independent
    of corpus size: about 1e-4 with four bytes and 4e-7 with five.
    """

    routes: MultiHopRouter
    key_bytes: int = 4

    def keys(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys in the order they are sent, and the key index of each hash."""
        bits = 8 * self.key_bytes
        num_reducers = min(self.routes.nodes, 2 ** (64 - bits) - 1)
        return np.unique(hashes % np.uint64(num_reducers << bits), return_inverse=True)

    def counts(self, block: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Encode a block's counts (a scalar or a vector per key) as ``COUNTS_SCHEMA`` rows."""
        return self._send(get_block_id(block), 1, keys, counts)

    def summed(self, counts_df: DataFrame, hop: int = 1) -> DataFrame:
        """Return the corpus-wide totals for the keys in each row of ``counts_df``."""
        by_reducer = counts_df.groupBy("reducer")
        if hop == self.routes.hops:
            return by_reducer.applyInArrow(
                lambda rows: self._answer(rows, hop), TOTALS_SCHEMA
            )
        relayed_df = by_reducer.applyInArrow(
            lambda rows: self._relay(rows, hop), COUNTS_SCHEMA
        )
        cogrouped = by_reducer.cogroup(
            self.summed(relayed_df, hop + 1).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda rows, responses: self._answer(rows, hop, responses), TOTALS_SCHEMA
        )

    @staticmethod
    def totals(responses: pa.Table) -> np.ndarray:
        """Decode a block's totals, in the same order as the counts it sent."""
        return _unpack_counts(responses.sort_by("reducer"))

    def _key_span(self, hop: int) -> tuple[int, int]:
        """Return the key range size of a receiving node at ``hop``, and the key width in bytes."""
        span = self.routes.reach(hop) << 8 * self.key_bytes
        return span, math.ceil((span - 1).bit_length() / 8)

    def _send(
        self, node: int, hop: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        destinations, offsets = group_by_destination(
            self.routes.stops(node, hop, keys >> 8 * self.key_bytes)
        )
        span, width = self._key_span(hop)
        low_bytes = (keys % span).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        return pa.table(
            {
                "reducer": destinations,
                "block": np.full(len(destinations), node),
                **_pack_counts(counts, offsets),
                "keys": to_binary_array(low_bytes, offsets),
            }
        )

    def _receive(
        self, rows: pa.Table, hop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode received keys into distinct keys, inverse indices and row offsets."""
        span, width = self._key_span(hop)
        low_bytes, offsets = flatten(rows["keys"])
        padded = np.zeros((len(low_bytes) // width, 8), np.uint8)
        padded[:, :width] = low_bytes.reshape(-1, width)
        keys, key_indices = np.unique(padded.view("<u8").ravel(), return_inverse=True)
        base_key = rows["reducer"][0].as_py() // self.routes.reach(hop) * span
        return keys + base_key, key_indices, offsets // width

    def _relay(self, rows: pa.Table, hop: int) -> pa.Table:
        keys, key_indices, _ = self._receive(rows, hop)
        return self._send(
            rows["reducer"][0].as_py(),
            hop + 1,
            keys,
            _sum_counts_by_key(rows, key_indices),
        )

    def _answer(
        self, rows: pa.Table, hop: int, responses: pa.Table | None = None
    ) -> pa.Table:
        """Return totals to each sender. The last hop sums them; relays read ``responses``."""
        keys, key_indices, offsets = self._receive(rows, hop)
        totals = (
            _sum_counts_by_key(rows, key_indices)
            if responses is None
            else self.totals(responses)
        )
        packed = _pack_counts(totals.reshape(len(keys), -1)[key_indices], offsets)
        return pa.table({"reducer": rows["reducer"], "block": rows["block"], **packed})


def _sum_counts_by_key(rows: pa.Table, key_indices: np.ndarray) -> np.ndarray:
    counts = _unpack_counts(rows).reshape(len(key_indices), -1)
    return np.column_stack([np.bincount(key_indices, column) for column in counts.T])


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    is_large = counts >= COUNT_OVERFLOW_MARKER
    large_offsets = np.searchsorted(is_large.nonzero()[0], offsets)
    return {
        "small": to_binary_array(
            np.minimum(counts, COUNT_OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": to_binary_array(counts[is_large].astype(np.int64), large_offsets),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = flatten(rows["small"])[0].astype(np.int64)
    counts[counts == COUNT_OVERFLOW_MARKER] = flatten(rows["large"], np.int64)[0]
    return counts
