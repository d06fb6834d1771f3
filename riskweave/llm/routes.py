"""Multi-hop routing for an all-to-all exchange between blocks with bounded fan-out.

If every block sent a row to every receiver, the payload per row would shrink as the corpus grows,
and the receiver of a hot key would get rows from all blocks. Instead, the exchange takes several
hops of one shuffle each, and intermediate nodes combine the data they receive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

# With 4 MB blocks, one hop supports 32 GB and two hops support 256 TB.
FAN_OUT = 8192


@dataclass(frozen=True)
class MultiHopRouter:
    """Routes data from ``nodes`` senders to the same number of receivers.

    Each hop replaces one digit of the sender's id with the receiver's, most significant first.
    This limits each node's fan-out and fan-in to ``fan_out`` per hop.
    """

    nodes: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @cached_property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.nodes)

    @cached_property
    def _base(self) -> int:
        return next(base for base in count(1) if base**self.hops >= self.nodes)

    def reach(self, hop: int) -> int:
        """Return the number of receivers reachable from a node after ``hop`` (1-based)."""
        return self._base ** (self.hops - hop)

    def stops(self, node: int, hop: int, receivers: np.ndarray) -> np.ndarray:
        """Return the next node on ``hop`` from ``node`` for each receiver.

        The resulting node ids are non-decreasing in the receiver id.
        """
        stride = self.reach(hop)
        return receivers // stride * stride + node % stride
