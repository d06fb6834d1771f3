"""Columnar blocks of a dataset split, cached on the executors during training.

Bins never change, so they are cached once. Only the log-odds are checkpointed as trees are added.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import Row

from riskweave.keys import APPLICANT_ID, TARGET
from riskweave.modeling.binning import max_bin_count
from riskweave.modeling.training_set import TrainingSet
from riskweave.modeling.trees import Tree
from riskweave.operators.arrays import Batches, map_batches, to_matrix
from riskweave.runtime import get_shared_folder

ROWS_PER_BLOCK = 55_000
MAX_BLOCKS_PER_TASK = 16

# Blocks shrink to about this many rows to make use of idle cores. Below this size, the overhead of
# launching a task and collecting its histograms outweighs the aggregation work it does.
MIN_ROWS_PER_TASK = 45_000

# Log-odds are checkpointed after the first update, then each time this many trees have been added.
# Lost partitions are recomputed from the last checkpoint and the trees added since.
TREES_BETWEEN_SAVES = 35

# The log-odds of a block's rows, keyed by model index.
LogOdds = dict[int, np.ndarray]


@dataclass(frozen=True)
class SplitRules:
    """Compact tree sent to tasks: the node, feature, children and left-bin mask of each split."""

    splits: np.ndarray
    goes_left: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, tree: Tree, bin_count: int) -> SplitRules:
        nodes = np.arange(len(tree))
        is_split = tree.left != nodes
        splits = np.column_stack([nodes, tree.feature, tree.left, tree.right])
        return cls(splits[is_split], tree.goes_left(bin_count)[is_split], tree.value)


@dataclass(frozen=True)
class Block:
    """A batch of applicant ids, labels and bins, with ``columns`` indexed by feature."""

    ids: np.ndarray
    target: np.ndarray
    columns: np.ndarray | Mapping[int, np.ndarray]

    def by_leaf(self, tree: SplitRules, rows: np.ndarray) -> dict[int, np.ndarray]:
        """Group the row indices in ``rows`` by the leaf they reach."""
        rows_by_node = {0: rows}
        for (node, feature, left, right), goes_left in zip(
            tree.splits.tolist(), tree.goes_left
        ):
            node_rows = rows_by_node.pop(node)
            is_left = goes_left.take(self.columns[feature].take(node_rows))
            rows_by_node[left], rows_by_node[right] = node_rows.compress(
                is_left
            ), node_rows.compress(~is_left)
        return rows_by_node

    def add_trees(
        self,
        log_odds: np.ndarray,
        trees: Iterable[SplitRules],
        rows: np.ndarray | None = None,
    ) -> np.ndarray:
        """Add each tree's output, in order, to a copy of ``log_odds`` for ``rows`` or all rows."""
        log_odds = log_odds.copy()
        rows = np.arange(len(self.ids)) if rows is None else rows
        for tree in trees:
            for leaf, leaf_rows in self.by_leaf(tree, rows).items():
                log_odds[leaf_rows] += tree.value[leaf]
        return log_odds

    def only(self, rows: np.ndarray, places: Iterable[int]) -> Block:
        """Copy the given ``rows`` and the features in ``places``, preserving feature indices."""
        columns = {index: self.columns[index].take(rows) for index in places}
        return Block(self.ids[rows], self.target[rows], columns)


class ScoredSplit:
    """The cached blocks of a dataset split, paired with each model's current log-odds."""

    def __init__(
        self, data: TrainingSet, part: str, models: int, intercept: float
    ) -> None:
        self.row_count = data.counts.rows(part)
        self.defaults = data.counts.defaults(part)
        self._bin_count = max_bin_count(data.features)
        self._trees_until_save = 0
        self._rounds: Counter[int] = Counter()
        self._blocks = kept(_to_blocks(data, part, models))
        self._log_odds = kept(
            self._blocks.map(
                lambda block: dict.fromkeys(
                    range(models), np.full(len(block.ids), intercept)
                )
            )
        )
        self.pairs: RDD[tuple[Block, LogOdds]] = self._blocks.zip(self._log_odds)

    def rules(self, trees: Iterable[Tree]) -> list[SplitRules]:
        return [SplitRules.of(tree, self._bin_count) for tree in trees]

    def catch_up(self, trees: Mapping[int, Sequence[Tree]]) -> None:
        """Given each model's trees from the first round on, apply those not yet in the log-odds."""
        pending = {
            model: ensemble[self._rounds[model] :] for model, ensemble in trees.items()
        }
        if any(pending.values()):
            self.advance(pending)

    def advance(self, trees: Mapping[int, Sequence[Tree]]) -> None:
        """Apply new trees to each model's log-odds, checkpointing to shared storage periodically."""
        rules = {model: self.rules(new_trees) for model, new_trees in trees.items()}

        def update_log_odds(pair: tuple[Block, LogOdds]) -> LogOdds:
            block, log_odds = pair
            return log_odds | {
                model: block.add_trees(log_odds[model], rules[model]) for model in rules
            }

        previous_rdd, self._log_odds = self._log_odds, kept(
            self.pairs.map(update_log_odds)
        )
        self._rounds.update(
            {model: len(new_trees) for model, new_trees in trees.items()}
        )
        self._trees_until_save -= sum(map(len, trees.values()))
        if self._trees_until_save <= 0:
            self._log_odds.checkpoint()
            self._trees_until_save = TREES_BETWEEN_SAVES
        self._log_odds.count()
        previous_rdd.unpersist()
        self.pairs = self._blocks.zip(self._log_odds)

    @contextmanager
    def rescored(self, score: Callable[[Block, LogOdds], LogOdds]) -> Iterator[RDD]:
        """Yield the blocks paired with log-odds from ``score``, cached until the context exits."""
        log_odds = kept(self.pairs.map(lambda pair: score(*pair)))
        try:
            yield self._blocks.zip(log_odds)
        finally:
            log_odds.unpersist()

    def release(self) -> None:
        self._blocks.unpersist()
        self._log_odds.unpersist()


@contextmanager
def scored_part(
    data: TrainingSet, part: str, models: int, intercept: float
) -> Iterator[ScoredSplit]:
    """Cache a split with all log-odds initialised to ``intercept``. Lost blocks are recomputed."""
    get_shared_folder(data.rows.sparkSession)
    scored = ScoredSplit(data, part, models, intercept)
    try:
        yield scored
    finally:
        scored.release()


def unbatch_rdd(rdd: RDD) -> RDD:
    """Reserialise an RDD without batching, so that ``zip`` does not rebatch it in every job."""
    return rdd._reserialize(CPickleSerializer())


def kept(rdd: RDD) -> RDD:
    """Persist an RDD at a deserialised storage level to avoid decompressing it in every job."""
    return unbatch_rdd(rdd).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _to_blocks(data: TrainingSet, part: str, models: int) -> RDD[Block]:
    n_features = len(data.features)
    bin_dtype = np.min_scalar_type(max_bin_count(data.features) - 1)

    def pack_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        columns = to_matrix(table["bins"]).astype(bin_dtype).T
        arrays = table[APPLICANT_ID].to_numpy(), table[TARGET].to_numpy(), columns
        return pa.record_batch(
            [[array.tobytes()] for array in arrays], ["ids", "target", "bins"]
        )

    def pack_partition(batches: Batches) -> Batches:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
                yield pack_block(buffer)
                buffer = []
        if buffer:
            yield pack_block(buffer)

    def unpack_block(row: Row) -> Block:
        ids = np.frombuffer(row.ids, np.int64)
        columns = np.frombuffer(row.bins, bin_dtype).reshape(n_features, len(ids))
        return Block(ids, np.frombuffer(row.target, bool), columns)

    # Each task returns a full set of histograms, so use the fewest tasks that keep the cores busy.
    n_blocks = max(math.ceil(data.counts.rows(part) / ROWS_PER_BLOCK), 1)
    n_cores = data.rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_blocks, n_cores * math.ceil(n_blocks / (n_cores * MAX_BLOCKS_PER_TASK))
    )
    n_tasks = max(
        n_tasks,
        min(n_cores // max(models, 1), data.counts.rows(part) // MIN_ROWS_PER_TASK),
    )
    split_df = data.part(part).select(APPLICANT_ID, TARGET, "bins").coalesce(n_tasks)
    return map_batches(
        split_df, pack_partition, "ids binary, target binary, bins binary"
    ).rdd.map(unpack_block)
