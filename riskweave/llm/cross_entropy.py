"""Cross-entropy difference scoring, following Moore and Lewis (2010).

Two n-gram models are trained, one on the target documents and one on the whole corpus. They share
the same order, smoothing and vocabulary, so they differ only in their training data. Both stay
distributed: each block of documents receives counts only for the n-grams it contains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskweave.llm.blocks import (
    BLOCK_BYTES,
    COUNTS_SCHEMA,
    DocumentBlocks,
    DistributedCounter,
    assign_block_id,
)
from riskweave.llm.documents import to_text_rows
from riskweave.llm.hashing import combine_hashes, hash_words
from riskweave.llm.ragged import offsets_to_parent_indices, run_start_mask
from riskweave.llm.routes import FAN_OUT, MultiHopRouter

# Sentinel word hashes for document boundaries and out-of-vocabulary words.
BOUNDARY, UNKNOWN = 1, 2

SCORE_SCHEMA = """doc_id long, n_tokens long, in_target boolean, target_loss double,
    background_loss double"""


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters shared by the target and background models.

    The vocabulary contains the words that occur in at least ``min_documents`` rows of the corpus. A
    target-only vocabulary would map out-of-domain text entirely to unknown tokens, which both
    models find likely. Each order is smoothed towards the next lower order with a Dirichlet prior
    of ``prior`` pseudo-counts, and unigrams towards their relative frequency in the corpus. A weak
    prior would let the background model memorise a text's n-grams from a single duplicate.
    """

    order: int = 2
    min_documents: int = 5
    prior: float = 5000.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0:
            raise ValueError("order and prior must be positive")


def score_cross_entropy_difference(
    docs_df: DataFrame,
    target_ids_df: DataFrame,
    settings: NgramSettings = NgramSettings(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score each row by its similarity to the documents whose ``doc_id`` is in ``target_ids_df``.

    Returns ``doc_id``, ``n_tokens``, ``in_target``, ``target_loss`` and ``background_loss`` in bits
    per token, and their difference as ``score`` (lower is closer to the target). Tokens are the
    ASCII-lowercased words plus an end-of-text token, the only token of a null or empty text.
    Scoring is leave-one-out: a row's own counts are excluded from both models. Duplicate rows are
    counted each time, and rows with a null id are dropped. With no target documents, the target
    model falls back to its prior. ``block_bytes`` and ``fan_out`` only control work distribution.
    """
    blocks = DocumentBlocks.of(
        to_text_rows(docs_df).select("doc_id", "text"), block_bytes
    )
    stages = _ScoringStages(
        settings, DistributedCounter(MultiHopRouter(blocks.count, fan_out), key_bytes=5)
    )

    def append_totals(
        side_input_df: DataFrame, kind: str, counts_df: DataFrame
    ) -> DataFrame:
        totals_df = stages.tally.summed(counts_df).withColumn("kind", lit(kind))
        return side_input_df.unionByName(totals_df, allowMissingColumns=True)

    distinct_ids_df = (
        target_ids_df.select(col("doc_id").cast("long")).dropna().distinct()
    )
    side_input_df = distinct_ids_df.select(
        "doc_id", assign_block_id(blocks.count), lit("target").alias("kind")
    )
    side_input_df = append_totals(
        side_input_df, "words", blocks.apply(stages.count_words, COUNTS_SCHEMA)
    )
    ngram_counts_df = blocks.apply_with(
        side_input_df, stages.count_ngrams, COUNTS_SCHEMA
    )
    side_input_df = append_totals(side_input_df, "ngrams", ngram_counts_df)
    scored_df = blocks.apply_with(side_input_df, stages.score, SCORE_SCHEMA)
    return scored_df.withColumn("score", col("target_loss") - col("background_loss"))


@dataclass(frozen=True)
class _ScoringStages:
    """Per-block scoring stages, in execution order. N-gram counts are (target, corpus) pairs."""

    settings: NgramSettings
    tally: DistributedCounter

    def count_words(self, block: pa.Table) -> pa.Table:
        word_hashes, offsets = hash_words(block["text"])
        keys, key_indices = self.tally.keys(word_hashes)
        word_doc_pairs = np.sort(
            key_indices * len(block) + offsets_to_parent_indices(offsets)
        )
        return self.tally.counts(
            block,
            keys,
            np.bincount(word_doc_pairs[run_start_mask(word_doc_pairs)] // len(block)),
        )

    def count_ngrams(self, block: pa.Table, side_input: pa.Table) -> pa.Table:
        keys, key_indices, offsets = self._ngrams(block, side_input)
        in_target = np.repeat(_target_mask(block, side_input), np.diff(offsets))
        indices_by_model = (key_indices[:, in_target], key_indices)
        counts = [
            np.bincount(indices.ravel(), minlength=len(keys))
            for indices in indices_by_model
        ]
        return self.tally.counts(block, keys, np.column_stack(counts))

    def score(self, block: pa.Table, side_input: pa.Table) -> pa.Table:
        keys, key_indices, offsets = self._ngrams(block, side_input)
        totals = self.tally.totals(_filter_by_kind(side_input, "ngrams")).reshape(-1, 2)
        doc_indices = offsets_to_parent_indices(offsets)
        lengths = np.diff(offsets)
        in_target = _target_mask(block, side_input)
        in_doc_counts = [
            lengths[doc_indices],
            *(
                _count_occurrences(doc_indices * len(keys) + indices)
                for indices in key_indices[1:]
            ),
        ]
        total_tokens, unigram_counts = totals[key_indices[:2], 1]
        unigram_prob = (
            unigram_counts - in_doc_counts[1] + unigram_counts / total_tokens
        ) / (total_tokens - in_doc_counts[0] + 1)

        def compute_loss(
            counts: np.ndarray, in_training_set: np.ndarray | bool
        ) -> np.ndarray:
            leave_one_out_counts = [
                counts[indices] - in_training_set * in_doc_count
                for indices, in_doc_count in zip(key_indices, in_doc_counts)
            ]
            prob, prior = unigram_prob, self.settings.prior
            for order in range(1, len(leave_one_out_counts)):
                context_counts = leave_one_out_counts[0]
                if order > 1:
                    # The first token's context is the boundary, which occurs once per document.
                    context_counts = np.roll(leave_one_out_counts[order - 1], 1)
                    context_counts[offsets[:-1]] = leave_one_out_counts[1][
                        offsets[1:] - 1
                    ]
                prob = (leave_one_out_counts[order] + prior * prob) / (
                    context_counts + prior
                )
            return np.bincount(doc_indices, -np.log2(prob)) / lengths

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": lengths,
                "in_target": in_target,
                "target_loss": compute_loss(totals[:, 0], in_target[doc_indices]),
                "background_loss": compute_loss(totals[:, 1], True),
            }
        )

    def _ngrams(
        self, block: pa.Table, side_input: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys, the key indices and the document offsets.

        ``key_indices[n, i]`` is the key index of the order-``n`` n-gram ending at token ``i``.
        Order 0 is the empty n-gram, whose count is the total number of tokens.
        """
        word_hashes, offsets = hash_words(block["text"])
        doc_frequencies = self.tally.totals(_filter_by_kind(side_input, "words"))[
            self.tally.keys(word_hashes)[1]
        ]
        word_hashes[doc_frequencies < self.settings.min_documents] = UNKNOWN
        tokens = np.insert(word_hashes, offsets[1:], BOUNDARY)
        offsets = offsets + np.arange(len(offsets))
        ngrams = [np.zeros_like(tokens), tokens]
        for order in range(2, self.settings.order + 1):
            contexts = np.roll(ngrams[-1], 1)
            contexts[offsets[:-1]] = UNKNOWN + order
            ngrams.append(combine_hashes(contexts, tokens))
        keys, key_indices = self.tally.keys(np.concatenate(ngrams))
        return keys, key_indices.reshape(len(ngrams), -1), offsets


def _filter_by_kind(side_input: pa.Table, kind: str) -> pa.Table:
    return side_input.filter(pc.equal(side_input["kind"], kind))


def _target_mask(block: pa.Table, side_input: pa.Table) -> np.ndarray:
    return np.isin(
        block["doc_id"].to_numpy(),
        _filter_by_kind(side_input, "target")["doc_id"].to_numpy(),
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse_indices, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    return counts[inverse_indices]
