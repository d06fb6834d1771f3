"""Pack tokenized documents into training sequences without splitting documents that fit."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskweave.llm.documents import materialize_to_parquet
from riskweave.llm.packing_plan import PackingPlan, plan_sequences
from riskweave.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_batches,
)
from riskweave.llm.tokenizing import (
    broadcast_vocabulary,
    text_encoder,
    sanitize_utf8_texts,
)
from riskweave.runtime import SHUFFLE_SETTING

SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 100_000
CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks if it exceeds ``capacity``.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its ``start`` in the document,
    ``length``, and ``ids`` as unsigned little-endian 32-bit integers. Only a document's first chunk
    can be shorter than ``capacity``. A null or empty text yields just ``end_id``. Duplicate rows
    are chunked independently, and rows with a null id are dropped.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            token_ids, doc_offsets = text_encoder(vocab_broadcast.value).encode(
                batch["text"], end_id
            )
            doc_lengths = np.diff(doc_offsets)
            first_chunk_indices = lengths_to_offsets(-(-doc_lengths // capacity))
            row_indices = offsets_to_parent_indices(first_chunk_indices)
            chunk_indices = (
                np.arange(len(row_indices)) - first_chunk_indices[row_indices]
            )
            chunk_lengths = np.where(
                chunk_indices == 0,
                (doc_lengths[row_indices] - 1) % capacity + 1,
                capacity,
            )
            chunk_offsets = lengths_to_offsets(chunk_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[row_indices],
                    "length": chunk_lengths,
                    "ids": to_binary_array(token_ids, chunk_offsets),
                }
            )

    return sanitize_utf8_texts(docs).mapInArrow(chunk_batches, CHUNK_SCHEMA)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` by ``length``, leaving no gaps.

    Only the length histogram is collected to the driver. The resulting plan has one slot per
    (length, rank), and chunks are joined to their slots on that key. The assignment order among
    chunks of equal length is unspecified. Other columns pass through and are shuffled once.
    """
    chunk_id = monotonically_increasing_id().alias("piece_id")
    indexed_chunks = materialize_to_parquet(
        chunks.select(chunk_id, struct("*").alias("row"))
    )
    lengths = indexed_chunks.select(
        "piece_id", col("row.length").cast("long").alias("length")
    )

    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in lengths.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have a length outside 1 to {capacity}")
        histogram[length] = count

    slots = _expand_plan_to_slots(chunks.sparkSession, plan_sequences(histogram))
    assignments = _rank_within_length(lengths, int(histogram.max())).join(
        slots, ["length", "rank"]
    )
    row = col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, col(name))
    return (
        indexed_chunks.join(assignments, "piece_id")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and chunk ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    token_ids = aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )


def _rank_within_length(lengths: DataFrame, max_count: int) -> DataFrame:
    """Assign zero-based ranks within each length, using salted groups and cumulative offsets."""
    num_salts = max(
        int(lengths.sparkSession.conf.get(SHUFFLE_SETTING)),
        max_count // PIECES_PER_GROUP,
    )
    group_cols = ["length", "salt"]
    salted = lengths.withColumn("salt", pmod(xxhash64("piece_id"), lit(num_salts)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_offsets = (
        salted.groupBy(*group_cols)
        .count()
        .select(*group_cols, (running_count - col("count")).alias("shift"))
    )
    local_rank = (
        row_number().over(Window.partitionBy(*group_cols).orderBy("piece_id")) - 1
    )
    rank = (col("shift") + local_rank).alias("rank")
    return salted.join(group_offsets, group_cols).select("piece_id", "length", rank)


def _expand_plan_to_slots(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Expand the plan to one row per chunk: ``length``, ``rank``, ``sequence_id`` and ``offset``.

    A slot range covers the chunks of one length across all sequences of one pattern, with ``width``
    adjacent chunks per sequence. Spark explodes the ranges in two steps so that no range has to
    fit in a single task.
    """
    column_names = [
        "length",
        "width",
        "size",
        "first_rank",
        "first_sequence",
        "first_offset",
    ]
    slot_ranges, next_ranks, sequence_id = [], {}, 0
    for lengths, count in plan:
        offset = 0
        for length, run in groupby(lengths):
            width = len(list(run))
            rank = next_ranks.get(length, 0)
            slot_ranges.append(
                (length, width, width * count, rank, sequence_id, offset)
            )
            next_ranks[length] = rank + width * count
            offset += width * length
        sequence_id += count
    columns = np.array(slot_ranges, np.int64).reshape(-1, len(column_names)).T

    size = col("size")
    begin = col("begin")
    slot_index = col("place")
    return (
        spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
        .withColumn("begin", explode(sequence(lit(0), size - 1, lit(PIECES_PER_GROUP))))
        .repartition(
            int(spark.conf.get(SHUFFLE_SETTING)), "length", "first_rank", "begin"
        )
        .withColumn(
            "place", explode(sequence(begin, least(begin + PIECES_PER_GROUP, size) - 1))
        )
        .select(
            "length",
            (col("first_rank") + slot_index).alias("rank"),
            (col("first_sequence") + expr("place div width")).alias("sequence_id"),
            (col("first_offset") + slot_index % col("width") * col("length")).alias(
                "offset"
            ),
        )
    )
