"""Deduplicate lines shared by many documents, using leveled sorted runs of line hashes.

Implemented using only DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    posexplode,
    size,
    unhex,
)

from riskweave.llm.documents import (
    ROW_KEY,
    build_id_range_filters,
    skew_join,
    materialize_to_parquet,
    to_text_rows,
)
from riskweave.llm.expressions import (
    ascii_lower,
    split_lines,
    trim_whitespace,
    remove_lines,
)
from riskweave.llm.sorted_runs import SortedRuns

MIN_LINE_LENGTH = 40
MIN_DOCUMENTS = 5
BACKFILL_BATCHES = 3


def hash_lines(docs: DataFrame, min_length: int = MIN_LINE_LENGTH) -> DataFrame:
    """Return the row key, ``line_number`` and 128-bit ``line_hash`` of each line.

    Lines are trimmed and ASCII-lowercased first, then skipped if shorter than ``min_length``.
    """
    lines = to_text_rows(docs).select(
        *ROW_KEY, posexplode(split_lines(col("text"))).alias("line_number", "line")
    )
    trimmed = trim_whitespace(col("line"))
    line_hash = unhex(md5(ascii_lower(trimmed))).alias("line_hash")
    return lines.filter(length(trimmed) >= min_length).select(
        *ROW_KEY, "line_number", line_hash
    )


def _combined(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_documents").alias("n_documents"), F.max("keep_id").alias("keep_id")
    )


class LineIndex:
    """Index of each line's document frequency and the id of the document that retains it."""

    def __init__(
        self,
        spark: SparkSession,
        root: object | None = None,
        buckets: int | None = None,
        fan_in: int = 2,
    ) -> None:
        self.runs = SortedRuns(spark, root, "line_hash", buckets, fan_in, _combined)

    def add(self, lines: DataFrame, batch_id: int | None = None) -> None:
        """Index hashed lines. Their documents must not have appeared in an earlier batch.

        Document counts are updated for all lines, but ``keep_id`` (the largest id containing the
        line) is set only for new lines, found by an anti-join with the existing runs. A retained
        line is therefore never removed by a later batch.

        Batch ids must be increasing. A batch whose id is already stored is skipped.
        """
        line_doc_pairs = lines.select("line_hash", "doc_id").distinct()
        batch_stats = line_doc_pairs.groupBy("line_hash").agg(
            count("*").alias("n_documents"), F.max("doc_id").alias("keep_id")
        )
        new_keep_ids = self.runs.unseen(batch_stats).select("line_hash", "keep_id")
        entries = batch_stats.drop("keep_id").unionByName(
            new_keep_ids, allowMissingColumns=True
        )
        self.runs.add(_combined(entries), batch_id)

    def surplus(
        self, lines: DataFrame, min_documents: int = MIN_DOCUMENTS
    ) -> DataFrame:
        """Given indexed ``lines``, return line numbers to remove (``dropped``) by row key."""
        frequent_lines = self.runs.read().filter(col("n_documents") >= min_documents)
        duplicates = skew_join(lines, frequent_lines, ["line_hash"]).filter(
            "doc_id != keep_id"
        )
        return duplicates.groupBy(*ROW_KEY).agg(
            collect_set("line_number").alias("dropped")
        )


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_length: int = MIN_LINE_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, deduplicated ``text`` and ``other`` per row.

    A line of at least ``min_length`` characters that appears in at least ``min_documents``
    documents is removed from all but one, which retains every occurrence. Rows are indexed in
    ``batches`` of descending id, so the largest id retains the line unless ``index`` already
    contains it. A null or empty text counts as one empty line. Rows that share an id count as one
    document but each produce a result; rows with a null id are dropped.
    """
    index = index or LineIndex(docs.sparkSession)
    lines = materialize_to_parquet(hash_lines(docs, min_length))
    for batch_filter in reversed(build_id_range_filters(lines, batches)):
        index.add(lines.filter(batch_filter))
    text, dropped = col("text"), col("dropped")
    return (
        to_text_rows(docs)
        .join(index.surplus(lines, min_documents), ROW_KEY, "left")
        .select(
            "doc_id",
            size(split_lines(text)).cast("long").alias("n_lines"),
            coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
            remove_lines(text, dropped).alias("text"),
            "other",
        )
    )
