"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, sha2, unhex

from riskweave.llm.documents import (
    ROW_KEY,
    build_id_range_filters,
    filter_by_row_keys,
    skew_join,
    materialize_to_parquet,
    to_text_rows,
)
from riskweave.llm.expressions import collapse_whitespace
from riskweave.llm.sorted_runs import SortedRuns

BACKFILL_BATCHES = 2


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Return each row's key and the SHA-256 ``digest`` of its whitespace-normalized text."""
    digest = unhex(sha2(collapse_whitespace(col("text")), 256))
    return to_text_rows(docs).select(*ROW_KEY, digest.alias("digest"))


class DigestIndex:
    """Index mapping each text digest seen so far to the id of its canonical document."""

    def __init__(
        self,
        spark: SparkSession,
        root: object | None = None,
        buckets: int | None = None,
    ) -> None:
        self.runs = SortedRuns(spark, root, "digest", buckets)

    def add(self, digests: DataFrame, batch_id: int | None = None) -> None:
        """Append new digests, each with its smallest document id.

        Batch ids must be increasing. A batch whose id is already stored is skipped.
        """
        canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        self.runs.add(self.runs.unseen(canonical_ids), batch_id)

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Annotate already indexed rows with ``keep_id``, ``group_size`` and a ``kept`` flag.

        ``group_size`` counts only the rows in ``digests``.
        """
        group_sizes = digests.groupBy("digest").agg(count("*").alias("group_size"))
        groups = self.runs.matched(group_sizes)
        rows = digests.groupBy(*ROW_KEY, "digest").agg(count("*").alias("copies"))
        min_text_hash = F.min("text_hash").over(Window.partitionBy("doc_id", "digest"))
        rows = rows.withColumn("is_first", col("text_hash") == min_text_hash)
        is_kept = (
            (col("doc_id") == col("keep_id")) & col("is_first") & (col("copy") == 1)
        )
        return (
            skew_join(rows, groups, ["digest"])
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select(*ROW_KEY, "digest", "keep_id", "group_size", is_kept.alias("kept"))
        )


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Return each row's key, ``digest``, ``keep_id``, ``group_size`` and ``kept`` flag.

    Texts are compared after collapsing each whitespace run to one space; null is treated as empty.
    Rows are indexed in ``batches`` of ascending id, each committed separately, so the smallest id
    in a duplicate group is kept unless ``index`` already contains the text. Only one copy of a
    repeated row is kept, and rows with a null id are dropped. No text is shuffled.
    """
    index = index or DigestIndex(docs.sparkSession)
    digests = materialize_to_parquet(compute_text_digests(docs))
    for batch_filter in build_id_range_filters(digests, batches):
        index.add(digests.filter(batch_filter))
    return index.verdicts(digests)


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` marks as kept."""
    return filter_by_row_keys(docs, find_exact_duplicates(docs, index).filter("kept"))
