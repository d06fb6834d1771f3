"""Convert raw documents into packed training sequences in five stages.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its output is
checkpointed to Parquet and read back, so a failure loses at most one stage of work. Cheap filters
run first, and passage-level deduplication runs only after document-level deduplication.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from riskweave.llm.documents import read_documents
from riskweave.llm.exact_dedup import drop_exact_duplicates
from riskweave.llm.near_dedup import drop_near_duplicates
from riskweave.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from riskweave.llm.quality import drop_low_quality
from riskweave.llm.queries import BYTE_END_ID, BYTE_VOCABULARY
from riskweave.llm.suffix_dedup import drop_repeated_passages
from riskweave.llm.tokenizing import resolve_vocabulary_path
from riskweave.runtime import build_session, size_shuffles
from riskweave.sources.location import Location
from riskweave.sources.warehouse import Warehouse


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping one row with the smallest ID."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard similarity threshold 0.75)."""
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes also found in a lower-ID document; drop documents left empty."""
    return drop_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token IDs, their checksum and its sequence position."""
    chunks_df = tokenize_and_chunk(
        docs, resolve_vocabulary_path(BYTE_VOCABULARY), BYTE_END_ID
    )
    return assign_chunks_to_sequences(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Outputs are written to a warehouse at ``output``, by default a new directory on shared storage.
    Stages whose output already exists are skipped. The first stage drops rows with null or empty
    text or a null ID, and the second drops duplicate rows. Every stage accepts empty input.
    """
    warehouse = Warehouse(spark, output)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not warehouse.exists(name):
            warehouse.write(name, stage(spark, docs, sf_dir))
        docs = warehouse.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of every stage")
    options = parser.parse_args()
    spark = build_session("riskweave-corpus")
    size_shuffles(spark, Location(spark, options.data) / "documents.parquet")
    run(spark, options.data, options.output)


if __name__ == "__main__":
    main()
