"""Ready-made corpus queries. Each takes a session and a folder that holds ``documents.parquet``.

They run an operator with its usual settings and report digests in place of texts and token ids, so
that two runs or two releases of a corpus can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, lower, sha2, size

from riskweave.llm.cross_entropy import score_cross_entropy_difference
from riskweave.llm.documents import read_documents
from riskweave.llm.exact_dedup import find_exact_duplicates
from riskweave.llm.licenses import scan_licenses
from riskweave.llm.line_dedup import drop_repeated_lines
from riskweave.llm.near_dedup import find_near_duplicate_groups
from riskweave.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from riskweave.llm.quality import assess_quality
from riskweave.llm.sentence_pieces import encode_pieces
from riskweave.llm.suffix_dedup import remove_repeated_passages
from riskweave.llm.token_files import read_token_files, write_token_files
from riskweave.llm.tokenizing import resolve_vocabulary_path
from riskweave.runtime import new_shared_folder

# Tokenizer files under TOKENIZER_DIR and their end-of-document token ids.
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 0
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def bit_packed_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back and summarize each document."""
    output_dir = output or new_shared_folder(spark, "tokens")
    docs = read_documents(spark, data_dir)
    write_token_files(
        docs, output_dir, resolve_vocabulary_path(WORD_VOCABULARY), WORD_END_ID
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses and usage terms mentioned in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to the high-quality, non-toxic ones in ``labels.parquet``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    target = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return score_cross_entropy_difference(read_documents(spark, data_dir), target)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line deduplication counts and a digest of the remaining text."""
    deduped_df = drop_repeated_lines(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its smallest document id."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with earlier documents and a digest of the remaining text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the filters."""
    return assess_quality(read_documents(spark, data_dir)).drop("text", "other")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the retained document."""
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    groups_df = find_exact_duplicates(read_documents(spark, data_dir))
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    docs = read_documents(spark, data_dir)
    return encode_pieces(
        docs, resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = read_documents(spark, data_dir)
    chunks = tokenize_and_chunk(
        docs, resolve_vocabulary_path(BYTE_VOCABULARY), BYTE_END_ID
    )
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
