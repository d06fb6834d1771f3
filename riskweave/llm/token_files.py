"""Read and write a tokenised corpus as bit-packed training shards, ordered by ``doc_id``.

Each task attempt writes shards under unique names, and a manifest lists only the shards from
successful attempts. Orphaned shards left by a lost executor are therefore never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskweave.llm.bit_packing import (
    IDS_PER_BLOCK,
    ShardReader,
    ShardWriter,
    required_bit_width,
)
from riskweave.llm.ragged import (
    SLICE_BYTES,
    to_binary_array,
    slice_batches,
    iter_chunk_bounds,
)
from riskweave.llm.tokenizing import (
    broadcast_vocabulary,
    text_encoder,
    sanitize_utf8_texts,
)
from riskweave.runtime import ship_package
from riskweave.sources.location import Location

IDS_PER_SHARD = 2**27
IDS_PER_READ = 2**20
MANIFEST = "manifest"

SHARD_SCHEMA = "file string, first_doc_id long, last_doc_id long, turn long, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    output_dir: object,
    tokenizer_file: str,
    end_id: int,
    ids_per_shard: int = IDS_PER_SHARD,
    ids_per_block: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and write the ids at the minimum fixed bit width.

    Returns the manifest, with one row per ``file``: its document id range, its size, and ``start``,
    its token offset in the corpus. A file is closed once it reaches ``ids_per_shard`` ids, and
    documents never span files. Null or empty text is encoded as just ``end_id``. Rows with the same
    ``doc_id`` are all written, ordered by text; rows with a null ``doc_id`` are dropped. Fails if
    ``output_dir`` already contains a completed corpus.
    """
    spark = docs.sparkSession
    root = Location(spark, output_dir)
    uri = root.uri
    definition = broadcast_vocabulary(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        fs, path = FileSystem.from_uri(uri)
        batch_iter = slice_batches(batches, "text", min(SLICE_BYTES, ids_per_shard))
        for shard_index, first_batch in enumerate(batch_iter):
            name = f"{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.tokens"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{name}") as sink:
                shard = ShardWriter(
                    sink,
                    required_bit_width(max(encoder.largest_id, end_id)),
                    ids_per_block,
                )
                for batch in chain([first_batch], batch_iter):
                    shard.add(
                        batch["doc_id"].to_numpy(),
                        *encoder.encode(batch["text"], end_id),
                    )
                    if shard.n_tokens >= ids_per_shard:
                        break
                doc_ids = shard.finish()
            entry = {
                "file": name,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
            }
            entry |= {
                "turn": shard_index,
                "n_documents": len(doc_ids),
                "n_tokens": shard.n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    partitioned_df = sanitize_utf8_texts(docs).repartitionByRange("doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    # There is only one row per file, so an unpartitioned window is safe.
    running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id", "turn"))
    manifest_df = sorted_df.mapInArrow(write_partition, SHARD_SCHEMA).withColumn(
        "start", running_total - col("n_tokens")
    )
    manifest_df.drop("turn").write.parquet(str(root / MANIFEST))
    return spark.read.parquet(str(root / MANIFEST))


def read_token_files(spark: SparkSession, input_dir: object) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of unsigned little-endian 32-bit integers.
    """
    ship_package(spark)
    root = Location(spark, input_dir)
    uri = root.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from _iter_document_batches(ShardReader(source), entry["start"])

    manifest_df = spark.read.parquet(str(root / MANIFEST)).select("file", "start")
    partitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_document_batches(
    shard: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    for start, stop in iter_chunk_bounds(shard.doc_starts, IDS_PER_READ):
        offsets = shard.doc_starts[start : stop + 1]
        ids = shard.tokens(int(offsets[0]), int(offsets[-1]))
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start:stop],
                "start": shard_start + offsets[:-1],
                "n_tokens": offsets[1:] - offsets[:-1],
                "ids": to_binary_array(ids, offsets - offsets[0]),
            }
        )
