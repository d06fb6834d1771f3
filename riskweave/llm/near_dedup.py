"""Near-duplicate groups: the connected components of an exact Jaccard join on word shingles.

1. Count shingle frequencies and prune documents with too many unique shingles to match any other.
2. Collapse documents with identical shingle sets into one representative.
3. Bucket sets by :mod:`PartEnum signature <riskweave.llm.part_enum>`. Any two similar sets share
   at least one bucket.
4. Compare each set with the hub of each of its buckets. This connects a group of near duplicates
   with a number of comparisons that is linear in its size.
5. Compare sets that share a bucket but are still in different components, in tiles of bounded
   size, so that no edge between components is missed. Small sketches give a lower bound on the
   Hamming distance, so few of these pairs need to be joined to their full sets.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from riskweave.functions.scalar import total
from riskweave.llm.blocks import (
    BLOCK_BYTES,
    COUNTS_SCHEMA,
    DocumentBlocks,
    DistributedCounter,
)
from riskweave.llm.components import connected_components, with_components
from riskweave.llm.documents import (
    filter_by_row_keys,
    skew_join,
    materialize_to_parquet,
    to_text_rows,
)
from riskweave.llm.hashing import combine_hashes, hash_words
from riskweave.llm.part_enum import PartEnum
from riskweave.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    iter_chunk_bounds,
)
from riskweave.llm.routes import FAN_OUT, MultiHopRouter
from riskweave.operators.arrays import to_lists
from riskweave.runtime import checkpoint

SHINGLE_WORDS = 5
SHINGLES_PER_BATCH = 2**17
SETS_PER_TILE = 512
SKETCH_WORDS = 16

PROFILE_SCHEMA = """doc_id long, text_hash long, n_shingles long, digest binary,
    shingles array<long>, frequencies array<long>"""
SIGNATURE_SCHEMA = """doc_id long, size long, shared long, shingles array<long>, sketch array<long>,
    signatures array<struct<signature long, spent long>>"""


def find_near_duplicate_groups(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
    tile_sets: int = SETS_PER_TILE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``component_id``, the smallest id in its group.

    Each ASCII-lowercased text is represented by its set of ``shingle_words``-word shingles; a
    shorter text is a single shingle. Documents whose sets meet the similarity threshold of
    ``scheme`` are grouped transitively. A null or blank text has an empty set and matches nothing.
    Rows that share an id belong to one component, and rows with a null id are dropped. The last
    three parameters affect only how the work is distributed.
    """
    profiles = materialize_to_parquet(
        _build_shingle_profiles(docs, scheme, shingle_words, block_bytes, fan_out)
    )
    candidates = profiles.filter(col("digest").isNotNull())
    digest_groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("b"), count("*").alias("copies")
    )
    members = checkpoint(
        skew_join(candidates.select("doc_id", "digest"), digest_groups, ["digest"])
    )
    representatives = (
        members.filter("doc_id = b").select("doc_id", "digest", "copies").distinct()
    )
    shingle_sets = candidates.join(representatives, ["doc_id", "digest"]).drop(
        "text_hash", "digest"
    )
    signatures = materialize_to_parquet(
        shingle_sets.mapInArrow(partial(_compute_signatures, scheme), SIGNATURE_SCHEMA)
    )

    hub_edges = _filter_similar_pairs(
        _find_hub_pairs(signatures, scheme), signatures, scheme
    )
    initial_components = connected_components(
        members.select(col("doc_id").alias("a"), "b").union(hub_edges)
    )
    candidate_pairs = _find_cross_component_pairs(
        with_components(signatures, initial_components), scheme, tile_sets
    )
    merged_components = connected_components(
        _filter_similar_pairs(candidate_pairs, signatures, scheme)
    )

    rows = with_components(
        profiles.select("doc_id", "text_hash", "n_shingles"), initial_components
    )
    rows = with_components(rows, merged_components, "component_id")
    return rows.select("doc_id", "text_hash", "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return filter_by_row_keys(
        docs, find_near_duplicate_groups(docs, scheme).filter("doc_id = component_id")
    )


def compute_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    word_hashes, word_offsets = hash_words(texts)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    text_lengths = np.repeat(word_counts, shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    word_hashes = np.pad(word_hashes, (0, shingle_words))
    for i in range(shingle_words):
        hashes = combine_hashes(hashes, word_hashes[starts + i] * (i < text_lengths))
    shingle_offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(shingle_offsets[:-1].tolist(), shingle_offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = run_start_mask(
        offsets_to_parent_indices(shingle_offsets), hashes
    )
    return (
        hashes[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[shingle_offsets],
    )


def _build_shingle_profiles(
    docs: DataFrame,
    scheme: PartEnum,
    shingle_words: int,
    block_bytes: int,
    fan_out: int,
) -> DataFrame:
    """Compute each row's shingle count, plus a digest and shared shingles for match candidates."""
    blocks = DocumentBlocks.of(to_text_rows(docs).drop("other"), block_bytes)
    counter = DistributedCounter(MultiHopRouter(blocks.count, fan_out))

    def count_shingles(block: pa.Table) -> pa.Table:
        keys, key_indices = counter.keys(
            compute_shingle_sets(block["text"], shingle_words)[0]
        )
        return counter.counts(block, keys, np.bincount(key_indices))

    def build_profiles(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles, offsets = compute_shingle_sets(block["text"], shingle_words)
        frequencies = counter.totals(global_counts)[counter.keys(shingles)[1]]
        sizes = np.diff(offsets)
        shared_counts = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
        candidate_mask = (sizes > 0) & (scheme.slack(sizes, shared_counts) >= 0)
        digests = [
            (
                blake2b(shingles[start:stop], digest_size=16).digest()
                if is_candidate
                else None
            )
            for start, stop, is_candidate in zip(
                offsets[:-1], offsets[1:], candidate_mask
            )
        ]
        output_mask = (frequencies > 1) & np.repeat(candidate_mask, sizes)
        output_offsets = lengths_to_offsets(output_mask)[offsets]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": to_list_array(
                    shingles[output_mask].view(np.int64), output_offsets
                ),
                "frequencies": to_list_array(frequencies[output_mask], output_offsets),
            }
        )

    totals = counter.summed(blocks.apply(count_shingles, COUNTS_SCHEMA))
    return blocks.apply_with(totals, build_profiles, PROFILE_SCHEMA)


def _compute_signatures(
    scheme: PartEnum, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each set's signatures from the shingles it shares with non-identical sets.

    Sets with too few such shingles are dropped.
    """
    for batch in batches:
        for start, stop in iter_chunk_bounds(
            batch["shingles"].offsets.to_numpy(), SHINGLES_PER_BATCH
        ):
            sets = batch.slice(start, stop - start)
            lengths = sets["shingles"].value_lengths().to_numpy()
            frequencies = sets["frequencies"].flatten().to_numpy()
            is_shared = frequencies > np.repeat(sets["copies"].to_numpy(), lengths)
            shingles = sets["shingles"].flatten().to_numpy()[is_shared]
            offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)]
            sizes = sets["n_shingles"].to_numpy()
            signatures = scheme.sign(
                shingles.view(np.uint64), frequencies[is_shared], offsets, sizes
            )
            signature_structs = pa.StructArray.from_arrays(
                [signatures.hashes.view(np.int64), signatures.spent],
                ["signature", "spent"],
            )
            yield pa.record_batch(
                {
                    "doc_id": sets["doc_id"],
                    "size": sizes,
                    "shared": np.diff(offsets),
                    "shingles": to_list_array(shingles, offsets),
                    "sketch": _compute_sketches(shingles, offsets),
                    "signatures": to_list_array(signature_structs, signatures.offsets),
                }
            ).filter(np.diff(signatures.offsets) > 0)


def _compute_sketches(shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a parity sketch of each set by flipping one bit per shingle.

    The Hamming distance between two sketches is a lower bound on that between their sets.
    """
    num_bits = 64 * SKETCH_WORDS
    num_sets = len(offsets) - 1
    flips = np.bincount(
        offsets_to_parent_indices(offsets) * num_bits + (shingles >> 32) % num_bits,
        minlength=num_sets * num_bits,
    )
    return to_lists(
        np.packbits(flips & 1).view(np.int64).reshape(num_sets, SKETCH_WORDS)
    )


def _explode_signature_buckets(signatures: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each set into one row per ``signature``, with its metadata in the ``set`` struct.

    The struct sorts by the number of shingles unique to the set, so the minimum is the most likely
    original of a group.
    """
    unique_count = (col("size") - col("shared")).alias("own")
    exploded = signatures.select(
        unique_count, "size", "doc_id", *extra_cols, inline("signatures")
    )
    return exploded.select(
        "signature", struct("own", "doc_id", "size", "spent", *extra_cols).alias("set")
    )


def _within_distance_bound(
    left: Column, right: Column, distance: Column, scheme: PartEnum
) -> Column:
    """Check whether two sets can be similar, given their ``distance`` excluding unique shingles."""
    scaled_max_distance = (100 - scheme.percent) * (left["size"] + right["size"])
    return (100 + scheme.percent) * (
        left["own"] + right["own"] + distance
    ) <= scaled_max_distance


def _is_candidate_pair(left: Column, right: Column, scheme: PartEnum) -> Column:
    """Check whether two sets can be similar, assuming this is their first shared signature."""
    size_diff = F.abs(left["size"] - left["own"] - right["size"] + right["own"])
    return _within_distance_bound(
        left, right, greatest(size_diff, left["spent"], right["spent"]), scheme
    )


def _find_hub_pairs(signatures: DataFrame, scheme: PartEnum) -> DataFrame:
    members = _explode_signature_buckets(signatures)
    hubs = members.groupBy("signature").agg(
        F.min("set").alias("hub"), count("*").alias("sets")
    )
    member, hub = col("set"), col("hub")
    return (
        skew_join(members, hubs.filter("sets > 1"), ["signature"])
        .filter(
            (member["doc_id"] != hub["doc_id"])
            & _is_candidate_pair(member, hub, scheme)
        )
        .select(member["doc_id"].alias("left"), hub["doc_id"].alias("right"))
        .distinct()
        .withColumns({"a": col("left"), "b": col("right")})
    )


def _find_cross_component_pairs(
    signatures: DataFrame, scheme: PartEnum, tile_sets: int
) -> DataFrame:
    """Find candidate pairs that share a bucket but are in different components ``a`` and ``b``.

    Only sets outside a bucket's largest component appear on the left side of the self-join.
    """
    members = _explode_signature_buckets(signatures, "component_id")
    component = col("set.component_id")
    component_sizes = members.groupBy("signature", component).count()
    buckets = component_sizes.groupBy("signature").agg(
        max_by("component_id", "count").alias("largest"),
        ceil((F.sum("count") - F.max("count")) / tile_sets).alias("rows"),
        ceil(F.sum("count") / tile_sets).alias("columns"),
    )
    sketches = signatures.select(col("doc_id").alias("owner"), "sketch")
    candidates = checkpoint(
        skew_join(members, buckets.filter("rows > 0"), ["signature"])
        .join(sketches, col("set.doc_id") == col("owner"))
        .withColumn("set", col("set").withField("sketch", col("sketch")))
        .drop("owner", "sketch")
    )

    def assign_tiles(
        sets: DataFrame, salted_axis: str, replicated_axis: str, alias: str
    ) -> DataFrame:
        salt = pmod(xxhash64("set.doc_id"), col(salted_axis)).alias(salted_axis)
        replica_index = explode(sequence(lit(0), col(replicated_axis) - 1)).alias(
            replicated_axis
        )
        return sets.select(
            "signature", "largest", salt, replica_index, col("set").alias(alias)
        )

    left_tiles = assign_tiles(
        candidates.filter(component != col("largest")), "rows", "columns", "one"
    )
    right_tiles = assign_tiles(candidates, "columns", "rows", "other")
    left, right = col("one"), col("other")
    a, b = left["component_id"], right["component_id"]
    sketch_xors = (
        left["sketch"][i].bitwiseXOR(right["sketch"][i]) for i in range(SKETCH_WORDS)
    )
    return (
        left_tiles.join(right_tiles, ["signature", "largest", "rows", "columns"])
        .filter(
            ((a < b) | (b == col("largest"))) & _is_candidate_pair(left, right, scheme)
        )
        .filter(
            _within_distance_bound(
                left, right, total(map(bit_count, sketch_xors)), scheme
            )
        )
        .select(
            left["doc_id"].alias("left"),
            right["doc_id"].alias("right"),
            a.alias("a"),
            b.alias("b"),
        )
        .distinct()
    )


def _filter_similar_pairs(
    pairs: DataFrame, signatures: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return edges ``(a, b)`` whose ``left`` and ``right`` sets meet the Jaccard threshold."""
    for side in ("left", "right"):
        set_struct = struct("size", "shingles").alias(f"{side}_set")
        pairs = pairs.join(
            signatures.select(col("doc_id").alias(side), set_struct), side
        )
    overlap = size(array_intersect("left_set.shingles", "right_set.shingles")).cast(
        "long"
    )
    total_size = col("left_set.size") + col("right_set.size")
    return pairs.filter(
        (100 + scheme.percent) * overlap >= scheme.percent * total_size
    ).select("a", "b")
