import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskweave.llm import packing, queries
from riskweave.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from riskweave.llm.packing_plan import (
    pack_best_fit_decreasing,
    enumerate_patterns,
    fit_pattern_counts,
    plan_sequences,
)
from riskweave.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)


def validate_and_count_sequences(plan, histogram):
    """Assert the plan assigns each chunk once within capacity, and return its sequence count."""
    assigned_counts = np.zeros_like(histogram)
    for lengths, count in plan:
        assert count > 0 and 0 < sum(lengths) < len(histogram)
        np.add.at(assigned_counts, list(lengths), count)
    assert assigned_counts.tolist() == histogram.tolist()
    return sum(count for _, count in plan)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.BYTE_VOCABULARY))
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_idx, start, end - start, ids[start:end].tobytes()


def sequence_sizes(assignments_df, capacity):
    sizes = Counter()
    for sequence_id, offset, length in sorted(
        collect_sorted_tuples(assignments_df, "sequence_id", "offset", "length")
    ):
        assert offset == sizes[sequence_id] and offset + length <= capacity
        sizes[sequence_id] += length
    return sizes


def test_pattern_counts_reproduce_feasible_histogram():
    histogram = np.array([0.0, 30, 50, 30, 30, 0, 50, 0, 7])
    patterns = enumerate_patterns(8)
    pattern_counts = fit_pattern_counts(patterns, histogram, steps=3000)
    fitted_histogram = np.bincount(patterns.ravel(), np.tile(pattern_counts, 3))
    assert pattern_counts.min() >= 0 and fitted_histogram[1:] == pytest.approx(
        histogram[1:], abs=0.5
    )


def test_pattern_packing_outperforms_best_fit_on_adversarial_input():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = [600, 600, 600, 1200]
    assert (
        validate_and_count_sequences(
            pack_best_fit_decreasing(histogram.tolist(), 100), histogram
        )
        == 1100
    )
    assert validate_and_count_sequences(plan_sequences(histogram), histogram) < 1000


@given(
    st.sampled_from([1, 2, 9, 64, 2051]),
    st.dictionaries(st.integers(0, 4000), st.integers(1, 10**9)),
)
@settings(deadline=None)
def test_plan_assigns_every_chunk_exactly_once(capacity, counts):
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        histogram[length % capacity + 1] += count
    validate_and_count_sequences(plan_sequences(histogram), histogram)


@pytest.mark.parametrize(
    ("median", "pieces"), [(700, 1000), (700, 250_000), (330, 50_000)]
)
def test_packs_typical_lengths_within_half_percent_of_lower_bound(median, pieces):
    sizes = np.random.default_rng(0).lognormal(np.log(median), 0.9, pieces).astype(int)
    histogram = np.bincount(sizes % 2048 + 1, minlength=2049)
    lower_bound = histogram @ np.arange(2049) / 2048
    assert (
        validate_and_count_sequences(plan_sequences(histogram), histogram)
        <= 1.005 * lower_bound + 1
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 7)
    rows = [(doc_id, generate_text(doc_id, doc_id % 30)) for doc_id in range(90)]
    rows += [
        *EDGE_CASE_ROWS,
        *((doc_id, "") for doc_id in range(100, 250)),
        (300, generate_text("long", 9000)),
    ]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, rows),
        resolve_vocabulary_path(queries.BYTE_VOCABULARY),
        0,
        64,
    )
    assignments_df = assign_chunks_to_sequences(chunks_df, 64).cache()
    sequence_sizes(assignments_df, 64)
    sequence_bytes = dict(
        collect_sorted_tuples(assemble_sequences(assignments_df), "sequence_id", "ids")
    )
    assignments = collect_sorted_tuples(
        assignments_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    assert sorted(
        (
            *chunk,
            length,
            sequence_bytes[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for *chunk, length, sequence_id, offset in assignments
    ) == sorted(expected_pieces(normalize_rows(rows), 64))
    assignments_df.unpersist()


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, []),
        resolve_vocabulary_path(queries.BYTE_VOCABULARY),
        0,
    )
    assert assign_chunks_to_sequences(chunks_df).collect() == []
    with pytest.raises(ValueError, match="outside"):
        assign_chunks_to_sequences(spark.range(7, 10).toDF("length"), capacity=8)


def test_query_packs_all_chunks_near_optimally(spark, small_dir):
    assignments_df = queries.packed_sequences(spark, small_dir)
    assert sorted(
        collect_sorted_tuples(
            assignments_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
    ) == [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in expected_pieces(read_stored_rows(small_dir), 2048)
    ]
    sizes = sequence_sizes(assignments_df, 2048)
    assert len(sizes) <= sizes.total() / 2048 + 2
