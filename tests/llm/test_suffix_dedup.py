import hashlib
import random
import re
from itertools import accumulate, groupby
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm import queries
from riskweave.llm.string_merge import merge_runs
from riskweave.llm.suffix_dedup import drop_repeated_passages, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)


def brute_force(rows, min_length):
    seen, result = set(), []
    for doc_id, doc_rows in groupby(normalize_rows(rows), key=lambda row: row[0]):
        doc_windows = set()
        for content in (text.encode() for _, text in doc_rows):
            duplicate_mask = bytearray(len(content))
            for start in range(len(content) - min_length + 1):
                doc_windows.add(window := content[start : start + min_length])
                if window in seen:
                    duplicate_mask[start : start + min_length] = b"x" * min_length
            spans = [
                {"start": match.start(), "end": match.end()}
                for match in re.finditer(b"x+", duplicate_mask)
            ]
            kept_bytes = bytes(
                byte
                for byte, is_duplicate in zip(content, duplicate_mask)
                if not is_duplicate
            )
            result.append((doc_id, len(content), spans, kept_bytes))
        seen |= doc_windows
    return result


def generate_overlapping_texts(seed, n_texts):
    """Build texts from random slices of a few passages, so repeats start and end at varied offsets."""
    rng = random.Random(seed)
    passages = [generate_text((seed, idx), 40) for idx in range(4)] + [
        "ab" * 90,
        "\0" * 120,
    ]

    def sample_fragment():
        passage = rng.choice(passages)
        start = rng.randrange(60)
        return passage[start : start + rng.randint(30, 110)] + generate_text(
            rng.random(), rng.randrange(2)
        )

    return [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randint(1, 6))))
        for doc_id in range(n_texts)
    ]


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), min_size=1), max_size=9
    )
)
@settings(deadline=None)
def test_loser_tree_sorts_and_returns_common_prefix_lengths(runs):
    def compute_lcps(strings):
        return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]

    runs = [sorted(run) for run in runs]
    strings = sum(runs, [])
    lcps = sum(map(compute_lcps, runs), [])
    order, merged_lcps = merge_runs(strings, lcps, [0, *accumulate(map(len, runs))])
    assert sorted(order) == list(range(len(strings)))
    assert [strings[idx] for idx in order] == sorted(strings)
    assert merged_lcps == compute_lcps(sorted(strings))


@pytest.mark.parametrize(
    ("length", "block_bytes", "common_anchor"),
    [
        (50, 2**22, 10**6),
        (50, 4000, 10**6),
        (50, 4000, 8),
        (7, 9000, 40),
        (64, 9000, 1),
    ],
)
def test_removed_bytes_match_brute_force(spark, length, block_bytes, common_anchor):
    rows = generate_overlapping_texts(length, 150) + EDGE_CASE_ROWS + [(9100, "x" * 70)]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), length, False, block_bytes, common_anchor
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == brute_force(rows, length)


@pytest.mark.parametrize(("common_anchor", "fan_out"), [(10**6, 5), (8, 3)])
def test_removed_bytes_match_brute_force_with_multi_hop_routing(
    spark, common_anchor, fan_out
):
    rows = generate_overlapping_texts(fan_out, 150) + EDGE_CASE_ROWS
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows),
        block_bytes=4000,
        common_anchor=common_anchor,
        fan_out=fan_out,
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == brute_force(rows, 50)


def test_removes_all_repeats_in_a_document_when_merged_at_intermediate_hop(spark):
    rows = [(1, "z" * 60), (2, "z" * 300_000), (3, "y" * 300_000)]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), block_bytes=200_000, fan_out=2
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == brute_force(rows, 50)


def test_matches_require_fifty_bytes_and_do_not_cross_document_boundaries(spark):
    passage = hashlib.sha512(b"").hexdigest()
    rows = [
        (1, passage[:40]),
        (2, passage[40:]),
        (3, passage[20:89]),
        (4, f"<{passage[70:120]}>"),
    ]
    spans = collect_sorted_tuples(
        remove_repeated_passages(make_documents_df(spark, rows)), "doc_id", "spans"
    )
    assert spans == [(1, []), (2, []), (3, []), (4, [{"start": 1, "end": 51}])]


def test_searches_long_texts_without_truncation(spark):
    long_text = generate_text("long", 40_000)
    rows = [
        (1, long_text + "z" * 300_000),
        (2, long_text[-80:] + "!" + "z" * 200_000),
        (3, long_text),
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), block_bytes=300_000
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == brute_force(rows, 50)


def test_preserves_multibyte_characters_and_input_columns(spark):
    passage = generate_text("shared", 20)
    docs_df = make_documents_df(
        spark, [(1, f"é{passage}é"), (2, f"©{passage}è"), (3, passage), (4, None)]
    )
    deduplicated_df = drop_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "block") == [
        (1, f"é{passage}é", "extra"),
        (2, "©è", "extra"),
        (4, "", "extra"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    assert collect_sorted_tuples(queries.repeated_passages(spark, small_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force(
            read_stored_rows(small_dir), 50
        )
    ]
