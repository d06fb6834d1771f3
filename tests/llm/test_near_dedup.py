import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm import queries, sql
from riskweave.llm.components import connected_components
from riskweave.llm.near_dedup import find_near_duplicate_groups
from riskweave.llm.part_enum import PartEnum
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    make_documents_df,
    normalize_rows,
    generate_text,
    collect_sorted_tuples,
)


def label_connected_components(edges, nodes):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force(rows, threshold_percent=75, width=5):
    def extract_shingles(text):
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [
        (doc_id, extract_shingles(text)) for doc_id, text in normalize_rows(rows)
    ]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if set_a and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
    ]
    labels = label_connected_components(edges, dict(shingle_sets))
    return [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in shingle_sets
    ]


def generate_near_duplicates(seed, n_words, n_texts):
    """Generate variants of a text by chaining random edits, so many pairs are near the threshold."""
    rng = random.Random(seed)
    variants = [generate_text(seed, n_words).split()]
    extra_words = generate_text((seed, "spare"), 6).split()
    while len(variants) < n_texts:
        edited = rng.choice(variants).copy()
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randint(0, 1)] = rng.sample(
                extra_words, rng.randint(0, 2)
            )
        variants.append(edited)
    return [" ".join(variant) for variant in variants]


def run_near_dedup(spark, rows, **options):
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows), **options)
    return collect_sorted_tuples(groups_df, "doc_id", "n_shingles", "component_id")


@given(
    st.sampled_from(
        [PartEnum(), PartEnum(50, 4, 2), PartEnum(90, 1, 0), PartEnum(30, 5, 1)]
    ),
    st.integers(1, 300),
    st.floats(0, 1),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
@settings(deadline=None, max_examples=400)
def test_sets_at_jaccard_threshold_share_a_signature(
    scheme, n_common, split_fraction, unique_fraction, seed
):
    rng = np.random.default_rng(seed)
    n_differences = n_common * (100 - scheme.percent) // scheme.percent
    elements = rng.integers(0, 2**64, n_common + n_differences, np.uint64)
    frequencies = rng.choice([2, 2, 3, 50], len(elements))
    frequencies[:n_common] += rng.choice([0, 1000])
    split_idx = n_common + round(split_fraction * n_differences)
    full_sets = [np.arange(split_idx), np.r_[:n_common, split_idx : len(elements)]]
    pruned_sets = [
        members[(members < n_common) | (rng.random(len(members)) > unique_fraction)]
        for members in full_sets
    ]
    indices = np.concatenate(pruned_sets)
    offsets = np.cumsum([0, *map(len, pruned_sets)])
    result = scheme.sign(
        elements[indices],
        frequencies[indices],
        offsets,
        np.array([*map(len, full_sets)]),
    )

    signatures, costs = (np.split(column, result.offsets[1:2]) for column in result[:2])
    _, left_indices, right_indices = np.intersect1d(*signatures, return_indices=True)
    assert (
        np.maximum(costs[0][left_indices], costs[1][right_indices]).min()
        <= len(indices) - 2 * n_common
    )


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 124), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 50) for leaf in range(40, 60)),
        (7, 7),
        (3, 2),
        (2, 3),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    labels = label_connected_components(
        edges, {node for edge in edges for node in edge}
    )
    assert collect_sorted_tuples(components_df) == sorted(
        item for item in labels.items() if item[0] != item[1]
    )


def test_groups_match_brute_force(spark):
    footer = generate_text("footer", 45)
    long_text = generate_text("long", 30_000)
    texts = (
        generate_near_duplicates(1, 70, 120)
        + generate_near_duplicates(2, 25, 40)
        + generate_near_duplicates(3, 4, 15)
        + [long_text, long_text[:-900]]
    )
    texts += [f"{generate_text(seed, seed % 25)} {footer}" for seed in range(60)]
    texts += ["One\ttwo", "one TWO ", "one two one", "École", "école"]
    rows = [
        *zip(random.Random(0).sample(range(5000), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]
    assert run_near_dedup(spark, rows, block_bytes=40_000, tile_sets=4) == brute_force(
        rows
    )


def test_finds_edges_between_non_hub_documents(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrst", 7)))
        for doc_id in range(220)
    ]
    expected = brute_force(rows, width=1)
    assert 20 < len({component for _, _, component in expected}) < 210
    assert run_near_dedup(spark, rows, shingle_words=1, tile_sets=8) == expected


def test_handles_empty_input(spark):
    assert run_near_dedup(spark, []) == []


def test_query_matches_sql(spark, small_dir):
    assert_agrees_with_sql(
        queries.near_duplicates(spark, small_dir), sql.NEAR_DUPLICATES, small_dir
    )
