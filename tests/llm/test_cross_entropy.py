import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from riskweave.llm import queries
from riskweave.llm.cross_entropy import NgramSettings, score_cross_entropy_difference
from riskweave.llm.documents import read_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)


def brute_force(rows, target_ids, settings):
    tokenized = [
        (doc_id, text.encode().lower().split()) for doc_id, text in normalize_rows(rows)
    ]
    doc_freq = Counter(word for _, words in tokenized for word in set(words))
    doc_ngrams = []
    for _, words in tokenized:
        tokens = [
            word if doc_freq[word] >= settings.min_documents else "unknown"
            for word in words
        ]
        padded = ["start"] * (settings.order - 1) + tokens + ["end"]
        doc_ngrams.append(
            list(zip(*(padded[shift:] for shift in range(settings.order))))
        )
    corpus_counts = Counter(ngram[-1] for ngrams in doc_ngrams for ngram in ngrams)

    def leave_one_out_loss(idx, train_indices):
        train_ngrams = [
            ngram
            for other in train_indices
            if other != idx
            for ngram in doc_ngrams[other]
        ]
        ngram_counts = Counter(
            ngram[shift:] for ngram in train_ngrams for shift in range(settings.order)
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        other_counts = corpus_counts - Counter(ngram[-1] for ngram in doc_ngrams[idx])
        bits = 0
        for ngram in doc_ngrams[idx]:
            prob = (
                other_counts[ngram[-1]]
                + corpus_counts[ngram[-1]] / corpus_counts.total()
            ) / (other_counts.total() + 1)
            for order in range(1, settings.order + 1):
                prob = ngram_counts[ngram[-order:]] + settings.prior * prob
                prob /= context_counts[ngram[-order:-1]] + settings.prior
            bits -= math.log2(prob)
        return pytest.approx(bits / len(doc_ngrams[idx]))

    all_indices = range(len(tokenized))
    target_indices = [idx for idx in all_indices if tokenized[idx][0] in target_ids]
    return [
        (
            tokenized[idx][0],
            len(doc_ngrams[idx]),
            leave_one_out_loss(idx, target_indices),
            leave_one_out_loss(idx, all_indices),
        )
        for idx in all_indices
    ]


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id long")


@pytest.mark.parametrize(
    ("order", "target"), [(1, [1, 2]), (2, []), (3, [0, 3, 3, 5, 9006, None, 77])]
)
def test_losses_match_brute_force(spark, order, target):
    phrases = [generate_text(seed, 3) for seed in range(7)]
    rows = [
        (doc_id, " ".join(phrases[doc_id * step % 7] for step in range(doc_id + 2)))
        for doc_id in range(12)
    ]
    settings = NgramSettings(order, prior=3.0)
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    scored_df = score_cross_entropy_difference(
        docs_df, ids(spark, target), settings, block_bytes=200
    )
    assert collect_sorted_tuples(
        scored_df, "doc_id", "n_tokens", "target_loss", "background_loss"
    ) == brute_force(rows + EDGE_CASE_ROWS, set(target), settings)


def test_losses_match_brute_force_with_multi_hop_routing(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id % 3, 6)} {generate_text(doc_id % 2, 4)}")
        for doc_id in range(14)
    ] + EDGE_CASE_ROWS
    settings = NgramSettings(prior=3.0)
    target_ids = [0, 3, 9]
    scored_df = score_cross_entropy_difference(
        make_documents_df(spark, rows),
        ids(spark, target_ids),
        settings,
        block_bytes=800,
        fan_out=3,
    )
    assert collect_sorted_tuples(
        scored_df, "doc_id", "n_tokens", "target_loss", "background_loss"
    ) == brute_force(rows, set(target_ids), settings)


def test_held_out_target_language_documents_score_lowest(spark, medium_dir):
    docs_df = read_documents(spark, medium_dir)
    scored_df = score_cross_entropy_difference(
        docs_df, docs_df.filter("lang = 'de' AND doc_id % 2 = 0")
    )
    held_out_df = scored_df.filter("NOT in_target AND n_tokens > 20").join(
        docs_df, "doc_id"
    )
    ranked = [
        is_german
        for _, is_german in collect_sorted_tuples(
            held_out_df, "score", col("lang") == "de"
        )
    ]
    assert sum(ranked[: sum(ranked)]) >= 0.9 * sum(ranked) > 20


def test_handles_long_text_and_empty_input(spark):
    scored_df = score_cross_entropy_difference(
        make_documents_df(spark, [(1, "a b " * 200_000)]), ids(spark, [1])
    )
    assert collect_sorted_tuples(scored_df, "n_tokens", "score") == [(400_001, 0.0)]
    assert (
        score_cross_entropy_difference(
            make_documents_df(spark, []), ids(spark, [1])
        ).collect()
        == []
    )


def test_query_scores_every_document(spark, small_dir):
    scores = collect_sorted_tuples(
        queries.cross_entropy_scores(spark, small_dir), "doc_id", "score"
    )
    assert [doc_id for doc_id, score in scores if math.isfinite(score)] == [
        doc_id for doc_id, _ in read_stored_rows(small_dir)
    ]
