"""Tests for histogram-based tree growth: split correctness and number of passes over the data."""

import pickle
from dataclasses import replace
from itertools import repeat
from threading import Event
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, when

from riskweave.functions.draws import uniform, uniform_array
from riskweave.modeling import blocks, boosting, curves, growth, histograms
from riskweave.modeling.boosting import MAX_CONCURRENT_GROUPS, fit_many
from riskweave.modeling.settings import BoosterSettings
from riskweave.modeling.training_set import TrainingSet
from riskweave.modeling.trees import Tree, sigmoid
from tests.helpers import configured

FAST_SETTINGS = BoosterSettings(
    learning_rate=0.3, num_leaves=8, spare_depth=0, max_rounds=2
)


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(size=(9000, 4)), columns=list("abcd"))
    pdf["target"] = rng.random(9000) < sigmoid(pdf.a - pdf.b * pdf.c + pdf.d / 2 - 2)
    df = spark.createDataFrame(pdf.rename_axis("sk_id_curr").reset_index())
    return TrainingSet.build(df, dict.fromkeys("abcd", "continuous"))


def test_leaf_assignments_match_weighted_regression_tree(data):
    params = replace(
        FAST_SETTINGS, feature_fraction=1, row_fraction=1, l1_penalty=0, l2_penalty=0
    )
    tree = fit_many(data, [params])[0].all_rounds.trees[0]
    df = data.part("train").select(
        "bins",
        array_to_vector(col("bins").cast("array<double>")).alias("features"),
        when(col("target"), 2.0).otherwise(-2.0).alias("label"),
        when(col("target"), data.counts.pos_weight).otherwise(1.0).alias("weight"),
    )
    regressor = DecisionTreeRegressor(
        weightCol="weight",
        maxDepth=3,
        maxBins=65,
        minInstancesPerNode=params.leaf_minimum(9000),
    )
    expected = (
        regressor.setLeafCol("leaf")
        .fit(df)
        .transform(df)
        .select("bins", "leaf")
        .toPandas()
    )
    actual = tree.leaves_of(np.stack(expected.bins))
    assert (
        len(set(zip(actual, expected.leaf)))
        == len(set(actual))
        == expected.leaf.nunique()
        == 8
    )


def test_fit_many_shares_spark_jobs_across_models(spark, data):
    sc = spark.sparkContext
    configs = [replace(FAST_SETTINGS, seed=seed) for seed in range(15)]
    sc.setLocalProperty("spark.jobGroup.id", "side-by-side")
    try:
        fits = fit_many(data, configs)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    num_trees = sum(len(fit.all_rounds.trees) for fit in fits)
    assert (
        0 < len(sc.statusTracker().getJobIdsForGroup("side-by-side")) < num_trees == 30
    )


def test_trees_are_independent_of_block_size_and_merge_strategy(
    spark, data, monkeypatch
):
    (expected,) = fit_many(data, [FAST_SETTINGS])
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 700)
    monkeypatch.setattr(histograms, "MAX_COLLECTED_BYTES", 0)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        (actual,) = fit_many(data, [FAST_SETTINGS])
    assert actual.curve == expected.curve
    for tree, expected_tree in zip(
        actual.all_rounds.trees, expected.all_rounds.trees, strict=True
    ):
        np.testing.assert_array_equal(tree.value, expected_tree.value)


def test_uniform_array_matches_column_expression(spark):
    keys = np.array([0, 1, -1, 100_002, 2**63 - 1, -(2**63)])
    salts = [("rows/0123456789é" * 5)[:length] for length in range(70)]
    df = spark.createDataFrame([(key,) for key in keys.tolist()], "key long")
    expected = df.select(*(uniform("key", salt, 7) for salt in salts)).collect()
    actual = [uniform_array(keys, salt, 7) for salt in salts]
    np.testing.assert_array_equal(np.transpose(actual), expected)


def test_single_tree_reads_only_sampled_rows_and_features(data, monkeypatch):
    cells_read = []

    def histograms_spy(pairs, counts, requests):
        cells_read.append(
            pairs.keys().map(lambda block: len(block.ids) * len(block.columns)).sum()
        )
        return histograms.histograms(pairs, counts, requests)

    batched = fit_many(data, [FAST_SETTINGS] * (MAX_CONCURRENT_GROUPS + 1))[0]
    monkeypatch.setattr(growth, "histograms", histograms_spy)
    (single,) = fit_many(data, [FAST_SETTINGS])
    assert set(cells_read) == {2 * single.all_rounds.trees[0].rows[0]}
    for tree, expected_tree in zip(
        single.all_rounds.trees, batched.all_rounds.trees, strict=True
    ):
        np.testing.assert_array_equal(tree.value, expected_tree.value)


@pytest.mark.parametrize(
    ("row_count", "sweeps"), [(0, 7), (5, 7), (700, 4), (200_000, 2)]
)
def test_shared_bincount_passes_preserve_per_feature_histograms(
    row_count, sweeps, monkeypatch
):
    rng = np.random.default_rng(3)
    sizes = np.array([64, 3, 4, 300, 4, 9, 2])
    columns = rng.integers(sizes, size=(row_count, len(sizes))).T.astype(np.uint16)
    rows = np.arange(row_count)
    target = rng.random(row_count) < 0.3
    tree = Tree.of(
        [(6, [0], 1, 2, 0.0, 0), (0, [], 1, 1, 0.0, 0), (0, [], 2, 2, 0.0, 0)]
    )
    rules = blocks.SplitRules.of(tree, 300)
    feature_ids = np.arange(len(sizes))
    request = histograms.HistogramRequest(
        0, [], rules, [1, 2], feature_ids, sizes, ("rows", 0), 1.0
    )
    expected = [
        [
            np.concatenate(
                list(map(np.bincount, columns, repeat(weights * node_mask), sizes))
            )
            for weights in (np.where(target, 4, -4), 2, 1)
        ]
        for node_mask in (columns[6] == 0, columns[6] == 1)
    ]
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    block = blocks.Block(rows, target, columns)
    actual = histograms._build_block_histograms(
        block, np.zeros(row_count), rows, request, 1.0, 8.0
    )
    assert np.bincount.call_count == sweeps
    np.testing.assert_array_equal(actual, expected)


def test_single_model_is_partitioned_across_idle_cores(spark, data, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    df = data.rows.repartition(3)
    monkeypatch.setattr(blocks, "MIN_ROWS_PER_TASK", 2000)
    for num_models, expected_partitions in (1, min(num_cores, 3)), (num_cores, 1):
        with blocks.scored_part(
            replace(data, rows=df), "train", num_models, 0.0
        ) as train:
            assert train.pairs.getNumPartitions() == expected_partitions


def test_blocks_are_cached_deserialized_with_disk_fallback(data, monkeypatch):
    levels = []

    def histograms_spy(pairs, counts, requests):
        levels.append(pairs.getStorageLevel())
        return histograms.histograms(pairs, counts, requests)

    monkeypatch.setattr(growth, "histograms", histograms_spy)
    fit_many(data, [FAST_SETTINGS])
    with blocks.scored_part(data, "train", 1, 0.0) as train:
        levels.append(train._blocks.getStorageLevel())
    assert len(levels) > 1 and all(
        level.deserialized and level.useDisk for level in levels
    )


def test_tree_growth_overlaps_evaluation_of_previous_round(data, monkeypatch):
    (expected,), started_rounds, second_round_started = (
        fit_many(data, [FAST_SETTINGS]),
        [],
        Event(),
    )

    def grow_trees_spy(model_indices, data, settings, rounds_done):
        started_rounds.append(rounds_done)
        if rounds_done:
            second_round_started.set()
        return growth.grow_trees(model_indices, data, settings, rounds_done)

    def blocking_precision_curves(split, trees):
        assert second_round_started.wait(120)
        return curves.precision_curves(split, trees)

    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY_TREES", 1)
    monkeypatch.setattr(boosting, "grow_trees", grow_trees_spy)
    monkeypatch.setattr(boosting, "precision_curves", blocking_precision_curves)
    assert fit_many(data, [FAST_SETTINGS])[0].curve == expected.curve
    assert started_rounds == [0, 1]


def test_batched_trees_sample_and_score_rows_once(data, monkeypatch):
    configs = [
        replace(FAST_SETTINGS, seed=seed) for seed in range(2 * MAX_CONCURRENT_GROUPS)
    ]
    request_batches = []

    def histograms_spy(pairs, counts, requests):
        request_batches.append(requests)
        return histograms.histograms(pairs, counts, requests)

    (single,) = fit_many(data, configs[-1:])
    monkeypatch.setattr(growth, "histograms", histograms_spy)
    assert fit_many(data, configs)[-1].curve == single.curve
    assert max(map(len, request_batches)) == 2
    assert not any(
        request.unsaved for requests in request_batches for request in requests
    )


def test_partition_histograms_omit_empty_bins():
    rows, sizes = np.arange(600), np.full(50, 64)
    block = blocks.Block(
        rows, rows % 5 == 0, np.tile(rows % 2, (50, 1)).astype(np.uint8)
    )
    root = blocks.SplitRules.of(Tree.of([(0, [], 0, 0, 0.0, 0)]), 64)
    request = histograms.HistogramRequest(
        0, [], root, [0], np.arange(50), sizes, ("rows", 0), 1.0
    )
    dense = histograms._build_block_histograms(
        block, np.zeros(600), rows, request, 4.0, 2.0**40
    )
    ((_, sparse),) = histograms._build_partition_histograms(
        [(block, {0: np.zeros(600)})], [request], 4.0, 2.0**40
    )
    assert len(pickle.dumps(sparse)) < dense.nbytes / 5
    np.testing.assert_array_equal(
        histograms._merge_histograms([sparse, sparse]), 2 * dense
    )


def test_single_model_partitioning_respects_min_rows_per_task(spark):
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id AS sk_id_curr", "id % 9 = 0 AS target", "id % 7 AS x"
    )
    with blocks.scored_part(
        TrainingSet.build(df, {"x": "count"}), "train", 1, 0.0
    ) as train:
        assert train.pairs.getNumPartitions() == min(
            spark.sparkContext.defaultParallelism, 2
        )
