"""Tests for learning curve accuracy across range partitions and for checkpoint size."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from riskweave.modeling import blocks, boosting, curves, training_set
from riskweave.modeling.evaluation import fit_model
from riskweave.modeling.settings import BoosterSettings
from riskweave.modeling.training_set import TrainingSet
from riskweave.modeling.trees import sigmoid
from tests import brute_force
from tests.helpers import configured, physical_plan

NUM_ROWS = 5000
FAST_SETTINGS = BoosterSettings(learning_rate=0.3, num_leaves=4, max_rounds=4)


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    rng = np.random.default_rng(8)
    features = [f"x{i}" for i in range(40)]
    pdf = pd.DataFrame(rng.normal(size=(NUM_ROWS, len(features))), columns=features)
    pdf["target"] = rng.random(NUM_ROWS) < sigmoid(pdf.sum(axis=1) / 3 - 2)
    df = spark.createDataFrame(pdf.rename_axis("sk_id_curr").reset_index())
    return TrainingSet.build(df, dict.fromkeys(features, "continuous"))


def test_curves_are_exact_over_many_blocks_and_ranges(spark, data, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 400)
    monkeypatch.setattr(curves, "ROWS_PER_RANGE", 300)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        fitted = fit_model(data, FAST_SETTINGS)
        points = fitted.learning_curve().collect()
    assert len(points) == FAST_SETTINGS.max_rounds
    for split, split_pdf in data.rows.toPandas().groupby("part"):
        for point in points:
            model = fitted.fit.all_rounds.first_rounds(point.round_no)
            probabilities = sigmoid(model.log_odds(np.stack(split_pdf.bins)))
            expected = brute_force.average_precision(
                probabilities, split_pdf.target.astype(int)
            )
            assert point[f"{split}_ap"] == pytest.approx(expected, abs=1e-11)


def test_fit_checkpoints_log_odds_instead_of_training_rows(spark, data, monkeypatch):
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY_TREES", 1)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_dirs = set(checkpoint_dir.iterdir())
    checkpoint_sizes = {}

    def record_checkpoint_sizes(learning_curves, settings):
        for new_dir in (
            set(checkpoint_dir.iterdir()) - existing_dirs - set(checkpoint_sizes)
        ):
            checkpoint_sizes[new_dir] = sum(
                file.stat().st_size for file in new_dir.glob("part-*")
            )
        return boosting.stop_each_on_its_own(learning_curves, settings)

    boosting.fit_many(data, [FAST_SETTINGS], record_checkpoint_sizes)
    assert 0 < sum(checkpoint_sizes.values()) < 8 * NUM_ROWS * FAST_SETTINGS.max_rounds


def test_log_odds_are_checkpointed_periodically_and_recomputed_after_release(
    data, monkeypatch
):
    model = boosting.fit_many(data, [FAST_SETTINGS])[0].all_rounds
    monkeypatch.setattr(blocks, "TREES_BETWEEN_SAVES", 2)
    checkpointed = []
    with blocks.scored_part(data, "train", 1, model.intercept) as train:
        for tree in model.trees:
            train.advance({0: [tree]})
            checkpointed.append(train._log_odds.isCheckpointed())
        train.release()
        ((block, log_odds),) = train.pairs.collect()
    assert checkpointed == [True, False, True, False]
    np.testing.assert_array_equal(log_odds[0], model.log_odds(block.columns.T))


@pytest.mark.parametrize("cells_per_row", [0.02, 8])
def test_quantized_scores_preserve_exact_ranking(
    spark, data, monkeypatch, cells_per_row
):
    fitted = fit_model(data, replace(FAST_SETTINGS, num_leaves=12, min_leaf_rows=50))
    expected = fitted.learning_curve().collect()
    low_bits_spy = Mock(wraps=curves._ask_for_low_bits)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 400)
    monkeypatch.setattr(curves, "ROWS_PER_RANGE", 900)
    monkeypatch.setattr(curves, "CELLS_PER_ROW", cells_per_row)
    monkeypatch.setattr(curves, "_ask_for_low_bits", low_bits_spy)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        assert fitted.learning_curve().collect() == expected
    assert low_bits_spy.call_args.args[-1][-1].min() > 24


@pytest.mark.parametrize(("partitions", "moves"), [(4, False), (1, True)])
def test_binned_rows_are_shuffled_only_when_skewed(
    spark, monkeypatch, partitions, moves
):
    checkpoint_spy = Mock(wraps=training_set.checkpoint)
    monkeypatch.setattr(training_set, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(training_set, "MAX_PARTITION_ROWS", 5000)
    df = spark.range(0, 16_000, 1, partitions).selectExpr(
        "id AS sk_id_curr", "id % 9 = 0 AS target", "id % 7 AS x"
    )
    binned_df = TrainingSet.build(df, {"x": "count"}).rows
    assert ("Exchange" in physical_plan(*checkpoint_spy.call_args.args)) == moves
    assert (binned_df.rdd.getNumPartitions(), binned_df.count()) == (4, 16_000)
