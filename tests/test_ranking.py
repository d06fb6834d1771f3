"""Tests for ranking metrics and their underlying cumulative sums."""

import numpy as np
import pandas as pd
import pytest

from riskweave.operators import running
from riskweave.operators.ranking import (
    approx_ranking_metrics,
    pr_curve,
    ranking_metrics,
)
from riskweave.queries import metrics
from tests import brute_force
from tests.helpers import assert_same_rows, assert_values, only, to_records

SCHEMA = "score double, label boolean"


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    risk = rng.random(3000)
    label = rng.random(3000) < risk**4
    distributions = {
        "spread": risk,
        "tied": np.where(risk < 0.4, 0.0, risk.round(1)),
        "crowded": 0.5 + risk * 1e-9,
        "unbounded": (risk - 0.5) * 1e6,
    }
    return pd.concat(
        pd.DataFrame({"name": name, "score": score, "label": label})
        for name, score in distributions.items()
    )


def expected_auc_metrics(scores):
    return {
        name: {
            "scored_rows": len(group),
            "average_precision": brute_force.average_precision(
                group.score, group.label
            ),
            "roc_auc": brute_force.roc_auc(group.score, group.label),
        }
        for name, group in scores.groupby("name")
    }


def test_metrics_match_hand_computed_values(spark):
    rows = list(zip([0.9, 0.8, 0.8, 0.4, 0.3, 0.1, None], [True, False] * 4))
    actual = only(ranking_metrics(spark.createDataFrame(rows, SCHEMA)))
    expected = {
        "average_precision": 34 / 45,
        "roc_auc": 13 / 18,
        "best_f1": 0.75,
        "threshold": 0.3,
    }
    assert_values(actual, expected)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (
            [],
            {
                "scored_rows": 0,
                "average_precision": None,
                "roc_auc": None,
                "threshold": None,
            },
        ),
        (
            [False] * 2,
            {"average_precision": None, "roc_auc": None, "flagged_rows": None},
        ),
        ([True] * 2, {"average_precision": 1, "roc_auc": None}),
        ([True, False, False, False], {"average_precision": 0.25, "roc_auc": 0.5}),
    ],
)
def test_constant_score(spark, labels, expected):
    scored_df = spark.createDataFrame([(0.5, label) for label in labels], SCHEMA)
    assert_values(only(ranking_metrics(scored_df)), expected)


def test_range_partitioned_metrics_are_exact(spark, scores, monkeypatch):
    scored_df = spark.createDataFrame(scores)
    single_range_curve = to_records(pr_curve(scored_df, ["name"]))
    monkeypatch.setattr(running, "ROWS_PER_RANGE", 200)
    assert len(running.compute_range_bounds(scored_df, "score")) > 30
    assert_same_rows(
        pr_curve(scored_df, ["name"]), single_range_curve, ["name", "flagged_rows"]
    )
    expected = expected_auc_metrics(scores)
    for actual in to_records(ranking_metrics(scored_df, ["name"])):
        assert_values(actual, expected.pop(actual["name"]))
    assert not expected


def test_scores_are_computed_once_across_ranges(spark, scores, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", 200)
    row_counter = spark.sparkContext.accumulator(0)
    source_df = spark.createDataFrame(scores)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    expected = expected_auc_metrics(scores)
    for actual in to_records(
        ranking_metrics(
            source_df.mapInArrow(count_rows, source_df.schema), ["name"], len(scores)
        )
    ):
        assert_values(actual, expected[actual["name"]])
    assert row_counter.value == len(scores)


def test_approx_metrics_within_tolerance_across_score_distributions(spark, scores):
    expected = expected_auc_metrics(scores)
    for actual in to_records(
        approx_ranking_metrics(spark.createDataFrame(scores), ["name"])
    ):
        assert_values(actual, expected.pop(actual["name"]), tolerance=0.005)
    assert not expected


def test_approx_metrics_within_tolerance_for_external_scores(spark, medium_dir):
    exact_df = metrics.average_precision(spark, medium_dir).join(
        metrics.roc_auc(spark, medium_dir), ["score_name", "defaults"]
    )
    join_keys = ["score_name", "scored_rows", "defaults"]
    joined = to_records(
        metrics.approx_ranking_metrics(spark, medium_dir).join(exact_df, join_keys)
    )
    assert len(joined) == 3
    for row in joined:
        for metric in "average_precision", "roc_auc":
            assert row[f"approx_{metric}"] == pytest.approx(row[metric], abs=0.005)


@pytest.mark.parametrize(
    "query", [metrics.average_precision, metrics.approx_ranking_metrics]
)
def test_all_null_score_still_returns_a_row(spark, tmp_path, query):
    schema = (
        "target long, ext_source_1 double, ext_source_2 double, ext_source_3 double"
    )
    applications_df = spark.createDataFrame([(1, None, 0.5, None)], schema)
    applications_df.write.parquet(str(tmp_path / "application_train.parquet"))
    actual = query(spark, str(tmp_path)).orderBy("score_name").collect()
    assert [row[1:4] for row in actual] == [(0, 0, None), (1, 1, 1.0), (0, 0, None)]
