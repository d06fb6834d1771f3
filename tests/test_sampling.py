"""Tests for splits, samples and noise probes: distributions and independence from partitioning."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from riskweave.operators.sampling import sample_exact, assign_split
from riskweave.queries import preparation
from riskweave.selection.probes import with_probes
from riskweave.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows

NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def applicants(spark):
    return spark.range(NUM_ROWS).selectExpr("4100000000 + 2 * id AS sk_id_curr")


def test_split_fractions_and_holdout(applicants):
    splits = applicants.select(
        assign_split("sk_id_curr").alias("plain"),
        assign_split("sk_id_curr", holdout_share=0.1).alias("with_holdout"),
    ).toPandas()
    assert abs((splits.plain == "valid").sum() - 0.2 * NUM_ROWS) < 2 * math.sqrt(
        NUM_ROWS
    )
    assert abs(
        (splits.with_holdout == "holdout").sum() - 0.1 * NUM_ROWS
    ) < 2 * math.sqrt(NUM_ROWS)
    assert ((splits.plain == "valid") == (splits.with_holdout == "valid")).all()


def test_class_weights_are_balanced_in_train_split(spark, medium_dir):
    split = preparation.train_validation_split(spark, medium_dir).toPandas()
    weights = split[split.part == "train"].groupby("target").weight.sum()
    assert weights[0] == pytest.approx(weights[1])
    assert (split.weight[(split.part == "valid") | (split.target == 0)] == 1).all()


@pytest.mark.parametrize("size", [1, 10_000, NUM_ROWS, NUM_ROWS + 1])
def test_sample_has_exact_size_and_is_independent_of_partitioning(applicants, size):
    first, second = (
        sorted(row[0] for row in sample_exact(df, "sk_id_curr", size).collect())
        for df in (applicants, applicants.repartition(13))
    )
    assert first == second
    assert len(set(first)) == len(first) == min(size, NUM_ROWS)
    if size > 1:
        assert np.mean(np.array(first) < 4100000000 + NUM_ROWS) == pytest.approx(
            0.5, abs=0.025
        )


def test_stored_sample_keeps_every_column(spark, odd_dir, tmp_path):
    preparation.exact_size_sample(spark, odd_dir, str(tmp_path))
    stored_df = Warehouse(spark, tmp_path).read("application_train_sample")
    source_df = spark.read.parquet(f"{odd_dir}/application_train.parquet")
    assert_same_rows(source_df, stored_df, ["sk_id_curr"])


def test_probes_are_uncorrelated_and_match_their_distributions(applicants):
    probes = with_probes(applicants).toPandas().astype(float)
    std_error = 1 / math.sqrt(NUM_ROWS)
    poisson_cdf = np.cumsum(
        [5**n * math.exp(-5) / math.factorial(n) for n in range(20)]
    )
    expected_cdfs = {
        "gaussian": {
            bound: NormalDist().cdf(bound) for bound in np.linspace(-3, 3, 25)
        },
        "uniform": {bound: bound for bound in np.linspace(0, 1, 21)},
        "categorical": {code: (code + 1) / 5 for code in range(-1, 5)},
        "boolean": {0: 0.5, 1: 1.0},
        "poisson": dict(enumerate(poisson_cdf)),
    }
    assert probes.shape[1] == 21
    for name in probes.columns[1:]:
        for bound, probability in expected_cdfs[name.split("_")[-2]].items():
            assert (probes[name] <= bound).mean() == pytest.approx(
                probability, abs=3 * std_error
            )
    assert np.abs(probes.corr().to_numpy() - np.eye(21)).max() < 5 * std_error
