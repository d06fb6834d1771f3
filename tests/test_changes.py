"""Test segment-based change counts against a sequential scan of each key's sorted rows."""

import io
import random
import re
from contextlib import redirect_stdout
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskweave.operators.changes import (
    SEQUENCE_LEVEL_BITS,
    count_changes_by_period,
    count_changes_in_sequence,
)
from tests.helpers import assert_same_rows

SCHEMA = "key long, position long, value double"
VALUES = [None, -1.0, 1.0, 1.0, 2.0, 3.0]


def expected_changes(rows):
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        key_rows.sort(key=lambda row: [(field is None, field) for field in row])
        deltas = [
            b[2] - a[2] for a, b in pairwise(key_rows) if None not in (a[2], b[2])
        ]
        yield {
            "key": key,
            "changes": sum(delta != 0 for delta in deltas),
            "ever_changed": int(any(deltas)),
            "ever_rose": int(any(delta > 0 for delta in deltas)),
            "rows": len(key_rows),
        }


def test_handles_duplicate_periods_and_nulls(spark):
    choice = random.Random(1).choice
    keys = [0] * 150 + list(range(300))
    rows = [
        (choice(keys), choice([None, *range(-8, 0)]), choice(VALUES))
        for _ in range(2000)
    ]
    result_df = count_changes_by_period(
        spark.createDataFrame(rows, SCHEMA), "key", "position", "value"
    )
    assert_same_rows(result_df, expected_changes(rows), ["key"])


@pytest.mark.parametrize(
    "level_bits", [(), (1,), (2, 3), (20, 20), SEQUENCE_LEVEL_BITS]
)
def test_sequence_change_counts_are_independent_of_segmentation(spark, level_bits):
    choice = random.Random(2).choice
    keys = [0] * 50 + list(range(100))
    positions = [None, -(2**63), 2**63 - 1, 2**20, 2**20 - 1, 2**45, *range(-70, 70)]
    key_positions = {(choice(keys), choice(positions)) for _ in range(1500)}
    rows = [(key, position, choice(VALUES)) for key, position in key_positions]
    sequence_df = spark.createDataFrame(rows, SCHEMA)
    aggregations = {"rows": (F.sum, lit(1))}
    result_df = count_changes_in_sequence(
        sequence_df, "key", "position", "value", aggregations, level_bits
    )
    assert_same_rows(result_df, expected_changes(rows), ["key"])


@pytest.mark.parametrize("period_type", ["long", "decimal(20, 0)"])
def test_handles_slowly_changing_histories_with_gaps_and_conflicts(spark, period_type):
    rng, rows = random.Random(3), []
    for key in range(200):
        value = rng.choice(VALUES)
        for position in [-(2**63), *range(-40, 20), 2**63 - 1, None]:
            value = rng.choice(VALUES) if rng.random() < 0.1 else value
            rows += [(key, position, value)] * rng.choice([0, 1, 1, 1, 1, 2])
            if key < 5 or rng.random() < 0.02:
                rows.append((key, position, 2.0))
    history_df = spark.createDataFrame(rows, SCHEMA)
    history_df = history_df.withColumn("position", col("position").cast(period_type))
    assert_same_rows(
        count_changes_by_period(history_df, "key", "position", "value"),
        expected_changes(rows),
        ["key"],
    )


def test_unchanged_values_are_aggregated_before_shuffle(spark):
    history_df = spark.range(0, 64_000, 1, 2).selectExpr(
        "id div 64 AS key", "id % 64 AS position", "id % 64 div 40 AS value"
    )
    result_df = count_changes_by_period(history_df, "key", "position", "value")
    assert [row.changes for row in result_df.collect()] == [1] * 1000
    with redirect_stdout(io.StringIO()) as plan:
        result_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 64_000 / 4
