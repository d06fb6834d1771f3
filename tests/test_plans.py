"""Tests for physical plan properties that affect performance on large, skewed data."""

import re

import pytest
from pyspark.sql.functions import col

from riskweave.features.history import HistoryFeatures, build_master_table
from riskweave.operators import running
from riskweave.queries import bureau, metrics, previous, repayment
from riskweave.sources.tables import read_tables
from tests.helpers import configured, physical_plan


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    config_keys = (
        "spark.sql.debug.maxToStringFields",
        "spark.sql.maxMetadataStringLength",
    )
    with configured(spark, dict.fromkeys(config_keys, "9999")):
        yield


def get_scans(df):
    """Return the table name and columns of each Parquet scan in the physical plan."""
    matches = re.findall(
        r"FileScan parquet \[(.*?)\].*?/(\w+)\.parquet", physical_plan(df)
    )
    return [(table, set(re.findall(r"(\w+)#", columns))) for columns, table in matches]


def get_shuffles(df):
    """Return the partition keys and child operator of each hash shuffle, last shuffle first."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*)\), .*\n(.*)", physical_plan(df)
    )
    return [(re.findall(r"(\w+)#", keys), child) for keys, child in matches]


def test_unused_columns_and_joins_are_pruned(spark, small_dir):
    assert get_scans(bureau.bureau_penalty_summary(spark, small_dir)) == [
        ("bureau", {"sk_id_bureau", "sk_id_curr"}),
        ("bureau_balance", {"sk_id_bureau", "months_balance", "status"}),
    ]
    df = previous.applicant_card_rollup(spark, small_dir)
    assert [table for table, _ in get_scans(df)] == [
        "previous_application",
        "credit_card_balance",
    ]
    assert "Window" not in physical_plan(df)


def test_master_plan_has_no_python_udfs_or_broadcasts(spark, small_dir):
    tables = read_tables(spark, small_dir)
    df = build_master_table(
        tables["application_train"], *HistoryFeatures(tables).per_applicant
    )
    assert not re.search(
        "Broadcast|Python|Arrow|Cartesian|SinglePartition", physical_plan(df)
    )
    assert [table for table, _ in get_scans(df)].count("installments_payments") == 1


@pytest.mark.parametrize(
    "query",
    [
        repayment.pos_loan_features,
        repayment.card_features,
        repayment.instalment_loan_features,
    ],
)
def test_rows_are_preaggregated_before_shuffle_by_loan_id(spark, small_dir, query):
    shuffles = get_shuffles(query(spark, small_dir))
    loan_shuffle_inputs = [child for keys, child in shuffles if keys == ["sk_id_prev"]]
    assert loan_shuffle_inputs and all(
        "Aggregate" in child for child in loan_shuffle_inputs
    )


def test_schedule_changes_are_partitioned_by_loan_and_block(spark, small_dir):
    keys = [
        keys
        for keys, _ in get_shuffles(
            repayment.instalment_schedule_changes(spark, small_dir)
        )
    ]
    block_keys = ["sk_id_prev", "_block"]
    assert keys == [
        ["sk_id_prev"],
        block_keys,
        block_keys,
        ["sk_id_prev", "num_instalment_number"],
    ]


def test_large_pr_curve_windows_are_partitioned_by_range(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", 500)
    curve_df = metrics.pr_curve(spark, medium_dir)
    windows = re.findall(
        r"Window \[.*\], \[(.*)\], \[threshold#", physical_plan(curve_df)
    )
    assert windows and all("_range" in partitioning for partitioning in windows)


def test_loan_filter_is_pushed_down_to_payments_scan(spark, small_dir):
    loan_df = repayment.instalment_loan_features(spark, small_dir).filter(
        col("sk_id_prev") == 7
    )
    assert "EqualTo(sk_id_prev,7)" in physical_plan(loan_df)
