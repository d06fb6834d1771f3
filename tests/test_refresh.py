"""Tests that refreshing the master tables with late-arriving data matches a full rebuild."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from riskweave.operators import rollup
from riskweave.plans.master import write_train_test_masters, store_history_features
from riskweave.plans.refresh import refresh_masters
from riskweave.sources.tables import HISTORY_PARENT_TABLES, read_tables
from tests.brute_force import relations
from tests.helpers import assert_same_rows, physical_plan

RELATION_BY_STORED_TABLE = {
    "master_train_all": "master_train",
    "master_test_all": "master_test",
    "bureau_applicant_features": "bureau_applicants",
    "previous_applicant_features": "previous_applicants",
}


def test_successive_and_replayed_refreshes_match_rebuild(
    spark, odd_dir, warehouse, monkeypatch
):
    tables = read_tables(spark, odd_dir)
    bucket = pmod(F.hash("*"), lit(150))
    on_time = tables.replacing(
        **{name: tables[name].filter(bucket > 1) for name in HISTORY_PARENT_TABLES}
    )
    first_batch, second_batch = (
        {name: tables[name].filter(bucket == n) for name in HISTORY_PARENT_TABLES}
        for n in (0, 1)
    )
    write_train_test_masters(on_time, warehouse)
    store_history_features(on_time, warehouse)

    affected_df = refresh_masters(on_time, warehouse, "first", first_batch)
    rewritten_df = spark.read.parquet(f"{warehouse.root}/master_train_all/v000002")
    assert (
        0
        < rewritten_df.count()
        <= affected_df.count()
        < tables["application_train"].count() / 2
    )

    refresh_masters(on_time, warehouse, "second", second_batch)
    monkeypatch.setattr(rollup, "MAX_BROADCAST_KEYS", 0)
    refresh_masters(on_time, warehouse, "first", first_batch)
    for table, relation in RELATION_BY_STORED_TABLE.items():
        expected = relations(odd_dir)[relation].values()
        assert_same_rows(warehouse.read(table), expected, ["sk_id_curr"])


def test_refresh_requires_master_table_and_history_rows(spark, odd_dir, warehouse):
    tables = read_tables(spark, odd_dir)
    with pytest.raises(FileNotFoundError):
        refresh_masters(
            tables, warehouse, "first", {"bureau_balance": tables["bureau_balance"]}
        )
    warehouse.write("master_train_all", spark.range(1))
    with pytest.raises(ValueError, match="late delivery"):
        refresh_masters(tables, warehouse, "first", {"bureau": tables["bureau"]})


def test_prefilter_reduces_history_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(rollup, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(rollup, "FILTER_BITS", 2**14)
    history_df = spark.range(-5000, 5000)
    target_ids = range(-5000, 5000, 10)
    keys_df = spark.createDataFrame([(key,) for key in target_ids], "id int")
    filtered_df = rollup.prefilter(history_df, keys_df, len(target_ids))
    assert "SortMergeJoin" not in physical_plan(filtered_df)
    filtered_ids = {row.id for row in filtered_df.collect()}
    assert filtered_ids >= set(target_ids) and len(filtered_ids) < 2 * len(target_ids)
