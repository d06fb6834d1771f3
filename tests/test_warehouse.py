"""Tests that warehouse tables stay consistent after failed and retried writes."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from riskweave.sources import warehouse as warehouse_module
from riskweave.sources.location import Location

SCHEMA = "loan long, number long, paid double"


def make_failing_df(spark):
    return spark.range(4).selectExpr("IF(id = 3, raise_error('stopped'), id) AS id")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_write_replaces_table_without_affecting_readers(spark, warehouse):
    original_df = warehouse.write("loans", spark.range(2))
    warehouse.write("loans", original_df.selectExpr("id + 10 AS id"))
    assert (ids(original_df), ids(warehouse.read("loans"))) == ([0, 1], [10, 11])
    assert [folder.name for folder in warehouse.superseded("loans")] == ["v000001"]


def test_write_split_computes_each_row_once_and_replaces_all_tables(spark, warehouse):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = (
        spark.range(6)
        .selectExpr("id", "-id AS paid")
        .mapInArrow(count_rows, "id long, paid long")
    )
    split_specs = {
        "early": (df.id < 2, ["id", "paid"]),
        "late": (df.id < 5, ["id"]),
        "none": (df.id < 0, ["id"]),
    }
    warehouse.write("none", spark.range(3))
    written_tables = warehouse.write_split(df, split_specs)
    assert [table.columns for table in written_tables] == [
        ["id", "paid"],
        ["id"],
        ["id"],
    ]
    assert [ids(warehouse.read(name)) for name in split_specs] == [
        [0, 1],
        [2, 3, 4],
        [],
    ]
    assert row_counter.value == 6


def test_failed_write_split_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.write("early", spark.range(1))
    df = make_failing_df(spark)
    with pytest.raises(PySparkException):
        warehouse.write_split(
            df, {"early": (df.id < 2, ["id"]), "late": (df.id > 1, ["id"])}
        )
    assert ids(warehouse.read("early")) == [0] and not warehouse.exists("late")


def test_failed_write_is_not_committed(spark, warehouse):
    with pytest.raises(PySparkException):
        warehouse.write("loans", make_failing_df(spark))
    assert not warehouse.exists("loans")
    with pytest.raises(FileNotFoundError):
        warehouse.read("loans")

    warehouse.write("loans", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.upsert("loans", make_failing_df(spark), ["id"])
    spark.range(9).write.parquet(f"{warehouse.root}/loans/v000050")
    assert ids(warehouse.read("loans")) == [0, 1]


@pytest.mark.parametrize(("rewrite_from", "superseded"), [(0, 4), (1000, 6)])
def test_upserts_match_null_keys_and_are_compacted(
    spark, warehouse, monkeypatch, rewrite_from, superseded
):
    monkeypatch.setattr(warehouse_module, "REWRITE_FROM_SHARE", rewrite_from)
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_UPDATES", 3)
    expected = {}
    for step in range(6):
        rows = [
            (1, None, float(step)),
            (step, 1, float(step)),
            (step // 2, 2, float(step)),
        ]
        warehouse.upsert(
            "paid", spark.createDataFrame(rows, SCHEMA), ["loan", "number"]
        )
        expected |= {row[:2]: row for row in rows}
        stored_rows = map(tuple, warehouse.read("paid").collect())
        assert sorted(stored_rows, key=repr) == sorted(expected.values(), key=repr)
    assert len(warehouse.superseded("paid")) == superseded


def test_append_is_idempotent(spark, warehouse):
    warehouse.append("arrivals", 0, spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.append("arrivals", 1, make_failing_df(spark))
    for _ in range(2):
        warehouse.append("arrivals", 1, spark.range(2, 4))
    assert ids(warehouse.read("arrivals")) == [0, 1, 2, 3]


def get_input_folders(df):
    return {path.split("/")[-2] for path in df.inputFiles()}


def test_append_batch_is_idempotent_and_compacts_batches(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_UPDATES", 3)
    for current_id in range(10):
        restarted_writer = warehouse.as_sole_writer()
        if current_id == 4:
            with pytest.raises(PySparkException):
                restarted_writer.append_batch(
                    "arrivals", current_id, make_failing_df(spark)
                )
        for batch_id in current_id, current_id, 0:
            restarted_writer.append_batch(
                "arrivals",
                batch_id,
                spark.range(batch_id // 2, batch_id // 2 + 1, 1, 1),
            )
        stored_df = warehouse.read("arrivals")
        assert ids(stored_df) == [batch_id // 2 for batch_id in range(current_id + 1)]
        assert len(get_input_folders(stored_df)) <= 3
    assert not get_input_folders(stored_df) & {
        folder.name for folder in warehouse.superseded("arrivals")
    }


def test_small_upserts_do_not_rewrite_earlier_large_update(
    spark, warehouse, monkeypatch
):
    def make_loans(count, step):
        return spark.range(0, count, 1, 1).selectExpr(
            "id", f"{step} AS step", "xxhash64(id) AS x"
        )

    monkeypatch.setattr(warehouse_module, "MAX_PENDING_UPDATES", 4)
    for step, count in enumerate([200_000, 20_000, 6, 5, 4, 3, 2, 1]):
        warehouse.upsert("loans", make_loans(count, step), ["id"])
    stored_df = warehouse.read("loans")
    assert {"v000001", "v000002"} < get_input_folders(stored_df)
    counts_by_step = dict(stored_df.groupBy("step").count().collect())
    assert counts_by_step == {0: 180_000, 1: 19_994, **dict.fromkeys(range(2, 8), 1)}


def test_sole_writer_overhead_does_not_grow_with_batch_count(
    spark, warehouse, monkeypatch
):
    resolved_paths, resolve = [], Location.__truediv__
    monkeypatch.setattr(
        Location,
        "__truediv__",
        lambda *args: resolved_paths.append(args) or resolve(*args),
    )
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_UPDATES", 10)
    writer = warehouse.as_sole_writer()
    path_counts = []
    for batch_id in range(101):
        resolved_paths.clear()
        writer.upsert("loans", spark.range(batch_id, batch_id + 1, 1, 1), ["id"])
        path_counts.append(len(resolved_paths))
    assert path_counts[91:] == path_counts[11:21]
    assert ids(warehouse.read("loans")) == list(range(101))


@pytest.mark.parametrize(("width", "with_dictionary"), [(3, 4), (40, 1)])
def test_wide_table_skips_dictionary_encoding_for_floats(
    spark, warehouse, width, with_dictionary
):
    float_exprs = (f"id % 4 / 8 AS Share_{index}" for index in range(width))
    df = spark.range(0, 500, 1, 1).selectExpr("string(id % 2) AS kind", *float_exprs)
    (split_df,) = warehouse.write_split(
        df, {"split": (df.kind.isNotNull(), df.columns)}
    )
    for stored_df in warehouse.write("whole", df), split_df:
        row_group = pq.read_metadata(urlparse(*stored_df.inputFiles()).path).row_group(
            0
        )
        columns = map(row_group.column, range(row_group.num_columns))
        assert sum(column.has_dictionary_page for column in columns) == with_dictionary
        assert sorted(stored_df.collect()) == sorted(df.collect())
