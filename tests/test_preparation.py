"""Tests for type downcasting, category encoding and feature kind inference."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from riskweave.operators import running
from riskweave.preparation import categories
from riskweave.preparation.categories import CategoryEncoder
from riskweave.preparation.matrices import infer_feature_kinds
from riskweave.preparation.narrowing import downcast_columns
from riskweave.queries import preparation
from riskweave.sources.warehouse import Warehouse
from tests.helpers import configured, to_records

CATEGORY_SCHEMA = "sk_id_curr long, colour string"


def test_downcast_columns_applies_type_rules(spark):
    schema = """sk_id_curr long, code_gender string, flag_new long, region_code long,
        bb_total_mon_clean long, `price.net` double, fee decimal(38, 0), note string"""
    rows = [
        (2**40, "M", -3, 7, 2**40, 0.1, None, "x"),
        (1, "m", 0, *[None] * 5),
        (2, *[None] * 7),
    ]
    downcast_df = downcast_columns(spark.createDataFrame(rows, schema))
    expected_types = "bigint boolean boolean int float float float string".split()
    assert [data_type for _, data_type in downcast_df.dtypes] == expected_types
    assert downcast_df.collect() == [
        (2**40, True, True, 7, 2.0**40, float(np.float32(0.1)), None, "x"),
        (1, False, False, *[None] * 5),
        (2, *[None] * 7),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_downcast_raises_on_integer_overflow(spark, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        limits = [(2**31 - 1,), (-(2**31),)]
        assert (
            downcast_columns(spark.createDataFrame(limits, "days long")).collect()
            == limits
        )
        with pytest.raises(PySparkException, match="days does not fit"):
            downcast_columns(spark.createDataFrame([(2**31,)], "days long")).collect()


def test_downcast_applications_preserve_columns_and_nulls(spark, odd_dir, tmp_path):
    preparation.narrow_types(spark, odd_dir, str(tmp_path))
    stored_df = Warehouse(spark, tmp_path).read("application_train_narrowed")
    source_df = spark.read.parquet(f"{odd_dir}/application_train.parquet")
    assert stored_df.columns == source_df.columns
    assert (
        Counter(data_type for _, data_type in stored_df.dtypes)["boolean"] == 3 + 33 + 1
    )
    for new, old in zip(
        *(to_records(df.orderBy("sk_id_curr")) for df in (stored_df, source_df))
    ):
        assert [value is None for value in new.values()] == [
            v is None for v in old.values()
        ]
        assert new["flag_own_car"] in (None, old["flag_own_car"] == "Y")


def test_codes_follow_first_occurrence_and_unseen_values_are_null(spark):
    train_df = spark.createDataFrame(
        [(4, "b"), (2, "a"), (3, None), (1, "b")], CATEGORY_SCHEMA
    )
    test_df = spark.createDataFrame([(5, "a"), (6, "z"), (7, None)], CATEGORY_SCHEMA)
    encoder = CategoryEncoder.fit(train_df)
    assert dict(encoder.encode(train_df).collect()) == {1: 0, 2: 1, 3: None, 4: 0}
    assert dict(encoder.encode(test_df).collect()) == {5: 1, 6: None, 7: None}


@pytest.mark.parametrize(
    ("inline_values", "broadcast_bytes"), [(0, 2**20), (5, 0), (512, 0)]
)
def test_high_cardinality_and_edge_case_strings(
    spark, monkeypatch, inline_values, broadcast_bytes
):
    monkeypatch.setattr(categories, "MAX_INLINE_VALUES", inline_values)
    monkeypatch.setattr(categories, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(running, "ROWS_PER_RANGE", 50)
    edge_cases = ["", " ", "A", "a", "é", "é", "it's \\ ${x}", "7", "x" * 9000]
    values = edge_cases + [f"employer {i}" for i in range(300)]
    rows = list(enumerate(values + ["A"] * 200 + [None] * 50))
    encoder = CategoryEncoder.fit(spark.createDataFrame(rows, CATEGORY_SCHEMA))
    rows.append((9999, "unseen"))
    encoded_df = encoder.encode(spark.createDataFrame(rows, CATEGORY_SCHEMA))
    assert encoded_df.dtypes == [("sk_id_curr", "bigint"), ("colour", "int")]
    codes = {value: code for code, value in enumerate(values)}
    assert sorted(encoded_df.collect()) == [
        (key, codes.get(value)) for key, value in rows
    ]


def test_infer_feature_kinds_rejects_unsupported_type(spark):
    df = spark.createDataFrame([(1, 0.5)], "sk_id_curr long, amount double")
    with pytest.raises(TypeError, match="amount"):
        infer_feature_kinds(df, CategoryEncoder.fit(df))


def test_stored_matrices_match_master_tables(spark, odd_dir, odd_inputs, tmp_path):
    overview_df = preparation.prepare_model_matrices(spark, odd_dir, str(tmp_path))
    assert overview_df.where("(source = 'test') != (target IS NULL)").isEmpty()
    warehouse = Warehouse(spark, tmp_path)
    codes = {
        row[:2]: row.code for row in warehouse.read("category_dictionary").collect()
    }
    for source, master_df in ("train", odd_inputs.master_train), (
        "test",
        odd_inputs.master_test,
    ):
        matrix_df = warehouse.read(f"matrix_{source}_all")
        sorted_records = [
            to_records(df.orderBy("sk_id_curr")) for df in (matrix_df, master_df)
        ]
        types = dict(matrix_df.dtypes)
        for matrix_row, master_row in zip(*sorted_records, strict=True):
            for name, value in master_row.items():
                if value is None or name in odd_inputs.encoder.features:
                    assert matrix_row[name] == codes.get((name, value))
                elif types[name] == "boolean":
                    assert matrix_row[name] == (value in ("M", "Y", 1))
                else:
                    assert matrix_row[name] == pytest.approx(value, rel=1e-6)


def test_feature_kinds(spark, odd_dir, odd_inputs):
    kinds = {
        row[0]: row[1:] for row in preparation.feature_kinds(spark, odd_dir).collect()
    }
    cardinality = (
        odd_inputs.master_train.select("employer_type").dropna().distinct().count()
    )
    assert len(kinds) == 274
    assert kinds["employer_type"] == ("int", "categorical", cardinality)
    assert kinds["days_birth"] == kinds["b_total_loans"] == ("int", "count", None)
    assert (
        kinds["amt_credit"]
        == kinds["pa_count_rejected"]
        == ("float", "continuous", None)
    )
    assert (
        kinds["code_gender"]
        == kinds["cc_any_atm_draw_ever"]
        == ("boolean", "boolean", None)
    )


def test_recasting_adds_nulls_only_for_unseen_categories(spark, odd_dir, odd_inputs):
    audit = preparation.recast_type_audit(spark, odd_dir).toPandas()
    totals = audit.groupby(["source", "stage"])[["column_count", "null_cells"]].sum()
    known_categories = {row[:2] for row in odd_inputs.encoder.dictionary.collect()}
    unseen_count = sum(
        row[name] is not None and (name, row[name]) not in known_categories
        for row in to_records(odd_inputs.master_test)
        for name in odd_inputs.encoder.features
    )
    assert list(totals.column_count) == [275, 275, 276, 276]
    assert list(totals.null_cells.groupby("source").diff().dropna()) == [
        unseen_count,
        0,
    ]
    assert set(audit.data_type[audit.stage == "prepared"]) == {
        "bigint",
        "boolean",
        "float",
        "int",
    }
