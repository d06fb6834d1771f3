"""Queries that downcast, encode, split and sample the model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskweave.functions.scalar import row_null_count
from riskweave.keys import APPLICANT_ID, SOURCE, TARGET
from riskweave.modeling.training_set import add_split_and_weight
from riskweave.operators.arrays import create_small_dataframe
from riskweave.operators.profile import columns_by_type, describe_tables
from riskweave.operators.rollup import union_with_label
from riskweave.operators.sampling import sample_exact
from riskweave.plans.inputs import ModelInputs
from riskweave.plans.master import build_master_df
from riskweave.preparation.categories import (
    CategoryEncoder,
    category_columns,
    fit_category_dictionary,
)
from riskweave.preparation.narrowing import downcast_columns
from riskweave.queries import overviews
from riskweave.sources.tables import read_table, read_tables, union_train_test
from riskweave.sources.warehouse import Warehouse

SAMPLE_SIZE = 10_000


def build_model_inputs(
    spark: SparkSession, data_dir: str, output: str | None, with_test: bool = False
) -> ModelInputs:
    """Build model inputs from the raw tables, the first step of every master table query."""
    return ModelInputs.build(
        read_tables(spark, data_dir), Warehouse(spark, output), with_test
    )


def narrow_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downcast and write the training applications, and return the overview columns."""
    downcast_df = downcast_columns(read_table(spark, data_dir, "application_train"))
    saved_df = Warehouse(spark, output).write("application_train_narrowed", downcast_df)
    return saved_df.selectExpr(*overviews.DOWNCAST_APPLICATION_COLUMNS)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category-to-code mapping fitted on the training applications."""
    train_df = read_table(spark, data_dir, "application_train")
    return fit_category_dictionary(train_df, category_columns(train_df))


def encode_with_train_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new applications with the training dictionary and count unseen categories per row."""
    tables = read_tables(spark, data_dir)
    encoder = CategoryEncoder.fit(tables["application_train"])
    test_df = tables["application_test"]
    null_count = row_null_count(encoder.features)
    categories_df = test_df.select(
        APPLICANT_ID, *encoder.features, null_count.alias("_before")
    )
    unseen_count = null_count - col("_before")
    return (
        encoder.encode(categories_df)
        .withColumn("unseen_values", unseen_count)
        .drop("_before")
    )


def prepare_model_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both model matrices and their dictionaries, and return the overview columns."""
    train_df, test_df = build_model_inputs(
        spark, data_dir, output, with_test=True
    ).store_all()
    return union_train_test(train_df, test_df).selectExpr(
        *overviews.MODEL_MATRIX_COLUMNS
    )


def recast_type_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize columns and nulls by data type for the master tables and their model matrices."""
    inputs = build_model_inputs(spark, data_dir, output, with_test=True)
    stages = {
        "train": {"master": inputs.master_train, "prepared": inputs.train},
        "test": {"master": inputs.master_test, "prepared": inputs.test},
    }
    audits = {
        name: describe_tables(dfs, columns_by_type, "stage")
        for name, dfs in stages.items()
    }
    return union_with_label(audits, SOURCE)


def feature_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model feature's data type, kind and, if categorical, cardinality.

    Kinds are inferred from the schema, so only the master table's string columns are computed.
    """
    inputs = ModelInputs(
        Warehouse(spark), build_master_df(read_tables(spark, data_dir))
    )
    dtypes = dict(inputs.train.dtypes)
    cardinality = inputs.encoder.sizes
    rows = (
        (name, dtypes[name], kind, cardinality.get(name))
        for name, kind in inputs.kinds.items()
    )
    schema = "feature string, data_type string, kind string, category_count long"
    return create_small_dataframe(spark, rows, schema)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled applicant's class weight and 80/20 split assignment used by all fits."""
    train_df = read_table(spark, data_dir, "application_train")
    return add_split_and_weight(train_df.select(APPLICANT_ID, TARGET))


def exact_size_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a reproducible uniform sample of exactly 10,000 applications and return an overview."""
    sample_df = sample_exact(
        read_table(spark, data_dir, "application_train"), APPLICANT_ID, SAMPLE_SIZE
    )
    saved_df = Warehouse(spark, output).write("application_train_sample", sample_df)
    return saved_df.selectExpr(*overviews.APPLICATION_COLUMNS)
