"""Normalize document tables for the text operators and restore the caller's schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    percentile_approx,
    row_number,
    struct,
    xxhash64,
)

from riskweave.functions.sql_text import quoted
from riskweave.runtime import checkpoint, new_shared_folder

# Composite key that distinguishes rows even when the input reuses an id for different texts.
ROW_KEY = ["doc_id", "text_hash"]


def read_documents(spark: SparkSession, folder: object) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def to_text_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, non-null ``text``, ``text_hash`` and ``other``, dropping null ids.

    ``other`` nests all columns except the text in a struct to avoid name collisions with an
    operator's columns. Columns that an operator does not use are pruned from its plan.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    other_cols = [col(quoted(name)) for name in docs.columns if name != "text"]
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        xxhash64(text).alias("text_hash"),
        struct(*other_cols).alias("other"),
    )


def restore_document_schema(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Rebuild ``reference_df``'s columns from ``text`` and ``other``, recomputing ``n_chars``."""
    columns = {name: col("other").getField(name) for name in reference_df.columns}
    columns["text"] = col("text")
    if "n_chars" in columns:
        columns["n_chars"] = length("text").cast(
            reference_df.schema["n_chars"].dataType
        )
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def filter_by_row_keys(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key in ``row_keys``."""
    rows = to_text_rows(docs).join(row_keys.select(*ROW_KEY), ROW_KEY, "left_semi")
    row_num = row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(col("other").cast("string"))
    )
    return restore_document_schema(
        rows.withColumn("copy", row_num).filter("copy = 1"), docs
    )


def build_id_range_filters(df: DataFrame, num_ranges: int) -> list[Column]:
    """Build filters that split ``df`` into up to ``num_ranges`` balanced, ascending id ranges."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        df.select(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    filters, lower_bound_filter = [], lit(True)
    for bound in sorted(set(bounds or ())):
        filters.append(lower_bound_filter & (col("doc_id") <= bound))
        lower_bound_filter = col("doc_id") > bound
    return [*filters, lower_bound_filter]


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, enabling column pruning."""
    spark = df.sparkSession
    folder = str(new_shared_folder(spark, "table"))
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to a ``lookup_df`` with one row per key.

    Adaptive execution splits a hot key over many tasks only if both sides come straight from a
    shuffle. An aggregate under the join would pin the key to one task, so the lookup table is
    checkpointed first.
    """
    return skewed_df.join(checkpoint(lookup_df), list(join_keys), how)
