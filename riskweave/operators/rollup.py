"""Helpers for aggregating child tables and joining the results to their parents.

A child table is always aggregated before it is joined. Join keys are then unique on both sides,
which avoids fan-out and skew, and hot keys benefit from map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, count, expr, lit

from riskweave.functions.sql_text import quoted

Features = dict[str, Column]

# Four million 64-bit keys make a lookup table of about 100 MB.
MAX_BROADCAST_KEYS = 4_000_000

# Bloom filter size for larger key sets. At 64 bits per row, it fits the same broadcast limit.
FILTER_BITS = 2**27


def _merged(feature_groups: Iterable[Features]) -> Features:
    return {name: column for group in feature_groups for name, column in group.items()}


def named(*feature_groups: Features) -> list[Column]:
    """Return the expressions from all feature groups, each aliased to its name."""
    return [column.alias(name) for name, column in _merged(feature_groups).items()]


def extend(rows: DataFrame, *feature_groups: Features) -> DataFrame:
    """Add derived columns, keeping the existing ones."""
    return rows.withColumns(_merged(feature_groups))


def aggregate_by_key(
    rows: DataFrame, key: str | Sequence[str], *feature_groups: Features
) -> DataFrame:
    """Compute all feature groups in a single aggregation, returning one row per key."""
    keys = [key] if isinstance(key, str) else key
    features = _merged(feature_groups)
    summary_df = rows.groupBy(*map(quoted, keys)).agg(*features.values())
    return summary_df.toDF(*keys, *features)


def join_summaries(
    parent_df: DataFrame, key: str, *summary_dfs: DataFrame
) -> DataFrame:
    """Left join summaries with one row per key onto the parent table.

    Unmatched parent rows get nulls, and unmatched summary rows are dropped. If both sides have a
    column with the same name, the parent's is kept.

    Summaries grow with the data and their size is hard to estimate, so they are never broadcast.
    Aggregation already partitions them by key, so a sort-merge join shuffles only the parent table.
    """
    for summary_df in summary_dfs:
        duplicate_cols = set(parent_df.columns) & set(summary_df.columns) - {key}
        joined_df = parent_df.join(
            summary_df.drop(*duplicate_cols).hint("merge"), key, "left"
        )
        if parent_df.columns[0] != key:
            ordered_cols = dict.fromkeys(parent_df.columns + summary_df.columns)
            joined_df = joined_df.selectExpr(*map(quoted, ordered_cols))
        parent_df = joined_df
    return parent_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, recording each source name in a leading ``label`` column."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def prefilter(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Drop rows whose key is not in the single-column DataFrame ``keys``, on a best-effort basis.

    Small key sets use a broadcast semi join. Joining to a large set would shuffle raw rows on a
    skewed key, so a single-hash Bloom filter is broadcast instead, which allows false positives.
    Above ``FILTER_BITS`` keys, nothing is filtered. Callers must still filter by key after
    aggregating.
    """
    if key_count <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys), keys.columns, "left_semi")
    if key_count > FILTER_BITS:
        return rows
    ((key_name, data_type),) = keys.dtypes
    bit_index = (
        f"pmod(xxhash64(try_cast({quoted(key_name)} AS {data_type})), {FILTER_BITS})"
    )
    word_index = expr(f"{bit_index} div 64")
    mask = expr(f"shiftleft(1L, int({bit_index} % 64))")
    bitmap_df = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap_df), might_contain, "left_semi")


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable :func:`prefilter` that also pushes a key range predicate down to the scan.

    For tables sorted by the key, Parquet can then skip row groups outside that range.
    """
    key = col(quoted(keys.columns[0]))
    key_count, min_key, max_key = keys.select(
        count(key), F.min(key), F.max(key)
    ).first()
    return lambda rows: prefilter(
        rows.filter(key.between(min_key, max_key)), keys, key_count
    )
