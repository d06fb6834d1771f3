"""Ordinal encoding of categorical string columns, fitted on training data only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    lit,
    octet_length,
    when,
)

from riskweave.functions.aggregates import row_count
from riskweave.functions.sql_text import quoted, text_literal
from riskweave.keys import APPLICANT_ID
from riskweave.operators.rollup import aggregate_by_key
from riskweave.operators.running import compute_range_bounds, add_running_totals
from riskweave.preparation.narrowing import get_downcast_type
from riskweave.runtime import checkpoint

FIRST_SEEN = f"first_{APPLICANT_ID}"

# The most frequent values are inlined in the query plan. These limits keep the maps under 2 MB.
MAX_INLINE_VALUES = 512
MAX_INLINE_BYTES = 4096

# Broadcast a feature's full dictionary up to this size; use a shuffle join for larger ones.
MAX_BROADCAST_BYTES = 32 * 2**20
LOOKUP_ENTRY_OVERHEAD = 64


def category_columns(df: DataFrame) -> list[str]:
    """Return the columns that remain strings after downcasting."""
    return [field.name for field in df.schema if get_downcast_type(field) == "string"]


def fit_category_dictionary(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature and non-null value, with zero-based codes in first-seen order.

    Values are ordered by minimum applicant ID, so codes do not depend on physical row order.
    """
    pairs_sql = ", ".join(f"{text_literal(name)}, {quoted(name)}" for name in features)
    pairs_sql = (
        f"explode(CAST(map({pairs_sql}) AS MAP<STRING, STRING>)) AS (feature, value)"
    )
    unpivoted_df = train.selectExpr(APPLICANT_ID, pairs_sql).filter("value IS NOT NULL")
    agg_exprs = {FIRST_SEEN: F.min(APPLICANT_ID), "row_count": row_count()}
    categories_df = checkpoint(
        aggregate_by_key(unpivoted_df, ["feature", "value"], agg_exprs)
    ).withColumn("entry", lit(1))
    bounds = compute_range_bounds(categories_df, FIRST_SEEN)
    return add_running_totals(
        categories_df, ["feature"], FIRST_SEEN, ["entry"], bounds
    ).selectExpr(
        "feature",
        "value",
        "CAST(running_entry - 1 AS INT) AS code",
        FIRST_SEEN,
        "row_count",
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Encodes strings as integers using a :func:`fit_category_dictionary` table of any size."""

    features: tuple[str, ...]
    dictionary: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> CategoryEncoder:
        features = category_columns(train)
        return cls(
            tuple(features), checkpoint(fit_category_dictionary(train, features))
        )

    @property
    def sizes(self) -> dict[str, int]:
        """The cardinality of each feature in the fitted dictionary."""
        return {name: cardinality for name, (cardinality, _) in self._extents.items()}

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode the categorical features present in ``rows``. Unseen values become null.

        Frequent values use an inline map lookup. Values beyond the inline limits are encoded by
        joining to the feature's dictionary, and are too rare to skew the join.
        """
        input_cols = [name for name in self.features if name in rows.columns]
        code_exprs = {name: self._inline_code(name) for name in input_cols}
        join_encoded_cols = [
            name
            for name in input_cols
            if len(self._inline_codes[name]) < self.sizes[name]
        ]
        for name in join_encoded_cols:
            rows = self._encode_by_join(rows, name, code_exprs.pop(name))
        return rows.withColumns(code_exprs) if code_exprs else rows

    @cached_property
    def _extents(self) -> dict[str, tuple[int, int]]:
        """Each feature's cardinality and estimated lookup table size in bytes."""
        entry_bytes = octet_length("value") + LOOKUP_ENTRY_OVERHEAD
        agg_exprs = {"values": row_count(), "bytes": F.sum(entry_bytes)}
        stats = {
            row[0]: row[1:]
            for row in aggregate_by_key(self.dictionary, "feature", agg_exprs).collect()
        }
        return {name: stats.get(name, (0, 0)) for name in self.features}

    @cached_property
    def _inline_codes(self) -> dict[str, dict[str, int]]:
        eligible_df = self.dictionary.filter(octet_length("value") <= MAX_INLINE_BYTES)
        most_frequent_df = eligible_df.orderBy(
            desc("row_count"), "feature", "code"
        ).limit(MAX_INLINE_VALUES)
        codes: dict[str, dict[str, int]] = {name: {} for name in self.features}
        for row in most_frequent_df.collect():
            codes[row.feature][row.value] = row.code
        return codes

    def _inline_code(self, name: str) -> Column:
        codes = self._inline_codes[name]
        entries_sql = ", ".join(
            f"{text_literal(value)}, {code}" for value, code in codes.items()
        )
        return expr(
            f"try_element_at(CAST(map({entries_sql}) AS MAP<STRING, INT>), {quoted(name)})"
        )

    def _encode_by_join(
        self, rows: DataFrame, name: str, inline_code: Column
    ) -> DataFrame:
        """Encode a feature by joining to its dictionary.

        To avoid skew, rows that need no lookup use their applicant ID as a non-matching join key.
        """
        value = col(quoted(name))
        lookup_key = when(inline_code.isNull(), concat(lit("="), value))
        lookup_df = self.dictionary.filter(col("feature") == name).selectExpr(
            "concat('=', value) AS _lookup", "code AS _code"
        )
        _, lookup_bytes = self._extents[name]
        if lookup_bytes <= MAX_BROADCAST_BYTES:
            lookup_df = broadcast(lookup_df)
        keyed_df = rows.withColumn(
            "_lookup", coalesce(lookup_key, col(APPLICANT_ID).cast("string"))
        )
        joined_df = keyed_df.join(lookup_df, "_lookup", "left")
        encoded_df = joined_df.withColumn(name, coalesce("_code", inline_code))
        return encoded_df.drop("_lookup", "_code")
