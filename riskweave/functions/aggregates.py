"""Aggregate expressions with fixed-size buffers, allowing partial aggregation before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull, lit, struct, when

from riskweave.functions.scalar import (
    ColumnOrName,
    as_column,
    flag,
    null_to_zero,
    safe_divide,
)

_AGG_FUNCTIONS = {"sum": F.sum, "avg": avg, "min": F.min, "max": F.max}


def named_aggregates(value: ColumnOrName, **aliases: str) -> dict[str, Column]:
    """Return aggregates of a column by alias, e.g. ``named_aggregates("debt", max="worst_debt")``.

    Nulls are ignored, and an aggregate with no non-null input is null.
    """
    return {
        alias: _AGG_FUNCTIONS[agg_name](value) for agg_name, alias in aliases.items()
    }


def row_count() -> Column:
    return count(lit(1))


def any_flag(condition: Column) -> Column:
    """Return 1 if any row matches the condition, else 0."""
    return F.max(flag(condition))


def sum_where(value: ColumnOrName, condition: Column) -> Column:
    """Sum over the rows matching the condition, returning null if they have no non-null value."""
    return F.sum(when(condition, as_column(value)))


def sum_or_zero(value: ColumnOrName) -> Column:
    return null_to_zero(F.sum(value))


def ratio_of_sums(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide one sum by another. Unlike a mean of ratios, this weights rows by size."""
    return safe_divide(F.sum(numerator), F.sum(denominator))


def period_span(offset: ColumnOrName) -> Column:
    """Count the periods from the minimum to the maximum offset, inclusive."""
    return F.max(offset) - F.min(offset) + 1


def latest_value(value: ColumnOrName, time_col: str, *tiebreak_cols: str) -> Column:
    """Return the latest value by ``time_col``, ignoring rows where either is null.

    Ties are broken by the greatest ``tiebreak_cols`` and then the greatest value, so the result
    does not depend on row order.
    """
    value = as_column(value)
    candidate = struct(time_col, *tiebreak_cols, value.alias("value"))
    return F.max(when(isnotnull(time_col) & value.isNotNull(), candidate))["value"]
