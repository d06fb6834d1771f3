"""Row-level column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    rint,
    sort_array,
    try_divide,
    when,
)

ColumnOrName = Column | str

# The sentinel day offset for a missing date, and the average number of days in a year.
MISSING_DATE_SENTINEL = 365243
DAYS_PER_YEAR = 365.25

# Inclusive upper bounds of days past due (DPD) buckets 1 to 4. Larger values fall in bucket 5.
DPD_BUCKET_UPPER_BOUNDS = (30, 60, 90, 120)

MONEY_DECIMAL_PLACES = 4
MONEY_SCALE_FACTOR = 10**MONEY_DECIMAL_PLACES
# Below this limit, a double can distinguish all amounts with four decimal places.
MAX_FAST_PATH_AMOUNT = 1e11
# Doubles this large have no fractional part, so they can be cast to a decimal with scale 0.
DOUBLE_INTEGER_THRESHOLD = 2.0**53


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Divide two columns, returning ``default`` for a null operand or a zero denominator."""
    quotient = try_divide(numerator, denominator)
    return quotient if default is None else coalesce(quotient, lit(default))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def positive_part(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def nullify_date_sentinel(days: ColumnOrName) -> Column:
    """Replace the missing-date sentinel in a day offset column with null."""
    days = as_column(days)
    return when(days != MISSING_DATE_SENTINEL, days)


def days_to_years(days: ColumnOrName) -> Column:
    """Convert the absolute value of a day offset to years."""
    return F.abs(days) / DAYS_PER_YEAR


def total(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def bucketize(
    value: ColumnOrName, upper_bounds: Sequence[int] = DPD_BUCKET_UPPER_BOUNDS
) -> Column:
    """Return the 1-based bucket index, given inclusive upper bounds. Nulls are preserved."""
    value = as_column(value)
    return total((value > bound).cast("int") for bound in upper_bounds) + 1


def to_money_units(amount: ColumnOrName) -> Column:
    """Convert an amount to fixed-point units of 1/10,000, rounding half up.

    The result is a decimal, so sums and differences are exact in any order. Spark's maximum
    precision fits amounts and totals below 1e34. Most amounts have at most four decimal places and
    take a fast path that avoids the slow double-to-decimal cast.
    """
    amount, units_type = as_column(amount), "decimal(38, 0)"
    units = rint(amount * MONEY_SCALE_FACTOR)
    abs_amount = F.abs(amount)
    use_fast_path = (units / MONEY_SCALE_FACTOR == amount) & (
        abs_amount < MAX_FAST_PATH_AMOUNT
    )

    def convert_via_decimal(scale: int) -> Column:
        return (amount.cast(f"decimal(34, {scale})") * MONEY_SCALE_FACTOR).cast(
            units_type
        )

    return (
        when(use_fast_path, units.cast("long").cast(units_type))
        .when(
            abs_amount < DOUBLE_INTEGER_THRESHOLD,
            convert_via_decimal(MONEY_DECIMAL_PLACES),
        )
        .otherwise(convert_via_decimal(0))
    )


def from_money_units(units: ColumnOrName) -> Column:
    return as_column(units).cast("double") / MONEY_SCALE_FACTOR


def row_null_count(columns: Sequence[str]) -> Column:
    return total(isnull(name).cast("int") for name in columns)


def _sort_row_values(columns: Sequence[str]) -> list[Column]:
    """Sort the row's values so that floating-point sums do not depend on column order."""
    sorted_values = sort_array(array(*columns))
    return [sorted_values[i] for i in range(len(columns))]


def row_mean(columns: Sequence[str]) -> Column:
    """Return the mean of the row's non-null values, or null if there are none."""
    non_null_count = len(columns) - row_null_count(columns)
    return safe_divide(
        total(null_to_zero(value) for value in _sort_row_values(columns)),
        non_null_count,
    )


def row_variance(columns: Sequence[str]) -> Column:
    """Return the sample variance of the row's non-null values, or null if there are fewer than two.

    It is computed from pairwise differences, so equal values give exactly 0.
    """
    non_null_count = len(columns) - row_null_count(columns)
    diffs = (high - low for low, high in combinations(_sort_row_values(columns), 2))
    return safe_divide(
        total(null_to_zero(diff * diff) for diff in diffs),
        non_null_count * (non_null_count - 1),
    )
