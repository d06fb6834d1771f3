"""Downcasting rules: cast flags to booleans and numeric columns to 32-bit types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, IntegralType, StringType, StructField

from riskweave.functions.sql_text import quoted, text_literal
from riskweave.keys import APPLICANT_ID, TARGET

# String columns treated as boolean flags, mapped to the value that represents true.
TRUE_TEXT = {"code_gender": "M", "flag_own_car": "Y", "flag_own_realty": "Y"}

# Name patterns for integer columns treated as boolean flags.
INTEGER_FLAGS = (
    TARGET,
    "flag_*",
    "reg_*",
    "live_*",
    "*_any_*",
    "pa_most_recent_app_was_rejected",
)

# Name patterns for integer totals, which are modelled as continuous and may overflow 32 bits.
INTEGER_TOTALS = (
    "b_total_days_overdue_current",
    "b_total_prolongations",
    "bb_total_*",
    "*_count_loans_*",
    "pa_count_reject*",
    "pa_count_down_payments",
    "pos_global_sum_dpd",
    "pos_*_score",
    "inst_global_total_*",
    "cc_global_worst_dpd_penalty",
)


def _matches(name: str, patterns: Iterable[str]) -> bool:
    return any(fnmatchcase(name, pattern) for pattern in patterns)


def get_downcast_type(field: StructField) -> str:
    """Return a column's target type based on its name and data type, never its values."""
    if isinstance(field.dataType, StringType) and field.name in TRUE_TEXT:
        return "boolean"
    if isinstance(field.dataType, FractionalType):
        return "float"
    if isinstance(field.dataType, IntegralType) and field.name != APPLICANT_ID:
        if _matches(field.name, INTEGER_FLAGS):
            return "boolean"
        return "float" if _matches(field.name, INTEGER_TOTALS) else "int"
    return field.dataType.simpleString()


def cast_columns(
    df: DataFrame,
    target_types: Mapping[str, str],
    true_values: Mapping[str, str] = TRUE_TEXT,
) -> DataFrame:
    """Cast the given columns in a single projection, preserving column order and nulls.

    When casting to boolean, non-zero numbers and strings equal to their ``true_values`` entry are
    true. Integer overflow fails the job, even in a non-ANSI session where casts would wrap around.
    """

    def build_cast_expr(name: str, source_type: str) -> str:
        column = quoted(name)
        target_type = target_types.get(name, source_type)
        if target_type == source_type:
            return column
        if (source_type, target_type) == ("string", "boolean"):
            return f"{column} = {text_literal(true_values[name])} AS {column}"
        if target_type == "int":
            in_range_sql = f"{column} >= {-(2**31)} AND {column} < {2**31}"
            error_sql = f"raise_error({text_literal(f'A value of {name} does not fit 32 bits')})"
            return f"IF(NOT ({in_range_sql}), {error_sql}, CAST({column} AS INT)) AS {column}"
        return f"CAST({column} AS {target_type}) AS {column}"

    return df.selectExpr(
        *(build_cast_expr(name, source_type) for name, source_type in df.dtypes)
    )


def downcast_columns(df: DataFrame) -> DataFrame:
    """Apply the downcasting rules to every column, including those outside the known schema."""
    return cast_columns(
        df, {field.name: get_downcast_type(field) for field in df.schema}
    )
