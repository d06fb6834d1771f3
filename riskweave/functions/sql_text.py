"""Helpers that build expressions as SQL strings, for projections over hundreds of columns.

A SQL string needs one JVM call, whereas the Column API makes several calls per operation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Build a SQL string literal, hex-encoded so that it does not depend on escaping settings."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def number_array(columns: Iterable[str]) -> Column:
    """Combine numeric and boolean columns into an array of doubles."""
    casts_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)
    return expr(f"CAST(array({casts_sql}) AS ARRAY<DOUBLE>)")
