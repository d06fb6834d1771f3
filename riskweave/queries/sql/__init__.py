"""Reference implementations of the queries, written as DuckDB SQL over the raw tables.

The statements favour simplicity over scalability and serve as an independent check on the Spark
jobs. ``{name}`` in a file is a placeholder for the statement of that name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with all placeholders expanded."""
    return inline_subqueries(
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def inline_subqueries(sql: str) -> str:
    """Replace each ``{name}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
