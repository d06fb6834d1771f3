"""Small test corpora. All text here and in the test modules is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows

Row = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    """block other text_hash digest kept keep_id copy row line host n_words start
    length ids size component_id a.b""".split()
)

EDGE_CASE_ROWS: list[Row] = [
    (-7, None),
    (9001, ""),
    (9002, " \t\n\x0b\x0c\r "),
    (9003, "one"),
    (9004, "ÉCOLE école İstanbul K ß ΟΔΟΣ 漢字 かな 🙂 é ́ a  b \n c\x00d"),
    (9005, "  it's   we'll.\n\n\nEnd,  \r\n<|endoftext|> ▁ <s> 12345 x'. \x1c y"),
    (
        9006,
        "A row that was delivered twice, and is long enough for every rule to look at.",
    ),
    (
        9006,
        "A row that was delivered twice, and is long enough for every rule to look at.",
    ),
    (None, "A row without an id."),
    (2**62, "x" * 3000),
]


def generate_text(seed: object, word_count: int) -> str:
    rng = random.Random(str(seed))
    word_chars = (
        rng.choices("etaoinshrdlué", k=rng.randint(2, 8)) for _ in range(word_count)
    )
    return " ".join(map("".join, word_chars))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def normalize_rows(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    """Drop null ids and treat null text as empty, as the operators do, then sort by id and text."""
    return sorted((row[0], row[1] or "") for row in rows if row[0] is not None)


def read_stored_rows(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return normalize_rows(zip(*table.to_pydict().values()))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted by the first column, breaking ties deterministically."""
    table = df.select(*(columns or df.columns)).toArrow()
    return sorted(zip(*table.to_pydict().values()), key=lambda row: (row[0], repr(row)))


def assert_agrees_with_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the leading columns of ``result_df`` match the DuckDB query's schema and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(sql))
    actual = result_df.toArrow().select(range(expected.num_columns))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), ["doc_id"])
