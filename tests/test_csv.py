"""Test CSV ingestion. All file contents are synthetic and include deliberate edge cases."""

import csv

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from riskweave.plans.master import csv_to_masters
from riskweave.sources.tables import TABLE_NAMES
from tests.brute_force import relations
from tests.helpers import assert_same_rows

# The last value is longer than a task's input split, and its lines look like CSV records.
LINE_BREAKS = [
    "two\nlines",
    "ends\n",
    "\n\n",
    "a\r\nb",
    "a\rb",
    '"\n"',
    "note,number\n" * 100,
]


def write_csv(path, rows, line_terminator="\n"):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)
    return path


def test_builds_master_tables_from_uppercase_file_and_column_names(
    odd_dir, tmp_path, warehouse
):
    for name in TABLE_NAMES:
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        uppercase_table = table.rename_columns(
            [column.upper() for column in table.column_names]
        )
        pyarrow.csv.write_csv(uppercase_table, tmp_path / f"{name.upper()}.csv")
    for split, master_df in zip(("train", "test"), csv_to_masters(tmp_path, warehouse)):
        features_df = master_df.select("sk_id_curr", *master_df.columns[-154:])
        assert_same_rows(
            features_df, relations(odd_dir)[f"master_{split}"].values(), ["sk_id_curr"]
        )
