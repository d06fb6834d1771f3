"""Conversions between DataFrames and NumPy arrays, on executors and for bounded-size results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweave.runtime import ship_package

Batches = Iterator[pa.RecordBatch]

CELLS_PER_SLICE = 16_384


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix. Null elements become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize matrix rows to a binary column to avoid per-element overhead in shuffles."""
    num_rows, width = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * (width * matrix.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), num_rows, buffers)


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype, width: int
) -> np.ndarray:
    """Deserialize a binary column produced by :func:`pack_rows` into a matrix."""
    buffer = b"".join(column.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, dtype).reshape(len(column), width)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this package to the executors and apply ``transform`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def sum_over_batches(
    df: DataFrame,
    shape: Sequence[int],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate a DataFrame into a fixed-shape array.

    ``accumulate(total, batch)`` adds one batch to its partition's total, in place. The totals are
    sliced and summed across the cluster, so the driver collects one array regardless of task count.
    """
    size = math.prod(shape)

    def to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        cells = pa.array([values.tobytes() for values in slices.values()], pa.binary())
        return pa.record_batch(
            {"start": pa.array(slices.keys(), pa.int64()), "cells": cells}
        )

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(size)
        for batch in batches:
            accumulate(total.reshape(shape), batch)
        slices = {
            i: total[i : i + CELLS_PER_SLICE] for i in range(0, size, CELLS_PER_SLICE)
        }
        yield to_record_batch(
            {start: values for start, values in slices.items() if values.any()}
        )

    def sum_slices(batches: Batches) -> Batches:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, cells in zip(
                batch["start"].to_pylist(), batch["cells"].to_pylist()
            ):
                slices[start] = slices.get(start, 0) + np.frombuffer(cells)
        yield to_record_batch(slices)

    schema = "start long, cells binary"
    partial_sums_df = map_batches(df, sum_partition, schema).repartition("start")
    result = np.zeros(size)
    for start, cells in map_batches(partial_sums_df, sum_slices, schema).collect():
        result[start : start + CELLS_PER_SLICE] = np.frombuffer(cells)
    return result.reshape(shape)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from rows on the driver.

    Use only for reports that scale with the number of features or trials, not with the input data.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).coalesce(1)
