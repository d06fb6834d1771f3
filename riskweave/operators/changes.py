"""Skew-resistant counting of value changes in each key's history.

Using ``lag`` over a whole key sends all its rows to one task, so each history is split into
segments instead. A segment is summarized by its first value, last value and change count. Adjacent
segments are merged by comparing the values at their boundary.

A change is a transition between two different non-null values. A null breaks the sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    bitwise_not,
    col,
    count,
    every,
    explode,
    getbit,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)
from pyspark.sql.types import IntegralType

from riskweave.functions.aggregates import row_count
from riskweave.functions.scalar import flag, positive_part
from riskweave.operators.rollup import Features, extend, aggregate_by_key

# An aggregate that can also merge its own partial results, such as sum, min or max.
Merge = Callable[[str], Column]

CHANGES = "changes"
EVER_CHANGED = "ever_changed"
EVER_INCREASED = "ever_rose"

# Adjacent segments are merged in blocks of 2^16, then 2^20. For sequence numbers up to 2^56, this
# limits window partitions at every level to about a million rows.
SEQUENCE_LEVEL_BITS = (16, 20)

# Integer periods are shuffled as bitmasks, with 2^4 periods per span. Each span therefore has fewer
# than 2^16 distinct masks.
SPAN_BITS = 4


def count_changes_by_period(
    history_df: DataFrame, key: str, period_col: str, value_col: str
) -> DataFrame:
    """Count changes per key, ordering rows by ``period_col`` and then ``value_col``, nulls last.

    A period may contain any number of rows. They are ordered by value, so plain aggregates can
    summarize them, and the number of rows sorted per key is bounded by the time range covered.

    Returns ``key``, ``changes``, and the 0/1 columns ``ever_changed`` and ``ever_rose``.
    """
    df = history_df.select(
        key, col(period_col).alias("_position"), col(value_col).alias("_value")
    )
    if isinstance(df.schema["_position"].dataType, IntegralType):
        summary_df = _summarize_periods(df, key)
    else:
        summary_df = aggregate_by_key(
            df.distinct(), [key, "_position"], _distinct_value_aggregates()
        )
    has_changes = flag(F.max("_highest") > F.min("_lowest"))
    segment_aggs = {
        "_opening": F.min("_lowest"),
        "_closing": when(every(col("_known") == col("_values")), F.max("_highest")),
        CHANGES: positive_part(F.sum("_known") - 1),
        EVER_CHANGED: has_changes,
        EVER_INCREASED: has_changes,
    }
    segments_df = aggregate_by_key(summary_df, [key, "_position"], segment_aggs)
    return _merge_adjacent_segments(segments_df, [key], {}).drop("_opening", "_closing")


def _distinct_value_aggregates() -> Features:
    return {
        "_lowest": F.min("_value"),
        "_highest": F.max("_value"),
        "_known": count("_value"),
        "_values": row_count(),
    }


def _summarize_periods(df: DataFrame, key: str) -> DataFrame:
    """Compute partial aggregates of each period's distinct values, partitioned by key.

    Each value is shuffled once per span, with a bitmask of the periods it occurs in. If no period
    in a span has multiple values, consecutive duplicates are dropped.
    """
    span_length = 2**SPAN_BITS
    mask = col("_periods")
    period_bit = F.expr(
        f"shiftleft(1, int(coalesce(_position, 0) & {span_length - 1}))"
    )
    spans_df = df.withColumn(
        "_span", shiftright(col("_position").cast("long"), SPAN_BITS)
    )
    masks_df = aggregate_by_key(
        spans_df, [key, "_span", "_value"], {"_periods": bit_or(period_bit)}
    )
    summary_df = aggregate_by_key(
        masks_df, [key, "_span", "_periods"], _distinct_value_aggregates()
    ).repartition(key)

    window = Window.partitionBy(key, "_span")
    has_overlap = F.sum(mask * col("_values")).over(window) > bit_or(mask).over(window)
    run_starts = mask.bitwiseAND(bitwise_not(shiftleft(mask, 1)))
    return (
        summary_df.withColumn("_telling", when(has_overlap, mask).otherwise(run_starts))
        .withColumn("_offset", explode(sequence(lit(0), lit(span_length - 1))))
        .filter(getbit("_telling", "_offset") == 1)
        .withColumn("_position", col("_span") * span_length + col("_offset"))
    )


def count_changes_in_sequence(
    df: DataFrame,
    key: str,
    sequence_col: str,
    value_col: str,
    extra_aggs: Mapping[str, tuple[Merge, Column]] | None = None,
    level_bits: Sequence[int] = SEQUENCE_LEVEL_BITS,
) -> DataFrame:
    """Count changes per key in a sequence of any length.

    Expects one row per key and integer ``sequence_col``, which orders the rows, nulls last.
    ``extra_aggs`` defines additional aggregates, computed in the same shuffles to save a pass.

    Returns the columns of :func:`count_changes_by_period`, plus the additional aggregates.
    """
    extra_aggs = extra_aggs or {}
    initial_segment = {
        "_position": col(sequence_col),
        "_opening": col(value_col),
        "_closing": col(value_col),
        CHANGES: lit(0),
        EVER_CHANGED: lit(0),
        EVER_INCREASED: lit(0),
    }
    agg_inputs = {name: expr for name, (_, expr) in extra_aggs.items()}
    merge_aggs = {name: merge(name) for name, (merge, _) in extra_aggs.items()}
    segments_df = df.withColumns({**initial_segment, **agg_inputs})
    for bits in level_bits:
        blocks_df = segments_df.withColumn("_block", shiftright("_position", bits))
        merged_df = _merge_adjacent_segments(blocks_df, [key, "_block"], merge_aggs)
        segments_df = merged_df.withColumnRenamed("_block", "_position")
    return _merge_adjacent_segments(segments_df, [key], merge_aggs).drop(
        "_opening", "_closing"
    )


def _merge_adjacent_segments(
    segments_df: DataFrame, group_cols: Sequence[str], extra_aggs: Features
) -> DataFrame:
    """Merge each group's segments into a single segment."""
    window = Window.partitionBy(*group_cols).orderBy(asc_nulls_last("_position"))
    boundary_cols = {
        "_before": lag("_closing").over(window),
        "_is_first": lag(lit(False), 1, True).over(window),
        "_is_last": lead(lit(False), 1, True).over(window),
    }
    first_value = col("_opening")
    previous_value = col("_before")
    changed = flag(first_value != previous_value)
    segment_aggs = {
        "_opening": F.max(when(col("_is_first"), first_value)),
        "_closing": F.max(when(col("_is_last"), col("_closing"))),
        CHANGES: F.sum(col(CHANGES) + changed),
        EVER_CHANGED: F.max(greatest(EVER_CHANGED, changed)),
        EVER_INCREASED: F.max(
            greatest(EVER_INCREASED, flag(first_value > previous_value))
        ),
    }
    return aggregate_by_key(
        extend(segments_df, boundary_cols), group_cols, segment_aggs, extra_aggs
    )
