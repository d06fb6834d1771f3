"""Labelled training data, split and binned once for reuse across model fits."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, when

from riskweave.functions.sql_text import number_array
from riskweave.keys import APPLICANT_ID, TARGET
from riskweave.modeling.binning import BINS_TYPE, MAX_BIN_EDGES, BinnedFeature, to_bins
from riskweave.operators.arrays import Batches, map_batches, to_lists, to_matrix
from riskweave.operators.landmarks import find_split_candidates
from riskweave.operators.sampling import TRAIN, assign_split
from riskweave.preparation.matrices import CATEGORICAL
from riskweave.runtime import checkpoint

MAX_PARTITION_ROWS = 500_000


@dataclass(frozen=True)
class SplitCounts:
    """Row counts by split and label."""

    counts: Counter[tuple[str, bool]]

    @classmethod
    def of(cls, split_df: DataFrame) -> SplitCounts:
        count_rows = (
            split_df.groupBy("part", col(TARGET).cast("boolean")).count().collect()
        )
        return cls(
            Counter({(split, label): count for split, label, count in count_rows})
        )

    def rows(self, split: str) -> int:
        return self.counts[split, True] + self.counts[split, False]

    def defaults(self, split: str) -> int:
        return self.counts[split, True]

    @property
    def total(self) -> int:
        return self.counts.total()

    @property
    def pos_weight(self) -> float:
        """The positive-class weight that balances the two classes in the training split."""
        defaults = self.defaults(TRAIN)
        return self.counts[TRAIN, False] / defaults if defaults else 1.0


def add_split_and_weight(labelled_df: DataFrame) -> DataFrame:
    """Add the split assignment (``part``) and sample weight (``weight``) columns."""
    split_df = labelled_df.withColumn("part", assign_split(APPLICANT_ID))
    is_train_positive = (col("part") == TRAIN) & col(TARGET).cast("boolean")
    weight = when(is_train_positive, SplitCounts.of(split_df).pos_weight).otherwise(1.0)
    return split_df.withColumn("weight", weight)


@dataclass(frozen=True)
class TrainingSet:
    """A split and binned dataset.

    ``rows`` holds the applicant ID, a boolean ``target``, the split (``part``) and a ``bins`` array.
    """

    rows: DataFrame
    features: tuple[BinnedFeature, ...]
    counts: SplitCounts

    @classmethod
    def build(
        cls,
        matrix_df: DataFrame,
        feature_kinds: Mapping[str, str],
        holdout_share: float = 0.0,
    ) -> TrainingSet:
        """Split a model matrix and bin the given features using edges from the training split.

        Fitting does not depend on partitioning, so rows are shuffled only if partitions are skewed
        or oversized.
        """
        values_df = matrix_df.select(
            APPLICANT_ID,
            col(TARGET).cast("boolean"),
            assign_split(APPLICANT_ID, holdout_share=holdout_share).alias("part"),
            number_array(feature_kinds).alias("values"),
        )
        counts = SplitCounts.of(values_df)
        categorical = {
            i for i, kind in enumerate(feature_kinds.values()) if kind == CATEGORICAL
        }
        train_df = values_df.filter(col("part") == TRAIN)
        edges, non_null_counts = find_split_candidates(
            train_df, len(feature_kinds), MAX_BIN_EDGES, categorical
        )
        features = tuple(
            BinnedFeature(
                name,
                i in categorical,
                edges[i],
                non_null_counts[i] < counts.rows(TRAIN),
            )
            for i, name in enumerate(feature_kinds)
        )

        def bin_batches(batches: Batches) -> Batches:
            for batch in batches:
                bins = to_lists(to_bins(features, to_matrix(batch["values"])))
                yield batch.drop_columns("values").append_column("bins", bins)

        schema = f"{APPLICANT_ID} long, {TARGET} boolean, part string, bins {BINS_TYPE}"
        df = map_batches(values_df, bin_batches, schema)
        num_partitions = _choose_num_partitions(counts.total)
        if _is_evenly_partitioned(values_df, counts.total):
            return cls(checkpoint(df.coalesce(num_partitions)), features, counts)
        return cls(
            checkpoint(df.repartition(num_partitions, APPLICANT_ID)), features, counts
        )

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def part(self, name: str) -> DataFrame:
        return self.rows.filter(col("part") == name)

    def with_features(self, names: Collection[str]) -> TrainingSet:
        """Select a subset of features, preserving the rows, split and existing feature order."""
        indices = [i for i, name in enumerate(self.feature_names) if name in names]
        if len(indices) == len(self.features):
            return self
        bins_sql = ", ".join(f"bins[{i}]" for i in indices)
        df = self.rows.withColumn(
            "bins", expr(f"CAST(array({bins_sql}) AS {BINS_TYPE})")
        )
        features = tuple(self.features[i] for i in indices)
        return replace(self, rows=checkpoint(df), features=features)


def _is_evenly_partitioned(rows: DataFrame, row_count: int) -> bool:
    """Check that no partition exceeds the row limit or twice the mean rows per active core."""
    active_cores = min(
        _choose_num_partitions(row_count),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    (max_rows,) = rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    return 0 < (max_rows or 0) <= min(2 * row_count / active_cores, MAX_PARTITION_ROWS)


def _choose_num_partitions(row_count: int) -> int:
    """Scale the partition count sublinearly, as each partition emits a full set of histograms."""
    return max(
        math.isqrt(row_count // 1000), math.ceil(row_count / MAX_PARTITION_ROWS), 1
    )
