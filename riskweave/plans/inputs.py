"""Build model inputs from the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from riskweave.keys import APPLICANT_ID
from riskweave.modeling.training_set import TrainingSet
from riskweave.operators.sampling import HOLDOUT, assign_split
from riskweave.plans.master import write_train_test_masters, write_master
from riskweave.preparation.categories import CategoryEncoder
from riskweave.preparation.matrices import (
    infer_feature_kinds,
    select_features,
    build_model_matrix,
)
from riskweave.selection.probes import probe_kinds, with_probes
from riskweave.selection.protected import (
    exclude_protected,
    warn_unmatched_protected_names,
)
from riskweave.sources.tables import RawTables
from riskweave.sources.warehouse import Warehouse

DICTIONARY = "category_dictionary"


@dataclass(frozen=True)
class ModelInputs:
    """Stored master tables and their model matrices, with encoding fitted on training data only.

    ``holdout_share`` reserves rows that are excluded from encoder fitting, model training, feature
    selection and hyperparameter search.
    """

    warehouse: Warehouse
    master_train: DataFrame
    master_test: DataFrame | None = None
    holdout_share: float = 0.0

    @classmethod
    def build(
        cls,
        tables: RawTables,
        warehouse: Warehouse,
        with_test: bool = True,
        holdout_share: float = 0.0,
    ) -> ModelInputs:
        """Create or replace the master tables."""
        if with_test:
            return cls(
                warehouse, *write_train_test_masters(tables, warehouse), holdout_share
            )
        return cls(warehouse, write_master(tables, warehouse), None, holdout_share)

    def without_holdout(self, labelled_df: DataFrame) -> DataFrame:
        if not self.holdout_share:
            return labelled_df
        return labelled_df.filter(
            assign_split(APPLICANT_ID, holdout_share=self.holdout_share) != HOLDOUT
        )

    @cached_property
    def encoder(self) -> CategoryEncoder:
        return CategoryEncoder.fit(self.without_holdout(self.master_train))

    @cached_property
    def train(self) -> DataFrame:
        return build_model_matrix(self.master_train, self.encoder)

    @cached_property
    def test(self) -> DataFrame | None:
        return (
            None
            if self.master_test is None
            else build_model_matrix(self.master_test, self.encoder)
        )

    @cached_property
    def kinds(self) -> dict[str, str]:
        return infer_feature_kinds(self.train, self.encoder)

    def training_set(self, features: Sequence[str] | None = None) -> TrainingSet:
        feature_kinds = (
            self.kinds
            if features is None
            else {name: self.kinds[name] for name in features}
        )
        return TrainingSet.build(self.train, feature_kinds, self.holdout_share)

    def fair_training_set(self) -> TrainingSet:
        """Build a training set that excludes protected features."""
        warn_unmatched_protected_names(self.kinds)
        return self.training_set(exclude_protected(self.kinds))

    def probed_training_set(self) -> TrainingSet:
        """Build a training set with all features plus the random noise probes."""
        feature_kinds = self.kinds | probe_kinds()
        return TrainingSet.build(
            with_probes(self.train), feature_kinds, self.holdout_share
        )

    def store_matrices(self, suffix: str, features: Sequence[str]) -> list[DataFrame]:
        """Write the given features to ``matrix_<split>_<suffix>`` for train and, if present, test."""
        matrices = {"train": self.train, "test": self.test}
        return self.warehouse.write_all(
            {
                f"matrix_{split}_{suffix}": select_features(matrix_df, features)
                for split, matrix_df in matrices.items()
                if matrix_df is not None
            }
        )

    def store_all(self) -> list[DataFrame]:
        """Write the category dictionary and the full matrices, and return the matrices."""
        self.warehouse.write(DICTIONARY, self.encoder.dictionary)
        return self.store_matrices("all", list(self.kinds))
