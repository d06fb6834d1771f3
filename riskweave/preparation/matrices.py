"""Model matrices: master tables with only boolean, float and 32-bit integer features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskweave.keys import APPLICANT_ID, TARGET
from riskweave.preparation.categories import CategoryEncoder
from riskweave.preparation.narrowing import downcast_columns

BOOLEAN = "boolean"
CONTINUOUS = "continuous"
CATEGORICAL = "categorical"
COUNT = "count"

_KIND_OF_TYPE = {"boolean": BOOLEAN, "float": CONTINUOUS, "int": COUNT}


def feature_names(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in (APPLICANT_ID, TARGET)]


def build_model_matrix(master_df: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    """Downcast a master table's columns and encode its categorical features."""
    return encoder.encode(downcast_columns(master_df))


def infer_feature_kinds(
    matrix_df: DataFrame, encoder: CategoryEncoder
) -> dict[str, str]:
    """Return each feature's kind in column order. Raise ``TypeError`` for unsupported types."""
    features = set(feature_names(matrix_df))
    dtypes = {name: dtype for name, dtype in matrix_df.dtypes if name in features}
    unsupported_dtypes = {
        name: dtype for name, dtype in dtypes.items() if dtype not in _KIND_OF_TYPE
    }
    if unsupported_dtypes:
        raise TypeError(
            f"Features must be boolean, float or int, but found {unsupported_dtypes}"
        )
    return {
        name: CATEGORICAL if name in encoder.features else _KIND_OF_TYPE[dtype]
        for name, dtype in dtypes.items()
    }


def select_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Keep only the given features, the key and the label."""
    return df.drop(*set(feature_names(df)).difference(features))
