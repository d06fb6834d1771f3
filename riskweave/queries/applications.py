"""Queries that use only the current applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.features import application
from riskweave.keys import APPLICANT_ID
from riskweave.operators.rollup import Features, named
from riskweave.sources.tables import read_table


def _select_application_features(
    spark: SparkSession, data_dir: str, *feature_groups: Features
) -> DataFrame:
    return read_table(spark, data_dir, "application_train").select(
        APPLICANT_ID, *named(*feature_groups)
    )


def application_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratios of credit and annuity to income and price, and a wealth index from 0 to 3."""
    feature_groups = application.affordability_features(), application.wealth_index()
    return _select_application_features(spark, data_dir, *feature_groups)


def application_age_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age, years employed and a flag for a missing employment start date."""
    return _select_application_features(
        spark, data_dir, application.age_and_employment_features()
    )


def external_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and summary statistics of each applicant's three external scores."""
    return _select_application_features(
        spark, data_dir, application.external_score_stats()
    )
