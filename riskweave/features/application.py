"""Row-level features of the current application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from riskweave.functions.scalar import (
    MISSING_DATE_SENTINEL,
    flag,
    nullify_date_sentinel,
    safe_divide,
    row_mean,
    row_null_count,
    row_variance,
    total,
    days_to_years,
)
from riskweave.operators.rollup import Features, extend

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

# Education levels that add one point to the wealth index.
HIGHER_EDUCATION_TYPES = ("Higher education", "Academic degree")


def affordability_features() -> Features:
    """Return affordability ratios based on credit amount, annuity, income and goods price."""
    return {
        "ratio_debt_to_income": safe_divide("amt_credit", "amt_income_total"),
        "ratio_annuity_to_income": safe_divide("amt_annuity", "amt_income_total"),
        "ratio_annuity_to_credit": safe_divide("amt_annuity", "amt_credit"),
        "ratio_price_to_credit": safe_divide("amt_goods_price", "amt_credit"),
    }


def age_and_employment_features() -> Features:
    """Return age and tenure features. A sentinel start date is flagged and gives a ratio of 0."""
    is_date_sentinel = col("days_employed") == MISSING_DATE_SENTINEL
    tenure_to_age_ratio = F.abs(safe_divide("days_employed", "days_birth"))
    return {
        "age_in_years": days_to_years("days_birth"),
        "flag_employed_anomaly": flag(is_date_sentinel),
        "years_employed": days_to_years(nullify_date_sentinel("days_employed")),
        "ratio_life_employed": when(is_date_sentinel, 0.0).otherwise(
            tenure_to_age_ratio
        ),
    }


def external_score_stats() -> Features:
    """Return the null count and row-wise statistics of the applicant's external scores."""
    return {
        "ext_sources_null_count": row_null_count(EXTERNAL_SCORES),
        "ext_sources_mean": row_mean(EXTERNAL_SCORES),
        "ext_sources_min": least(*EXTERNAL_SCORES),
        "ext_sources_max": greatest(*EXTERNAL_SCORES),
        "ext_sources_variance": row_variance(EXTERNAL_SCORES),
    }


def wealth_index() -> Features:
    """Score one point each for car ownership, property ownership and higher education."""
    conditions = (
        col("flag_own_car") == "Y",
        col("flag_own_realty") == "Y",
        col("name_education_type").isin(*HIGHER_EDUCATION_TYPES),
    )
    return {"index_wealth_stability": total(map(flag, conditions))}


def with_application_features(applications_df: DataFrame) -> DataFrame:
    """Add the 14 row-level features to each application."""
    return extend(
        applications_df,
        affordability_features(),
        age_and_employment_features(),
        external_score_stats(),
        wealth_index(),
    )
