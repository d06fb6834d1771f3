"""Protected attributes and their proxies, which must not be used in lending decisions.

Address mismatches and external scores are intentionally allowed: they describe behaviour rather
than personal characteristics.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable

logger = logging.getLogger(__name__)

# Column suffixes of protected feature groups: housing attributes and social circle defaults.
PROTECTED_SUFFIXES = {
    "housing": ("_avg", "_mode", "_medi"),
    "social_circle": ("_cnt_social_circle",),
}

# Sex, age, education, region and family, with the features derived from them.
PROTECTED_NAMES = (
    "code_gender",
    "days_birth",
    "age_in_years",
    "ratio_life_employed",
    "name_education_type",
    "index_wealth_stability",
    "region_population_relative",
    "region_rating_client",
    "region_rating_client_with_city",
    "name_family_status",
    "cnt_children",
    "cnt_fam_members",
)


def find_protection_rule(feature: str) -> str | None:
    """Return the rule that excludes a feature, or None if the feature is allowed."""
    for rule, suffixes in PROTECTED_SUFFIXES.items():
        if feature.endswith(suffixes):
            return rule
    return "named" if feature in PROTECTED_NAMES else None


def exclude_protected(features: Iterable[str]) -> list[str]:
    return [name for name in features if find_protection_rule(name) is None]


def warn_unmatched_protected_names(all_features: Collection[str]) -> list[str]:
    """Log and return unmatched protected names, since a renamed column would bypass the filter."""
    unmatched = [name for name in PROTECTED_NAMES if name not in all_features]
    if unmatched:
        logger.warning("Protected names that match no column: %s", ", ".join(unmatched))
    return unmatched
