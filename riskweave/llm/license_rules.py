"""Detection rules for licenses and usage terms, in priority order.

Each pattern is a regular expression over a text's words, lowercased and joined by single spaces:
"GPL-2.0+" becomes ``gpl 2 0``. Patterns match whole words only, and every match must contain the
rule's keyword. Labels are lowercase SPDX identifiers where available, and family names otherwise.
"""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float
    base: bool = False


# Confidence that the matched terms apply to the text, by section of the rule file.
CONFIDENCE_BY_RULE_KIND = {
    "identifier": 1.0,
    "wording": 0.95,
    "address": 0.9,
    "versioned name": 0.85,
    "restriction": 0.8,
    "name": 0.7,
    "base": 0.6,
    "hint": 0.3,
}


def parse_rules(text: str) -> tuple[LicenseRule, ...]:
    """Parse ``label keyword pattern`` lines grouped under section headers such as ``[name]``."""
    rules, section = [], "name"
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            section = line.strip("[]")
        elif line and not line.startswith("#"):
            rules.append(
                LicenseRule(
                    *line.split(None, 2),
                    CONFIDENCE_BY_RULE_KIND[section],
                    section == "base",
                )
            )
    return tuple(rules)


RULES = parse_rules(files(__package__).joinpath("license_rules.txt").read_text("utf-8"))
