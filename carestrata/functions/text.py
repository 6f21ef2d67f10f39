"""String helpers for null tokens, case conversion and normalizing names and codes for comparison."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

CASE_RULES = {"upper": F.upper, "lower": F.lower, "proper": F.initcap}


def null_if_token(col: Column, tokens: Collection[str]) -> Column:
    """Replace values that exactly match a token with null. Matching is case- and whitespace-sensitive."""
    return F.when(~col.isin(*tokens), col) if tokens else col


def null_if_empty(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def apply_case_rule(col: Column, rule: str | None) -> Column:
    """Convert to upper, lower or proper case. Any other rule leaves the column unchanged."""
    return CASE_RULES[rule](col) if rule in CASE_RULES else col


def equals_ignore_case(col: Column, expected: str) -> Column:
    """Check whether the untrimmed value equals the given ASCII string, ignoring case."""
    return col.rlike(rf"(?i)\A{re.escape(expected)}\z")


def map_code_to_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up a code's label in a small static mapping, returning null for unknown codes."""
    return F.create_map(*(F.lit(text) for pair in labels.items() for text in pair))[
        code
    ]


def comparable_name(name: Column) -> Column:
    """Collapse repeated spaces, trim and uppercase a name. Return null if the result is empty."""
    return null_if_empty(F.upper(F.trim(F.regexp_replace(name, " {2,}", " "))))


def comparable_code(code: Column) -> Column:
    """Trim spaces, strip leading zeros and uppercase a code. Return null if the result is empty."""
    return null_if_empty(F.upper(F.ltrim(F.trim(code), F.lit("0"))))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in the given order, or null if none are true."""
    return null_if_empty(
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in conditions.items())
        )
    )
