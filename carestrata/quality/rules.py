"""Data quality rules and reconciliation checks for the silver tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.feeds.medicare import is_county, is_state
from carestrata.functions.measures import total


@dataclass(frozen=True)
class Rule:
    """A SQL predicate that references its `inputs` columns as `{0}`, `{1}` and so on."""

    name: str
    inputs: tuple[str, ...]
    holds: str

    def is_broken(self, dtypes: dict[str, str]) -> Column:
        """Flag rule violations. Null or non-finite inputs can't be evaluated, so they yield false."""
        float_cols = [
            name for name in self.inputs if dtypes[name] in ("float", "double")
        ]
        guards = (
            (
                f"abs({name}) < double('inf')"
                if name in float_cols
                else f"{name} IS NOT NULL"
            )
            for name in self.inputs
        )
        predicate = self.holds.format(
            *(f"double({name})" if name in float_cols else name for name in self.inputs)
        )
        return F.expr(f"({' AND '.join(guards)} AND NOT ({predicate})) IS TRUE")


_RANGE_CONDITION = "{0} BETWEEN 0 AND {1}"

RULES = {
    "readmission": (
        Rule(
            "readmissions_in_range",
            ("number_of_readmissions", "number_of_discharges"),
            _RANGE_CONDITION,
        ),
        Rule("period_ordered", ("start_date", "end_date"), "{0} < {1}"),
        Rule(
            "ratio_matches_rates",
            (
                "excess_readmission_ratio",
                "expected_readmission_rate",
                "predicted_readmission_rate",
            ),
            "abs({0} * {1} - {2}) <= 0.01D",
        ),
    ),
    "provider": (
        Rule("beds_in_range", ("certified_bed_count", "bed_count"), _RANGE_CONDITION),
        Rule(
            "dates_ordered",
            ("original_participation_date", "certification_date"),
            "{0} <= {1}",
        ),
    ),
    "medicare": (
        Rule(
            "ffs_in_range",
            ("ffs_beneficiaries_count", "total_beneficiaries"),
            _RANGE_CONDITION,
        ),
        Rule(
            "sex_shares_add_up",
            ("female_beneficiary_pct", "male_beneficiary_pct"),
            "abs({0} + {1} - 1) <= 0.01D",
        ),
    ),
}


def find_rule_violations(
    df: DataFrame, key_col: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return one (`bk_hash`, `rule_name`) row per rule violation."""
    dtypes = dict(df.dtypes)
    violations = F.array(*(F.when(rule.is_broken(dtypes), rule.name) for rule in rules))
    return df.select(
        F.col(key_col).alias("bk_hash"), F.explode(violations).alias("rule_name")
    ).dropna(subset="rule_name")


def reconcile_state_totals(medicare_df: DataFrame) -> DataFrame:
    """Compare each state's published totals with its county sums, per year and age level."""
    group_cols = ["state_code", "performance_year", "beneficiary_age_level"]
    is_county_row = is_county(F.col("geography_level"))
    is_state_row = is_state(F.col("geography_level"))

    def compare_totals(source_col: str, metric: str, gap_col: str) -> list[Column]:
        summed = total(F.when(is_county_row, F.col(source_col)))
        published = F.max(F.when(is_state_row, F.col(source_col)))
        return [
            summed.alias(f"county_{metric}"),
            published.alias(f"state_{metric}"),
            (published - summed).alias(gap_col),
        ]

    return (
        medicare_df.filter(is_county_row | is_state_row)
        .dropna(subset=[*group_cols, "geography_name"])
        .groupBy(*group_cols)
        .agg(
            F.count_if(is_county_row).alias("county_rows"),
            F.count_if(is_county_row & F.isnull("acute_readmission_count")).alias(
                "suppressed_counties"
            ),
            *compare_totals(
                "ffs_beneficiaries_count", "beneficiaries", "beneficiary_gap"
            ),
            *compare_totals(
                "acute_readmission_count", "readmissions", "readmission_gap"
            ),
        )
    )
