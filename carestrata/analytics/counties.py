"""County-level reports on hospital bed supply and on outcomes by Medicaid share and demographics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.feeds.medicare import AGE_65_PLUS, UNDER_65
from carestrata.feeds.provider import county_code, is_active_hospital
from carestrata.functions.measures import (
    correlation,
    intercept,
    positive_or_null,
    slope,
    weighted_mean,
)
from carestrata.operators.latest import latest_per_key
from carestrata.operators.ranking import with_running_totals
from carestrata.plans import gold
from carestrata.plans.gold import COUNTY_YEAR_KEY
from carestrata.sources.scratch import materialize

INDICATORS = (
    "acute_readmission_pct",
    "black_beneficiary_pct",
    "dual_eligible_pct",
    "er_visits_per_1000_beneficiaries",
    "hispanic_beneficiary_pct",
    "standardized_medicare_payment_per_capita",
)

POPULATION_SHARE_COLUMNS = {
    "dual": "dual_eligible_pct",
    **{
        group: f"{group}_beneficiary_pct"
        for group in ("female", "male", "white", "black", "hispanic", "other_race")
    },
}

_OUTCOME_COLUMNS = {
    "readmission_rate": "acute_readmission_pct",
    "payment_per_capita": "standardized_medicare_payment_per_capita",
    "er_visits": "er_visits_per_1000_beneficiaries",
}


def compute_medicaid_correlation(county_table: DataFrame) -> DataFrame:
    """Regress the county readmission rate and the mean hospital ratio on dual-eligible share.

    Returns the slope, intercept and correlation per year and outcome.
    """
    x, y = F.col("dual_eligible_pct"), F.col("value")
    outcome_cols = [
        F.col("acute_readmission_pct").alias("county_rate"),
        F.col("mean_ratio").alias("hospital_ratio"),
    ]
    return (
        county_table.unpivot(["performance_year", x], outcome_cols, "outcome", "value")
        .groupBy("performance_year", "outcome")
        .agg(
            F.regr_count(y, x).alias("county_count"),
            correlation(x, y).alias("correlation"),
            slope(x, y).alias("slope"),
            intercept(x, y).alias("intercept"),
        )
    )


def aggregate_by_dual_quintile(county_years: DataFrame) -> DataFrame:
    """Compute beneficiary-weighted outcomes per year and dual-eligible quintile. Tied counties share a quintile."""
    share_col = "dual_eligible_pct"
    weight = F.col("ffs_beneficiaries_count")
    metrics = county_years.select(
        "performance_year", share_col, weight, *_OUTCOME_COLUMNS.values()
    )
    counties = materialize(metrics.dropna(subset=share_col))
    return (
        with_running_totals(counties, ["performance_year"], share_col, {"n": F.lit(1)})
        .groupBy(
            "performance_year",
            F.expr("int(5 * (n_through - n) DIV n_total + 1) AS quintile"),
        )
        .agg(
            F.count("*").alias("county_count"),
            F.min(share_col).alias("lowest_share"),
            F.max(share_col).alias("highest_share"),
            *(
                weighted_mean(F.col(source_col), weight).alias(name)
                for name, source_col in _OUTCOME_COLUMNS.items()
            ),
        )
    )


def compute_indicator_correlations(
    county_years: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each year and pair of indicators.

    Ranks differ by pair because only counties with both values are included (pairwise deletion). Each
    indicator is sorted once, with a running non-null count for each paired indicator.
    """
    counties = materialize(
        county_years.select(*COUNTY_YEAR_KEY, F.array(*indicators).alias("figures"))
    )
    exploded = counties.select("*", F.posexplode("figures").alias("indicator", "value"))
    indices = range(len(indicators))
    non_null_flags = {
        f"with{i}": F.expr(f"int(figures[{i}] IS NOT NULL)") for i in indices
    }
    ranked = with_running_totals(
        exploded, ["performance_year", "indicator"], "value", non_null_flags
    )

    def build_pair_struct(a: int, b: int) -> Column:
        value_template = "max(IF(indicator = {0}, value, NULL))"
        rank_template = (
            "max(IF(indicator = {0}, with{1}_through - (with{1} - 1) / 2, NULL))"
        )
        return F.expr(
            f"struct('{indicators[a]}' AS indicator_a, '{indicators[b]}' AS indicator_b,"
            f" {value_template.format(a)} AS a, {value_template.format(b)} AS b,"
            f" {rank_template.format(a, b)} AS rank_a, {rank_template.format(b, a)} AS rank_b)"
        )

    return (
        ranked.groupBy(*COUNTY_YEAR_KEY)
        .agg(
            F.array(
                *(build_pair_struct(a, b) for a, b in combinations(indices, 2))
            ).alias("pairs")
        )
        .select("performance_year", F.inline("pairs"))
        .groupBy("performance_year", "indicator_a", "indicator_b")
        .agg(
            F.regr_count("a", "b").alias("county_count"),
            correlation(F.col("a"), F.col("b")).alias("pearson"),
            correlation(F.col("rank_a"), F.col("rank_b")).alias("spearman"),
        )
    )


def compute_population_group_outcomes(county_years: DataFrame) -> DataFrame:
    """Compare county readmission rates weighted by each population group's size with the overall rate, per year."""
    rate = F.col("acute_readmission_pct")
    beneficiary_count = F.col("ffs_beneficiaries_count")
    share = F.col("share")
    share_cols = [
        F.col(source_col).alias(group)
        for group, source_col in POPULATION_SHARE_COLUMNS.items()
    ]
    return (
        county_years.filter(rate.isNotNull() & (beneficiary_count > 0))
        .unpivot(
            ["performance_year", rate, beneficiary_count],
            share_cols,
            "population_group",
            "share",
        )
        .filter((share > 0) & (share <= 1))
        .groupBy("performance_year", "population_group")
        .agg(
            F.count("*").alias("county_count"),
            F.sum(share * beneficiary_count).alias("members"),
            weighted_mean(rate, share * beneficiary_count).alias("group_rate"),
            weighted_mean(rate, beneficiary_count).alias("overall_rate"),
        )
        .withColumn("rate_index", F.try_divide("group_rate", "overall_rate"))
    )


def compute_age_gaps(medicare: DataFrame) -> DataFrame:
    """Compare outcomes for beneficiaries under 65 with those aged 65 and over, per year and Medicaid band.

    Beneficiaries under 65 mostly qualify through disability. Each outcome uses only counties that report it
    for both age groups. Both means are weighted by the under-65 beneficiary count to control for geography.
    """

    def unpivot_outcomes(age_level: str, value_col: str, *extra_cols: str) -> DataFrame:
        outcome_cols = [
            F.col(source_col).alias(name)
            for name, source_col in _OUTCOME_COLUMNS.items()
        ]
        return (
            gold.county_years(medicare, age_level)
            .unpivot(
                [*COUNTY_YEAR_KEY, *extra_cols], outcome_cols, "outcome", value_col
            )
            .dropna()
        )

    weight = F.col("ffs_beneficiaries_count")
    return (
        unpivot_outcomes(UNDER_65, "younger", "ffs_beneficiaries_count")
        .filter(weight > 0)
        .join(unpivot_outcomes(AGE_65_PLUS, "older"), [*COUNTY_YEAR_KEY, "outcome"])
        .join(
            gold.county_years(medicare).select(*COUNTY_YEAR_KEY, "dual_band"),
            list(COUNTY_YEAR_KEY),
            "left",
        )
        .fillna({"dual_band": "unknown"})
        .groupBy("performance_year", "dual_band", "outcome")
        .agg(
            F.count("*").alias("county_count"),
            *(
                weighted_mean(F.col(age_group), weight).alias(f"{age_group}_mean")
                for age_group in ("younger", "older")
            ),
        )
        .withColumn("gap", F.col("younger_mean") - F.col("older_mean"))
    )


def compute_bed_supply(
    county_years: DataFrame, providers: DataFrame, min_beds_per_1000: float = 10.0
) -> DataFrame:
    """Compute active hospital beds per 1,000 beneficiaries for each county's latest year.

    A county is underserved if it has no active hospitals or its bed supply is below `min_beds_per_1000`.
    """
    bed_supply = (
        providers.filter(is_active_hospital())
        .groupBy(county_code())
        .agg(
            F.count("*").alias("active_hospitals"),
            F.sum(positive_or_null(F.col("bed_count"))).alias("beds"),
        )
    )
    is_below_threshold = F.coalesce(
        F.col("beds_per_1000") < min_beds_per_1000, F.lit(False)
    )
    return (
        latest_per_key(county_years, ["county_code"], ["performance_year"])
        .select(*COUNTY_YEAR_KEY, "total_beneficiaries", "dual_band")
        .join(bed_supply, "county_code", "left")
        .fillna({"active_hospitals": 0, "beds": 0})
        .withColumn(
            "beds_per_1000",
            1000 * F.col("beds") / positive_or_null(F.col("total_beneficiaries")),
        )
        .withColumn(
            "is_underserved", (F.col("active_hospitals") == 0) | is_below_threshold
        )
    )
