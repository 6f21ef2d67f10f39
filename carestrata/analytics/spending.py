"""Gaps, growth and outliers in standardized per capita spending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.feeds.medicare import ALL_AGES, NATIONAL_LEVEL
from carestrata.functions.measures import (
    finite_or_null,
    positive_or_null,
    weighted_mean,
)
from carestrata.operators.joins import lookup_join
from carestrata.operators.ranking import compute_exact_quantiles
from carestrata.plans.gold import COUNTY_YEAR_KEY
from carestrata.sources.scratch import materialize

PAYMENT_COLUMN = "standardized_medicare_payment_per_capita"

# The median absolute deviation of a standard normal distribution.
_MAD_SCALE_FACTOR = 0.6745


def compute_gap_by_county_type(typed_counties: DataFrame) -> DataFrame:
    """Compare per capita payment by year, county type and Medicaid band with the overall yearly mean."""
    payment = F.col(PAYMENT_COLUMN)
    beneficiary_count = F.col("ffs_beneficiaries_count")
    group_stats = (
        typed_counties.filter(payment.isNotNull() & (beneficiary_count > 0))
        .groupBy("performance_year", "county_type", "dual_band")
        .agg(
            F.count("*").alias("county_count"),
            F.sum(beneficiary_count).alias("beneficiaries"),
            weighted_mean(payment, beneficiary_count).alias("payment_per_capita"),
        )
    )
    year_window = Window.partitionBy("performance_year")
    group_mean = F.col("payment_per_capita")
    group_size = F.col("beneficiaries")
    return (
        group_stats.withColumn(
            "overall_per_capita",
            F.sum(group_mean * group_size).over(year_window)
            / F.sum(group_size).over(year_window),
        )
        .withColumn("gap_per_capita", group_mean - F.col("overall_per_capita"))
        .withColumn("excess_spending", F.col("gap_per_capita") * group_size)
    )


def compute_growth(county_years: DataFrame, medicare: DataFrame) -> DataFrame:
    """Compute county and national compound annual growth factors between each county's first and last payment years."""
    year = F.col("performance_year")
    payment = positive_or_null(finite_or_null(F.col(PAYMENT_COLUMN))).alias("payment")
    county_periods = (
        county_years.select("county_code", year, payment)
        .dropna()
        .groupBy("county_code")
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.min_by("payment", year).alias("first_payment"),
            F.max_by("payment", year).alias("last_payment"),
        )
        .filter("first_year < last_year")
    )
    national_rows = medicare.filter(
        (F.col("geography_name") == NATIONAL_LEVEL)
        & (F.col("beneficiary_age_level") == ALL_AGES)
    )
    joined = county_periods
    for boundary in ("first", "last"):
        national_payments = national_rows.select(
            year.alias(f"{boundary}_year"), payment.alias(f"{boundary}_national")
        )
        joined = lookup_join(joined, national_payments, [f"{boundary}_year"])

    def growth_factor(series: str) -> Column:
        return F.expr(
            f"pow(last_{series} / first_{series}, 1 / (double(last_year) - first_year))"
        )

    return joined.select(
        *county_periods.columns,
        growth_factor("payment").alias("yearly_factor"),
        growth_factor("national").alias("national_factor"),
    ).withColumn("relative_factor", F.try_divide("yearly_factor", "national_factor"))


def compute_outlier_scores(
    county_years: DataFrame, min_peers: int = 5, threshold: float = 3.5
) -> DataFrame:
    """Compute the modified z-score of each county's payment within its state and year, and flag outliers."""
    peer_keys = ["state_code", "performance_year"]
    counties = materialize(
        county_years.select(
            *COUNTY_YEAR_KEY, "state_code", F.col(PAYMENT_COLUMN).alias("payment")
        ).dropna()
    )
    medians = compute_exact_quantiles(
        counties, peer_keys, "payment", {"state_median": 0.5}
    ).drop("value_count")
    deviation = F.col("payment") - F.col("state_median")
    with_deviation = materialize(
        lookup_join(counties, medians, peer_keys).withColumn(
            "distance", F.abs(deviation)
        )
    )
    median_deviations = compute_exact_quantiles(
        with_deviation, peer_keys, "distance", {"median_deviation": 0.5}
    )
    score = F.when(
        F.col("value_count") >= min_peers,
        F.try_divide(_MAD_SCALE_FACTOR * deviation, "median_deviation"),
    )
    return lookup_join(with_deviation, median_deviations, peer_keys).select(
        *COUNTY_YEAR_KEY,
        "state_code",
        F.col("value_count").alias("peer_count"),
        "payment",
        "state_median",
        "median_deviation",
        score.alias("robust_score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_outlier"),
    )
