"""Jobs that fit models to the dataset in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.models import counties, hospital_effects, prediction, rural_gap
from carestrata.plans.dataset import Dataset, Source
from carestrata.sources.lakehouse import Lakehouse


def hospital_adjusted_effects(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Adjust hospital ratios for condition and year, shrinking small samples toward the mean."""
    return hospital_effects.compute_adjusted_ratios(
        Dataset(spark, data_dir).readmissions
    )


def bootstrap_rural_gap(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each condition's rural-urban gap."""
    return rural_gap.compute_bootstrap_intervals(Dataset(spark, data_dir).results)


def rural_effect_matched(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate each year's rural gap after matching hospitals on size, case mix and Medicaid share."""
    return rural_gap.matched_gap(Dataset(spark, data_dir).fact)


def robust_medicaid_slope(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Fit a yearly outlier-robust regression of county readmission rate on Medicaid share."""
    return counties.fit_medicaid_regressions(Dataset(spark, data_dir).county_years)


def county_peer_clusters(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Cluster counties into five peer groups by Medicaid share, readmissions, ER visits and spending."""
    return counties.cluster_peer_counties(Dataset(spark, data_dir).county_years)


def county_spending_model(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare each county's spending with the amount predicted from year and population features."""
    return counties.estimate_expected_spending(Dataset(spark, data_dir).county_years)


def excess_risk_model(
    spark: SparkSession,
    data_dir: Source,
    last_training_year: int = 2022,
    target: Lakehouse | None = None,
) -> DataFrame:
    """Train an excess readmission risk model on earlier years and score the later years."""
    result = prediction.predict_excess_risk(
        Dataset(spark, data_dir).fact, last_training_year
    )
    return result.report((target or Lakehouse.scratch(spark)).gold, "excess_risk_model")


def next_year_ratio_forecast(
    spark: SparkSession,
    data_dir: Source,
    target_year: int = 2024,
    target: Lakehouse | None = None,
) -> DataFrame:
    """Forecast each hospital's mean ratio from its own history and return it with the actual ratio."""
    result = prediction.forecast_ratios(Dataset(spark, data_dir).scorecard, target_year)
    return result.report(
        (target or Lakehouse.scratch(spark)).gold, "next_year_ratio_forecast"
    )


def county_rate_imputation(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Impute missing county readmission rates from other county features."""
    result = prediction.impute_rates(Dataset(spark, data_dir).county_years)
    return result.report(
        (target or Lakehouse.scratch(spark)).gold, "county_rate_imputation"
    )
