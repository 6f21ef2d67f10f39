"""Job entry points that build hospital and county reports from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.analytics import conditions, costs, counties, hospitals, rural, spending
from carestrata.plans.dataset import Dataset, Source


def gold_top_hospitals(
    spark: SparkSession, data_dir: Source, per_year: int = 20
) -> DataFrame:
    """Return the hospitals with the highest mean excess readmission ratio per year."""
    return hospitals.get_top_hospitals_by_ratio(
        Dataset(spark, data_dir).scorecard, per_year
    )


def gold_rural_vs_urban(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare readmission ratios and the share of results in excess for rural and urban hospitals, by year."""
    return rural.compare_area_types(Dataset(spark, data_dir).results)


def gold_condition_drivers(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank conditions by readmissions per year, with totals, shares and rates."""
    return conditions.compute_readmission_shares(Dataset(spark, data_dir).readmissions)


def gold_medicaid_correlation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the correlation between county outcomes and Medicaid share, by year."""
    return counties.compute_medicaid_correlation(Dataset(spark, data_dir).county_table)


def gold_spending_gap(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare per capita spending by county type and Medicaid band with the overall yearly mean."""
    return spending.compute_gap_by_county_type(Dataset(spark, data_dir).typed_counties)


def gold_rural_medicaid_gap(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the yearly rural-urban gap per Medicaid band and count consecutive years with a positive gap."""
    return rural.compute_gap_by_medicaid_band(Dataset(spark, data_dir).fact)


def rural_gap_by_bed_size(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Summarize the ratio distribution of rural and urban hospitals by size band."""
    return rural.summarize_ratios_by_size(Dataset(spark, data_dir).results)


def rural_gap_significance(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Test the statistical significance of the rural-urban gap per year and condition."""
    return rural.compute_gap_significance(Dataset(spark, data_dir).results)


def persistent_excess_streaks(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find hospitals with a mean ratio above 1 for at least three consecutive years."""
    return hospitals.find_excess_streaks(Dataset(spark, data_dir).scorecard)


def hospital_ratio_trends(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each hospital's year-over-year ratio change, three-year rolling mean and overall slope."""
    return hospitals.compute_ratio_trends(Dataset(spark, data_dir).scorecard)


def hospital_peer_percentiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each hospital's national percentile and state rank, per year and condition."""
    return hospitals.compute_peer_percentiles(Dataset(spark, data_dir).readmissions)


def excess_readmission_concentration(
    spark: SparkSession, data_dir: Source
) -> DataFrame:
    """Measure the concentration of excess readmissions across hospitals."""
    return hospitals.compute_excess_concentration(Dataset(spark, data_dir).readmissions)


def excess_readmission_cost(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute excess readmission costs, total payments and Medicaid share per hospital and year."""
    dataset = Dataset(spark, data_dir)
    return costs.compute_excess_costs(
        dataset.readmissions, dataset.extract("hospital_payments")
    )


def medicaid_peer_group_excess(
    spark: SparkSession, data_dir: Source, peer_groups: int = 5
) -> DataFrame:
    """Compute each hospital's excess relative to peers with a similar Medicaid share."""
    return hospitals.compute_peer_group_excess(
        Dataset(spark, data_dir).fact, peer_groups
    )


def condition_pair_correlation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the correlation of hospital readmission ratios for each pair of conditions."""
    return conditions.compute_condition_correlations(Dataset(spark, data_dir).scorecard)


def approx_ratio_quantiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute approximate quantiles of the excess readmission ratio per year and condition."""
    return conditions.compute_ratio_percentiles(Dataset(spark, data_dir).readmissions)


def county_dual_quintiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate county readmissions, spending and ER visits by Medicaid share quintile."""
    return counties.aggregate_by_dual_quintile(Dataset(spark, data_dir).county_years)


def county_indicator_correlations(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute Pearson and Spearman correlations among county demographics, ER visits, readmissions and spending."""
    return counties.compute_indicator_correlations(
        Dataset(spark, data_dir).county_years
    )


def population_group_outcomes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare county readmission rates weighted by each population group's size with the overall rate."""
    return counties.compute_population_group_outcomes(
        Dataset(spark, data_dir).county_years
    )


def age_group_gaps(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare readmissions, spending and ER visits for beneficiaries under 65 and 65+, by Medicaid band."""
    return counties.compute_age_gaps(Dataset(spark, data_dir).medicare)


def underserved_counties(
    spark: SparkSession, data_dir: Source, enough_per_1000: float = 10.0
) -> DataFrame:
    """Compute active hospital beds per 1,000 beneficiaries by county and flag underserved counties."""
    dataset = Dataset(spark, data_dir)
    return counties.compute_bed_supply(
        dataset.county_years, dataset.providers, enough_per_1000
    )


def county_spending_growth(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare each county's per capita spending growth with national growth."""
    dataset = Dataset(spark, data_dir)
    return spending.compute_growth(dataset.county_years, dataset.medicare)


def county_spending_outliers(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Flag counties whose per capita spending is an outlier within their state."""
    return spending.compute_outlier_scores(Dataset(spark, data_dir).county_years)
