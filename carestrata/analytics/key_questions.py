"""Yearly summary of key metrics, built only from the three gold tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.analytics import conditions, counties, hospitals, rural, spending
from carestrata.operators.latest import first_per_key
from carestrata.plans.silver import YEAR


def build_yearly_summary(
    fact: DataFrame, county_table: DataFrame, scorecard: DataFrame
) -> DataFrame:
    """Summarize the highest-ratio hospital, rural/urban ratios, top condition, Medicaid correlation and spending gap.

    Returns one row for each year in any input table, with nulls for unavailable metrics.
    """
    top_conditions = first_per_key(
        conditions.compute_readmission_shares(fact),
        [YEAR],
        ["rank_in_year", "condition_name"],
    )
    metric_dfs = [
        hospitals.get_top_hospitals_by_ratio(scorecard, per_year=1).selectExpr(
            YEAR, "facility_id AS top_facility_id", "mean_ratio AS top_mean_ratio"
        ),
        rural.compare_area_types(fact).select(
            YEAR,
            *(
                rural.when_area_type(area_type, F.col("mean_ratio")).alias(
                    f"{area_type}_ratio"
                )
                for area_type in rural.COMPARED_AREA_TYPES
            ),
        ),
        top_conditions.selectExpr(
            YEAR,
            "condition_name AS top_condition",
            "share_of_year AS top_condition_share",
        ),
        counties.compute_medicaid_correlation(county_table)
        .filter("outcome = 'county_rate'")
        .selectExpr(YEAR, "correlation AS medicaid_correlation"),
        spending.compute_gap_by_county_type(county_table)
        .filter("county_type = 'rural' AND dual_band = 'high'")
        .selectExpr(YEAR, "excess_spending AS rural_high_excess_spending"),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return unioned.groupBy(YEAR).agg(
        *(F.max(name).alias(name) for name in unioned.columns[1:])
    )
