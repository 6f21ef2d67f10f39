"""Descriptive county models: robust Medicaid regression, expected spending and peer clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.analytics.spending import PAYMENT_COLUMN
from carestrata.functions.measures import positive_or_null
from carestrata.operators.clustering import with_clusters
from carestrata.operators.latest import latest_per_key
from carestrata.operators.regression import FeatureScaler, fit_least_squares
from carestrata.operators.robust_lines import fit_huber_lines
from carestrata.plans.gold import COUNTY_YEAR_KEY
from carestrata.sources.scratch import materialize

SPENDING_FEATURES = (
    "performance_year",
    "dual_eligible_pct",
    "female_beneficiary_pct",
    "er_visits_per_1000_beneficiaries",
)
PEER_FEATURES = (
    "dual_eligible_pct",
    "acute_readmission_pct",
    "er_visits_per_1000_beneficiaries",
    PAYMENT_COLUMN,
)


def fit_medicaid_regressions(
    county_years: DataFrame, delta: float = 0.01, min_counties: int = 3
) -> DataFrame:
    """Fit a yearly Huber regression of readmission rate on dual-eligible share; null if data is insufficient."""
    x = "dual_eligible_pct"
    y = "acute_readmission_pct"
    points = materialize(county_years.select("performance_year", x, y).dropna())
    yearly_counts = points.groupBy("performance_year").agg(
        F.count("*").alias("county_count")
    )
    has_min_counties = F.col("county_count") >= min_counties
    return yearly_counts.join(
        fit_huber_lines(points, ["performance_year"], x, y, delta),
        "performance_year",
        "left",
    ).select(
        *yearly_counts.columns,
        *(
            F.when(has_min_counties, F.col(name)).alias(name)
            for name in ("intercept", "slope", "total_loss")
        ),
    )


def estimate_expected_spending(county_years: DataFrame) -> DataFrame:
    """Compare each county-year's payment with a linear prediction from year and population features."""
    features_df = county_years.select(
        "county_code", *SPENDING_FEATURES, F.col(PAYMENT_COLUMN).alias("payment")
    )
    counties = materialize(features_df.dropna())
    model = fit_least_squares(counties, SPENDING_FEATURES, "payment")
    predictions = counties.select(
        *COUNTY_YEAR_KEY, "payment", model.predict().alias("expected_payment")
    )
    return predictions.withColumn(
        "spending_index", F.col("payment") / positive_or_null(F.col("expected_payment"))
    )


def cluster_peer_counties(county_years: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster counties on scaled `PEER_FEATURES`, using each county's latest year with no missing features."""
    complete_df = county_years.select(*COUNTY_YEAR_KEY, *PEER_FEATURES).dropna()
    counties = materialize(
        latest_per_key(complete_df, ["county_code"], ["performance_year"])
    )
    scaling_exprs = FeatureScaler.fit(counties, PEER_FEATURES).terms()
    scaled_df = counties.withColumns(
        dict(zip(PEER_FEATURES, map(F.expr, scaling_exprs), strict=True))
    )
    return with_clusters(scaled_df, PEER_FEATURES, num_clusters).drop(*PEER_FEATURES)
