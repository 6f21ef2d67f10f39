"""Difference-in-differences estimates of the effect of hospital closures on county outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.feeds.provider import county_code, is_active_hospital
from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import materialize

OUTCOME_COLUMNS = {
    "readmission_rate": "acute_readmission_pct",
    "er_visits": "er_visits_per_1000_beneficiaries",
}

_EVENT_KEYS = ["county_code", "closure_year"]


def estimate_closure_effects(
    closed_hospitals: DataFrame,
    county_years: DataFrame,
    providers: DataFrame,
    window_years: int = 2,
) -> DataFrame:
    """Estimate the closure effect for each county, closure year and outcome.

    The effect is the county's change from the `window_years` before the closure to those after, minus the mean
    change in the controls. Controls are counties with an active hospital and no closures. `overall_effect` is
    the mean effect per outcome. All means are unweighted.
    """
    county_outcomes = materialize(
        county_years.select(
            "county_code", "performance_year", *OUTCOME_COLUMNS.values()
        )
    )
    matched_closures = lookup_join(
        closed_hospitals,
        county_outcomes.select("county_code").distinct(),
        ["county_code"],
        "left_semi",
    )
    events = materialize(
        matched_closures.groupBy(_EVENT_KEYS).agg(F.count("*").alias("closures"))
    )
    changes = materialize(_compute_pre_post_changes(county_outcomes, window_years))

    counties_with_hospital = (
        providers.filter(is_active_hospital()).select(county_code()).distinct()
    )
    controls = changes.join(counties_with_hospital, "county_code", "left_semi").join(
        events, "county_code", "left_anti"
    )
    control_stats = controls.groupBy("closure_year", "outcome").agg(
        F.count("county_change").alias("control_count"),
        F.avg("county_change").alias("control_change"),
    )
    treated = events.select(
        *_EVENT_KEYS,
        F.explode(F.lit(list(OUTCOME_COLUMNS))).alias("outcome"),
        "closures",
    )
    effects = materialize(
        lookup_join(
            treated.join(changes, [*_EVENT_KEYS, "outcome"], "left"),
            control_stats,
            ["closure_year", "outcome"],
        )
        .fillna({"control_count": 0})
        .withColumn("effect", F.col("county_change") - F.col("control_change"))
    )
    return lookup_join(
        effects,
        effects.groupBy("outcome").agg(F.avg("effect").alias("overall_effect")),
        ["outcome"],
    )


def _compute_pre_post_changes(
    county_outcomes: DataFrame, window_years: int
) -> DataFrame:
    """Compute pre/post means and their change, exploding values to nearby closure years to avoid a self-join."""
    year_offsets = [
        offset for offset in range(-window_years, window_years + 1) if offset
    ]
    outcome_columns = [
        F.col(column).alias(name) for name, column in OUTCOME_COLUMNS.items()
    ]
    unpivoted = county_outcomes.withColumn(
        "distance", F.explode(F.lit(year_offsets))
    ).unpivot(
        [
            "county_code",
            "distance",
            F.try_subtract("performance_year", "distance").alias("closure_year"),
        ],
        outcome_columns,
        "outcome",
        "value",
    )
    means = unpivoted.groupBy(*_EVENT_KEYS, "outcome").agg(
        F.expr("avg(value) FILTER (WHERE distance < 0) AS mean_before"),
        F.expr("avg(value) FILTER (WHERE distance > 0) AS mean_after"),
    )
    return means.withColumn("county_change", F.col("mean_after") - F.col("mean_before"))
