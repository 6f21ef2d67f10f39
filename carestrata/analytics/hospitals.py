"""Hospital-level rankings, trends and shares of excess readmissions.

To avoid skew, windows partitioned by hospital run on the scorecard, which has one row per hospital and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.measures import (
    finite_or_null,
    positive_or_null,
    weighted_mean,
)
from carestrata.operators.joins import lookup_join
from carestrata.operators.ranking import (
    compute_distribution,
    compute_exact_quantiles,
    with_running_totals,
)
from carestrata.plans.gold import UNKNOWN_CONDITION, rated_results
from carestrata.sources.scratch import materialize


def get_top_hospitals_by_ratio(scorecard: DataFrame, per_year: int = 20) -> DataFrame:
    """Return the hospitals with the highest mean ratio per year. Each task shuffles only its local top N rows."""
    rank_window = Window.partitionBy("performance_year").orderBy(
        F.desc("mean_ratio"), "facility_id"
    )
    ranked = scorecard.select(
        "performance_year",
        F.row_number().over(rank_window).alias("rank_in_year"),
        "facility_id",
        "facility_name",
        "measure_count",
        "excess_count",
        "mean_ratio",
        "max_ratio",
    )
    return ranked.filter(F.col("rank_in_year") <= per_year)


def find_excess_streaks(scorecard: DataFrame, min_years: int = 3) -> DataFrame:
    """Find streaks of at least `min_years` consecutive years in which a hospital's mean ratio exceeds 1."""
    year = F.col("performance_year")
    ratio = F.col("mean_ratio")
    # Gaps and islands: year minus row number is constant across consecutive years.
    streak_id = year - F.row_number().over(
        Window.partitionBy("facility_id").orderBy(year)
    )
    streaks = (
        scorecard.filter(ratio > 1)
        .withColumn("run", streak_id)
        .groupBy("facility_id", "run")
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.count("*").cast("int").alias("year_count"),
            F.avg(ratio).alias("mean_ratio"),
            F.max_by(year, F.struct(ratio, -year)).alias("worst_year"),
        )
        .filter(F.col("year_count") >= min_years)
    )
    return streaks.drop("run").withColumn(
        "is_ongoing", F.col("last_year") == scorecard.agg(F.max(year)).scalar()
    )


def compute_ratio_trends(scorecard: DataFrame) -> DataFrame:
    """Compute the year-over-year change, three-year rolling mean and overall slope of each hospital's mean ratio."""
    hospital_window = Window.partitionBy("facility_id")
    ordered_window = hospital_window.orderBy("performance_year")
    return scorecard.select(
        "facility_id",
        "performance_year",
        "mean_ratio",
        (
            F.col("mean_ratio")
            - F.max("mean_ratio").over(ordered_window.rangeBetween(-1, -1))
        ).alias("yearly_change"),
        F.avg("mean_ratio")
        .over(ordered_window.rangeBetween(-2, 0))
        .alias("three_year_mean"),
        F.count("*").over(hospital_window).alias("years_reported"),
        F.regr_slope("mean_ratio", "performance_year")
        .over(hospital_window)
        .alias("trend_slope"),
    )


def compute_peer_percentiles(readmissions: DataFrame) -> DataFrame:
    """Compute each hospital's national percentile and state rank by mean ratio, per year and condition."""
    peer_keys = ["performance_year", "condition_name"]
    scores = materialize(
        rated_results(readmissions)
        .dropna(subset="condition_name")
        .groupBy("facility_id", *peer_keys)
        .agg(F.min("state_code").alias("state_code"), F.avg("ratio").alias("ratio"))
    )
    national_counts = with_running_totals(
        scores, peer_keys, "ratio", {"nation": F.lit(1)}
    )
    state_counts = compute_distribution(
        scores, [*peer_keys, "state_code"], "ratio", {"state": F.lit(1)}
    )
    return lookup_join(
        national_counts, state_counts, [*peer_keys, "state_code", "ratio"]
    ).selectExpr(
        *scores.columns,
        "nation_total AS peer_count",
        "(nation_through - nation) / greatest(nation_total - 1, 1) AS national_percentile",
        "state_total - state_through + 1 AS state_rank",
    )


def scaled_excess_readmissions() -> Column:
    """Return a silver row's excess readmissions multiplied by 100, or null if there is no excess.

    The rates are percentages. Dividing after aggregation keeps sums exact, so ties don't depend on row order.
    """
    predicted, expected = (
        positive_or_null(finite_or_null(F.col(f"{rate_type}_readmission_rate")))
        for rate_type in ("predicted", "expected")
    )
    return (
        positive_or_null(F.col("number_of_discharges"))
        * positive_or_null(predicted - expected)
    ).alias("points")


def compute_excess_concentration(readmissions: DataFrame) -> DataFrame:
    """Compute each hospital's excess readmissions, share of the yearly total and cumulative share, largest first."""
    hospitals = materialize(
        readmissions.select(
            "performance_year", "facility_id", scaled_excess_readmissions()
        )
        .groupBy("performance_year", "facility_id")
        .agg(
            F.count("points").alias("measures_in_excess"),
            (F.sum("points") / 100).alias("excess_readmissions"),
        )
        .dropna()
    )
    excess = F.col("excess_readmissions")
    with_sort_key = hospitals.withColumn("place", -excess)
    return with_running_totals(
        with_sort_key, ["performance_year"], "place", {"held": excess}
    ).selectExpr(
        *hospitals.columns,
        "excess_readmissions / held_total AS share_of_year",
        "least(held_through / held_total, 1) AS cumulative_share",
    )


def compute_peer_group_excess(fact: DataFrame, peer_groups: int = 5) -> DataFrame:
    """Compute each hospital-year's excess relative to a ratio of 1 and to its Medicaid peer group's median.

    This follows the readmission programme, which splits each year's hospitals into equal-sized peer groups
    by dual-eligible share and compares each condition with the group median. Results are weighted by
    discharges, with no minimum volume threshold. `relief` is the reduction in excess under the peer
    comparison, and is negative when the excess increases.
    """
    hospital_year_keys = ["facility_id", "performance_year"]
    peer_keys = ["performance_year", "peer_group", "condition_name"]
    ratio = F.col("ratio")
    discharges = F.col("number_of_discharges")
    measures = materialize(
        fact.filter((discharges > 0) & (F.col("condition_name") != UNKNOWN_CONDITION))
        .dropna(subset=["ratio", "dual_eligible_pct"])
        .groupBy(
            *hospital_year_keys, "area_type", "dual_eligible_pct", "condition_name"
        )
        .agg(
            weighted_mean(ratio, discharges).alias("ratio"),
            F.sum(discharges).alias("number_of_discharges"),
        )
    )
    share_keys = ["performance_year", "dual_eligible_pct"]
    hospitals = materialize(measures.select("facility_id", *share_keys).distinct())
    peer_group_lookup = compute_distribution(
        hospitals, share_keys[:1], share_keys[1], {"n": F.lit(1)}
    ).selectExpr(
        *share_keys,
        f"int({peer_groups} * (n_through - n) DIV n_total + 1) AS peer_group",
    )
    with_peer_group = materialize(lookup_join(measures, peer_group_lookup, share_keys))
    medians = compute_exact_quantiles(
        with_peer_group, peer_keys, "ratio", {"peer_median": 0.5}
    )
    return (
        lookup_join(with_peer_group, medians, peer_keys)
        .groupBy(*hospital_year_keys, "area_type", "peer_group")
        .agg(
            F.count("*").alias("condition_count"),
            weighted_mean(F.expr("greatest(ratio - 1, 0)"), discharges).alias(
                "national_excess"
            ),
            weighted_mean(F.expr("greatest(ratio - peer_median, 0)"), discharges).alias(
                "peer_excess"
            ),
        )
        .withColumn("relief", F.col("national_excess") - F.col("peer_excess"))
    )
