"""Condition-level readmission shares, ratio correlations and percentiles."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.measures import correlation, is_finite, total
from carestrata.plans.gold import SCORECARD_CONDITIONS, UNKNOWN_CONDITION

DEFAULT_PERCENTILES = (10, 25, 50, 75, 90, 99)


def compute_readmission_shares(readmissions: DataFrame) -> DataFrame:
    """Compute each condition's readmission total, share, rate and rank per year.

    Totals are lower bounds when counts are suppressed.
    """
    readmission_count = F.col("number_of_readmissions")
    discharge_count = F.col("number_of_discharges")
    has_counts = readmission_count.isNotNull() & discharge_count.isNotNull()
    condition_totals = (
        readmissions.dropna(subset="performance_year")
        .fillna({"condition_name": UNKNOWN_CONDITION})
        .groupBy("performance_year", "condition_name")
        .agg(
            F.count("*").alias("measure_count"),
            F.count_if(readmission_count.isNull()).alias("suppressed_count"),
            total(readmission_count).alias("readmissions"),
            F.try_divide(
                F.sum(F.when(has_counts, readmission_count)),
                F.sum(F.when(has_counts, discharge_count)),
            ).alias("rate"),
        )
    )
    year_window = Window.partitionBy("performance_year")
    return condition_totals.withColumns(
        {
            "share_of_year": F.try_divide(
                "readmissions", F.sum("readmissions").over(year_window)
            ),
            "readmission_rate": F.col("rate"),
            "rank_in_year": F.rank().over(year_window.orderBy(F.desc("readmissions"))),
        }
    ).drop("rate")


def compute_condition_correlations(scorecard: DataFrame) -> DataFrame:
    """Compute the ratio correlation for each pair of conditions, using hospital-years that have both ratios."""

    def build_pair_stats(condition_a: str, condition_b: str) -> Column:
        ratio_a = F.col(f"{condition_a}_ratio")
        ratio_b = F.col(f"{condition_b}_ratio")
        return F.struct(
            F.lit(condition_a).alias("condition_a"),
            F.lit(condition_b).alias("condition_b"),
            F.regr_count(ratio_a, ratio_b).alias("hospital_years"),
            F.count_if((ratio_a > 1) & (ratio_b > 1)).alias("both_excess"),
            correlation(ratio_a, ratio_b).alias("correlation"),
        )

    pairs = F.array(
        *(build_pair_stats(*names) for names in combinations(SCORECARD_CONDITIONS, 2))
    )
    return scorecard.agg(pairs.alias("pairs")).select(F.inline("pairs"))


def compute_ratio_percentiles(
    readmissions: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute approximate ratio percentiles per year and condition.

    Each estimate is an observed ratio near the requested rank, with no interpolation.
    """
    group_cols = ["performance_year", "condition_name"]
    ratio = F.col("excess_readmission_ratio")
    estimates = F.percentile_approx(
        ratio,
        [percentile / 100 for percentile in percentiles],
        round(1 / relative_error),
    )
    summaries = (
        readmissions.dropna(subset=group_cols)
        .filter(is_finite(ratio))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("measure_count"), estimates.alias("ratio_estimate"))
        .withColumn("percent_point", F.lit(list(percentiles)))
    )
    exploded = summaries.select(
        *group_cols,
        "measure_count",
        F.inline(F.arrays_zip("percent_point", "ratio_estimate")),
    )
    return exploded.select(
        *group_cols, "percent_point", "measure_count", "ratio_estimate"
    )
