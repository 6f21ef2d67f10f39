"""Bootstrap confidence intervals and covariate-matched estimates of the rural-urban gap."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.analytics.rural import (
    COMPARED_AREA_TYPES,
    compute_hospital_scores,
    when_area_type,
    rural_urban_score_gap,
    count_hospitals_by_area_type,
)
from carestrata.feeds.readmission import CONDITION_NAMES
from carestrata.functions.measures import positive_or_null, weighted_mean
from carestrata.operators.partitioning import repartition_for_explode
from carestrata.plans.gold import UNKNOWN_CONDITION
from carestrata.sources.scratch import materialize

SURGICAL_CONDITIONS = (CONDITION_NAMES["CABG"], CONDITION_NAMES["HIP-KNEE"])

# The covariates that hospitals are matched on, and their finest bin widths.
CLASS_WIDTHS = {"log2_beds": 0.5, "surgical_share": 0.1, "dual_share": 0.05}
# Bin width multipliers. Rural hospitals without an urban match are retried with progressively coarser bins.
_WIDENINGS = (1, 2, 4)


def compute_bootstrap_intervals(
    results: DataFrame,
    num_resamples: int = 400,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each condition's gap with a percentile interval from a Poisson bootstrap of its hospitals.

    Every resample weights each hospital by a Poisson(1) count derived from a hash. This needs no
    coordination between tasks, is deterministic across runs, and shuffles only per-resample sums.
    """
    scores = materialize(
        compute_hospital_scores(
            results.filter(F.col("condition_name") != UNKNOWN_CONDITION),
            "condition_name",
        )
    )
    observed_gaps = scores.groupBy("condition_name").agg(
        *count_hospitals_by_area_type(), rural_urban_score_gap().alias("gap")
    )
    resampled_df = (
        repartition_for_explode(scores, num_resamples)
        .withColumn(
            "hospital", F.xxhash64(F.lit(seed), "facility_id", "condition_name")
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples))))
        .withColumn("times", _sample_poisson(F.xxhash64("hospital", "resample")))
    )
    rural_mean, urban_mean = (
        weighted_mean(when_area_type(area_type, F.col("score")), F.col("times"))
        for area_type in COMPARED_AREA_TYPES
    )
    tail_prob = (1 - confidence) / 2
    intervals = (
        resampled_df.groupBy("condition_name", "resample")
        .agg((rural_mean - urban_mean).alias("gap"))
        .groupBy("condition_name")
        .agg(
            F.percentile("gap", tail_prob).alias("gap_low"),
            F.percentile("gap", 1 - tail_prob).alias("gap_high"),
        )
    )
    return observed_gaps.filter("rural_hospitals > 1 AND urban_hospitals > 1").join(
        intervals, "condition_name"
    )


def matched_gap(fact_df: DataFrame) -> DataFrame:
    """Compute the yearly rural gap before and after coarsened exact matching (Iacus, King and Porro, 2012).

    Each rural hospital is compared with the mean of all urban hospitals in the same year and stratum of size,
    case mix (the surgical share of discharges) and Medicaid share. Only stratum aggregates are compared, so
    no pairwise join is needed. `matched_rural` counts the matched rural hospitals, `share_remaining` is
    `matched_gap` / `raw_gap`, and each `<covariate>_gap` reports the imbalance left after matching. Hospitals
    with a missing covariate aren't comparable; they are counted in `incomplete_<area_type>` and never matched.
    """
    bin_cols = [
        F.floor(F.col(covariate) / width).alias(f"{covariate}_class")
        for covariate, width in CLASS_WIDTHS.items()
    ]
    strata = (
        _aggregate_hospital_years(fact_df)
        .groupBy("performance_year", "area_type", *bin_cols)
        .agg(
            F.count("*").alias("hospitals"),
            F.avg(F.pow("score", 2)).alias("square"),
            *(F.avg(name).alias(name) for name in ("score", *CLASS_WIDTHS)),
        )
    )
    hospital_count = F.col("hospitals")
    weight = F.col("weight")
    incomplete_count = F.when(~_has_all_covariates(), hospital_count)

    def compute_gap(name: str, weight_col: Column) -> Column:
        rural_mean, urban_mean = (
            weighted_mean(when_area_type(area_type, F.col(name)), weight_col)
            for area_type in COMPARED_AREA_TYPES
        )
        return rural_mean - urban_mean

    def variance_of_mean(area_type: str) -> Column:
        mean, mean_square = (
            weighted_mean(when_area_type(area_type, F.col(name)), weight)
            for name in ("score", "square")
        )
        area_weight = when_area_type(area_type, weight)
        effective_sample_size = F.try_divide(
            F.pow(F.sum(area_weight), 2),
            F.sum(area_weight * area_weight / hospital_count),
        )
        return F.abs(mean_square - mean * mean) / positive_or_null(
            F.round(effective_sample_size - 1, 9)
        )

    return (
        _with_matching_weights(strata)
        .groupBy("performance_year")
        .agg(
            *(
                F.zeroifnull(F.sum(when_area_type(area_type, hospital_count))).alias(
                    f"{area_type}_hospitals"
                )
                for area_type in COMPARED_AREA_TYPES
            ),
            F.zeroifnull(F.sum(when_area_type("rural", weight)))
            .cast("bigint")
            .alias("matched_rural"),
            *(
                F.zeroifnull(F.sum(when_area_type(area_type, incomplete_count))).alias(
                    f"incomplete_{area_type}"
                )
                for area_type in COMPARED_AREA_TYPES
            ),
            compute_gap("score", hospital_count).alias("raw_gap"),
            compute_gap("score", weight).alias("matched_gap"),
            F.sqrt(variance_of_mean("rural") + variance_of_mean("urban")).alias(
                "standard_error"
            ),
            F.try_divide(
                compute_gap("score", weight), compute_gap("score", hospital_count)
            ).alias("share_remaining"),
            *(
                compute_gap(covariate, weight).alias(f"{covariate}_gap")
                for covariate in CLASS_WIDTHS
            ),
        )
    )


def _aggregate_hospital_years(fact_df: DataFrame) -> DataFrame:
    is_surgical = F.col("condition_name").isin(*SURGICAL_CONDITIONS).cast("double")
    return (
        fact_df.filter(F.col("area_type").isin(*COMPARED_AREA_TYPES))
        .dropna(subset=["ratio", "performance_year"])
        .groupBy("facility_id", "performance_year", "area_type")
        .agg(
            F.avg("ratio").alias("score"),
            F.log2(F.max(positive_or_null(F.col("bed_count")))).alias("log2_beds"),
            weighted_mean(is_surgical, F.col("number_of_discharges")).alias(
                "surgical_share"
            ),
            F.max("dual_eligible_pct").alias("dual_share"),
        )
    )


def _has_all_covariates() -> Column:
    return F.expr(
        " AND ".join(f"{covariate}_class IS NOT NULL" for covariate in CLASS_WIDTHS)
    )


def _with_matching_weights(strata: DataFrame) -> DataFrame:
    """Add `weight`: the matched hospital count for rural rows, or the rural hospitals represented for urban rows."""
    is_rural = F.col("area_type") == "rural"
    weight = F.col("weight")
    eligible_count = F.when(_has_all_covariates(), F.col("hospitals"))
    strata = strata.withColumn("weight", F.lit(0.0))
    for width_factor in _WIDENINGS:
        stratum_window = Window.partitionBy(
            "performance_year",
            *(
                F.floor(F.col(f"{covariate}_class") / width_factor)
                for covariate in CLASS_WIDTHS
            ),
        )
        unmatched_count = F.when(is_rural & (weight == 0), eligible_count)
        unmatched_total = F.sum(unmatched_count).over(stratum_window)
        control_total = F.sum(F.when(~is_rural, eligible_count)).over(stratum_window)
        weight_increment = F.when(
            ~is_rural, unmatched_total * eligible_count / control_total
        ).when(control_total > 0, unmatched_count)
        strata = strata.withColumn("weight", weight + F.zeroifnull(weight_increment))
    return strata


def _sample_poisson(random_bits: Column) -> Column:
    """Sample a Poisson(1) count from a 64-bit hash. The probability of exceeding 17 is below double precision."""
    uniform = random_bits / 2.0**64 + 0.5
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(18)))
    sample = F.when(uniform < cdf[0], 0)
    for count, threshold in enumerate(cdf[1:], start=1):
        sample = sample.when(uniform < threshold, count)
    return sample.otherwise(len(cdf))
