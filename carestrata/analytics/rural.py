"""Rural-urban hospital comparisons, built from the fact table or from results without its county columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.measures import sample_variance, weighted_mean
from carestrata.operators.ranking import compute_exact_quantiles
from carestrata.plans.gold import UNKNOWN_CONDITION
from carestrata.sources.scratch import materialize

COMPARED_AREA_TYPES = ("rural", "urban")

# Minimum bed count for each size band, in descending order because the first match is used.
SIZE_BANDS = {"large": 300, "medium": 100, "small": 1}

_QUARTILES = {"lower_quartile": 0.25, "median_ratio": 0.5, "upper_quartile": 0.75}


def compute_hospital_scores(results: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each rural or urban hospital's mean ratio per group, so that hospitals are weighted equally."""
    rated = results.filter(F.col("area_type").isin(*COMPARED_AREA_TYPES)).dropna(
        subset=["ratio", *group_cols]
    )
    return rated.groupBy(*group_cols, "area_type", "facility_id").agg(
        F.avg("ratio").alias("score")
    )


def when_area_type(area_type: str, value: Column) -> Column:
    return F.when(F.col("area_type") == area_type, value)


def count_hospitals_by_area_type() -> list[Column]:
    return [
        F.count_if(F.col("area_type") == area_type).alias(f"{area_type}_hospitals")
        for area_type in COMPARED_AREA_TYPES
    ]


def rural_urban_score_gap() -> Column:
    """Return the mean rural score minus the mean urban score."""
    return F.avg(when_area_type("rural", F.col("score"))) - F.avg(
        when_area_type("urban", F.col("score"))
    )


def compare_area_types(results: DataFrame) -> DataFrame:
    """Compute hospital counts, mean ratios and the share of results in excess, per year and area type."""
    return (
        results.dropna(subset="performance_year")
        .groupBy("performance_year", "area_type")
        .agg(
            F.count_distinct("facility_id").alias("facility_count"),
            F.count("*").alias("measure_count"),
            F.count("ratio").alias("rated_count"),
            F.avg("ratio").alias("mean_ratio"),
            weighted_mean(F.col("ratio"), F.col("number_of_discharges")).alias(
                "weighted_ratio"
            ),
            F.avg(F.col("is_excess").cast("int")).alias("excess_share"),
        )
    )


def compute_gap_by_medicaid_band(fact: DataFrame) -> DataFrame:
    """Compute the yearly rural-urban gap per Medicaid band and count consecutive years with a higher rural ratio."""
    year = F.col("performance_year")
    gaps = (
        compute_hospital_scores(
            fact.filter("dual_band != 'unknown'"), "dual_band", "performance_year"
        )
        .groupBy("dual_band", year)
        .agg(
            *count_hospitals_by_area_type(),
            *(
                F.avg(when_area_type(area_type, F.col("score"))).alias(
                    f"{area_type}_mean"
                )
                for area_type in COMPARED_AREA_TYPES
            ),
            rural_urban_score_gap().alias("gap"),
        )
    )
    is_rural_worse = F.col("gap") > 0
    streaks = gaps.withColumn(
        "run",
        year
        - F.row_number().over(
            Window.partitionBy("dual_band", is_rural_worse).orderBy(year)
        ),
    )
    streak_length = F.row_number().over(
        Window.partitionBy("dual_band", is_rural_worse, "run").orderBy(year)
    )
    return streaks.withColumn(
        "years_worse", F.when(is_rural_worse, streak_length).otherwise(0)
    ).drop("run")


def compute_gap_significance(
    results: DataFrame, critical_value: float = 1.96
) -> DataFrame:
    """Run Welch's t-test on the rural-urban gap for each year and known condition."""
    known_condition_results = results.filter(
        F.col("condition_name") != UNKNOWN_CONDITION
    )
    scores = (
        when_area_type(area_type, F.col("score")) for area_type in COMPARED_AREA_TYPES
    )
    rural_variance, urban_variance = (
        F.try_divide(sample_variance(score), F.count(score)) for score in scores
    )
    return (
        compute_hospital_scores(
            known_condition_results, "performance_year", "condition_name"
        )
        .groupBy("performance_year", "condition_name")
        .agg(
            *count_hospitals_by_area_type(),
            rural_urban_score_gap().alias("gap"),
            F.sqrt(rural_variance + urban_variance).alias("standard_error"),
        )
        .withColumn("t_statistic", F.try_divide("gap", "standard_error"))
        .withColumn("is_significant", F.abs("t_statistic") > critical_value)
    )


def summarize_ratios_by_size(results: DataFrame) -> DataFrame:
    """Compute the mean ratio, ratio quartiles and suppressed share per size band, area type and condition."""
    group_cols = ["size_band", "area_type", "condition_name"]
    band_exprs = (
        F.when(F.col("bed_count") >= min_beds, band)
        for band, min_beds in SIZE_BANDS.items()
    )
    with_size_band = materialize(
        results.filter(F.col("area_type").isin(*COMPARED_AREA_TYPES))
        .withColumn("size_band", F.coalesce(*band_exprs, F.lit("unknown")))
        .select(*group_cols, "facility_id", "number_of_readmissions", "ratio")
    )
    summary = with_size_band.groupBy(*group_cols).agg(
        F.count_distinct("facility_id").alias("facility_count"),
        F.count("*").alias("measure_count"),
        F.avg(F.isnull("number_of_readmissions").cast("int")).alias("suppressed_share"),
        F.avg("ratio").alias("mean_ratio"),
    )
    quartiles = compute_exact_quantiles(with_size_band, group_cols, "ratio", _QUARTILES)
    return summary.join(quartiles.drop("value_count"), group_cols, "left")
