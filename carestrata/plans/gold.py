"""Transformations that build the gold tables from the silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.feeds.medicare import ALL_AGES, MEDICARE, is_county
from carestrata.feeds.provider import area_type, county_code
from carestrata.feeds.readmission import exceeds_expectation
from carestrata.functions.measures import finite_or_null, is_finite, total
from carestrata.operators.joins import lookup_join
from carestrata.operators.latest import first_per_key
from carestrata.operators.partitioning import estimate_task_count, reduce_skewed_keys
from carestrata.sources.scratch import stage_for_shuffle

UNKNOWN_CONDITION = "Unknown"

# Inclusive lower bounds on the dual-eligible share for the middle and high Medicaid bands.
DUAL_BAND_LIMITS = (0.15, 0.25)

# Maps each scorecard ratio column prefix to the condition codes it covers.
SCORECARD_CONDITIONS = {
    "ami": ("AMI",),
    "cabg": ("CABG",),
    "copd": ("COPD",),
    "hf": ("HF",),
    "hip_knee": ("THA/TKA", "HIP-KNEE"),
    "pn": ("PN",),
}

CUBE_DIMENSIONS = ("performance_year", "state_code", "area_type", "condition_name")
COUNTY_YEAR_KEY = ("county_code", "performance_year")


def classify_dual_band(
    share: Column, thresholds: tuple[float, float] = DUAL_BAND_LIMITS
) -> Column:
    """Return the Medicaid band. The feeds have no Medicaid share, so the dual-eligible share is used as a proxy."""
    middle, high = thresholds
    return (
        F.when(share.isNull(), "unknown")
        .when(share < middle, "low")
        .when(share < high, "middle")
        .otherwise("high")
    )


def county_years(
    medicare: DataFrame,
    age_level: str = ALL_AGES,
    band_thresholds: tuple[float, float] = DUAL_BAND_LIMITS,
) -> DataFrame:
    """Return one spending row per county code and year, adding `dual_band` and nulling non-finite values."""
    counties = (
        medicare.filter(
            is_county(F.col("geography_level"))
            & (F.col("beneficiary_age_level") == age_level)
        )
        .withColumnRenamed("geography_code", "county_code")
        .dropna(subset=COUNTY_YEAR_KEY)
    )
    double_columns = [
        name for name, dtype in MEDICARE.types.items() if dtype == "double"
    ]
    return (
        first_per_key(counties, COUNTY_YEAR_KEY, [MEDICARE.hash_column])
        .withColumns({name: finite_or_null(F.col(name)) for name in double_columns})
        .withColumn(
            "dual_band", classify_dual_band(F.col("dual_eligible_pct"), band_thresholds)
        )
    )


def rated_results(readmissions: DataFrame) -> DataFrame:
    """Keep results that have a facility ID, a year and a finite ratio, and add `ratio` as a double column."""
    ratio = F.col("excess_readmission_ratio")
    rated = readmissions.dropna(subset=["facility_id", "performance_year"]).filter(
        is_finite(ratio)
    )
    return rated.withColumn("ratio", ratio.cast("double"))


def build_hospital_results(
    readmissions: DataFrame, providers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Left join results to providers to add bed count, area type, county and any `extra_columns`."""
    provider_lookup = providers.select(
        F.col("provider_number").alias("facility_id"),
        F.lit(True).alias("is_registered"),
        "bed_count",
        "cbsa_urban_rural_ind_std",
        county_code(),
        *extra_columns,
    )
    results = readmissions.withColumn(
        "ratio", finite_or_null(F.col("excess_readmission_ratio"))
    )
    return lookup_join(results, provider_lookup, ["facility_id"]).select(
        "readmission_bk_hash",
        "facility_id",
        "state_code",
        "performance_year",
        F.coalesce("condition_name", F.lit(UNKNOWN_CONDITION)).alias("condition_name"),
        "number_of_discharges",
        "number_of_readmissions",
        "ratio",
        exceeds_expectation(F.col("ratio")).alias("is_excess"),
        F.isnotnull("is_registered").alias("provider_found"),
        "bed_count",
        area_type(F.col("cbsa_urban_rural_ind_std")).alias("area_type"),
        "county_code",
        *extra_columns,
    )


def readmission_fact(
    readmissions: DataFrame, providers: DataFrame, counties: DataFrame
) -> DataFrame:
    """Enrich the output of `build_hospital_results` with the Medicaid share for each result's county and year.

    County shares are attached to providers as a map keyed by year, so the results are joined only once.
    """
    year_entry = F.struct(
        "performance_year", F.struct("dual_eligible_pct", "dual_band")
    )
    shares = counties.groupBy("county_code").agg(
        F.map_from_entries(F.collect_list(year_entry)).alias("shares")
    )
    providers_with_shares = lookup_join(
        providers.select("*", county_code()), shares, ["county_code"]
    )
    results = build_hospital_results(readmissions, providers_with_shares, "shares")
    share = F.try_element_at("shares", "performance_year")
    fact = results.withColumns(
        {name: share[name] for name in ("dual_eligible_pct", "dual_band")}
    )
    return fact.drop("shares").fillna({"dual_band": "unknown"})


def with_county_types(counties: DataFrame, providers: DataFrame) -> DataFrame:
    """Add `provider_count` and `county_type`. A county is rural if it has more rural than urban providers."""
    indicator = F.col("cbsa_urban_rural_ind_std")
    rural_count = F.count_if(indicator == "R")
    urban_count = F.count_if(indicator == "U")
    county_types = providers.groupBy(county_code()).agg(
        F.count("*").alias("provider_count"),
        F.when(rural_count > urban_count, "rural")
        .when(urban_count > 0, "urban")
        .alias("county_type"),
    )
    return counties.join(county_types, "county_code", "left").fillna(
        {"provider_count": 0, "county_type": "unknown"}
    )


def county_table(
    counties: DataFrame, providers: DataFrame, readmissions: DataFrame
) -> DataFrame:
    """Build the county-year table with population, spending, rural status and mean hospital ratio."""
    hospital_years = (
        rated_results(readmissions)
        .groupBy("facility_id", "performance_year")
        .agg(F.count("*").alias("rated"), F.sum("ratio").alias("ratio_sum"))
    )
    provider_counties = providers.select(
        F.col("provider_number").alias("facility_id"), county_code()
    )
    ratios = (
        hospital_years.join(provider_counties, "facility_id")
        .groupBy(*COUNTY_YEAR_KEY)
        .agg(
            F.sum("rated").alias("rated_count"),
            (F.sum("ratio_sum") / F.sum("rated")).alias("mean_ratio"),
        )
    )
    return (
        with_county_types(
            counties.join(ratios, list(COUNTY_YEAR_KEY), "left"), providers
        )
        .fillna({"rated_count": 0})
        .select(
            *COUNTY_YEAR_KEY,
            "geography_name",
            "state_code",
            "ffs_beneficiaries_count",
            "dual_eligible_pct",
            "acute_readmission_pct",
            "standardized_medicare_payment_per_capita",
            "dual_band",
            "provider_count",
            "county_type",
            "rated_count",
            "mean_ratio",
        )
    )


def build_hospital_scorecard(readmissions: DataFrame) -> DataFrame:
    """Aggregate results to one row per hospital and year, with overall and per-condition mean ratios."""
    ratio = F.col("ratio")
    code = F.col("condition_code")
    condition_ratios = (
        F.avg(F.when(code.isin(*codes), ratio)).alias(f"{name}_ratio")
        for name, codes in SCORECARD_CONDITIONS.items()
    )
    return (
        rated_results(readmissions)
        .groupBy("facility_id", "performance_year")
        .agg(
            F.min("facility_name").alias("facility_name"),
            F.count("*").alias("measure_count"),
            F.count_if(ratio > 1).alias("excess_count"),
            F.avg(ratio).alias("mean_ratio"),
            F.max(ratio).alias("max_ratio"),
            *condition_ratios,
        )
    )


def build_dashboard_cube(results: DataFrame) -> DataFrame:
    """Aggregate over every grouping set of `CUBE_DIMENSIONS`; `rolled_up` is a bitmask of the omitted dimensions.

    Subtotals are rolled up from the finest-grain sums. The distinct hospital count is non-additive, so it is
    computed separately.
    """
    measure_columns = [
        "is_excess",
        "number_of_discharges",
        "number_of_readmissions",
        "ratio",
    ]
    staged = stage_for_shuffle(
        results.select("facility_id", *CUBE_DIMENSIONS, *measure_columns)
    )
    sums = staged.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("measure_count"),
        F.count_if("is_excess").alias("excess_count"),
        F.sum("number_of_discharges").alias("discharges"),
        F.sum("number_of_readmissions").alias("readmissions"),
        F.sum("ratio").alias("ratio_sum"),
        F.count("ratio").alias("rated"),
    )
    partial_aggs = _expand_grouping_sets(sums).unionByName(
        _count_distinct_hospitals(staged), allowMissingColumns=True
    )
    return partial_aggs.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        F.sum("measure_count").alias("measure_count"),
        *(
            total(name).alias(name)
            for name in ("facility_count", "excess_count", "discharges", "readmissions")
        ),
        F.try_divide(F.sum("ratio_sum"), F.sum("rated")).alias("mean_ratio"),
    )


def _count_distinct_hospitals(df: DataFrame) -> DataFrame:
    """Compute the exact `facility_count` for each subtotal.

    Rows are repartitioned by hospital before expansion, so the expanded rows are deduplicated without a shuffle.
    """
    row_count = df.count()
    hospital_dims = df.select("facility_id", *CUBE_DIMENSIONS).dropna(
        subset="facility_id"
    )
    hospital_dims = reduce_skewed_keys(
        hospital_dims, row_count, "facility_id", DataFrame.distinct
    )
    # Each row expands to 16 narrow rows, which use about as much memory as four full-width rows.
    by_hospital = hospital_dims.repartition(
        estimate_task_count(hospital_dims, 4 * row_count), "facility_id"
    )
    distinct_hospitals = _expand_grouping_sets(by_hospital).distinct()
    return distinct_hospitals.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        F.count("*").alias("facility_count")
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row for every `rolled_up` bitmask, setting the rolled-up dimensions to null."""
    expanded = df.withColumn(
        "rolled_up", F.explode(F.lit(list(range(1 << len(CUBE_DIMENSIONS)))))
    )
    bits = enumerate(reversed(CUBE_DIMENSIONS))
    return expanded.withColumns(
        {
            name: F.when(F.bit_get("rolled_up", F.lit(i)) == 0, F.col(name))
            for i, name in bits
        }
    )
