"""Referential integrity and consistency checks across feeds: orphan keys and conflicting hospital attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.feeds.medicare import is_county
from carestrata.feeds.provider import (
    AREA_TYPES,
    area_type,
    county_code,
    is_active_hospital,
)
from carestrata.functions.text import comparable_code, comparable_name
from carestrata.operators.joins import lookup_join
from carestrata.operators.latest import first_per_key
from carestrata.operators.similarity import edit_distance_join
from carestrata.sources.scratch import materialize


def find_missing_keys(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Find keys in `child_df` that are missing from `parent_df`. Both must have a single column.

    A correction is suggested if exactly one parent key matches, ignoring padding, leading zeros and case.
    """
    parent_keys_df = parent_df.toDF("key").dropna().distinct()
    child_keys_df = (
        child_df.toDF("key")
        .dropna()
        .groupBy("key")
        .agg(F.count("*").alias("referring_rows"))
    )
    normalized_key = comparable_code(F.col("key")).alias("loose_key")
    candidates_df = parent_keys_df.groupBy(normalized_key).agg(
        F.count("*").alias("candidates"), F.min("key").alias("candidate")
    )
    missing_df = child_keys_df.join(parent_keys_df, "key", "left_anti").select(
        "*", normalized_key
    )
    return lookup_join(missing_df, candidates_df, ["loose_key"]).selectExpr(
        "key AS missing_key",
        "referring_rows",
        "coalesce(candidates, 0) AS candidate_count",
        "IF(candidates = 1, candidate, NULL) AS suggested_key",
    )


def find_orphan_references(
    readmissions: DataFrame, providers: DataFrame, medicare: DataFrame
) -> DataFrame:
    """Run `find_missing_keys` from readmissions to providers (`facility`) and providers to counties (`county`)."""
    counties_df = medicare.filter(is_county(F.col("geography_level"))).select(
        "geography_code"
    )
    facility_orphans_df = find_missing_keys(
        readmissions.select("facility_id"), providers.select("provider_number")
    )
    county_orphans_df = find_missing_keys(providers.select(county_code()), counties_df)
    return facility_orphans_df.selectExpr("'facility' AS link_name", "*").union(
        county_orphans_df.selectExpr("'county' AS link_name", "*")
    )


def compute_reporting_coverage(scorecard: DataFrame, providers: DataFrame) -> DataFrame:
    """Count currently active hospitals with a rated result and average their measure counts, by year and area type.

    Rural/urban comparisons are unreliable if one group is mostly unrated, so every year includes every area
    type that has active hospitals, even if none of them is rated.
    """
    hospitals_df = providers.filter(is_active_hospital()).select(
        F.col("provider_number").alias("facility_id"),
        area_type(F.col("cbsa_urban_rural_ind_std")).alias("area_type"),
    )
    active_counts_df = hospitals_df.groupBy("area_type").agg(
        F.count("*").alias("active_hospitals")
    )

    def build_area_metrics(area: str) -> Column:
        measure_count = F.when(F.col("area_type") == area, F.col("measure_count"))
        metrics = F.count(measure_count).alias("rated_hospitals"), F.avg(
            measure_count
        ).alias("measures_per_hospital")
        return F.struct(F.lit(area).alias("area_type"), *metrics)

    rated_df = (
        scorecard.join(hospitals_df, "facility_id", "left")
        .groupBy("performance_year")
        .agg(
            F.array(*map(build_area_metrics, [*AREA_TYPES.values(), "unknown"])).alias(
                "sides"
            )
        )
        .select("performance_year", F.inline("sides"))
    )
    rated_share = (F.col("rated_hospitals") / F.col("active_hospitals")).alias(
        "rated_share"
    )
    return rated_df.join(active_counts_df, "area_type").select(
        *rated_df.columns, "active_hospitals", rated_share
    )


def find_attribute_conflicts(
    readmissions: DataFrame, providers: DataFrame
) -> DataFrame:
    """Find hospitals whose latest reported name or state differs from `providers`, ignoring case and spacing."""
    latest_df = first_per_key(
        readmissions.dropna(subset="facility_id"),
        ["facility_id"],
        [F.desc("end_date"), "readmission_bk_hash"],
    )
    reported_df = latest_df.selectExpr(
        "facility_id", "facility_name AS reported_name", "state_code AS reported_state"
    )
    registered_df = providers.selectExpr(
        "provider_number AS facility_id",
        "facility_name AS registered_name",
        "state_code AS registered_state",
    )
    mismatch_flags = {
        f"{attr}_differs": F.coalesce(
            comparable_name(F.col(f"reported_{attr}"))
            != comparable_name(F.col(f"registered_{attr}")),
            F.lit(False),
        )
        for attr in ("name", "state")
    }
    return (
        reported_df.join(registered_df, "facility_id")
        .select(
            "facility_id",
            "reported_name",
            "registered_name",
            "reported_state",
            "registered_state",
        )
        .withColumns(mismatch_flags)
        .filter("name_differs OR state_differs")
    )


def match_orphans_by_name(
    readmissions: DataFrame, providers: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each orphan facility ID to the provider with the most similar name in the same state.

    Providers are grouped by state and name, so a hospital chain's name is matched only once.
    """
    normalized_name = comparable_name(F.col("facility_name")).alias("name")
    registry_df = materialize(
        providers.dropna(subset="provider_number").select(
            "provider_number", "state_code", normalized_name
        )
    )
    facility_names_df = (
        readmissions.dropna(subset="facility_id")
        .select("facility_id", "state_code", normalized_name)
        .distinct()
    )
    provider_ids_df = registry_df.selectExpr("provider_number AS facility_id")
    orphans_df = materialize(
        lookup_join(facility_names_df, provider_ids_df, ["facility_id"], "left_anti")
    )

    name_groups_df = registry_df.groupBy(
        "state_code", F.col("name").alias("target_text")
    ).agg(
        F.min("provider_number").alias("provider_number"),
        F.count("*").alias("providers"),
    )
    name_matches_df = edit_distance_join(
        orphans_df, registry_df, ["state_code"], "name", max_distance
    )
    candidates_df = lookup_join(
        name_matches_df, name_groups_df, ["state_code", "target_text"]
    ).withColumnRenamed("probe_text", "name")
    min_distances_df = (
        lookup_join(orphans_df, candidates_df, ["state_code", "name"])
        .groupBy("facility_id", "provider_number", "providers")
        .agg(F.min("edit_distance").alias("edit_distance"))
    )
    sort_key = F.when(
        F.isnotnull("provider_number"), F.struct("edit_distance", "provider_number")
    )
    return min_distances_df.groupBy("facility_id").agg(
        F.min_by("provider_number", sort_key).alias("provider_number"),
        F.min("edit_distance").alias("edit_distance"),
        F.zeroifnull(F.sum("providers")).alias("candidate_count"),
    )
