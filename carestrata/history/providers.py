"""Provider registry history: SCD Type 2 versions, closures, stale records and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.feeds.provider import (
    ACTIVE_STATUS_CODE,
    HOSPITAL_CATEGORY,
    PROVIDER,
    area_type,
    county_code,
)
from carestrata.functions.instants import first_whole_day, utc_date, utc_year
from carestrata.functions.measures import positive_or_null, total
from carestrata.functions.text import comparable_name, null_if_empty
from carestrata.operators.components import connected_components
from carestrata.operators.joins import lookup_join
from carestrata.operators.latest import latest_per_key
from carestrata.operators.ranking import compute_distribution
from carestrata.operators.timeline import Timeline
from carestrata.plans.silver import clean_rows, get_current_rows, deduplicate_per_load
from carestrata.sources.scratch import materialize

TRACKED_COLUMNS = (
    "facility_name",
    "cbsa_urban_rural_ind_std",
    "bed_count",
    "program_termination_code",
)

_HAS_PROVIDER_NUMBER = "provider_number != ''"


def build_version_history(
    bronze: DataFrame, deduplicated: DataFrame | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per provider and run of loads with unchanged `TRACKED_COLUMNS`.

    Pass `deduplicated` to reuse an existing `deduplicate_per_load` result for `bronze`.
    """
    timeline = Timeline(bronze, "provider_number", "load_timestamp")
    tracked = F.struct(*TRACKED_COLUMNS)
    loads = timeline.with_lag(
        (deduplicated or deduplicate_per_load(bronze, PROVIDER)).filter(
            _HAS_PROVIDER_NUMBER
        ),
        "previous",
        tracked,
    )
    is_new_version = ~tracked.eqNullSafe(F.col("previous"))
    version_starts = timeline.with_sums(
        loads, {"loads": F.lit(1), "starts": is_new_version.cast("int")}
    ).filter(is_new_version)
    return timeline.with_lead(
        version_starts, "next", F.struct("load_timestamp", "loads_through")
    ).selectExpr(
        "provider_number",
        "int(starts_through) AS version_number",
        *TRACKED_COLUMNS,
        "load_timestamp AS valid_from",
        "next.load_timestamp AS valid_to",
        "next IS NULL AS is_current",
        "coalesce(next.loads_through, loads_total + 1) - loads_through AS load_count",
    )


def join_attributes_as_of(readmissions: DataFrame, history: DataFrame) -> DataFrame:
    """Join each readmission result to its provider's version as of the start of its `end_date`.

    Also adds the provider's current urban/rural indicator.

    Only versions that were valid at some midnight can match. Past versions are exploded by year to bound the
    range join, so a result is usually compared with one version, and at most with one per day of the year.
    """
    intervals = history.select(
        F.col("provider_number").alias("facility_id"),
        F.struct("version_number", "cbsa_urban_rural_ind_std", "bed_count").alias(
            "version"
        ),
        first_whole_day(F.col("valid_from")).alias("first_day"),
        F.date_sub(first_whole_day(F.col("valid_to")), 1).alias("last_day"),
    )
    current_versions = intervals.filter("last_day IS NULL").selectExpr(
        "facility_id", "version AS now", "first_day AS since"
    )
    past_versions = intervals.filter("first_day <= last_day").selectExpr(
        "*", "explode(sequence(year(first_day), year(last_day))) AS year"
    )

    results = readmissions.select("readmission_bk_hash", "facility_id", "end_date")
    with_current = lookup_join(
        results.withColumn("year", F.year("end_date")),
        current_versions,
        ["facility_id"],
    )
    joined = lookup_join(
        with_current,
        past_versions,
        ["facility_id", "year"],
        where=F.expr("end_date BETWEEN first_day AND last_day"),
    )

    as_of_version = F.expr("IF(since <= end_date, now, version)")
    is_reclassified = "(indicator_then = 'R' AND indicator_now = 'U') OR (indicator_then = 'U' AND indicator_now = 'R')"
    return joined.select(
        *results.columns,
        as_of_version["version_number"].alias("version_number"),
        as_of_version["cbsa_urban_rural_ind_std"].alias("indicator_then"),
        as_of_version["bed_count"].alias("beds_then"),
        F.col("now.cbsa_urban_rural_ind_std").alias("indicator_now"),
    ).withColumn("is_reclassified", F.expr(f"({is_reclassified}) IS TRUE"))


def find_closed_hospitals(history: DataFrame, providers: DataFrame) -> DataFrame:
    """Return formerly active hospitals with their last active area type and bed count, `closure_year` and county."""
    hospitals = providers.filter(F.col("provider_category_code") == HOSPITAL_CATEGORY)
    with_status = history.filter("program_termination_code != ''")
    active = with_status.filter(
        F.col("program_termination_code") == ACTIVE_STATUS_CODE
    ).select(
        "provider_number",
        F.col("version_number").alias("active_version"),
        area_type(F.col("cbsa_urban_rural_ind_std")).alias("area_type"),
        positive_or_null(F.col("bed_count")).alias("beds"),
    )
    last_active = latest_per_key(active, ["provider_number"], ["active_version"])
    return (
        lookup_join(
            with_status,
            last_active,
            ["provider_number"],
            "inner",
            where=F.expr("version_number > active_version"),
        )
        .groupBy("provider_number", "area_type", "beds")
        .agg(utc_year(F.min("valid_from")).alias("closure_year"))
        .join(hospitals.select("provider_number", county_code()), "provider_number")
    )


def summarize_closures(closed_hospitals: DataFrame) -> DataFrame:
    """Aggregate `find_closed_hospitals` output into closures and beds lost, by closure year and area type."""
    return closed_hospitals.groupBy("closure_year", "area_type").agg(
        F.count("*").alias("closures"), total("beds").alias("beds_lost")
    )


def find_stale_providers(bronze: DataFrame, max_staleness_days: int = 730) -> DataFrame:
    """Return active providers last loaded more than `max_staleness_days` before the registry's latest load."""
    loads = materialize(
        bronze.select(F.unix_micros("load_timestamp").alias("load")).distinct()
    )
    latest_load_date = loads.agg(utc_date(F.timestamp_micros(F.max("load")))).scalar()
    later_load_counts = compute_distribution(
        loads, [], "load", {"n": F.lit(1)}
    ).selectExpr("load", "n_total - n_through AS later_loads")
    active = (
        get_current_rows(bronze, PROVIDER)
        .filter(_HAS_PROVIDER_NUMBER)
        .filter(F.col("program_termination_code") == ACTIVE_STATUS_CODE)
    )
    stale = active.select(
        "provider_number",
        "facility_name",
        "state_code",
        F.col("load_timestamp").alias("last_loaded"),
        F.col("source_data").alias("last_file"),
        F.datediff(latest_load_date, utc_date(F.col("load_timestamp"))).alias(
            "days_behind"
        ),
        F.unix_micros("load_timestamp").alias("load"),
    ).filter(F.col("days_behind") > max_staleness_days)
    return lookup_join(stale, later_load_counts, ["load"]).drop("load")


def resolve_identity_groups(bronze: DataFrame) -> DataFrame:
    """Group provider numbers into connected components linked by a shared name and zip code.

    Each number is linked only to the smallest number with the same name and zip code, so the edge count grows
    linearly rather than quadratically when thousands of providers share a name.
    """
    match_keys = ["zip_code", "name"]
    cleaned = clean_rows(bronze, PROVIDER).filter(_HAS_PROVIDER_NUMBER)
    identities = materialize(
        cleaned.select(
            "provider_number",
            null_if_empty(F.col("zip_code")).alias("zip_code"),
            comparable_name(F.col("facility_name")).alias("name"),
        ).distinct()
    )
    anchors = identities.groupBy(*match_keys).agg(
        F.min("provider_number").alias("anchor"), F.count("*").alias("numbers")
    )
    edges = lookup_join(identities, anchors.filter("numbers > 1"), match_keys, "inner")
    components = connected_components(edges, "provider_number", "anchor").toDF(
        "provider_number", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = (
        identities.select("provider_number")
        .distinct()
        .join(components, "provider_number", "left")
        .withColumn("group_id", F.coalesce("group_id", "provider_number"))
    )
    return lookup_join(grouped, group_sizes, ["group_id"]).fillna({"group_size": 1})
