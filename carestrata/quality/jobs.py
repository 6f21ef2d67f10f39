"""Data quality jobs that audit the feeds in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.feeds import MEDICARE, PROVIDER, READMISSION
from carestrata.plans.dataset import Dataset, Source, union_feeds
from carestrata.quality import (
    cells,
    deliveries,
    keys,
    links,
    quarantine,
    rules,
    sketches,
)
from carestrata.sources.lakehouse import Lakehouse


def landing_header_drift(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare every archived file's header with its feed's columns, before anything is loaded."""
    return deliveries.detect_header_drift(Dataset(spark, data_dir).archive)


def rescued_field_inventory(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List the unexpected fields rescued in bronze, with their counts and first and last load times."""
    data = Dataset(spark, data_dir)
    return union_feeds(
        lambda feed: deliveries.summarize_rescued_fields(data.bronze(feed))
    )


def null_token_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the null tokens in each source column, and the near matches that aren't converted to null."""
    data = Dataset(spark, data_dir)
    return union_feeds(lambda feed: cells.count_null_tokens(data.bronze(feed), feed))


def cast_failure_audit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the raw numeric values that become null in silver because they fail to parse."""
    data = Dataset(spark, data_dir)
    return union_feeds(
        lambda feed: cells.count_numeric_parse_failures(data.bronze(feed), feed)
    )


def date_format_audit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count raw dates by format, including those that fail to parse."""
    data = Dataset(spark, data_dir)
    return union_feeds(
        lambda feed: cells.count_date_formats(data.bronze(feed), feed),
        (READMISSION, PROVIDER),
    )


def business_key_collisions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find business keys that merge distinct entities in silver, such as counties with the same name."""
    data = Dataset(spark, data_dir)
    return union_feeds(
        lambda feed: keys.find_key_collisions(data.bronze(feed), feed),
        (READMISSION, MEDICARE),
    )


def tied_latest_conflicts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find keys with conflicting rows in their latest load, where the tie-breaker determines the silver value."""
    data = Dataset(spark, data_dir)
    return union_feeds(lambda feed: keys.find_tied_conflicts(data.bronze(feed), feed))


def load_reconciliation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count each loaded file's raw rows, new keys and rows still current in silver."""
    data = Dataset(spark, data_dir)
    return union_feeds(lambda feed: keys.reconcile_files(data.bronze(feed), feed))


def strict_load_quarantine(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Load only valid readmission rows into silver and return the outcome of every bronze row."""
    bronze = Dataset(spark, data_dir).standing(READMISSION)
    outcomes_df = quarantine.load_with_quarantine(
        (target or Lakehouse.scratch(spark)).silver, bronze
    )
    output_cols = [
        "facility_id",
        "excess_readmission_ratio",
        "source_data",
        "load_timestamp",
        "outcome",
        "faults",
    ]
    return outcomes_df.select(READMISSION.hash_column, *output_cols)


def silver_column_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Profile the null count, distinct count and numeric range of every silver business column."""
    data = Dataset(spark, data_dir)
    return union_feeds(
        lambda feed: cells.profile_columns(data.silver(feed).drop(feed.hash_column))
    )


def value_rule_checks(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return silver rows with inconsistent values, along with the rule each one violates."""
    data = Dataset(spark, data_dir)
    return union_feeds(
        lambda feed: rules.find_rule_violations(
            data.silver(feed), feed.hash_column, rules.RULES[feed.name]
        )
    )


def county_state_reconciliation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Reconcile each state's published totals with the sums of its counties."""
    return rules.reconcile_state_totals(Dataset(spark, data_dir).medicare)


def orphan_references(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find facility IDs and county codes with no matching provider or county, and suggest corrections."""
    data = Dataset(spark, data_dir)
    return links.find_orphan_references(
        data.readmissions, data.providers, data.medicare
    )


def hospital_reporting_coverage(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the share of active rural and urban hospitals with at least one rated result, by year."""
    data = Dataset(spark, data_dir)
    return links.compute_reporting_coverage(data.scorecard, data.providers)


def facility_attribute_conflicts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find hospitals whose name or state differs between the readmission and provider feeds."""
    data = Dataset(spark, data_dir)
    return links.find_attribute_conflicts(data.readmissions, data.providers)


def orphan_facility_matches(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Fuzzy-match each orphan facility to the provider with the most similar name in the same state."""
    data = Dataset(spark, data_dir)
    return links.match_orphans_by_name(data.readmissions, data.providers)


def approx_distinct_facilities(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Write mergeable HLL sketches per state and load year, and estimate distinct hospitals and keys from them."""
    sketches_df = sketches.build_hll_sketches(
        Dataset(spark, data_dir).bronze(READMISSION)
    )
    lake = target or Lakehouse.scratch(spark)
    return sketches.estimate_distinct_counts(
        lake.gold.replace("facility_summaries", sketches_df)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find the hospital IDs, names and states that account for at least 1% of the readmission history."""
    bronze = Dataset(spark, data_dir).bronze(READMISSION)
    return sketches.find_heavy_hitters(
        bronze, ["facility_id", "facility_name", "state"]
    )
