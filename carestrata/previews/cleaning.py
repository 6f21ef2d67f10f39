"""Jobs that apply one cleaning step to a bronze table. Most show the input alongside the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.feeds import MEDICARE, PROVIDER, READMISSION, Feed
from carestrata.feeds.provider import CASE_NORMALIZED_PROVIDER
from carestrata.feeds.readmission import CONDITION_NAMES
from carestrata.operators import columns
from carestrata.operators.constraints import count_nulls
from carestrata.operators.joins import attach_labels
from carestrata.operators.latest import latest_per_key
from carestrata.operators.surrogate_keys import with_dense_keys
from carestrata.plans import silver
from carestrata.plans.dataset import Dataset, Source, union_feeds


def project_rename(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Select the provider feed's bronze columns and rename them to their silver names."""
    return _select_and_rename(Dataset(spark, data_dir), PROVIDER)


def null_tokens(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Replace null tokens with nulls in the readmission history."""
    return columns.clear_null_tokens(
        _select_and_rename(Dataset(spark, data_dir), READMISSION),
        READMISSION.null_tokens,
    )


def normalize_case(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Convert codes to upper case and names to proper case in the provider history."""
    return columns.set_case(
        _select_and_rename(Dataset(spark, data_dir), PROVIDER),
        CASE_NORMALIZED_PROVIDER.case_rules,
    )


def typed_casts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Cast the Medicare spending history to its silver types. Unparseable values become null."""
    return columns.cast_columns(
        _select_and_rename(Dataset(spark, data_dir), MEDICARE), MEDICARE.types
    )


def parse_dates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the raw and parsed values of both provider date columns."""
    raw_cols = ["prvdr_num", "crtfctn_dt", "orgnl_prtcptn_dt"]
    return _select_raw_and_derived(
        Dataset(spark, data_dir),
        PROVIDER,
        raw_cols,
        "certification_date",
        "original_participation_date",
    )


def recode_urban_rural(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each raw urban/rural indicator with its standardized value."""
    return _select_raw_and_derived(
        Dataset(spark, data_dir),
        PROVIDER,
        ["prvdr_num", "cbsa_urbn_rrl_ind"],
        "cbsa_urban_rural_ind_std",
    )


def geo_state_code(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each raw geography with the state code extracted from it."""
    return _select_raw_and_derived(
        Dataset(spark, data_dir),
        MEDICARE,
        ["bene_geo_lvl", "bene_geo_desc"],
        "state_code",
    )


def geo_county_name(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each raw geography with the county name extracted from it."""
    return _select_raw_and_derived(
        Dataset(spark, data_dir),
        MEDICARE,
        ["bene_geo_lvl", "bene_geo_desc"],
        "county_name",
    )


def extract_condition_code(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each raw measure name with the condition code extracted from it."""
    return _select_raw_and_derived(
        Dataset(spark, data_dir),
        READMISSION,
        ["facility_id", "measure_name"],
        "condition_code",
    )


def lookup_condition_name(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Join each raw measure name and its condition code to the condition name lookup."""
    return attach_labels(
        extract_condition_code(spark, data_dir),
        "condition_code",
        CONDITION_NAMES,
        "condition_name",
    )


def performance_year(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each raw end date with the performance year derived from it."""
    return _select_raw_and_derived(
        Dataset(spark, data_dir),
        READMISSION,
        ["facility_id", "end_date"],
        "performance_year",
    )


def excess_flag(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each raw ratio with its excess readmission flag."""
    raw_cols = ["facility_id", "excess_readmission_ratio"]
    return _select_raw_and_derived(
        Dataset(spark, data_dir), READMISSION, raw_cols, "is_excess_readmission"
    )


def business_key_hash(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each readmission row's business key, its hash and an alternative hash that encodes null positions."""
    keys_df = silver.clean_rows(
        Dataset(spark, data_dir).bronze(READMISSION), READMISSION
    ).select(*READMISSION.key)
    hashed_df = columns.with_business_key(
        keys_df, READMISSION.hash_column, READMISSION.key
    )
    return columns.with_business_key(
        hashed_df, "unambiguous_hash", READMISSION.key, unambiguous=True
    )


def dedup_latest(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the latest raw readmission row per key."""
    hashed_df = silver.add_key_hash(
        Dataset(spark, data_dir).bronze(READMISSION), READMISSION
    )
    return latest_per_key(hashed_df, [READMISSION.hash_column], READMISSION.precedence)


def audit_columns(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Add silver audit columns to the provider lineage, using the latest load timestamp as the run time."""
    bronze = Dataset(spark, data_dir).bronze(PROVIDER)
    latest_load = bronze.agg(F.max("load_timestamp")).scalar()
    return columns.with_audit_columns(
        bronze.select("prvdr_num", *PROVIDER.lineage), "bronze.provider", latest_load
    )


def surrogate_keys(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Assign consecutive surrogate keys to the readmission key hashes, in hash order starting at 1."""
    hashes_df = (
        Dataset(spark, data_dir)
        .bronze(READMISSION)
        .select(READMISSION.key_hash)
        .distinct()
    )
    return with_dense_keys(
        hashes_df, READMISSION.surrogate_column, READMISSION.hash_column
    )


def not_null_check(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the silver rows that would violate a NOT NULL constraint on the hash and on each key column."""
    data = Dataset(spark, data_dir)
    return union_feeds(
        lambda feed: count_nulls(data.silver(feed), [feed.hash_column, *feed.key])
    )


def _select_and_rename(data: Dataset, feed: Feed) -> DataFrame:
    selected_df = columns.select_columns(data.bronze(feed), feed.sources)
    return columns.rename(
        selected_df, {field.source: field.name for field in feed.fields}
    )


def _select_raw_and_derived(
    data: Dataset, feed: Feed, delivered: list[str], *derived_cols: str
) -> DataFrame:
    return data.bronze(feed).select(
        *delivered, *(feed.values[name] for name in derived_cols)
    )
