"""Audits of issues hidden by deduplication. All are aggregations, so hot keys are combined before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.feeds import Feed
from carestrata.functions.measures import has_variation
from carestrata.functions.text import concat_matching_names
from carestrata.operators.joins import lookup_join
from carestrata.operators.sieve import KeyBloomFilter
from carestrata.plans.silver import clean_rows, add_key_hash
from carestrata.sources.scratch import stage_for_shuffle, stored

# Silver columns that identify the entity a row describes; the business keys have a coarser grain.
IDENTITY_COLUMNS = {
    "readmission": ("facility_id", "measure_name", "start_date", "end_date"),
    "medicare": (
        "performance_year",
        "geography_name",
        "beneficiary_age_level",
        "geography_code",
    ),
}


def find_key_collisions(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Find key hashes shared by distinct entities, which deduplication would merge."""
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in feed.key))
    identities_df = (
        clean_rows(bronze, feed)
        .groupBy(F.col(feed.hash_column).alias("bk_hash"), *IDENTITY_COLUMNS[feed.name])
        .agg(
            F.count("*").alias("raw_rows"),
            F.bool_or(has_null_key).alias("has_null_key"),
        )
    )
    hash_stats_df = identities_df.groupBy("bk_hash").agg(
        F.count("*").alias("identity_count"),
        F.sum("raw_rows").alias("raw_rows"),
        F.bool_or("has_null_key").alias("has_null_key"),
    )
    return hash_stats_df.filter("identity_count > 1")


def find_tied_conflicts(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Find key hashes with conflicting rows in their latest load, and list the source columns that differ.

    Ties are detected from hashes and timestamps alone, so only candidate rows are shuffled with all their columns.
    """
    join_keys = ["bk_hash", "load_timestamp"]
    hashed_df = stage_for_shuffle(
        add_key_hash(bronze, feed).withColumnRenamed(feed.hash_column, "bk_hash")
    )
    latest_loads_df = (
        hashed_df.groupBy(*join_keys)
        .count()
        .groupBy("bk_hash")
        .agg(
            F.max("load_timestamp").alias("load_timestamp"),
            F.max_by("count", "load_timestamp").alias("tied_rows"),
        )
    )
    tied_loads_df = stored(latest_loads_df.filter("tied_rows > 1"))
    candidates_df, _ = KeyBloomFilter(
        tied_loads_df, join_keys, tied_loads_df.count()
    ).split(hashed_df)
    tied_df = lookup_join(candidates_df, tied_loads_df, join_keys, "inner")
    # Wrap each column in a struct so that nulls are compared like any other value.
    differing_cols = concat_matching_names(
        {name: has_variation(F.struct(name)) for name in feed.sources}
    )
    tie_stats_df = tied_df.groupBy(*join_keys, "tied_rows").agg(
        F.count_distinct(F.struct(*feed.sources)).alias("variant_count"),
        F.count_distinct("source_data").alias("file_count"),
        differing_cols.alias("differing_columns"),
    )
    return tie_stats_df.filter("variant_count > 1")


def reconcile_files(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count each loaded file's raw rows, distinct keys, new keys and rows retained after deduplication."""
    file_keys_df = stored(
        add_key_hash(bronze, feed, "rescued_data")
        .groupBy(feed.hash_column, "source_data")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count("rescued_data").alias("rescued_rows"),
            F.min("load_timestamp").alias("first_loaded"),
            F.max("load_timestamp").alias("loaded_at"),
        )
    )
    file_stats_df = file_keys_df.groupBy("source_data").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("rescued_rows").alias("rescued_rows"),
        F.count("*").alias("key_count"),
    )
    # Deduplication orders by load timestamp and file name first, so they alone determine the latest file.
    first_last_files_df = file_keys_df.groupBy(feed.hash_column).agg(
        F.min(F.struct("first_loaded", "source_data"))["source_data"].alias(
            "first_file"
        ),
        F.max(F.struct("loaded_at", "source_data"))["source_data"].alias(
            "winning_file"
        ),
    )
    key_counts_df = (
        first_last_files_df.selectExpr(
            "stack(2, first_file, 1, 0, winning_file, 0, 1) AS (source_data, introduced, won)"
        )
        .groupBy("source_data")
        .agg(F.sum("introduced").alias("new_keys"), F.sum("won").alias("winning_rows"))
    )
    reconciled_df = file_stats_df.join(key_counts_df, "source_data", "left").fillna(0)
    return reconciled_df.withColumn(
        "superseded_rows", F.col("raw_rows") - F.col("winning_rows")
    )
