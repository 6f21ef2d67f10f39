"""Condition and geography dimensions built from the full feed history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.feeds.medicare import MEDICARE, county_of, is_county, is_state, state_of
from carestrata.feeds.readmission import CONDITION_NAMES, READMISSION, condition_code
from carestrata.operators.joins import attach_labels
from carestrata.plans.silver import clean_rows


def build_condition_dimension(bronze_df: DataFrame) -> DataFrame:
    """Return one row per measure name with its condition. `condition_name` is null for unmapped codes."""
    measures_df = (
        bronze_df.groupBy(READMISSION.text("measure_name").alias("measure_name"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.min("load_timestamp").alias("first_loaded"),
            F.max("load_timestamp").alias("last_loaded"),
        )
        .dropna(subset="measure_name")
        .withColumn("condition_code", condition_code(F.col("measure_name")))
    )
    return attach_labels(
        measures_df, "condition_code", CONDITION_NAMES, "condition_name"
    ).select(
        "measure_name",
        "condition_code",
        "condition_name",
        "raw_rows",
        "first_loaded",
        "last_loaded",
    )


def build_geography_dimension(bronze_df: DataFrame) -> DataFrame:
    """Return one row per state or county code, with its latest name.

    Unlike silver, which is keyed by name, this distinguishes counties that share a name and preserves hyphenated names.
    """
    level = F.col("geography_level")
    name = F.col("geography_name")
    key_cols = ["geography_level", "geography_code"]
    name_history_df = (
        clean_rows(bronze_df, MEDICARE)
        .withColumn(
            "geography_level",
            F.when(is_county(level), "county").when(is_state(level), "state"),
        )
        .dropna(subset=[*key_cols, "geography_name"])
        .groupBy(*key_cols, name)
        .agg(
            F.max("load_timestamp").alias("last_loaded"),
            F.min("performance_year").alias("first_year"),
            F.max("performance_year").alias("last_year"),
        )
    )
    geographies_df = name_history_df.groupBy(*key_cols).agg(
        F.max_by(name, F.struct("last_loaded", name)).alias("geography_name"),
        F.count("*").alias("name_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    return geographies_df.select(
        *key_cols,
        name,
        state_of(level, name).alias("state_code"),
        county_of(level, name, whole=True).alias("county_name"),
        "name_count",
        "first_year",
        "last_year",
    )
