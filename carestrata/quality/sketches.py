"""Profile the readmission history with fixed-size sketches, which avoid shuffling the keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.feeds import READMISSION
from carestrata.functions.instants import utc_year
from carestrata.plans.silver import clean_rows

# 2^14 registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
# Pre-aggregate sketches into this many groups so that no task has to merge one sketch per input split.
_MERGE_GROUPS = 256


def build_hll_sketches(bronze_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of hospitals and business keys per state and load year."""
    return (
        clean_rows(bronze_df, READMISSION)
        .dropna(subset="state_code")
        .groupBy("state_code", utc_year(F.col("load_timestamp")).alias("load_year"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg("facility_id", _LOG_REGISTERS).alias("facilities"),
            F.hll_sketch_agg(READMISSION.hash_column, _LOG_REGISTERS).alias("keys"),
        )
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per state and year, per state and overall. Accepts sketches from multiple loads."""
    grain = F.array(F.lit("state_year"), F.lit("state"), F.lit("all"))[
        F.bit_count(F.grouping_id())
    ]
    estimates_df = sketches_df.rollup("state_code", "load_year").agg(
        grain.alias("grain"),
        F.sum("raw_rows").alias("raw_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("facilities")).alias("facility_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("key_estimate"),
    )
    return estimates_df.select(
        "grain",
        "state_code",
        "load_year",
        "raw_rows",
        "facility_estimate",
        "key_estimate",
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find string column values that occur in at least `min_share` of the rows, using frequent-item sketches.

    There are no false negatives, and no value below half of `min_share` is returned. The count error is less than
    `min_share / 4` of the total row count.
    """
    max_tracked = math.ceil(15 / min_share)
    top_k = math.ceil(2 / min_share) + 1
    partial_df = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("table_rows"),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {max_tracked})").alias(name)
            for name in columns
        ),
    )
    merged_df = (
        partial_df.unpivot("table_rows", list(columns), "column_name", "summary")
        .groupBy("column_name")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(summary, {max_tracked}), {top_k})"
            ).alias("top"),
        )
    )
    counts_df = merged_df.select(
        "column_name",
        F.inline("top").alias("key_value", "estimated_rows"),
        "table_rows",
    )
    return counts_df.dropna(subset="key_value").filter(
        F.col("estimated_rows") >= F.col("table_rows") * 0.75 * min_share
    )
