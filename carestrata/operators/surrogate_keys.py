"""Integer surrogate key generation that avoids shuffling all rows to a single partition."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.operators.partitioning import get_shuffle_partitions
from carestrata.operators.ranking import SLICE, compute_running_sums
from carestrata.sources.scratch import materialize


def with_unique_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Add unique positive keys without a shuffle. Each partition uses its own range, so the keys have gaps."""
    return df.withColumn(key_col, F.monotonically_increasing_id() + 1)


def with_dense_keys(
    df: DataFrame, key_col: str, hash_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive keys starting at `after` + 1, ordered by a hex hash that must be unique per row.

    Hashes are uniformly distributed, so their prefixes split the rows into evenly sized slices.
    """
    prefix_length = math.ceil(math.log(get_shuffle_partitions(df), 16)) + 1
    sliced_df = df.withColumns(
        {SLICE: F.substring(hash_col, 1, prefix_length), "_key": F.lit(1)}
    )
    numbered_df = compute_running_sums(sliced_df, [], hash_col, ["_key"])
    return numbered_df.select(
        *df.columns, (F.col("_key_through") + after).alias(key_col)
    )


def with_stable_keys(
    df: DataFrame, existing_df: DataFrame, key_col: str, hash_col: str
) -> DataFrame:
    """Reuse the keys of hashes in `existing_df`, and assign new hashes keys above the existing maximum."""
    max_key = existing_df.agg(F.max(key_col)).first()[0] or 0
    joined_df = materialize(
        df.join(existing_df.select(hash_col, key_col), hash_col, "left")
    )
    new_df = with_dense_keys(
        joined_df.filter(F.isnull(key_col)).drop(key_col),
        key_col,
        hash_col,
        after=max_key,
    )
    return joined_df.filter(F.isnotnull(key_col)).unionByName(new_df)
