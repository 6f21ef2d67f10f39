"""Partition sizing and skew handling for cases where Spark's sizing by shuffle bytes is insufficient."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_ROW_COUNT = 10_000

_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 200_000
_KEY_BUCKETS = 4096


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count or its default parallelism, whichever is larger."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_explode(df: DataFrame, fanout: int) -> DataFrame:
    """Repartition distinct, materialized rows ahead of a step that expands each into `fanout` rows."""
    num_tasks = math.ceil(df.count() * fanout / _MIN_ROWS_PER_TASK)
    return (
        df.repartition(min(num_tasks, get_shuffle_partitions(df)), *df.columns)
        if num_tasks > 1
        else df
    )


def estimate_task_count(df: DataFrame, row_count: int) -> int:
    """Estimate the tasks needed to hold `row_count` rows in memory, using available cores and capping rows per task."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
        min(num_cores, row_count // SMALL_ROW_COUNT),
        1,
    )


def reduce_skewed_keys(
    df: DataFrame, row_count: int, key: str, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reducer` to the hot-key rows of a stored DataFrame ahead of a shuffle by key.

    Keys are counted in a fixed number of hash buckets, so detecting skew does not shuffle the input rows.
    """
    if row_count <= SMALL_ROW_COUNT:
        return df
    bucket = F.pmod(F.xxhash64(key), F.lit(_KEY_BUCKETS))
    hot_buckets = (
        df.groupBy(bucket)
        .count()
        .filter(F.col("count") > SMALL_ROW_COUNT + 2 * row_count // _KEY_BUCKETS)
        .collect()
    )
    if not hot_buckets:
        return df
    is_skewed = bucket.isin([bucket_id for bucket_id, _ in hot_buckets])
    return df.filter(~is_skewed).unionByName(reducer(df.filter(is_skewed)))
