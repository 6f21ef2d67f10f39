"""File I/O helpers that keep per-task input size and per-file overhead bounded as tables grow."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carestrata.session import bind_to_session, clone_session

# Sorting feed rows takes about twenty times their Parquet size in memory.
SPLIT_BYTES = 16 << 20
# A row group can't be split across tasks, so cap it at the split size.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": SPLIT_BYTES}
# Parquet writer buffers can't spill, so limit the number of open files per task.
_MAX_OPEN_FILES = 8


def read_in_small_splits(
    spark: SparkSession,
    read_fn: Callable[[SparkSession], DataFrame],
    files_per_split: int = 32,
) -> DataFrame:
    """Read a table or stream with `read_fn`, limiting each task's input to `SPLIT_BYTES`.

    A scan uses the config of the session that created it, so it gets a cloned session and the caller's is left
    unchanged. Large file listings run with one task per core instead of one task per file.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // files_per_split,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    overrides = {
        key: str(min(limit, _parse_size(spark.conf.get(key))))
        for key, limit in limits.items()
    }
    return bind_to_session(read_fn(clone_session(spark, overrides)), spark)


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers, for partitioned writes where large tasks span only a few partitions each.

    By default a task sorts all its rows by partition before writing. With concurrent writers, rows are written directly
    and a task sorts its remaining rows only if it reaches the open file limit. The caller's session is left unchanged.
    """
    overrides = {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    return bind_to_session(df, clone_session(df.sparkSession, overrides))


def _parse_size(value: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", value.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
