"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from carestrata.sources.splits import PARQUET_OPTIONS, read_in_small_splits
from carestrata.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="carestrata-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return a unique path under the shared checkpoint folder."""
    return (
        Location(spark, get_checkpoint_folder(spark)) / f"carestrata-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that repeated reads don't recompute it."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like `materialize`, but write Parquet so that readers get column pruning and size statistics."""
    spark = df.sparkSession
    folder = new_scratch_folder(spark)
    df.write.partitionBy(*partition_by).parquet(folder.path, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder.path)


def stage_for_shuffle(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like `stored`, but read back with `read_in_small_splits` for a downstream sort or shuffle."""
    folder = new_scratch_folder(df.sparkSession)
    df.write.partitionBy(*partition_by).options(**PARQUET_OPTIONS).parquet(folder.path)
    return read_in_small_splits(
        df.sparkSession, lambda spark: spark.read.schema(df.schema).parquet(folder.path)
    )
