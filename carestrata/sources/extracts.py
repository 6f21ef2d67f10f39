"""Table extracts stored as `<name>.parquet` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_extract(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet extract, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
